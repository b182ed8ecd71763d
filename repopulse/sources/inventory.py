"""What fields landed API responses carry, whatever their shape.

Bodies of unknown shape have no schema to parse them by, so each is walked in
Python, inside Arrow batches.  A task adds up what it finds, so only a row for
each kind of field leaves it, not one for each value.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Paths that the loader reads, by endpoint.
EXTRACTED = {
    "search": ["$.items[]." + f for f in ("id", "name", "owner.login", "stargazers_count", "forks_count", "language", "description", "html_url")],
    "commits": ["$[]." + f for f in ("sha", "commit.message", "commit.author.name", "commit.author.date")],
    "issues": ["$[]." + f for f in ("id", "title", "state", "created_at", "closed_at")],
}
#: Kinds of fields a task adds up before it passes them on.
HELD_FIELDS = 100_000
TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str):
    raise ValueError(name)  # NaN and Infinity are not JSON


def fields(body: str) -> Counter | None:
    """How often each (path, type) occurs in a body, or None if it is not valid JSON; of repeated names the last one counts."""
    try:
        # numbers only need to be told from other types, however many digits they have
        root = json.loads(body, parse_int=len, parse_float=len, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    found, waiting = Counter(), [("$", root)]
    while waiting:
        path, value = waiting.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", v) for v in value]
    return found


def field_inventory(resolved: DataFrame) -> DataFrame:
    """Every field of the successful responses, by endpoint, path and JSON type, and whether the loader reads it."""
    columns = ["endpoint", "path", "json_type", "occurrences", "requests", "first_run_id", "last_run_id"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            flat = [(*key, *numbers) for key, numbers in held.items()]
            text = [pa.array([str(r[i]).encode("utf-8", "replace").decode() for r in flat], pa.string()) for i in range(3)]
            return pa.RecordBatch.from_arrays([*text, *(pa.array([r[i] for r in flat], pa.int64()) for i in range(3, 7))], columns)

        held: dict[tuple, list] = {}
        for batch in batches:
            for endpoint, run, body in zip(*(c.to_pylist() for c in batch.columns)):
                for (path, kind), n in (fields(body) or {}).items():
                    total = held.setdefault((endpoint, path, kind), [0, 0, run, run])
                    total[:] = total[0] + n, total[1] + 1, min(total[2], run), max(total[3], run)
                if len(held) > HELD_FIELDS:
                    yield rows()
                    held = {}
        if held:
            yield rows()

    bodies = resolved.where((F.col("outcome") == "ok") & F.col("body").isNotNull()).select("endpoint", "run_id", "body")
    found = bodies.mapInArrow(
        walk, "endpoint string, path string, json_type string, occurrences long, requests long, first_run_id long, last_run_id long"
    )
    known = [F.struct(F.lit(e).alias("endpoint"), F.lit(p).alias("path")) for e, paths in EXTRACTED.items() for p in paths]
    return found.groupBy("endpoint", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("requests").alias("requests"),
        F.min("first_run_id").alias("first_run_id"), F.max("last_run_id").alias("last_run_id"),
    ).withColumn("extracted", F.struct("endpoint", "path").isin(known))
