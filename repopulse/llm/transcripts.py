"""Recover the turns and roles of plain-text transcripts and render them in one canonical form.

A hidden Markov model runs over the lines of a transcript.  Its states are the
roles, each split into the line that opens a turn and lines that continue it.
A line shows its speaker marker (the words before a colon), its length and how
it ends.  The probabilities are counted from labelled lines, with Spark; the
likeliest states of a transcript are found by the Viterbi algorithm, and each
opening line starts a turn.  Its marker is cut off only if the model knows it as
a speaker of that role; any other words before a colon are part of the text.

Defined results: a null or empty transcript has no turns and renders as an
empty text; blank lines inside a turn are kept; repeated rows are parsed alike,
and count once in training; a model trained on nothing takes every line as the
first role's; an empty table gives an empty result.  A very long transcript is
parsed whole, with memory in proportion to its lines.  Only the key and the text
column are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import cut_lineage, shared_root

ROLES = ("system", "user", "assistant")
#: Even states open a turn of a role, odd ones continue it.
N_STATES = 2 * len(ROLES)
MARKER = re.compile(r"^\s*[*\[(]*([^\W\d_]+(?: [^\W\d_]+)?)[*\])]*\s*:[* ]*")
#: Most different values of a feature that the model tells apart, the commonest first; the others count as one.
MAX_VALUES = 1000
OTHER = "other"
#: Share of a role's opening lines that bear a marker, from which on it names a speaker.
SPEAKER_SHARE = 0.01


def marker(line: str) -> str:
    found = MARKER.match(line)
    return found[1].lower() if found else ""


def features(line: str, before: str | None) -> tuple[str, str, str]:
    """What the model sees of a line: its marker, its length, and how it and the line before it end."""

    def end(text: str) -> str:
        return "blank" if not text.strip() else "question" if text.rstrip().endswith("?") else "text"

    return marker(line), str(len(line).bit_length()), f"{end(line)} after {'start' if before is None else end(before)}"


class Model(NamedTuple):
    """Log probabilities: of the first state, of each next state, and of each feature's values by state."""

    first: np.ndarray
    step: np.ndarray
    emit: list[dict[str, np.ndarray]]

    def states(self, lines: list[str]) -> list[int]:
        """The likeliest states of the lines."""
        seen = np.zeros((len(lines), N_STATES))
        for i, line in enumerate(lines):
            for values, value in zip(self.emit, features(line, lines[i - 1] if i else None)):
                seen[i] += values.get(value, values[OTHER])
        score, back = self.first + seen[0], np.zeros((len(lines), N_STATES), int)
        for i in range(1, len(lines)):
            ways = score[:, None] + self.step
            back[i] = ways.argmax(0)
            score = ways.max(0) + seen[i]
        path = [int(score.argmax())]
        for i in range(len(lines) - 1, 0, -1):
            path.append(int(back[i, path[-1]]))
        return path[::-1]

    def names_speaker(self, line: str, state: int) -> bool:
        """Whether the line, which opens a turn in this state, begins with a speaker's marker."""
        found = marker(line)
        known = self.emit[0].get(found) if found and found != OTHER else None
        return known is not None and known[state] >= np.log(SPEAKER_SHARE) and known[state] > known[state + 1]


def labelled_lines(turns: DataFrame) -> DataFrame:
    """(key, at, state, values) of labelled turns (key, turn, role, text), whose texts still have their markers."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if role in ROLES and turn is not None:
                    own = (text or "").split("\n")
                    for i, line in enumerate(own):
                        state = 2 * ROLES.index(role) + (i > 0)
                        values = features(line, own[i - 1] if i else None if turn == 0 else "text")
                        rows.append({"key": key, "turn": turn, "line": i, "state": state, "values": list(values)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("key", pa.int64()), ("turn", pa.int64()), ("line", pa.int64()), ("state", pa.int64()), ("values", pa.list_(pa.string()))])
    columns = turns.select(F.col("key").cast("long"), F.col("turn").cast("long"), "role", "text")
    return columns.mapInArrow(lines, "key long, turn long, line long, state long, values array<string>")


def train(turns: DataFrame) -> Model:
    """Count the model's probabilities over all labelled turns (key, turn, role, text)."""
    once = turns.groupBy("key", "turn").agg(F.min(F.struct("role", "text")).alias("said")).select("key", "turn", "said.*")
    shared_root(turns.sparkSession)
    lines = cut_lineage(labelled_lines(once))  # counted several times, and small without the texts
    first, step = np.ones(N_STATES), np.ones((N_STATES, N_STATES))
    before = F.lag("state").over(Window.partitionBy("key").orderBy("turn", "line"))
    for row in lines.select("state", before.alias("before")).groupBy("before", "state").count().collect():
        if row["before"] is None:
            first[row["state"]] += row["count"]
        else:
            step[row["before"], row["state"]] += row["count"]
    seen = lines.select("state", F.posexplode("values").alias("feature", "value")).groupBy("feature", "value").pivot("state", list(range(N_STATES))).count()
    by_state = [F.coalesce(F.col(f"`{s}`"), F.lit(0)) for s in range(N_STATES)]
    total = sum(by_state, F.lit(0))
    everything = {r["feature"]: np.array(r[1:], float) for r in seen.groupBy("feature").agg(*(F.sum(c) for c in by_state)).collect()}
    emit = []
    for feature in range(3):
        counts = {}
        for row in seen.where(F.col("feature") == feature).orderBy(total.desc(), "value").limit(MAX_VALUES).collect():
            counts[row["value"]] = np.array([row[str(s)] or 0 for s in range(N_STATES)], float)
        rest = everything.get(feature, np.zeros(N_STATES)) - sum(counts.values(), np.zeros(N_STATES))
        counts = {value: n + 0.1 for value, n in counts.items()} | {OTHER: counts.get(OTHER, 0) + rest + 1}
        whole = sum(counts.values())
        emit.append({value: np.log(n / whole) for value, n in counts.items()})
    return Model(np.log(first / first.sum()), np.log(step / step.sum(1, keepdims=True)), emit)


def turns_of(text: str | None, model: Model) -> list[dict[str, str]]:
    """The role and text of each turn of a transcript."""
    if not text:
        return []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.states(lines)):
        role = ROLES[state // 2]
        if state % 2 == 0 or not turns or turns[-1][0] != role:
            opening = 2 * (state // 2)
            turns.append((role, [MARKER.sub("", line) if model.names_speaker(line, opening) else line]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(own)} for role, own in turns]


def rendered(turns: Column) -> Column:
    """Canonical text of parsed turns: a header line with the role, the text, and an end mark."""
    each = F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n")))
    return F.array_join(each, "")


def parse_transcripts(transcripts: DataFrame, model: Model, key: str) -> DataFrame:
    """The key, the turns (role, text) and the canonical rendering of every transcript."""
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            parsed = [turns_of(text, shared.value) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parsed, kind)], [key, "turns"])

    columns = transcripts.select(key, "text")
    schema = columns.select(key, F.lit(None).cast("array<struct<role: string, text: string>>").alias("turns")).schema
    return columns.mapInArrow(parse, schema).withColumn("rendered", rendered(F.col("turns")))
