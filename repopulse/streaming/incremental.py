"""Incremental maintenance of the raw tables as fetch rows land.

Each entity runs one streaming query whose micro-batches are merged into a
versioned state table by ``foreachBatch``.  The state keeps, next to every
row, the order position of the row that supplied its frozen columns and of
the row that supplied its mutable ones (stored rows rank before any fetch
row).  Merging a micro-batch takes the smaller first position and the
larger last position per key, which is associative and commutative: rows
of an earlier run that land late still win the frozen columns, and the
final tables equal a single merge of all fetch rows in order.

The state is split into hash buckets of the key.  A micro-batch rewrites
only the buckets its keys fall in, into ``state/v=<batch id>``, and commits
by writing a manifest that names, for every bucket, the version holding it.
A replayed batch recomputes the same buckets from the manifest before it
and changes nothing, and a restart continues from the checkpointed offsets.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.operators.merge import validate_keys
from repopulse.plans.loading import ENTITIES, Entity
from repopulse.sources import files
from repopulse.streaming.changelog import read_fetch_stream



def _pos(src: int, run_id, batch_pos, cols, values) -> F.Column:
    return F.struct(
        F.lit(src).alias("src"), run_id.cast("long").alias("run_id"), batch_pos.cast("long").alias("batch_pos"),
        *[values[c].alias(c) for c in cols],
    )


def _frozen(e: Entity) -> list[str]:
    return [c for c in e.layout if c != e.key and c not in e.mutable]


def initial_state(e: Entity, stored: DataFrame) -> DataFrame:
    """Stored rows with the lowest order position for both column groups."""
    values = {c: F.col(c) for c in e.layout}
    nul = F.lit(None)
    return stored.select(
        e.key,
        _pos(0, nul, nul, _frozen(e), values).alias("_first"),
        _pos(0, nul, nul, list(e.mutable), values).alias("_last"),
        F.lit(None).cast("long").alias("_max_run"),
    )


def merge_batch(e: Entity, state: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold one micro-batch of fetch rows into the state, order-insensitively.

    The reduced batch (one row per key) is left-joined to the state, so
    adaptive execution can broadcast it instead of shuffling the state;
    keys the state lacks are added through an anti join on the key column.
    """
    values = {c: F.col(c) for c in e.layout}
    reduced = batch.groupBy(e.key).agg(
        F.min(_pos(1, F.col("run_id"), F.col("batch_pos"), _frozen(e), values)).alias("_bf"),
        F.max(_pos(1, F.col("run_id"), F.col("batch_pos"), list(e.mutable), values)).alias("_bl"),
        F.max("run_id").alias("_bmax"),
    )
    kept = state.join(reduced, e.key, "left").select(
        e.key,
        F.least("_first", "_bf").alias("_first"),
        F.greatest("_last", "_bl").alias("_last"),
        F.greatest("_max_run", "_bmax").alias("_max_run"),
    )
    fresh = reduced.join(state.select(e.key), e.key, "left_anti").select(
        e.key, F.col("_bf").alias("_first"), F.col("_bl").alias("_last"), F.col("_bmax").alias("_max_run")
    )
    return kept.unionByName(fresh)


BUCKETS = 64
MANIFEST = "_manifest.json"


def _bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).cast("int")


def _committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for d in files.list_dirs(spark, root):
        if d.startswith("v=") and files.exists(spark, f"{root}/{d}/{MANIFEST}"):
            out.append(int(d[2:]))
    return sorted(out)


def _manifest(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """Bucket -> folder of its newest version, as committed by the newest version before ``before``.

    Buckets that no micro-batch has rewritten yet are absent: their rows are
    still the stored table's.
    """
    versions = [v for v in _committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return {}
    return {int(b): path for b, path in json.loads(files.read_text(spark, f"{root}/v={versions[-1]}/{MANIFEST}")).items()}


def _read_buckets(spark: SparkSession, e: Entity, manifest: dict[int, str], buckets, stored: DataFrame) -> DataFrame:
    """State rows of ``buckets``: rewritten buckets from their files, the others from the stored table."""
    buckets = sorted(set(buckets))
    paths = sorted({f"{manifest[b]}/bucket={b}" for b in buckets if b in manifest})
    untouched = [b for b in buckets if b not in manifest]
    parts = []
    if paths:
        parts.append(spark.read.parquet(*paths).select(e.key, "_first", "_last", "_max_run"))
    if untouched:
        parts.append(initial_state(e, stored).where(_bucket(e.key).isin(untouched)))
    if not parts:
        return initial_state(e, stored).limit(0)
    return reduce(DataFrame.unionByName, parts)


def latest_state(spark: SparkSession, e: Entity, out: str, stored: DataFrame, before: int | None = None) -> DataFrame:
    """The merged state: every bucket from the version that last rewrote it, or from the stored table."""
    manifest = _manifest(spark, f"{out}/{e.name}/state", before)
    return _read_buckets(spark, e, manifest, range(BUCKETS), stored)


def _batch_writer(spark: SparkSession, e: Entity, out: str, stored: DataFrame):
    """Merge a micro-batch into the buckets its keys fall in; other buckets are left untouched."""
    root = f"{out}/{e.name}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        # a null key stops the stream before anything is written
        validate_keys(batch, e.key, e.fetches)
        manifest = _manifest(spark, root, before=batch_id)
        keyed = batch.withColumn("bucket", _bucket(e.key))
        # at most BUCKETS values
        touched = sorted(r["bucket"] for r in keyed.select("bucket").distinct().collect())
        path = f"{root}/v={batch_id}"
        if touched:
            current = _read_buckets(spark, e, manifest, touched, stored)
            merged = merge_batch(e, current, keyed.drop("bucket"))
            # one task, and so one file, per touched bucket
            merged.withColumn("bucket", _bucket(e.key)).repartition("bucket").write.mode("overwrite").partitionBy(
                "bucket"
            ).parquet(path)
            written = {int(d.split("=")[1]) for d in files.list_dirs(spark, path) if d.startswith("bucket=")}
            manifest = {**manifest, **{b: path for b in written}}
        files.write_text(spark, f"{path}/{MANIFEST}", json.dumps({str(b): p for b, p in manifest.items()}))

    return write


def start(
    spark: SparkSession,
    stored: dict[str, DataFrame],
    sources: dict[str, str],
    out: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """One streaming merge per entity over the landing paths in ``sources``."""
    queries = []
    for e in ENTITIES:
        stream = read_fetch_stream(spark, sources[e.fetches], e.fetches, max_files_per_trigger)
        writer = (
            stream.writeStream.foreachBatch(_batch_writer(spark, e, out, stored[e.raw]))
            .option("checkpointLocation", f"{out}/{e.name}/checkpoint")
            .queryName(f"incremental_{e.name}_{abs(hash(out)) % 10**8}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries


def table(spark: SparkSession, e: Entity, out: str, stored: DataFrame) -> DataFrame:
    """The current merged table of one entity, in its raw layout."""
    state = latest_state(spark, e, out, stored)
    cols = []
    for c in e.layout:
        if c == e.key:
            cols.append(F.col(c))
        elif c in e.mutable:
            cols.append(F.col(f"_last.{c}").alias(c))
        else:
            cols.append(F.col(f"_first.{c}").alias(c))
    return state.select(*cols)


def summary(spark: SparkSession, out: str, stored: dict[str, DataFrame]) -> DataFrame:
    """Rows of each merged table and the greatest run applied to it."""
    parts = []
    for e in ENTITIES:
        state = latest_state(spark, e, out, stored[e.raw])
        parts.append(
            state.agg(F.count(F.lit(1)).alias("table_rows"), F.max("_max_run").alias("max_run_id")).select(
                F.lit(e.name).alias("entity"), "table_rows", "max_run_id"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run_to_end(spark: SparkSession, stored: dict[str, DataFrame], sources: dict[str, str], out: str) -> DataFrame:
    for q in start(spark, stored, sources, out, available_now=True):
        q.awaitTermination()
    return summary(spark, out, stored)
