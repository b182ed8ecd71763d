"""Runner for keyed streaming aggregates with a replay-safe changelog sink.

A stateful aggregation in update mode emits, per micro-batch, the new value
of every key the batch touched.  The sink writes those rows to
``<out>/changes/batch=<id>``, replacing the folder when a batch is replayed
after a failure, so a replay changes nothing.  The current value of a key
is its row of the highest batch; the reader compacts the changelog to that
and finishes the (small) result with ordinary batch operators.  Offsets and
state live in ``<out>/checkpoint``, so a stopped query resumes where it
stopped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from repopulse.session import pin_utc
from repopulse.sources import files
from repopulse.sources.tables import FETCH_LAYOUTS


@dataclass
class KeyedStream:
    """A streaming aggregate and how its compacted state becomes the result.

    ``keys`` is None for append-only outputs, whose changelog is read whole.
    """

    name: str
    inputs: Sequence[str]
    build: Callable[[dict[str, DataFrame]], DataFrame]
    keys: Sequence[str] | None
    finish: Callable[..., DataFrame]
    output_mode: str = "update"
    context: dict = field(default_factory=dict)


def read_fetch_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch rows landing under ``path`` (a folder or a glob) as a stream."""
    pin_utc(spark)
    reader = spark.readStream.schema(FETCH_LAYOUTS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _changelog_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")

    return write


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# State grows with every key and position seen (nothing expires without a watermark),
# so the state lives in RocksDB rather than in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(
    spark: SparkSession,
    job: KeyedStream,
    sources: dict[str, str],
    out: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_store: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Start ``job`` over the landing paths in ``sources`` (one per input table).

    The query is started with ``state_store`` as its state store provider
    (a query keeps the provider it was first started with); the session's
    own setting is restored right after the start.
    """
    streams = {t: read_fetch_stream(spark, sources[t], t, max_files_per_trigger) for t in job.inputs}
    agg = job.build(streams)
    files.write_text(spark, f"{out}/_schema.json", agg.schema.json())
    writer = (
        agg.writeStream.outputMode(job.output_mode)
        .foreachBatch(_changelog_writer(out))
        .option("checkpointLocation", f"{out}/checkpoint")
        .queryName(f"{job.name}_{abs(hash(out)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if not state_store:
        return writer.start()
    previous = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, state_store)
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, previous)


def current_state(spark: SparkSession, job: KeyedStream, out: str) -> DataFrame:
    """The changelog compacted to the latest row of every key."""
    schema = T.StructType.fromJson(json.loads(files.read_text(spark, f"{out}/_schema.json")))
    if not files.list_dirs(spark, f"{out}/changes"):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    changes = spark.read.schema(with_batch).parquet(f"{out}/changes")
    if job.keys is None:
        return changes.drop("batch")
    values = [c for c in schema.fieldNames() if c not in job.keys]
    latest = changes.groupBy(*job.keys).agg(F.max(F.struct("batch", *values)).alias("_v"))
    return latest.select(*job.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def result(spark: SparkSession, job: KeyedStream, out: str, **context) -> DataFrame:
    return job.finish(spark, current_state(spark, job, out), **{**job.context, **context})


def run_to_end(spark: SparkSession, job: KeyedStream, sources: dict[str, str], out: str, **context) -> DataFrame:
    """Consume everything landed so far, then return the result."""
    query = start(spark, job, sources, out, available_now=True)
    query.awaitTermination()
    return result(spark, job, out, **context)
