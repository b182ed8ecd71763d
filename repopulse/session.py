"""Session settings the jobs rely on and the shared folder for durable data.

All times are UTC instants, and calendar dates are taken in UTC, so every
query pins the session time zone before it builds a plan.

Intermediate results that must survive the loss of an executor (iterative
graph jobs, merge outputs, streaming checkpoints) are written below the
shared folder the cluster names in ``spark.checkpoint.dir``.  The library
never invents a local folder on its own; callers without such a setting
(tests, a laptop) call :func:`ensure_checkpoint_dir` with a folder of theirs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Make dates, hours and months mean UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings.

    When the session names none, the checkpoint folder is placed below the
    warehouse folder, which the cluster already configures as shared storage
    for managed tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_repopulse_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_root(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan.

    Iterative jobs call this every few rounds so that plans stay small and a
    lost executor recomputes at most the rounds since the last checkpoint.
    """
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, work: Callable[[Any], Any], items: Iterable[Any]) -> list:
    """``work(item)`` for each of a few items at the same time, so that small Spark jobs don't wait for each other."""
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(work), i) for i in items]]


def settings_for(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for reading ``input_bytes`` on ``total_cores`` executor cores.

    Scans are split into ``partition_bytes`` pieces; the initial shuffle
    width is the larger of the input split count and three waves of tasks,
    and adaptive execution coalesces small shuffle partitions, splits skewed
    ones and converts joins to broadcasts once it has measured a side.
    Apply them when building the session, for example
    ``SparkSession.builder.config(map=settings_for(100 * 2**40, 4000))``.
    """
    splits = max(1, input_bytes // partition_bytes)
    shuffle = max(3 * total_cores, int(splits))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
