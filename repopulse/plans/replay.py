"""Raw tables as they stood after some runs: undo later loads, or fill in runs that failed.

Fetch rows count in the order of their runs, whenever they are merged.  So the
raw tables after any set of runs are the stored ones merged with the fetch
rows of that set.  Two such states can only differ in keys that the runs between them
hold, and only these are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.plans import loading
from repopulse.sources.tables import table_path


def _changed(entity: loading.Entity, old: DataFrame, new: DataFrame, names: dict[str, str]) -> DataFrame:
    """(entity, record_key, change) for the keys whose rows differ; ``names`` says what each change is called."""
    sides = [df.select(F.col(entity.key).alias("key"), F.struct(*entity.layout).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    change = F.when(F.col("old").isNull(), F.lit(names.get("inserted"))).when(F.col("new").isNull(), F.lit(names.get("removed"))).otherwise(F.lit(names["changed"]))
    differing = sides[0].join(sides[1], "key", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select(F.lit(entity.name).alias("entity"), F.col("key").cast("string").alias("record_key"), change.alias("change"))


def _compare_states(
    spark: SparkSession, stored: dict[str, DataFrame], fetches: dict[str, DataFrame], out_folder: str, written: Column, other: Column, names: dict[str, str]
) -> DataFrame:
    """Write the tables merged from the fetch rows where ``written`` holds, and list how they differ from those where ``other`` does."""
    parts = []
    for entity in loading.ENTITIES:
        table, rows = stored[entity.raw], fetches[entity.fetches]
        result = loading.merge_and_write(spark, entity, table, rows.where(written), table_path(out_folder, entity.raw))
        keys = rows.where(written != other).select(entity.key).distinct()
        few_stored, few_rows = (df.join(keys, entity.key, "left_semi") for df in (table, rows.where(other)))
        parts.append(_changed(entity, loading.merged(entity, few_stored, few_rows), result.join(keys, entity.key, "left_semi"), names))
    return reduce(DataFrame.unionByName, parts)


def restore(spark: SparkSession, stored: dict[str, DataFrame], fetches: dict[str, DataFrame], last_run_id: int, out_folder: str) -> DataFrame:
    """Write the raw tables as they stood after ``last_run_id`` to ``out_folder``.

    Returns every record that differs from the tables of all runs: ``removed``
    if it came later, ``reverted`` if it had other values.
    """
    names = {"removed": "removed", "changed": "reverted"}
    return _compare_states(spark, stored, fetches, out_folder, F.col("run_id") <= last_run_id, F.lit(True), names)


def failed_runs(load_runs: DataFrame) -> list[int]:
    """Runs that did not complete; their number is bounded by the calendar."""
    return [r["run_id"] for r in load_runs.where(~F.col("status").eqNullSafe(F.lit("completed"))).select("run_id").collect()]


def backfill(spark: SparkSession, stored: dict[str, DataFrame], fetches: dict[str, DataFrame], runs: list[int], out_folder: str) -> DataFrame:
    """Write the raw tables with the rows of ``runs`` added to those of all others.

    A backfilled run supplies what it saw first and never replaces what later
    runs updated.  Returns every record that this inserts or updates.
    """
    names = {"inserted": "inserted", "changed": "updated"}
    return _compare_states(spark, stored, fetches, out_folder, F.lit(True), ~F.col("run_id").isin(runs), names)
