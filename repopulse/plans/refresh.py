"""Bring published marts up to date after a load without rebuilding them.

A load changes few rows: repositories that it saw, commits and issues that it
added or updated, and facts that had no repository until one of their name was
stored.  Only these rows are computed anew and compared with what the
marts hold.

A published mart consists of parts, one for each month of a fact table and one
for a whole dimension.  A manifest names the folder of every part.  A refresh
writes the parts that change to a folder of its own and then replaces the
manifest, so readers see the mart before or after a refresh, never between, and
a refresh that was stopped is simply repeated.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.ranking import join_on
from repopulse.plans import loading, marts
from repopulse.sources import files

MANIFEST = "_parts.json"
# Columns that identify a row of each mart, nulls included.
MART_KEYS = {
    "dim_repositories": ("repo_id",),
    "dim_dates": ("date_day",),
    "fact_commits": ("sha", "repo_id"),
    "fact_issues": ("issue_id", "repo_id"),
}
FACTS = ("fact_commits", "fact_issues")
WHOLE = "all"


@dataclass
class Load:
    """The raw tables before and after a load, and the rows that it brought."""

    before: dict[str, DataFrame]
    after: dict[str, DataFrame]
    batches: dict[str, DataFrame]

    def keys(self, entity: loading.Entity) -> DataFrame:
        return self.batches[entity.fetches].select(entity.key).distinct()

    def new_keys(self, entity: loading.Entity) -> DataFrame:
        return self.keys(entity).join(self.before[entity.raw].select(entity.key), entity.key, "left_anti")


def _parts(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """Part to folder, as the last complete refresh left them."""
    return json.loads(files.read_text(spark, f"{folder}/{name}/{MANIFEST}") or "{}")


def _part(name: str) -> F.Column:
    month = F.coalesce(F.trunc("date_day", "month").cast("string"), F.lit("none"))
    return month if name in FACTS else F.lit(WHOLE)


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A published mart."""
    return _read(spark, _parts(spark, folder, name).values())


def _read(spark: SparkSession, paths) -> DataFrame:
    return spark.read.parquet(*sorted(paths))


def _write_parts(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> dict[str, str]:
    """Write ``rows`` by part to a new folder; a busy month is spread over tasks by its keys."""
    path = f"{folder}/{name}/v-{uuid.uuid4().hex[:12]}"
    keyed = rows.withColumn("part", _part(name))
    keyed.repartitionByRange("part", *MART_KEYS[name]).write.partitionBy("part").parquet(path)
    return {d.split("=", 1)[1]: f"{path}/{d}" for d in files.list_dirs(spark, path) if d.startswith("part=")}


def publish(spark: SparkSession, folder: str, raw: dict[str, DataFrame]) -> None:
    """Build all marts from the raw tables, as a first state to refresh."""
    models = marts.Models(raw["raw_repos"], raw["raw_commits"], raw["raw_issues"])
    for name in MART_KEYS:
        rows = models.get(name)
        parts = _write_parts(spark, folder, name, rows)
        if not parts:  # an empty mart still has columns
            path = f"{folder}/{name}/v-{uuid.uuid4().hex[:12]}"
            rows.write.parquet(path)
            parts = {WHOLE: path}
        files.write_text(spark, f"{folder}/{name}/{MANIFEST}", json.dumps(parts))


def differences(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(change, old, new) for every key whose row is inserted, deleted or updated; null keys are equal."""
    sides = [df.select(F.struct(*keys).alias("key"), F.struct(*old.columns).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    other = sides[1].withColumnRenamed("key", "new_key")
    both = sides[0].join(other, F.col("key").eqNullSafe(F.col("new_key")), "full")
    change = (
        F.when(F.col("old").isNull(), F.lit("inserted")).when(F.col("new").isNull(), F.lit("deleted"))
        .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("updated"))
    )
    return both.select(change.alias("change"), "old", "new").where(F.col("change").isNotNull())


def _replace(spark: SparkSession, folder: str, name: str, affected: DataFrame, fresh: DataFrame, work: str) -> DataFrame:
    """Put the ``fresh`` rows of a mart in place of those it holds for the ``affected`` keys, and count the changes."""
    held = read_mart(spark, folder, name)
    old = held.join(affected, affected.columns, "left_semi")
    path = f"{work}/{name}"
    differences(old, fresh.select(*held.columns), MART_KEYS[name]).write.parquet(path)
    changes = spark.read.parquet(path)
    touched = changes.select(F.explode(F.array("old", "new")).alias("r")).where("r is not null").select("r.*")
    # at most one part for each month
    months = [r["part"] for r in touched.select(_part(name).alias("part")).distinct().collect()]
    if months:
        parts = _parts(spark, folder, name)
        stale = changes.where("old is not null").select("old.*").select(*MART_KEYS[name])
        current = [parts[m] for m in {*months, WHOLE} if m in parts]
        kept = held.limit(0)
        if current:
            kept = join_on(_read(spark, current), stale.withColumn("_stale", F.lit(True)), MART_KEYS[name], "left").where("_stale is null").drop("_stale")
        written = _write_parts(spark, folder, name, kept.unionByName(changes.where("new is not null").select("new.*")))
        gone = {*months, WHOLE} - set(written)
        parts = {m: p for m, p in {**parts, **written}.items() if m not in gone}
        files.write_text(spark, f"{folder}/{name}/{MANIFEST}", json.dumps(parts))
    counts = [F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "deleted", "updated")]
    rows = read_mart(spark, folder, name).agg(F.count(F.lit(1)).alias("row_count"))
    return changes.agg(*counts).crossJoin(rows).select(F.lit(name).alias("model"), "*")


def refresh(spark: SparkSession, folder: str, load: Load, work: str) -> DataFrame:
    """Apply a load to the marts in ``folder``: inserted, deleted and updated rows of each, and its size."""
    repos, commits, issues = loading.ENTITIES

    def staged(name: str, entity: loading.Entity, keys: DataFrame) -> marts.Models:
        """Models in which one raw table holds only the rows with the given keys."""
        return marts.Models(**{**load.after, name: load.after[name].join(keys, entity.key, "left_semi")})

    seen = staged("raw_repos", repos, load.keys(repos)).dim_repositories
    result = [_replace(spark, folder, "dim_repositories", load.keys(repos).withColumnRenamed("id", "repo_id"), seen, work)]

    added = marts.Models(
        load.after["raw_repos"],
        load.after["raw_commits"].join(load.new_keys(commits), "sha", "left_semi"),
        load.after["raw_issues"].join(load.new_keys(issues), "id", "left_semi"),
    )
    days = read_mart(spark, folder, "dim_dates").select("date_day").withColumn("known", F.lit(True))
    new_days = join_on(added.dim_dates, days, ["date_day"], "left").where("known is null").drop("known")
    result.append(_replace(spark, folder, "dim_dates", days.select("date_day").limit(0), new_days, work))

    # facts of these names may have had no repository, or one fewer
    names = load.after["raw_repos"].join(load.new_keys(repos), "id", "left_semi").select(F.col("name").alias("repo_name")).distinct()
    for name, entity, key, keys in (
        ("fact_commits", commits, "sha", load.new_keys(commits)),
        ("fact_issues", issues, "issue_id", load.keys(issues)),
    ):
        renamed = load.after[entity.raw].join(names, "repo_name", "left_semi").select(entity.key)
        affected = keys.unionByName(renamed).distinct()
        fresh = getattr(staged(entity.raw, entity, affected), name)
        result.append(_replace(spark, folder, name, affected.withColumnRenamed(entity.key, key), fresh, work))
    return reduce(DataFrame.unionByName, result)
