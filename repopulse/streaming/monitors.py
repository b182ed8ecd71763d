"""Streaming monitors over commit, issue and repository sightings.

Each monitor is a :class:`KeyedStream`: a deduplicated, order-insensitive
streaming aggregate plus the batch step that turns its compacted state into
the published result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions import columns as C
from repopulse.operators.ordering import order_struct
from repopulse.streaming.changelog import KeyedStream

ORDER = ("run_id", "batch_pos")
ENTITY_KEYS = {"repo_fetches": ("repos", "id"), "commit_fetches": ("commits", "sha"), "issue_fetches": ("issues", "id")}
ENTITY_RAW = {"repos": "raw_repos", "commits": "raw_commits", "issues": "raw_issues"}


def _distinct_rows(df: DataFrame, *extra: str) -> DataFrame:
    return df.dropDuplicates([*extra, *ORDER])


# --- distinct commits per authored day --------------------------------------------------


def _velocity_build(s: dict[str, DataFrame]) -> DataFrame:
    return s["commit_fetches"].groupBy("sha").agg(F.min(order_struct(ORDER, ["committed_at"])).alias("_first"))


def _velocity_finish(spark: SparkSession, state: DataFrame) -> DataFrame:
    return state.groupBy(C.utc_date("_first.committed_at").alias("date_day")).agg(
        F.count(F.lit(1)).alias("commits")
    ).orderBy(F.col("date_day").asc_nulls_last())


COMMIT_VELOCITY = KeyedStream("stream_commit_velocity", ["commit_fetches"], _velocity_build, ["sha"], _velocity_finish)


# --- closed and open issues per repository name ------------------------------------------


def _closure_build(s: dict[str, DataFrame]) -> DataFrame:
    return s["issue_fetches"].groupBy("id").agg(F.max(order_struct(ORDER, ["repo_name", "closed_at"])).alias("_last"))


def _closure_finish(spark: SparkSession, state: DataFrame) -> DataFrame:
    closed = F.col("_last.closed_at").isNotNull()
    return state.groupBy(F.col("_last.repo_name").alias("repo_name")).agg(
        F.count_if(closed).alias("closed_issues"), F.count_if(~closed).alias("open_issues")
    )


ISSUE_CLOSURE = KeyedStream("stream_issue_closure", ["issue_fetches"], _closure_build, ["id"], _closure_finish)


# --- one row per commit, first-seen values ------------------------------------------------


def _dedup_build(s: dict[str, DataFrame]) -> DataFrame:
    rows = _distinct_rows(s["commit_fetches"])
    return rows.groupBy("sha").agg(
        F.min(order_struct(ORDER, ["repo_name", "author_name", "message", "committed_at", "fetched_at"])).alias("_first"),
        F.max(order_struct(ORDER, ["fetched_at"])).alias("_last"),
        F.count(F.lit(1)).alias("sightings"),
    )


def _dedup_finish(spark: SparkSession, state: DataFrame) -> DataFrame:
    return state.select(
        "sha",
        F.col("_first.repo_name").alias("repo_name"),
        F.col("_first.author_name").alias("author_name"),
        F.col("_first.message").alias("message"),
        F.col("_first.committed_at").alias("committed_at"),
        F.col("_first.fetched_at").alias("first_fetched_at"),
        "sightings",
        F.col("_last.fetched_at").alias("last_fetched_at"),
    )


DEDUP_COMMITS = KeyedStream("stream_dedup_commits", ["commit_fetches"], _dedup_build, ["sha"], _dedup_finish)


# --- rows and keys per hour of fetch time ------------------------------------------------


def _entity_rows(s: dict[str, DataFrame], cols) -> DataFrame:
    parts = []
    for table, (entity, key) in ENTITY_KEYS.items():
        if table in s:
            parts.append(s[table].select(F.lit(entity).alias("entity"), F.col(key).cast("string").alias("key"), *cols))
    return reduce(DataFrame.unionByName, parts)


def _hourly_build(s: dict[str, DataFrame]) -> DataFrame:
    rows = _distinct_rows(_entity_rows(s, ["run_id", "batch_pos", "fetched_at"]), "entity")
    return rows.groupBy(
        F.date_trunc("hour", "fetched_at").alias("window_start"), "entity", "key"
    ).agg(F.count(F.lit(1)).alias("rows"))


def _hourly_finish(spark: SparkSession, state: DataFrame) -> DataFrame:
    return state.groupBy("window_start", "entity").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")
    )


HOURLY_INGEST = KeyedStream(
    "stream_hourly_ingest",
    list(ENTITY_KEYS),
    _hourly_build,
    ["window_start", "entity", "key"],
    _hourly_finish,
)


# --- freshness at the end of every day ----------------------------------------------------


def _freshness_build(s: dict[str, DataFrame]) -> DataFrame:
    rows = _entity_rows(s, ["fetched_at"])
    return rows.groupBy("entity", C.utc_date("fetched_at").alias("day")).agg(F.max("fetched_at").alias("latest"))


def _freshness_finish(spark: SparkSession, state: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Per day and entity: newest load time up to that day's end, its age and status."""
    bounds = state.agg(F.min("day").alias("start"), F.max("day").alias("end"))
    entities = F.array(*[F.lit(e) for e in ENTITY_RAW])
    spine = bounds.where(F.col("start").isNotNull()).select(
        F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("date_day")
    ).select("date_day", F.explode(entities).alias("entity"))
    kept = reduce(
        DataFrame.unionByName,
        [stored[raw].agg(F.max("fetched_at").alias("stored_latest")).select(F.lit(e).alias("entity"), "stored_latest") for e, raw in ENTITY_RAW.items()],
    )
    # three rows, one per entity
    daily = spine.join(state.withColumnRenamed("day", "date_day"), ["date_day", "entity"], "left").join(
        F.broadcast(kept), "entity", "left"
    )
    upto = Window.partitionBy("entity").orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.greatest(F.max("latest").over(upto), F.col("stored_latest"))
    midnight = F.date_add("date_day", 1).cast("timestamp")
    out = daily.select("date_day", "entity", latest.alias("latest"), midnight.alias("_end"))
    age = C.seconds_between(F.col("latest"), F.col("_end"))
    return out.select("date_day", "entity", "latest", age.alias("age_seconds"), C.freshness_status(age).alias("status"))


FRESHNESS_MONITOR = KeyedStream(
    "stream_freshness_monitor", list(ENTITY_KEYS), _freshness_build, ["entity", "day"], _freshness_finish
)


# --- star count change log ----------------------------------------------------------------


def _stars_build(s: dict[str, DataFrame]) -> DataFrame:
    return _distinct_rows(s["repo_fetches"]).select("id", "run_id", "batch_pos", "stars")


def _stars_finish(spark: SparkSession, state: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Changes between consecutive observations with stars (stored row first)."""
    stored = raw_repos.select(
        "id", F.lit(0).alias("_src"), F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("long").alias("batch_pos"), "stars"
    )
    seen = state.select("id", F.lit(1).alias("_src"), "run_id", "batch_pos", "stars")
    obs = stored.unionByName(seen).where(F.col("stars").isNotNull())
    w = Window.partitionBy("id").orderBy("_src", "run_id", "batch_pos")
    obs = obs.withColumn("old_stars", F.lag("stars").over(w))
    changed = obs.where((F.col("_src") == 1) & F.col("old_stars").isNotNull() & (F.col("old_stars") != F.col("stars")))
    return changed.select(
        "id", "run_id", "batch_pos", "old_stars", F.col("stars").alias("new_stars"),
        (F.col("stars").cast("long") - F.col("old_stars").cast("long")).alias("delta"),
    )


STAR_CHANGES = KeyedStream("stream_star_changes", ["repo_fetches"], _stars_build, None, _stars_finish, output_mode="append")
