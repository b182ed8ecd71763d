"""Stored tables: names, layouts and a reader.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  The raw
layouts below are the fixed schemas the loader writes; column order matters
because merged tables are written in exactly this order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from repopulse.session import pin_utc

RAW_REPOS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("forks", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RAW_COMMITS = T.StructType(
    [
        T.StructField("sha", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RAW_ISSUES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RAW_LAYOUTS = {"raw_repos": RAW_REPOS, "raw_commits": RAW_COMMITS, "raw_issues": RAW_ISSUES}


def _fetch_layout(raw: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("run_id", T.LongType()), T.StructField("batch_pos", T.LongType()), *raw.fields])


# Fetch tables: the raw layout preceded by the arrival order of the row.
FETCH_LAYOUTS = {
    "repo_fetches": _fetch_layout(RAW_REPOS),
    "commit_fetches": _fetch_layout(RAW_COMMITS),
    "issue_fetches": _fetch_layout(RAW_ISSUES),
}

# Key column of each raw table and the fetch table that feeds it.
RAW_KEYS = {"raw_repos": "id", "raw_commits": "sha", "raw_issues": "id"}
FETCH_OF = {"raw_repos": "repo_fetches", "raw_commits": "commit_fetches", "raw_issues": "issue_fetches"}
ENTITY_OF = {"raw_repos": "repos", "raw_commits": "commits", "raw_issues": "issues"}

# Columns that fix the arrival order of fetch rows; rows equal in them are copies.
FETCH_ORDER = ("run_id", "batch_pos")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; the session is pinned to UTC first."""
    pin_utc(spark)
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).raw_repos``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        pin_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
