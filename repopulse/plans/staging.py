"""Staging models: one row per raw row, renamed and lightly derived.

None of the staging models filters rows; they only rename columns and add
derived ones, so Catalyst folds them into whatever reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import columns as C


def stg_repos(raw_repos: DataFrame) -> DataFrame:
    """Repositories with renamed keys, a default description and the load date."""
    return raw_repos.select(
        F.col("id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        "owner",
        "stars",
        "forks",
        "language",
        F.coalesce(F.col("description"), F.lit(C.NO_DESCRIPTION)).alias("description"),
        "url",
        C.utc_date("fetched_at").alias("fetched_date"),
    )


def stg_commits(raw_commits: DataFrame) -> DataFrame:
    """Commits with a 200-character message preview and the full message length."""
    return raw_commits.select(
        "sha",
        "repo_name",
        "author_name",
        C.preview("message").alias("message_preview"),
        C.char_length("message").alias("message_length"),
        "committed_at",
    )


def stg_issues(raw_issues: DataFrame) -> DataFrame:
    """Issues with a closed flag taken from the close time and fractional days to close."""
    return raw_issues.select(
        F.col("id").alias("issue_id"),
        "repo_name",
        "title",
        "state",
        "created_at",
        "closed_at",
        F.col("closed_at").isNotNull().alias("is_closed"),
        C.days_between("created_at", "closed_at").alias("days_to_close"),
    )
