"""The star schema: two dimensions and two fact tables.

Facts carry the repository name and the event date themselves, so the
dashboard cards read one table and need no join.  Repositories are matched
to facts by bare name, as the extractor records no owner on commits or
issues: a name held by several owners repeats fact rows, and the uniqueness
checks report it rather than the model hiding it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import columns as C
from repopulse.plans import staging


def dim_repositories(stg_repos: DataFrame) -> DataFrame:
    """Distinct staged repository rows without forks and load date."""
    return stg_repos.select(
        "repo_id", "repo_name", "owner", "stars", "language", "description", "url"
    ).distinct()


def dim_dates(stg_commits: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """One row per observed date (commit dates and issue creation dates).

    Days without events are absent; a null event time adds one all-null row.
    Each side is reduced to its distinct dates before the union, so only a
    few thousand date values ever reach the shuffle.
    """
    days = (
        stg_commits.select(C.utc_date("committed_at").alias("date_day"))
        .union(stg_issues.select(C.utc_date("created_at").alias("date_day")))
        .distinct()
    )
    return days.select(
        C.date_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        C.day_of_week("date_day").alias("day_of_week"),
        C.day_name("date_day").alias("day_name"),
    )


def _repo_ids(dim_repos: DataFrame) -> DataFrame:
    return dim_repos.select("repo_name", "repo_id")


def fact_commits(stg_commits: DataFrame, dim_repos: DataFrame) -> DataFrame:
    """Commits with repository and date keys, dated by the author date.

    The repository key comes from a left join on the exact name (k matches
    give k rows, none gives a null key).  The date dimension is built from
    the same staged commits, so every non-null commit date is present in it
    and its key is the date written as yyyymmdd; the key is therefore
    computed in place instead of joined, which saves a join per fact row.
    """
    c = stg_commits.withColumn("date_day", C.utc_date("committed_at"))
    return c.join(_repo_ids(dim_repos), "repo_name", "left").select(
        "sha",
        "repo_name",
        "author_name",
        "repo_id",
        "committed_at",
        "date_day",
        C.date_key("date_day").alias("date_key"),
        "message_length",
    )


def fact_issues(stg_issues: DataFrame, dim_repos: DataFrame) -> DataFrame:
    """Issues with repository and date keys and closure measures, dated by creation."""
    i = stg_issues.withColumn("date_day", C.utc_date("created_at"))
    return i.join(_repo_ids(dim_repos), "repo_name", "left").select(
        "issue_id",
        "repo_name",
        "repo_id",
        "state",
        "created_at",
        "closed_at",
        "is_closed",
        "days_to_close",
        "date_day",
        C.date_key("date_day").alias("date_key"),
    )


@dataclass
class Models:
    """All seven models over one set of raw tables, built lazily."""

    raw_repos: DataFrame
    raw_commits: DataFrame
    raw_issues: DataFrame

    @cached_property
    def stg_repos(self) -> DataFrame:
        return staging.stg_repos(self.raw_repos)

    @cached_property
    def stg_commits(self) -> DataFrame:
        return staging.stg_commits(self.raw_commits)

    @cached_property
    def stg_issues(self) -> DataFrame:
        return staging.stg_issues(self.raw_issues)

    @cached_property
    def dim_repositories(self) -> DataFrame:
        return dim_repositories(self.stg_repos)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dim_dates(self.stg_commits, self.stg_issues)

    @cached_property
    def fact_commits(self) -> DataFrame:
        return fact_commits(self.stg_commits, self.dim_repositories)

    @cached_property
    def fact_issues(self) -> DataFrame:
        return fact_issues(self.stg_issues, self.dim_repositories)

    def get(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)


MODEL_NAMES = (
    "stg_repos",
    "stg_commits",
    "stg_issues",
    "dim_repositories",
    "dim_dates",
    "fact_commits",
    "fact_issues",
)
STAGING_MODELS = MODEL_NAMES[:3]
MART_MODELS = MODEL_NAMES[3:]
