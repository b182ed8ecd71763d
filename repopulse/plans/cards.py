"""Dashboard cards and the checks a person runs by hand after a load.

Each card is a function from a mart (or raw table) to a small result.  Top-k
cards rank with ``row_number`` and a limit, which Spark executes as a partial
top-k in every partition followed by a final one, so ranking a large
dimension never sorts it on one task.  Null order is always explicit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import columns as C
from repopulse.operators.ordering import ranked


def trending_repos(dim_repos: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` repositories with most stars; null stars rank first, ties by id."""
    order = [F.col("stars").desc_nulls_first(), F.col("repo_id").asc_nulls_last()]
    return ranked(dim_repos, order, k).select(
        F.col("rank").cast("int"), "repo_id", "repo_name", "stars"
    ).orderBy("rank")


def top_raw_repos(raw_repos: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` stored repositories by stars with all their columns."""
    order = [F.col("stars").desc_nulls_first(), F.col("id").asc_nulls_last()]
    return ranked(raw_repos, order, k).select(
        F.col("rank").cast("int"), *raw_repos.columns
    ).orderBy("rank")


def commit_velocity(fact_commits: DataFrame) -> DataFrame:
    """Commits per day over all repositories, ascending, the null day last."""
    return (
        fact_commits.groupBy("date_day")
        .agg(F.count(F.lit(1)).alias("num_commits"))
        .orderBy(F.col("date_day").asc_nulls_last())
    )


def issue_closure(fact_issues: DataFrame) -> DataFrame:
    """Closed and open issue counts per repository name, most closed first."""
    return (
        fact_issues.groupBy("repo_name")
        .agg(
            F.count_if(F.col("is_closed")).alias("closed_issues"),
            F.count_if(~F.col("is_closed")).alias("open_issues"),
        )
        .orderBy(F.col("closed_issues").desc(), F.col("repo_name").asc_nulls_last())
    )


def top_issue_closure(fact_issues: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` names with most closed issues, with their open counts."""
    per_name = issue_closure(fact_issues)
    order = [F.col("closed_issues").desc(), F.col("repo_name").asc_nulls_last()]
    return ranked(per_name, order, k).select(
        F.col("rank").cast("int"), "repo_name", "closed_issues", "open_issues"
    ).orderBy("rank")


def raw_counts(raw_repos: DataFrame, raw_commits: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """One row with the sizes of the three raw tables (three scalar subqueries)."""
    n_commits = raw_commits.agg(F.count(F.lit(1))).scalar()
    n_issues = raw_issues.agg(F.count(F.lit(1))).scalar()
    return raw_repos.agg(F.count(F.lit(1)).alias("repos")).select(
        "repos", n_commits.alias("commits"), n_issues.alias("issues")
    )


def commits_by_weekday(fact_commits: DataFrame, dim_repos: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Star join: commits per repository name and weekday.

    The date dimension has one row per observed calendar day, so its size
    is bounded by the span of the data in days; it is broadcast.  The
    repository join is left to adaptive execution, which broadcasts the
    dimension when its measured size allows and otherwise shuffles both
    sides, splitting hot repositories.
    """
    f = fact_commits.select("repo_id", "date_key").where(
        F.col("repo_id").isNotNull() & F.col("date_key").isNotNull()
    )
    joined = f.join(dim_repos.select("repo_id", "repo_name"), "repo_id").join(
        F.broadcast(dim_dates.select("date_key", "day_name", "day_of_week")), "date_key"
    )
    return joined.groupBy("repo_name", "day_name", "day_of_week").agg(
        F.count(F.lit(1)).alias("num_commits")
    )


# --- the same cards computed from the staged rows, aggregating before the join -----------------
#
# A fact row exists for every (staged row, dimension row with the same name)
# pair, or once with a null key when no dimension row matches.  Counting
# staged rows per name first and multiplying by the number of dimension
# rows of that name gives the fact counts exactly, while the join sees one
# row per name (and day) instead of every commit or issue.


def name_multiplicity(dim_repos: DataFrame) -> DataFrame:
    """Dimension rows per repository name (fact rows per staged row)."""
    return dim_repos.groupBy("repo_name").agg(F.count(F.lit(1)).alias("_k"))


def _times_k(per_name: DataFrame, dim_repos: DataFrame) -> DataFrame:
    return per_name.join(name_multiplicity(dim_repos), "repo_name", "left").withColumn(
        "_k", F.coalesce(F.col("_k"), F.lit(1))
    )


def commit_velocity_from_staging(stg_commits: DataFrame, dim_repos: DataFrame) -> DataFrame:
    """:func:`commit_velocity` of the fact table, without building the fact rows."""
    per = stg_commits.groupBy("repo_name", C.utc_date("committed_at").alias("date_day")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        _times_k(per, dim_repos)
        .groupBy("date_day")
        .agg(F.sum(F.col("_n") * F.col("_k")).cast("long").alias("num_commits"))
        .orderBy(F.col("date_day").asc_nulls_last())
    )


def _closure_per_name(stg_issues: DataFrame, dim_repos: DataFrame) -> DataFrame:
    per = stg_issues.groupBy("repo_name").agg(
        F.count_if(F.col("is_closed")).alias("_closed"), F.count_if(~F.col("is_closed")).alias("_open")
    )
    return _times_k(per, dim_repos).select(
        "repo_name",
        (F.col("_closed") * F.col("_k")).cast("long").alias("closed_issues"),
        (F.col("_open") * F.col("_k")).cast("long").alias("open_issues"),
    )


def issue_closure_from_staging(stg_issues: DataFrame, dim_repos: DataFrame) -> DataFrame:
    """:func:`issue_closure` of the fact table, without building the fact rows."""
    return _closure_per_name(stg_issues, dim_repos).orderBy(
        F.col("closed_issues").desc(), F.col("repo_name").asc_nulls_last()
    )


def top_issue_closure_from_staging(stg_issues: DataFrame, dim_repos: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("closed_issues").desc(), F.col("repo_name").asc_nulls_last()]
    return ranked(_closure_per_name(stg_issues, dim_repos), order, k).select(
        F.col("rank").cast("int"), "repo_name", "closed_issues", "open_issues"
    ).orderBy("rank")


def commits_by_weekday_from_staging(stg_commits: DataFrame, dim_repos: DataFrame) -> DataFrame:
    """:func:`commits_by_weekday` without the fact rows.

    Facts with a repository key join the dimension on it, and that key came
    from a match on the name, so each (name, day) count meets every
    dimension row of its name.  Weekday and day name are functions of the
    date, which the date dimension holds for every commit date.
    """
    per = (
        stg_commits.where(F.col("committed_at").isNotNull())
        .groupBy("repo_name", C.utc_date("committed_at").alias("date_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = per.join(dim_repos.select("repo_name", "repo_id"), "repo_name")
    return joined.groupBy(
        "repo_name", C.day_name("date_day").alias("day_name"), C.day_of_week("date_day").alias("day_of_week")
    ).agg(F.sum("_n").cast("long").alias("num_commits"))
