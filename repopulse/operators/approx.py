"""Approximate aggregates with bounded error, all mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are combined map-side and merged per group,
so memory per group is fixed by the accuracy, not by the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_authors(commit_fetches: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null authors per repository name over all sightings."""
    return commit_fetches.groupBy("repo_name").agg(
        F.approx_count_distinct("author_name", rsd).cast("long").alias("authors_estimate")
    )


def approx_close_time_quantiles(stg_issues: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact closed count and approximate median, 90th and 99th percentile days to close."""
    closed = stg_issues.where(F.col("days_to_close").isNotNull())
    q = closed.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("closed_count"),
        F.percentile_approx("days_to_close", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("repo_name", "closed_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_authors(commit_fetches: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Authors holding at least ``share`` of all distinct sightings, with their row counts.

    Copies are removed on the narrow projection ``(run_id, batch_pos,
    author_name)``; the per-author counts are then combined map-side, so
    the one bot author holding a few percent of all rows costs one partial
    count per partition.  The counts are exact, which is within any error
    bound an estimate could be given.
    """
    rows = commit_fetches.select("run_id", "batch_pos", "author_name").dropDuplicates(["run_id", "batch_pos"])
    per_author = rows.groupBy("author_name").agg(F.count(F.lit(1)).alias("rows_estimate"))
    # the total is summed from the same per-author counts, so the exchange is computed once
    total = per_author.agg(F.sum("rows_estimate")).scalar()
    return per_author.where(F.col("author_name").isNotNull() & (F.col("rows_estimate") >= F.lit(share) * total))


def approx_distinct_commits_per_run(commit_fetches: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct commits of each load run."""
    return commit_fetches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("sha", rsd).cast("long").alias("sha_estimate"),
    )
