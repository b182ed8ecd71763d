"""Activity analyses over the stored tables and the star schema.

Per-group results are computed with partial (map-side) aggregation first, so
a repository holding a third of all commits adds rows to one reducer's
input only after they have been combined per partition.  Calendar spines
(every day or month of a range) are bounded by the time span of the data,
not by its volume, so they are built from a one-row range and joined freely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import columns as C
from repopulse.operators.ordering import ranked
from repopulse.operators.ranking import cumulative_before, exact_percentiles, join_on


def _day_spine(bounds: DataFrame, start: str = "start", end: str = "end", name: str = "date_day") -> DataFrame:
    """Every date from ``start`` to ``end`` of a one-row frame (none when either is null)."""
    return bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.explode(F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def _month_spine(bounds: DataFrame, start: str = "start", end: str = "end", name: str = "month_start") -> DataFrame:
    return bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.explode(F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 MONTH"))).alias(name)
    )


def commits_per_repo_day(raw_commits: DataFrame) -> DataFrame:
    """Commit counts per repository name and UTC day."""
    return raw_commits.groupBy("repo_name", C.utc_date("committed_at").alias("date_day")).agg(
        F.count(F.lit(1)).alias("commits")
    )


def monthly_activity(raw_commits: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Commits, distinct authors, issues opened and closed per calendar month, gaps filled."""
    commits = (
        raw_commits.where(F.col("committed_at").isNotNull())
        .groupBy(C.month_start("committed_at").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("commits"), F.countDistinct("author_name").alias("authors"))
    )
    opened = (
        raw_issues.where(F.col("created_at").isNotNull())
        .groupBy(C.month_start("created_at").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("issues_opened"))
    )
    closed = (
        raw_issues.where(F.col("closed_at").isNotNull())
        .groupBy(C.month_start("closed_at").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("issues_closed"))
    )
    months = commits.select("month_start").union(opened.select("month_start")).union(closed.select("month_start"))
    spine = _month_spine(months.agg(F.min("month_start").alias("start"), F.max("month_start").alias("end")))
    out = spine.join(commits, "month_start", "left").join(opened, "month_start", "left").join(closed, "month_start", "left")
    return out.select(
        "month_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("commits", "authors", "issues_opened", "issues_closed")],
    ).orderBy("month_start")


def author_activity(raw_commits: DataFrame) -> DataFrame:
    """Commits per (repository name, author) with first and last commit times."""
    return raw_commits.groupBy("repo_name", "author_name").agg(
        F.count(F.lit(1)).alias("commits"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
    )


def top_authors_per_repo(raw_commits: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most active named authors of each repository name."""
    counts = (
        raw_commits.where(F.col("author_name").isNotNull() & (F.col("author_name") != F.lit(C.UNKNOWN_AUTHOR)))
        .groupBy("repo_name", "author_name")
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    order = [F.col("commits").desc(), F.col("author_name").asc()]
    return ranked(counts, order, k, partition=["repo_name"]).select(
        "repo_name", F.col("rank").cast("int"), "author_name", "commits"
    )


def issue_close_time_stats(stg_issues: DataFrame) -> DataFrame:
    """Count, mean, exact median and 90th percentile, least and greatest days to close.

    The percentiles are exact and computed with a range-partitioned rank
    (:func:`exact_percentiles`), so a repository holding most of the issues
    is spread over many tasks instead of being sorted by one.
    """
    closed = stg_issues.where(F.col("days_to_close").isNotNull())
    simple = closed.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("closed_count"),
        F.avg("days_to_close").alias("mean_days"),
        F.min("days_to_close").alias("min_days"),
        F.max("days_to_close").alias("max_days"),
    )
    pct = exact_percentiles(closed, ["repo_name"], "days_to_close", [0.5, 0.9])
    return join_on(simple, pct, ["repo_name"]).select(
        "repo_name", "closed_count", "mean_days",
        F.col("p_0").alias("median_days"), F.col("p_1").alias("p90_days"), "min_days", "max_days",
    )


def open_issue_backlog_daily(raw_issues: DataFrame) -> DataFrame:
    """Issues opened, closed and still open at the end of each day.

    An issue is open at the end of day D when it was created on or before D
    and its close date is after D or absent, so the backlog is the running
    count of creations minus the running count of days on which an issue
    has been both created and closed (the later of the two dates).
    """
    iss = raw_issues.where(F.col("created_at").isNotNull()).select(
        C.utc_date("created_at").alias("d_open"),
        C.utc_date("closed_at").alias("d_close"),
    )
    iss = iss.withColumn("d_gone", F.when(F.col("d_close").isNotNull(), F.greatest("d_open", "d_close")))
    opened = iss.groupBy(F.col("d_open").alias("date_day")).agg(F.count(F.lit(1)).alias("opened"))
    closed = iss.where(F.col("d_close").isNotNull()).groupBy(F.col("d_close").alias("date_day")).agg(F.count(F.lit(1)).alias("closed"))
    gone = iss.where(F.col("d_gone").isNotNull()).groupBy(F.col("d_gone").alias("date_day")).agg(F.count(F.lit(1)).alias("gone"))
    bounds = iss.agg(F.min("d_open").alias("start"), F.greatest(F.max("d_open"), F.max("d_close")).alias("end"))
    days = _day_spine(bounds)
    daily = days.join(opened, "date_day", "left").join(closed, "date_day", "left").join(gone, "date_day", "left").na.fill(0, ["opened", "closed", "gone"])
    running = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date_day",
        F.col("opened").cast("long").alias("opened"),
        F.col("closed").cast("long").alias("closed"),
        (F.sum("opened").over(running) - F.sum("gone").over(running)).cast("long").alias("open_at_end"),
    ).orderBy("date_day")


def rolling_commit_velocity(raw_commits: DataFrame, days: int = 7) -> DataFrame:
    """Commits per day, every calendar day included, with a trailing ``days``-day sum."""
    per_day = (
        raw_commits.where(F.col("committed_at").isNotNull())
        .groupBy(C.utc_date("committed_at").alias("date_day"))
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    spine = _day_spine(per_day.agg(F.min("date_day").alias("start"), F.max("date_day").alias("end")))
    daily = spine.join(per_day, "date_day", "left").na.fill(0, ["commits"])
    trailing = Window.orderBy("date_day").rowsBetween(-(days - 1), Window.currentRow)
    return daily.select(
        "date_day",
        F.col("commits").cast("long").alias("commits"),
        F.sum("commits").over(trailing).cast("long").alias("commits_7d"),
    ).orderBy("date_day")


def commit_streaks(raw_commits: DataFrame) -> DataFrame:
    """Longest run of consecutive commit days per repository name (earliest on ties).

    Gaps and islands: consecutive dates minus their row number within the
    repository share one anchor date; each anchor is one streak.
    """
    days = (
        raw_commits.where(F.col("committed_at").isNotNull())
        .select("repo_name", C.utc_date("committed_at").alias("d"))
        .distinct()
    )
    w = Window.partitionBy("repo_name").orderBy("d")
    islands = days.withColumn("anchor", F.date_sub(F.col("d"), F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("repo_name", "anchor").agg(
        F.count(F.lit(1)).alias("len"), F.min("d").alias("s"), F.max("d").alias("e")
    )
    best = streaks.groupBy("repo_name").agg(
        F.sum("len").alias("active_days"),
        F.min(F.struct((-F.col("len")).alias("neg_len"), F.col("s"), F.col("e"))).alias("best"),
    )
    return best.select(
        "repo_name",
        F.col("active_days").cast("long").alias("active_days"),
        (-F.col("best.neg_len")).cast("int").alias("longest_streak_days"),
        F.col("best.s").alias("streak_start"),
        F.col("best.e").alias("streak_end"),
    )


def language_summary(raw_repos: DataFrame) -> DataFrame:
    """Stored repositories per language with star totals."""
    return raw_repos.groupBy("language").agg(
        F.count(F.lit(1)).alias("repos"),
        F.sum("stars").cast("long").alias("total_stars"),
        F.max("stars").alias("max_stars"),
        F.count_if(F.col("stars").isNull()).alias("null_stars"),
    )


def repo_activity_summary(dim_repos: DataFrame, stg_commits: DataFrame, stg_issues: DataFrame) -> DataFrame:
    """Per repository: stars, commits, distinct authors, closed and open issues.

    A fact row carries repository r exactly when its name equals r's name,
    so the facts of r are the staged rows of r's name.  Commits and issues
    are therefore aggregated per name first and joined to the dimension
    afterwards: the join sees one row per name instead of every fact row.
    """
    commits = stg_commits.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("commits"), F.countDistinct("author_name").alias("authors")
    )
    issues = stg_issues.groupBy("repo_name").agg(
        F.count_if(F.col("is_closed")).alias("closed_issues"),
        F.count_if(~F.col("is_closed")).alias("open_issues"),
    )
    d = dim_repos.select("repo_id", "repo_name", "owner", "stars")
    out = d.join(commits, "repo_name", "left").join(issues, "repo_name", "left")
    return out.select(
        "repo_id",
        "repo_name",
        "owner",
        "stars",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("commits", "authors", "closed_issues", "open_issues")],
    )


def name_collisions(raw_repos: DataFrame) -> DataFrame:
    """Names held by two or more stored repositories, with their ids and owners."""
    return (
        raw_repos.where(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("repo_name"))
        .agg(
            F.countDistinct("id").alias("repo_count"),
            F.array_sort(F.collect_set("id")).alias("ids"),
            F.array_sort(F.collect_set("owner")).alias("owners"),
        )
        .where(F.col("repo_count") >= 2)
    )


def orphan_commits(raw_commits: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Commit counts per repository name that matches no stored repository."""
    per_name = raw_commits.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("commits"), F.max("committed_at").alias("last_committed_at")
    )
    stored = raw_repos.select(F.col("name").alias("repo_name")).where(F.col("repo_name").isNotNull()).distinct()
    return per_name.join(stored, "repo_name", "left_anti")


def state_flag_mismatch(raw_issues: DataFrame) -> DataFrame:
    """Issues whose state text disagrees with the presence of a close time."""
    closed = F.col("closed_at").isNotNull()
    bad = ((F.col("state") == "closed") & ~closed) | ((F.col("state") == "open") & closed)
    return raw_issues.where(bad).select("id", "repo_name", "state", "closed_at", closed.alias("is_closed"))


def repo_bus_factor(raw_commits: DataFrame, share: float = 0.5) -> DataFrame:
    """Fewest named authors whose commits make up ``share`` of a repository name's commits.

    Authors are taken by commit count, most first (ties by name), and the
    running share of the repository's named commits decides the cut.  A
    low number means the repository depends on very few people.  The
    window holds one row per (repository, author), never the commits.
    """
    named = raw_commits.where(F.col("author_name").isNotNull() & (F.col("author_name") != F.lit(C.UNKNOWN_AUTHOR)))
    per_author = named.groupBy("repo_name", "author_name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("repo_name").orderBy(F.col("n").desc(), F.col("author_name").asc())
    total = F.sum("n").over(Window.partitionBy("repo_name"))
    running = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked_authors = per_author.select(
        "repo_name", "author_name", "n", total.alias("total"), running.alias("running"), F.row_number().over(w).alias("pos")
    )
    return ranked_authors.groupBy("repo_name").agg(
        F.max("total").cast("long").alias("commits"),
        F.count(F.lit(1)).alias("authors"),
        F.min(F.when(F.col("running") >= F.lit(share) * F.col("total"), F.col("pos"))).cast("int").alias("bus_factor"),
        F.max(F.when(F.col("pos") == 1, F.col("author_name"))).alias("top_author"),
        (F.max(F.when(F.col("pos") == 1, F.col("n"))) / F.max("total")).alias("top_author_share"),
    )


def author_retention(raw_commits: DataFrame) -> DataFrame:
    """Per month: named authors active, how many of them commit again the next month, and the rate.

    Both are null for the last month, whose next month is not in the data.

    Distinct (author, month) pairs are joined to themselves shifted by one
    month, so the join sees one row per author and month.
    """
    active = (
        raw_commits.where(
            F.col("committed_at").isNotNull() & F.col("author_name").isNotNull() & (F.col("author_name") != F.lit(C.UNKNOWN_AUTHOR))
        )
        .select("author_name", C.month_start("committed_at").alias("month_start"))
        .distinct()
    )
    nxt = active.select("author_name", F.add_months("month_start", -1).alias("month_start"), F.lit(1).alias("_again"))
    joined = active.join(nxt, ["author_name", "month_start"], "left")
    return (
        joined.groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("active_authors"), F.count("_again").alias("retained_authors"))
        # one row per month: what follows the last month is not known yet
        .withColumn("_last", F.max("month_start").over(Window.partitionBy()))
        .withColumn("retained_authors", F.when(F.col("month_start") < F.col("_last"), F.col("retained_authors")))
        .drop("_last")
        .withColumn("retention_rate", F.col("retained_authors") / F.col("active_authors"))
        .orderBy("month_start")
    )


CLOSURE_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def issue_closure_rates(raw_issues: DataFrame, as_of: dt.datetime = CLOSURE_AS_OF) -> DataFrame:
    """Share of issues closed within 30 days and median days to close, with open issues counted as long as they were seen.

    The share still open is the Kaplan-Meier estimate: at every age at which
    issues closed, it shrinks by the share that closed of those that got so old.
    """
    until = F.lit(as_of).cast("timestamp")
    closed = F.col("closed_at").isNotNull() & (F.col("closed_at") <= until)
    micros = F.unix_micros(F.when(closed, F.col("closed_at")).otherwise(until)) - F.unix_micros("created_at")
    ages = raw_issues.where(F.col("created_at") < until).select("repo_name", F.greatest(micros, F.lit(0)).alias("age"), closed.alias("closed"))
    by_age = ages.groupBy("repo_name", "age").agg(F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("n_closed"))
    younger = cumulative_before(by_age, ["repo_name"], [F.col("age")], "n", "younger")
    totals = by_age.groupBy("repo_name").agg(F.sum("n").alias("issues"), F.sum("n_closed").alias("closed_issues"))
    old = F.col("issues") - F.col("younger")
    # products are sums of logarithms; once all have closed, nothing is left open
    shrink = F.when(F.col("n_closed") == old, F.lit(-1e6)).otherwise(F.log1p(-F.col("n_closed") / old))
    steps = join_on(younger, totals, ["repo_name"]).where("n_closed > 0").withColumn("shrink", shrink).select("repo_name", "age", "shrink")
    still_open = F.exp(F.col("before") + F.col("shrink"))
    day = 86_400_000_000
    rates = cumulative_before(steps, ["repo_name"], [F.col("age")], "shrink", "before").groupBy("repo_name").agg(
        F.sum(F.when(F.col("age") <= 30 * day, F.col("shrink"))).alias("month"),
        F.min(F.when(still_open <= 0.5 + 1e-9, F.col("age") / day)).alias("median_days"),
    )
    closed_30d = 1 - F.exp(F.coalesce("month", F.lit(0.0)))
    return join_on(totals, rates, ["repo_name"], "left").select("repo_name", "issues", "closed_issues", closed_30d.alias("closed_30d"), "median_days")
