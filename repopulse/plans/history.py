"""Histories of repositories, commits and issues across load runs.

The stored table holds one row per key as of the end of the previous
period; the fetch tables hold every sighting since, in arrival order
``(run_id, batch_pos)``.  The *observations* of a key are its stored row,
if any, followed by its sightings in order, replayed copies counted once.

Per-key sequences (versions, transitions, reopenings) use windows
partitioned by key.  A key is sighted at most a few times per run, so each
window partition is bounded by the number of runs, however skewed the
repositories or authors are.  First/last values use ordered struct
aggregates, which Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import columns as C
from repopulse.operators.ordering import first_last_by_key, order_struct, without_copies

ORDER = ("run_id", "batch_pos")
OBS_ORDER = ("_src", "run_id", "batch_pos")
MAX_LAG_DAYS = 30
TRACKED_REPO_COLUMNS = ("name", "owner", "language", "description", "url")


def observations(stored: DataFrame | None, fetches: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Stored row first (``_src`` 0), then distinct sightings in arrival order (``_src`` 1)."""
    seen = without_copies(fetches).select(F.lit(1).alias("_src"), "run_id", "batch_pos", key, *cols)
    if stored is None:
        return seen
    kept = stored.select(
        F.lit(0).alias("_src"), F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("long").alias("batch_pos"), key, *cols
    )
    return kept.unionByName(seen)


def _by_key(key: str) -> Window:
    return Window.partitionBy(key).orderBy(*OBS_ORDER)


# --- latest state ------------------------------------------------------------------


def latest_repo_snapshot(repo_fetches: DataFrame) -> DataFrame:
    """Each repository as last returned by search, with sighting counts."""
    cols = ["name", "owner", "stars", "forks", "language", "description", "url", "fetched_at"]
    return first_last_by_key(
        repo_fetches,
        ["id"],
        ORDER,
        last_cols=cols,
        extra_aggs=[
            F.countDistinct("run_id", "batch_pos").alias("sightings"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        ],
    )


def latest_issue_snapshot(issue_fetches: DataFrame) -> DataFrame:
    """Each issue as last sighted, with when it was first and last seen."""
    snap = first_last_by_key(
        issue_fetches,
        ["id"],
        ORDER,
        first_cols=["fetched_at"],
        last_cols=["repo_name", "title", "state", "created_at", "closed_at", "fetched_at"],
        first_prefix="first_",
        last_prefix="last_",
        extra_aggs=[F.countDistinct("run_id", "batch_pos").alias("sightings")],
    )
    return snap.select(
        "id",
        F.col("last_repo_name").alias("repo_name"),
        F.col("last_title").alias("title"),
        F.col("last_state").alias("state"),
        F.col("last_created_at").alias("created_at"),
        F.col("last_closed_at").alias("closed_at"),
        F.col("last_closed_at").isNotNull().alias("is_closed"),
        "sightings",
        "first_fetched_at",
        "last_fetched_at",
    )


def star_growth(repo_fetches: DataFrame) -> DataFrame:
    """Stars at the first and last sighting with stars, growth and growth per day."""
    fl = first_last_by_key(
        repo_fetches.where(F.col("stars").isNotNull()),
        ["id"],
        ORDER,
        first_cols=["stars", "fetched_at"],
        last_cols=["stars", "fetched_at"],
        first_prefix="first_",
        last_prefix="last_",
    )
    growth = (F.col("last_stars").cast("long") - F.col("first_stars").cast("long"))
    days = C.days_between("first_fetched_at", "last_fetched_at")
    return fl.select(
        "id",
        "first_stars",
        "last_stars",
        growth.alias("growth"),
        days.alias("days"),
        F.when(days != 0, growth / days).alias("stars_per_day"),
    )


# --- versions and renames ----------------------------------------------------------


def repo_history_scd2(repo_fetches: DataFrame, tracked: Sequence[str] = TRACKED_REPO_COLUMNS) -> DataFrame:
    """Type-2 history of the tracked columns: one row per version with its validity."""
    obs = observations(None, repo_fetches, "id", [*tracked, "fetched_at"])
    w = _by_key("id")
    values = F.struct(*[F.col(c) for c in tracked])
    changed = ~F.coalesce(values.eqNullSafe(F.lag(values).over(w)), F.lit(False))
    numbered = obs.withColumn("version", F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("id", "version").agg(
        F.min(order_struct(OBS_ORDER, [*tracked, "fetched_at"])).alias("_v")
    )
    nxt = Window.partitionBy("id").orderBy("version")
    out = versions.select(
        "id",
        F.col("version").cast("int").alias("version"),
        *[F.col(f"_v.{c}").alias(c) for c in tracked],
        F.col("_v.fetched_at").alias("valid_from"),
    )
    out = out.withColumn("valid_to", F.lead("valid_from").over(nxt))
    return out.withColumn("is_current", F.lead("version").over(nxt).isNull())


def renamed_repos(raw_repos: DataFrame, repo_fetches: DataFrame) -> DataFrame:
    """Repositories whose observed names differ, with the name that finally took hold."""
    obs = observations(raw_repos, repo_fetches, "id", ["name", "fetched_at"]).where(F.col("name").isNotNull())
    whole = Window.partitionBy("id")
    ordered = _by_key("id")
    obs = obs.withColumn("_latest", F.max(order_struct(OBS_ORDER, ["name"])).over(whole).getField("name"))
    settled = F.min((F.col("name") == F.col("_latest")).cast("int")).over(
        ordered.rowsBetween(0, Window.unboundedFollowing)
    )
    obs = obs.withColumn("_settled", settled)
    stored_name = raw_repos.select("id", F.col("name").alias("stored_name"))
    per_id = obs.groupBy("id").agg(
        F.min(order_struct(OBS_ORDER, ["name"])).getField("name").alias("first_name"),
        F.first("_latest").alias("latest_name"),
        F.countDistinct("name").alias("name_count"),
        F.min(F.when(F.col("_settled") == 1, order_struct(OBS_ORDER, ["fetched_at"]))).getField("fetched_at").alias("renamed_at"),
    ).where(F.col("name_count") >= 2)
    return per_id.join(stored_name, "id", "left").select(
        "id", "stored_name", "first_name", "latest_name", "name_count", "renamed_at"
    )


# --- issue state and titles --------------------------------------------------------


def reopened_issues(raw_issues: DataFrame, issue_fetches: DataFrame) -> DataFrame:
    """Issues observed closed and later open again, with how often."""
    obs = observations(raw_issues, issue_fetches, "id", ["repo_name", "closed_at"])
    w = _by_key("id")
    closed = F.col("closed_at").isNotNull()
    reopen = (~closed) & F.coalesce(F.lag(closed).over(w), F.lit(False))
    flagged = obs.withColumn("_reopen", reopen.cast("int"))
    per_id = flagged.groupBy("id").agg(
        F.min(order_struct(OBS_ORDER, ["repo_name"])).getField("repo_name").alias("repo_name"),
        F.sum("_reopen").cast("long").alias("reopen_count"),
        F.max(order_struct(OBS_ORDER, ["closed_at"])).getField("closed_at").isNotNull().alias("last_is_closed"),
    )
    return per_id.where(F.col("reopen_count") > 0)


def issue_state_transitions(raw_issues: DataFrame, issue_fetches: DataFrame) -> DataFrame:
    """Counts of state changes between consecutive observations with a state."""
    obs = observations(raw_issues, issue_fetches, "id", ["state"]).where(F.col("state").isNotNull())
    w = _by_key("id")
    pairs = obs.select("id", F.lag("state").over(w).alias("from_state"), F.col("state").alias("to_state"))
    moves = pairs.where(F.col("from_state").isNotNull() & (F.col("from_state") != F.col("to_state")))
    return moves.groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("id").alias("issues")
    )


def issue_title_edits(raw_issues: DataFrame, issue_fetches: DataFrame) -> DataFrame:
    """Issues whose observed titles differ: the title kept by the merge and the latest."""
    obs = observations(raw_issues, issue_fetches, "id", ["title"])
    per_id = obs.groupBy("id").agg(
        F.min(order_struct(OBS_ORDER, ["title"])).getField("title").alias("kept_title"),
        F.max(order_struct(OBS_ORDER, ["title"])).getField("title").alias("latest_title"),
        F.countDistinct("title").alias("title_count"),
    )
    return per_id.where(F.col("title_count") >= 2)


# --- commits across repositories and runs -----------------------------------------


def shared_commits(raw_commits: DataFrame, commit_fetches: DataFrame) -> DataFrame:
    """Commits seen under several repository names, and the name the merge credits."""
    names = (
        raw_commits.select("sha", "repo_name")
        .unionByName(commit_fetches.select("sha", "repo_name"))
        .where(F.col("repo_name").isNotNull())
        .distinct()
        .groupBy("sha")
        .agg(F.array_sort(F.collect_list("repo_name")).alias("repo_names"))
        .where(F.size("repo_names") >= 2)
    )
    credited = observations(raw_commits, commit_fetches, "sha", ["repo_name"]).groupBy("sha").agg(
        F.min(order_struct(OBS_ORDER, ["repo_name"])).getField("repo_name").alias("credited_repo")
    )
    return names.join(credited, "sha", "left")


def new_commit_first_rows(raw_commits: DataFrame, commit_fetches: DataFrame) -> DataFrame:
    """First sighting of every commit absent from the stored table."""
    fresh = commit_fetches.join(raw_commits.select("sha"), "sha", "left_anti")
    return first_last_by_key(
        fresh, ["sha"], ORDER, first_cols=["run_id", "repo_name", "committed_at", "fetched_at"]
    )


def late_commits(raw_commits: DataFrame, commit_fetches: DataFrame, max_lag_days: float = MAX_LAG_DAYS) -> DataFrame:
    """New commits authored long before their first sighting, or after it."""
    first = new_commit_first_rows(raw_commits, commit_fetches).where(F.col("committed_at").isNotNull())
    lag = C.days_between("committed_at", "fetched_at")
    kind = F.when(lag > max_lag_days, F.lit("late")).when(lag < 0, F.lit("future"))
    return first.select(
        "sha",
        "repo_name",
        "committed_at",
        F.col("fetched_at").alias("first_fetched_at"),
        lag.alias("lag_days"),
        kind.alias("kind"),
    ).where(F.col("kind").isNotNull())


def ingest_lag_by_run(raw_commits: DataFrame, commit_fetches: DataFrame) -> DataFrame:
    """New commits per run and how long after authoring they were first fetched."""
    first = new_commit_first_rows(raw_commits, commit_fetches)
    lag = C.hours_between("committed_at", "fetched_at")
    per_run = first.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("new_commits"),
        F.avg(lag).alias("mean_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
    )
    runs = commit_fetches.select("run_id").distinct()
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("new_commits"), F.lit(0)).cast("long").alias("new_commits"),
        "mean_lag_hours",
        "max_lag_hours",
    )


def run_yield(entities: Sequence[tuple[str, DataFrame, DataFrame, str]]) -> DataFrame:
    """Per run and entity: rows, replayed copies, distinct keys and never-seen keys.

    ``entities`` holds ``(entity, fetches, stored, key)``.  A key is new in
    the first run that sights it, unless the stored table already holds it.
    """
    out = None
    for entity, fetches, stored, key in entities:
        f = fetches.select("run_id", "batch_pos", F.col(key).alias("_key"))
        per_run = f.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("batch_pos").alias("_positions"),
            F.countDistinct("_key").alias("distinct_keys"),
        )
        first_run = (
            f.join(stored.select(F.col(key).alias("_key")), "_key", "left_anti")
            .groupBy("_key")
            .agg(F.min("run_id").alias("run_id"))
            .groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("new_keys"))
        )
        one = per_run.join(first_run, "run_id", "left").select(
            "run_id",
            F.lit(entity).alias("entity"),
            "rows",
            (F.col("rows") - F.col("_positions")).alias("copies"),
            "distinct_keys",
            F.coalesce(F.col("new_keys"), F.lit(0)).cast("long").alias("new_keys"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def issue_first_state_change(raw_issues: DataFrame, issue_fetches: DataFrame) -> DataFrame:
    """Per repository name: issues, issues whose state was seen to change, and the exact median hours.

    Observations with a null state are skipped.  An issue's change is the
    first observation whose state differs (exact text) from its first
    observed state; the hours run from the first observation's creation
    time to that observation's load time, so they bound from above how long
    the issue waited for its first change.  The repository is that of the
    first observation.
    """
    from repopulse.operators.ranking import exact_percentiles, join_on

    obs = observations(raw_issues, issue_fetches, "id", ["repo_name", "state", "created_at", "fetched_at"]).where(
        F.col("state").isNotNull()
    )
    w = _by_key("id")
    first_state = F.first("state").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    marked = obs.withColumn("_first_state", first_state).withColumn("_changed", F.col("state") != F.col("_first_state"))
    per_issue = marked.groupBy("id").agg(
        F.min(order_struct(OBS_ORDER, ["repo_name", "created_at"])).alias("_f"),
        F.min(F.when(F.col("_changed"), order_struct(OBS_ORDER, ["fetched_at"]))).alias("_c"),
    )
    hours = C.hours_between(F.col("_f.created_at"), F.col("_c.fetched_at"))
    issues = per_issue.select(F.col("_f.repo_name").alias("repo_name"), F.col("_c").isNotNull().alias("changed"), hours.alias("hours"))
    counts = issues.groupBy("repo_name").agg(F.count(F.lit(1)).alias("issues"), F.count_if("changed").alias("changed_issues"))
    median = exact_percentiles(issues.where(F.col("changed")), ["repo_name"], "hours", [0.5])
    return join_on(counts, median, ["repo_name"], "left").select(
        "repo_name", "issues", "changed_issues", F.col("p_0").alias("median_hours_to_change")
    )


def issue_reopen_rate_by_repo(raw_issues: DataFrame, issue_fetches: DataFrame) -> DataFrame:
    """Share of closed issues later seen open again, per repository name and month of the first closing."""
    obs = observations(raw_issues, issue_fetches, "id", ["repo_name", "closed_at"])
    closed = F.col("closed_at").isNotNull()
    per_issue = obs.groupBy("id").agg(
        F.min(order_struct(OBS_ORDER, ["repo_name"])).getField("repo_name").alias("repo_name"),
        F.min(F.when(closed, order_struct(OBS_ORDER, ["closed_at"]))).alias("first_closed"),
        F.min(F.when(closed, F.struct(*OBS_ORDER))).alias("closed_from"),
        F.max(F.when(~closed, F.struct(*OBS_ORDER))).alias("open_until"),
    )
    month = F.trunc(C.utc_date(F.col("first_closed.closed_at")), "month").alias("month_start")
    reopened = F.count_if(F.coalesce(F.col("open_until") > F.col("closed_from"), F.lit(False)))
    return (
        per_issue.where(F.col("first_closed").isNotNull()).groupBy("repo_name", month)
        .agg(F.count(F.lit(1)).alias("closed_issues"), reopened.alias("reopened_issues"))
        .withColumn("reopen_rate", F.col("reopened_issues") / F.col("closed_issues"))
    )
