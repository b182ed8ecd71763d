"""Named queries over a folder of stored tables.

Every function here takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is collected.
They are thin compositions of the models, operators and analyses of the
package, so a data team can run any of them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import approx, graph, quality
from repopulse.plans import activity, cards, history, jobs, learning, loading, marts, refresh, replay, staging
from repopulse.plans import runs as runs_plans
from repopulse.session import new_work_dir
from repopulse.sources import inventory, walk
from repopulse.sources.tables import Tables, table_path
from repopulse.streaming import changelog, incremental, monitors


def models(spark: SparkSession, folder: str) -> marts.Models:
    t = Tables(spark, folder)
    return marts.Models(t.raw_repos, t.raw_commits, t.raw_issues)


# --- staging models and marts -------------------------------------------------


def stg_repos(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_repos(Tables(spark, folder).raw_repos)


def stg_commits(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_commits(Tables(spark, folder).raw_commits)


def stg_issues(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_issues(Tables(spark, folder).raw_issues)


def dim_repositories(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).dim_repositories


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).dim_dates


def fact_commits(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).fact_commits


def fact_issues(spark: SparkSession, folder: str) -> DataFrame:
    return models(spark, folder).fact_issues


# --- dashboard cards ----------------------------------------------------------


def trending_repos(spark: SparkSession, folder: str) -> DataFrame:
    return cards.trending_repos(models(spark, folder).dim_repositories)


def top_raw_repos(spark: SparkSession, folder: str) -> DataFrame:
    return cards.top_raw_repos(Tables(spark, folder).raw_repos)


def commit_velocity(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return cards.commit_velocity_from_staging(m.stg_commits, m.dim_repositories)


def issue_closure(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return cards.issue_closure_from_staging(m.stg_issues, m.dim_repositories)


def top_issue_closure(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return cards.top_issue_closure_from_staging(m.stg_issues, m.dim_repositories)


def raw_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cards.raw_counts(t.raw_repos, t.raw_commits, t.raw_issues)


def commits_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return cards.commits_by_weekday_from_staging(m.stg_commits, m.dim_repositories)


# --- data quality ---------------------------------------------------------------


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(models(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(models(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(models(spark, folder).stg_issues)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationships(models(spark, folder))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.source_freshness({n: t.read(n) for n in ("raw_repos", "raw_commits", "raw_issues")})


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report of the 17 declared checks; raises if one failed."""
    report = loading.write_and_read(spark, quality.quality_report(models(spark, folder)), new_work_dir(spark, "quality_report"))
    quality.raise_on_failures(report.collect(), report=report, result=report)
    return report


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.name_collisions(Tables(spark, folder).raw_repos)


def orphan_commits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return activity.orphan_commits(t.raw_commits, t.raw_repos)


def state_flag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return activity.state_flag_mismatch(Tables(spark, folder).raw_issues)


# --- activity analyses ----------------------------------------------------------


def commits_per_repo_day(spark: SparkSession, folder: str) -> DataFrame:
    return activity.commits_per_repo_day(Tables(spark, folder).raw_commits)


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return activity.monthly_activity(t.raw_commits, t.raw_issues)


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.author_activity(Tables(spark, folder).raw_commits)


def top_authors_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_authors_per_repo(Tables(spark, folder).raw_commits)


def issue_close_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    return activity.issue_close_time_stats(models(spark, folder).stg_issues)


def issue_closure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How soon each repository closes its issues, with the ones still open counted too."""
    return activity.issue_closure_rates(Tables(spark, folder).raw_issues)


def open_issue_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.open_issue_backlog_daily(Tables(spark, folder).raw_issues)


def rolling_commit_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_commit_velocity(Tables(spark, folder).raw_commits)


def commit_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return activity.commit_streaks(Tables(spark, folder).raw_commits)


def language_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.language_summary(Tables(spark, folder).raw_repos)


def repo_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return activity.repo_activity_summary(m.dim_repositories, m.stg_commits, m.stg_issues)


# --- histories across load runs ------------------------------------------------------


def latest_repo_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_repo_snapshot(Tables(spark, folder).repo_fetches)


def latest_issue_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_issue_snapshot(Tables(spark, folder).issue_fetches)


def star_growth(spark: SparkSession, folder: str) -> DataFrame:
    return history.star_growth(Tables(spark, folder).repo_fetches)


def repo_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return history.repo_history_scd2(Tables(spark, folder).repo_fetches)


def renamed_repos(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.renamed_repos(t.raw_repos, t.repo_fetches)


def reopened_issues(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.reopened_issues(t.raw_issues, t.issue_fetches)


def issue_state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.issue_state_transitions(t.raw_issues, t.issue_fetches)


def issue_title_edits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.issue_title_edits(t.raw_issues, t.issue_fetches)


def shared_commits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.shared_commits(t.raw_commits, t.commit_fetches)


def late_commits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.late_commits(t.raw_commits, t.commit_fetches)


def ingest_lag_by_run(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.ingest_lag_by_run(t.raw_commits, t.commit_fetches)


def run_yield(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.run_yield(
        [
            ("repos", t.repo_fetches, t.raw_repos, "id"),
            ("commits", t.commit_fetches, t.raw_commits, "sha"),
            ("issues", t.issue_fetches, t.raw_issues, "id"),
        ]
    )


# --- loading ---------------------------------------------------------------------------


def _merge_query(spark: SparkSession, folder: str, entity: loading.Entity) -> DataFrame:
    t = Tables(spark, folder)
    out = new_work_dir(spark, f"merge_{entity.name}")
    return loading.merge_and_write(spark, entity, t.read(entity.raw), t.read(entity.fetches), table_path(out, entity.raw))


def upsert_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Stored repositories merged with the search rows, written to a new location."""
    return _merge_query(spark, folder, loading.REPOS)


def insert_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Stored commits plus the newly seen ones, written to a new location."""
    return _merge_query(spark, folder, loading.COMMITS)


def upsert_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Stored issues merged with the sightings, written to a new location."""
    return _merge_query(spark, folder, loading.ISSUES)


def load_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all three fetch tables into the stored raw tables (written to a new folder)."""
    t = Tables(spark, folder)
    stored = {e.raw: t.read(e.raw) for e in loading.ENTITIES}
    batches = {e.fetches: t.read(e.fetches) for e in loading.ENTITIES}
    return loading.load_raw(spark, stored, batches, new_work_dir(spark, "load_raw"))


#: The last run that restored tables hold: the end of March 2026.
RESTORED_RUN = 202603312359


def _stored_and_fetched(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    t = Tables(spark, folder)
    return {e.raw: t.read(e.raw) for e in loading.ENTITIES}, {e.fetches: t.read(e.fetches) for e in loading.ENTITIES}


def restore_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw tables as they stood after a run, and list every record that later runs added or changed."""
    return replay.restore(spark, *_stored_and_fetched(spark, folder), RESTORED_RUN, new_work_dir(spark, "restore_raw_tables"))


def backfill_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the rows of runs that did not complete, and list every record that this adds or changes."""
    runs = replay.failed_runs(Tables(spark, folder).load_runs)
    return replay.backfill(spark, *_stored_and_fetched(spark, folder), runs, new_work_dir(spark, "backfill_runs"))


def audited_issue_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the issue sightings that are consistent; the rows held back, with the reason."""
    t = Tables(spark, folder)
    return loading.audited_issue_load(spark, t.raw_issues, t.issue_fetches, new_work_dir(spark, "audited_issue_load"))


def create_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing raw tables in ``folder``; existing ones are left as they are."""
    return loading.create_raw_tables(spark, folder)


def evolve_commits_layout(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "evolve_commits")
    df = loading.evolve_commits_layout(Tables(spark, folder).legacy_commits)
    return loading.write_and_read(spark, df, table_path(out, "raw_commits"))


def evolve_issues_layout(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "evolve_issues")
    df = loading.evolve_issues_layout(Tables(spark, folder).legacy_issues)
    return loading.write_and_read(spark, df, table_path(out, "raw_issues"))


# --- landed API responses -------------------------------------------------------------


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page a live load asks for, in its order, answered from the stored tables instead of the code host."""
    t = Tables(spark, folder)
    host = walk.StoredHost(t.raw_repos, t.raw_commits, t.commit_fetches, t.raw_issues)
    return walk.requested_pages(spark, host, "python")


# --- end-to-end jobs --------------------------------------------------------------------


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and check the models; raises once the report is written if a check failed."""
    t = Tables(spark, folder)
    return jobs.build_marts(spark, t.raw_repos, t.raw_commits, t.raw_issues, new_work_dir(spark, "build_marts"))


def daily_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled load over every landed run; raises once all is written if a check failed."""
    t = Tables(spark, folder)
    stored = {e.raw: t.read(e.raw) for e in loading.ENTITIES}
    return jobs.daily_load_run(spark, t.load_runs, t.api_responses, stored, new_work_dir(spark, "daily_load"))


def incremental_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the marts of the stored tables, load the fetch tables and refresh the marts; changed rows of each."""
    t = Tables(spark, folder)
    out = new_work_dir(spark, "incremental_marts")
    before = {e.raw: t.read(e.raw) for e in loading.ENTITIES}
    batches = {e.fetches: t.read(e.fetches) for e in loading.ENTITIES}
    refresh.publish(spark, f"{out}/marts", before)
    after = {e.raw: loading.merge_and_write(spark, e, before[e.raw], batches[e.fetches], table_path(out, e.raw)) for e in loading.ENTITIES}
    return refresh.refresh(spark, f"{out}/marts", refresh.Load(before, after, batches), f"{out}/changes")


# --- streaming ----------------------------------------------------------------------------


def _landed(folder: str, table: str) -> str:
    """The fetch table of ``folder`` as a streaming source path."""
    return f"{folder.rstrip('/')}/{table}.parquet*"


def _monitor(spark: SparkSession, folder: str, job, **context) -> DataFrame:
    sources = {t: _landed(folder, t) for t in job.inputs}
    return changelog.run_to_end(spark, job, sources, new_work_dir(spark, job.name), **context)


def stream_commit_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return _monitor(spark, folder, monitors.COMMIT_VELOCITY)


def stream_issue_closure(spark: SparkSession, folder: str) -> DataFrame:
    return _monitor(spark, folder, monitors.ISSUE_CLOSURE)


def stream_dedup_commits(spark: SparkSession, folder: str) -> DataFrame:
    return _monitor(spark, folder, monitors.DEDUP_COMMITS)


def stream_hourly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _monitor(spark, folder, monitors.HOURLY_INGEST)


def stream_freshness_monitor(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    stored = {raw: t.read(raw) for raw in ("raw_repos", "raw_commits", "raw_issues")}
    return _monitor(spark, folder, monitors.FRESHNESS_MONITOR, stored=stored)


def stream_star_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _monitor(spark, folder, monitors.STAR_CHANGES, raw_repos=Tables(spark, folder).raw_repos)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fetch tables into the raw tables; table sizes and last run applied."""
    t = Tables(spark, folder)
    stored = {e.raw: t.read(e.raw) for e in loading.ENTITIES}
    sources = {e.fetches: _landed(folder, e.fetches) for e in loading.ENTITIES}
    return incremental.run_to_end(spark, stored, sources, new_work_dir(spark, "incremental_load"))


# --- approximate aggregates ----------------------------------------------------------------


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_authors(Tables(spark, folder).commit_fetches)


def approx_close_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_close_time_quantiles(models(spark, folder).stg_issues)


def approx_heavy_authors(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_authors(Tables(spark, folder).commit_fetches)


def approx_distinct_commits_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_commits_per_run(Tables(spark, folder).commit_fetches)


# --- repository graph ----------------------------------------------------------------------


def repo_author_components(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return graph.connected_components(
        graph.repo_nodes(t.raw_commits, t.commit_fetches), graph.author_repo_edges(t.raw_commits, t.commit_fetches)
    )


def repo_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    scores = graph.weighted_pagerank(
        graph.repo_nodes(t.raw_commits, t.commit_fetches), graph.author_repo_edges(t.raw_commits, t.commit_fetches)
    )
    return graph.rank_by_score(scores)


# --- learned analyses -----------------------------------------------------------------------


def issue_close_probability(spark: SparkSession, folder: str) -> DataFrame:
    return learning.issue_close_probability(Tables(spark, folder).raw_issues)


def commit_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.commit_volume_forecast(Tables(spark, folder).raw_commits)


def issue_title_topics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return learning.issue_title_topics(t.raw_issues, t.issue_fetches)


def repo_bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    return activity.repo_bus_factor(Tables(spark, folder).raw_commits)


def author_retention(spark: SparkSession, folder: str) -> DataFrame:
    return activity.author_retention(Tables(spark, folder).raw_commits)



def repo_commit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.repo_commit_forecast(Tables(spark, folder).raw_commits)


def issue_first_state_change(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.issue_first_state_change(t.raw_issues, t.issue_fetches)


def issue_reopen_rate_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.issue_reopen_rate_by_repo(t.raw_issues, t.issue_fetches)


def available() -> list[str]:
    """Names of all queries of this module."""
    import inspect

    return sorted(
        n for n, f in globals().items()
        if not n.startswith("_") and inspect.isfunction(f) and f.__module__ == __name__
        and list(inspect.signature(f).parameters) == ["spark", "folder"] and n != "models"
    )
