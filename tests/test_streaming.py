import os

import pytest
from pyspark.sql import functions as F

from repopulse import queries as Q
from repopulse.plans import loading
from repopulse.plans.sql import reference_sql
from repopulse.sources.tables import Tables
from repopulse.streaming import changelog, incremental, monitors
from tests.oracle import assert_same, spark_rows

QUERIES = [
    "stream_commit_velocity",
    "stream_issue_closure",
    "stream_dedup_commits",
    "stream_hourly_ingest",
    "stream_freshness_monitor",
    "stream_star_changes",
    "incremental_load",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stream_results_match_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, folder), folder, reference_sql(name), ordered=False)


def land(spark, folder, table, dest, run_filter, files=6):
    """Copy the rows of some runs into a landing folder as a few files, newest runs first."""
    rows = Tables(spark, folder).read(table).where(run_filter)
    runs = sorted((r["run_id"] for r in rows.select("run_id").distinct().collect()), reverse=True)
    step = max(1, -(-len(runs) // files))
    for i in range(0, len(runs), step):
        group = runs[i : i + step]
        rows.where(F.col("run_id").isin(group)).coalesce(1).write.mode("overwrite").parquet(f"{dest}/part={group[0]}")


def sorted_rows(df):
    return sorted(spark_rows(df)[1], key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("job", ["COMMIT_VELOCITY", "DEDUP_COMMITS", "ISSUE_CLOSURE", "STAR_CHANGES"])
def test_monitor_resumes_after_stop_with_late_runs(spark, sf01, workdir, job):
    k = getattr(monitors, job)
    table = k.inputs[0]
    landing = f"{workdir}/landing"
    cut = 202604010000
    # later runs land first; the earlier runs arrive after the stop
    land(spark, sf01, table, landing, F.col("run_id") >= cut)
    context = {"raw_repos": Tables(spark, sf01).raw_repos} if job == "STAR_CHANGES" else {}
    q = changelog.start(spark, k, {table: f"{landing}/*"}, f"{workdir}/out", max_files_per_trigger=2)
    q.awaitTermination()
    land(spark, sf01, table, landing, F.col("run_id") < cut)
    resumed = changelog.run_to_end(spark, k, {table: f"{landing}/*"}, f"{workdir}/out", **context)
    whole = getattr(Q, k.name)(spark, sf01)
    assert sorted_rows(resumed) == sorted_rows(whole)


def test_incremental_load_matches_load_raw_with_late_runs(spark, sf01, workdir):
    t = Tables(spark, sf01)
    stored = {e.raw: t.read(e.raw) for e in loading.ENTITIES}
    cut = 202603150000
    sources = {}
    for e in loading.ENTITIES:
        land(spark, sf01, e.fetches, f"{workdir}/landing/{e.fetches}", F.col("run_id") >= cut)
        sources[e.fetches] = f"{workdir}/landing/{e.fetches}/*"
    out = f"{workdir}/out"
    for q in incremental.start(spark, stored, sources, out, max_files_per_trigger=2):
        q.awaitTermination()
    for e in loading.ENTITIES:
        land(spark, sf01, e.fetches, f"{workdir}/landing/{e.fetches}", F.col("run_id") < cut)
    incremental.run_to_end(spark, stored, sources, out)
    for e in loading.ENTITIES:
        got = incremental.table(spark, e, out, stored[e.raw])
        want = loading.merged(e, stored[e.raw], t.read(e.fetches))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_replayed_batch_changes_nothing(spark, sf01, workdir):
    t = Tables(spark, sf01)
    e = loading.ISSUES
    out = f"{workdir}/out"
    write = incremental._batch_writer(spark, e, out, t.raw_issues)
    batch = t.issue_fetches.where(F.col("run_id") < 202602010000)
    write(batch, 0)
    write(t.issue_fetches, 1)
    before = incremental.table(spark, e, out, t.raw_issues).collect()
    write(t.issue_fetches, 1)
    after = incremental.table(spark, e, out, t.raw_issues).collect()
    assert sorted(before) == sorted(after)
    assert os.path.exists(f"{out}/issues/state/v=1/_manifest.json")


def test_incremental_batch_rewrites_only_its_buckets(spark, sf01, workdir):
    t = Tables(spark, sf01)
    e = loading.ISSUES
    out = f"{workdir}/out"
    write = incremental._batch_writer(spark, e, out, t.raw_issues)
    write(t.issue_fetches.where(F.col("run_id") < 202602010000), 0)
    one = t.issue_fetches.limit(1)
    write(one, 1)
    buckets = [d for d in os.listdir(f"{out}/issues/state/v=1") if d.startswith("bucket=")]
    assert len(buckets) == 1
    got = incremental.table(spark, e, out, t.raw_issues)
    want = loading.merged(e, t.raw_issues, t.issue_fetches.where(F.col("run_id") < 202602010000).unionByName(one))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
