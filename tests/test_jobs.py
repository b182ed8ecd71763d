import os
import threading

import pytest
from pyspark.sql import functions as F

from repopulse import queries as Q
from repopulse.operators import quality
from repopulse.plans import jobs, loading
from repopulse.plans.sql import reference_sql
from repopulse.sources.tables import Tables


def test_build_marts_fails_after_report_and_skips_downstream(spark, sf01, workdir):
    t = Tables(spark, sf01)
    # a repeated repository id makes the staging uniqueness check fail
    repos = t.raw_repos.unionByName(t.raw_repos.limit(1))
    with pytest.raises(quality.QualityCheckFailed) as err:
        jobs.build_marts(spark, repos, t.raw_commits, t.raw_issues, workdir)
    report = {(r["model"], r["check_name"]): r for r in spark.read.parquet(f"{workdir}/quality_report").collect()}
    assert report[("stg_repos", "unique")]["status"] == "fail"
    assert report[("fact_commits", "unique")]["status"] == "skipped"
    assert not os.path.exists(f"{workdir}/dim_repositories")
    assert os.path.exists(f"{workdir}/dim_dates")
    counts = {r["model"]: r["row_count"] for r in err.value.result.collect()}
    assert counts["stg_repos"] == t.raw_repos.count() + 1


def test_build_marts_writes_all_marts_when_checks_pass(spark, sf01, workdir):
    t = Tables(spark, sf01)
    jobs.build_marts(spark, t.raw_repos, t.raw_commits, t.raw_issues, workdir, fail=False)
    for mart in ("dim_repositories", "dim_dates", "fact_commits", "fact_issues"):
        assert os.path.exists(f"{workdir}/{mart}")
    months = [d for d in os.listdir(f"{workdir}/fact_commits") if d.startswith("date_month=")]
    assert len(months) > 12
    facts = spark.read.parquet(f"{workdir}/fact_commits").drop("date_month")
    again = Q.fact_commits(spark, sf01)
    assert facts.exceptAll(again).count() == 0 and again.exceptAll(facts).count() == 0
    assert spark.table("stg_issues").count() == t.raw_issues.count()


def test_daily_load_resumes_with_new_runs_only(spark, sf01, workdir):
    t = Tables(spark, sf01)
    stored = {e.raw: t.read(e.raw) for e in loading.ENTITIES}
    runs = sorted(r["run_id"] for r in t.api_responses.select("run_id").distinct().collect())
    cut = runs[len(runs) // 2]
    early = t.api_responses.where(F.col("run_id") <= cut)
    jobs.daily_load_run(spark, t.load_runs, early, stored, workdir, fail=False)
    resumed = jobs.daily_load_run(spark, t.load_runs, t.api_responses, stored, workdir, fail=False).collect()
    other = f"{workdir}-whole"
    whole = jobs.daily_load_run(spark, t.load_runs, t.api_responses, stored, other, fail=False).collect()
    assert sorted(resumed) == sorted(whole)
    def tables(root):
        return sorted(d for d in os.listdir(f"{root}/state") if d.startswith("v"))[-1]

    a = spark.read.parquet(f"{workdir}/state/{tables(workdir)}/raw_issues.parquet")
    b = spark.read.parquet(f"{other}/state/{tables(other)}/raw_issues.parquet")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_load_restarts_after_a_stop_and_skips_models(spark, sf01, workdir, monkeypatch):
    t = Tables(spark, sf01)
    stored = {e.raw: t.read(e.raw) for e in loading.ENTITIES}
    runs = t.load_runs.withColumn("run_models", F.lit(False))
    last = t.api_responses.agg(F.max("run_id")).first()[0]
    few = t.api_responses.where(F.col("run_id") > last - 10_000_000)
    merge_and_write, write_text = loading.merge_and_write, jobs.files.write_text

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    def stopped_after(step):
        def run(spark, entity, *args, **kwargs):
            out = merge_and_write(spark, entity, *args, **kwargs)
            return stopped() if entity.name == step else out

        return run

    for target, name, stop in [(loading, "merge_and_write", stopped_after("repos")), (loading, "merge_and_write", stopped_after("issues")), (jobs.files, "write_text", stopped)]:
        with monkeypatch.context() as m:
            m.setattr(target, name, stop)
            with pytest.raises(KeyboardInterrupt):
                jobs.daily_load_run(spark, runs, few, stored, workdir)
    restarted = jobs.daily_load_run(spark, runs, few, stored, workdir).collect()
    assert not os.path.exists(f"{workdir}/marts")
    assert restarted == jobs.daily_load_run(spark, runs, few, stored, f"{workdir}-whole").collect()
    assert write_text is jobs.files.write_text


def test_a_busy_repository_is_written_by_several_tasks(spark, workdir):
    facts = spark.range(40_000).select(
        F.sha1(F.col("id").cast("string")).alias("sha"), F.lit("busy").alias("repo_name"), F.lit("2026-01-05").cast("date").alias("date_day")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # rows this few would be put together again
    try:
        jobs.write_mart(facts, "fact_commits", f"{workdir}/facts")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [f for f in os.listdir(f"{workdir}/facts/date_month=2026-01-01") if f.endswith(".parquet")]
    assert len(files) > 1


def test_models_that_do_not_need_each_other_are_built_at_the_same_time(spark, sf001, workdir, monkeypatch):
    t = Tables(spark, sf001)
    both = threading.Barrier(2, timeout=60)  # breaks unless two models are written at once
    write = jobs.write_mart
    monkeypatch.setattr(jobs, "write_mart", lambda *args: both.wait() >= 0 and write(*args))
    jobs.build_marts(spark, t.raw_repos, t.raw_commits, t.raw_issues, workdir, fail=False)
    assert not both.broken and os.path.exists(f"{workdir}/fact_issues")
