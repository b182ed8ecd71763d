import datetime as dt

from repopulse.operators import quality
from repopulse.plans.marts import Models
from repopulse.sources.tables import RAW_COMMITS, RAW_ISSUES, RAW_REPOS

AS_OF = dt.datetime(2024, 2, 1, 12)


def loads(spark, *times):
    return spark.createDataFrame([(i, f"r{i}", "o", 1, 0, None, None, "u", t) for i, t in enumerate(times)], RAW_REPOS)


def test_freshness_boundaries(spark):
    day = dt.timedelta(days=1)
    sec = dt.timedelta(seconds=1)
    tables = {
        "exactly_one_day": loads(spark, AS_OF - day),
        "one_day_and_a_second": loads(spark, AS_OF - day - sec),
        "exactly_three_days": loads(spark, AS_OF - 3 * day),
        "three_days_and_a_second": loads(spark, AS_OF - 3 * day - sec),
        "empty": loads(spark),
        "no_load_time": loads(spark, None),
    }
    got = {r["table_name"]: (r["status"], r["age_seconds"]) for r in quality.source_freshness(tables, as_of=AS_OF).collect()}
    assert got["exactly_one_day"] == ("pass", 86400.0)
    assert got["one_day_and_a_second"] == ("warn", 86401.0)
    assert got["exactly_three_days"] == ("warn", 3 * 86400.0)
    assert got["three_days_and_a_second"][0] == "error"
    assert got["empty"] == ("error", None) and got["no_load_time"] == ("error", None)


def small_models(spark, states):
    t = dt.datetime(2024, 1, 1)
    repos = spark.createDataFrame([(1, "alpha", "o1", 1, 0, None, None, "u", t), (2, "alpha", "o2", 2, 0, None, None, "u", t)], RAW_REPOS)
    commits = spark.createDataFrame([("a", "alpha", "x", "m", t, t), ("b", "ghost", "x", "m", None, t)], RAW_COMMITS)
    issues = spark.createDataFrame([(i, "beta", "t", s, t, None, t) for i, s in enumerate(states)], RAW_ISSUES)
    return Models(repos, commits, issues)


def test_accepted_values_and_report_counts(spark):
    m = small_models(spark, ["open", None, "merged", "merged", "Closed"])
    bad = {r["value"]: r["occurrences"] for r in quality.check_accepted_values(m.stg_issues).collect()}
    assert bad == {"merged": 2, "Closed": 1}
    report = {(r["model"], r["column_name"], r["check_name"]): (r["failures"], r["status"]) for r in quality.quality_report(m).collect()}
    assert len(report) == 17
    assert report[("stg_issues", "state", "accepted_values")] == (2, "fail")
    # two repositories named alpha repeat commit a; the unknown repository passes the relationship check
    assert report[("fact_commits", "sha", "unique")] == (1, "fail")
    assert report[("fact_commits", "repo_id", "relationships")] == (0, "pass")
    assert report[("fact_commits", "date_key", "relationships")] == (0, "pass")
    assert report[("stg_repos", "repo_id", "unique")] == (0, "pass")
    rows = quality.check_unique(m).collect()
    assert [(r["model"], r["value"], r["occurrences"]) for r in rows] == [("fact_commits", "a", 2)]
    nulls = {(r["model"], r["column_name"]): r["failures"] for r in quality.check_not_null(m).collect()}
    assert set(nulls.values()) == {0} and len(nulls) == 6


def test_model_report_has_only_own_checks(spark):
    m = small_models(spark, ["open"])
    assert quality.model_report(m, "dim_dates") is None
    own = {(r["column_name"], r["check_name"]) for r in quality.model_report(m, "fact_issues").collect()}
    assert own == {("issue_id", "unique"), ("issue_id", "not_null"), ("repo_id", "relationships"), ("date_key", "relationships")}


def test_skipped_checks_are_those_of_the_model(spark):
    m = small_models(spark, ["open"])
    for model in ("stg_repos", "stg_issues", "fact_commits"):
        run = {(r["model"], r["column_name"], r["check_name"]) for r in quality.model_report(m, model).collect()}
        skipped = quality.skipped_checks(model)
        assert {s[:3] for s in skipped} == run and len(skipped) == len(run)
        assert {s[3:] for s in skipped} == {(None, "skipped")}
    assert quality.skipped_checks("dim_dates") == []
