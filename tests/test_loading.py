import datetime as dt

import pytest
from pyspark.sql import functions as F

from repopulse import queries as Q
from repopulse.plans import loading
from repopulse.plans.sql import reference_sql
from repopulse.sources.tables import RAW_COMMITS, RAW_ISSUES, RAW_REPOS
from tests.oracle import assert_same

QUERIES = [
    "upsert_repos",
    "insert_commits",
    "upsert_issues",
    "load_raw",
    "create_raw_tables",
    "evolve_commits_layout",
    "evolve_issues_layout",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_loading_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, folder), folder, reference_sql(name))


T1 = dt.datetime(2024, 1, 1, 6)
T2 = dt.datetime(2024, 1, 2, 6)
X = dt.datetime(2024, 1, 1, 12)

FETCH_REPOS = "run_id long, batch_pos long, " + RAW_REPOS.simpleString()[7:-1].replace(":", " ")
FETCH_COMMITS = "run_id long, batch_pos long, " + RAW_COMMITS.simpleString()[7:-1].replace(":", " ")
FETCH_ISSUES = "run_id long, batch_pos long, " + RAW_ISSUES.simpleString()[7:-1].replace(":", " ")


def repo(i, name, stars, t):
    return (i, name, "o", stars, 0, "Python", None, f"u/{name}", t)


def test_repo_merge_keeps_first_name_and_takes_last_stars(spark):
    stored = spark.createDataFrame([repo(1, "alpha", 10, T1), repo(3, "gamma", 1, T1)], RAW_REPOS)
    batch = spark.createDataFrame(
        [
            (2, 2) + repo(1, "renamed", 12, T2),
            (2, 0) + repo(2, "beta", 5, T2),
            (2, 1) + repo(2, "beta2", 7, T2),
            (2, 1) + repo(2, "beta2", 7, T2),  # replayed copy
        ],
        FETCH_REPOS,
    )
    out = {r["id"]: r for r in loading.merged(loading.REPOS, stored, batch).collect()}
    assert (out[1]["name"], out[1]["stars"], out[1]["fetched_at"]) == ("alpha", 12, T2)
    assert (out[2]["name"], out[2]["stars"], out[2]["url"]) == ("beta", 7, "u/beta")
    assert (out[3]["name"], out[3]["stars"], out[3]["fetched_at"]) == ("gamma", 1, T1)


def test_commit_merge_keeps_stored_row(spark):
    stored = spark.createDataFrame([("a", "alpha", "x", "m", T1, T1)], RAW_COMMITS)
    batch = spark.createDataFrame(
        [(5, 1, "a", "beta", "y", "m2", T2, T2), (5, 0, "b", "beta", "y", "m", T2, T2), (4, 9, "b", "gamma", "z", "m", T1, T1)],
        FETCH_COMMITS,
    )
    out = {r["sha"]: r for r in loading.merged(loading.COMMITS, stored, batch).collect()}
    assert out["a"]["repo_name"] == "alpha" and out["a"]["fetched_at"] == T1
    assert out["b"]["repo_name"] == "gamma"  # run 4 comes before run 5 whatever the row order


def test_issue_merge_reopens_and_ignores_title_edits(spark):
    stored = spark.createDataFrame(
        [(10, "r", "old", "open", T1, None, T1), (11, "r", "t", "closed", T1, X, T1)], RAW_ISSUES
    )
    batch = spark.createDataFrame(
        [(2, 0, 10, "r", "new", "closed", T1, X, T2), (2, 1, 11, "r", "t", "open", T1, None, T2)], FETCH_ISSUES
    )
    out = {r["id"]: r for r in loading.merged(loading.ISSUES, stored, batch).collect()}
    assert (out[10]["title"], out[10]["state"], out[10]["closed_at"], out[10]["fetched_at"]) == ("old", "closed", X, T1)
    assert (out[11]["state"], out[11]["closed_at"], out[11]["fetched_at"]) == ("open", None, T1)


def test_merge_is_idempotent_and_order_only(spark, sf01):
    t = Q.Tables(spark, sf01)
    once = loading.merged(loading.ISSUES, t.raw_issues, t.issue_fetches)
    twice = loading.merged(loading.ISSUES, once, t.issue_fetches)
    shuffled = loading.merged(loading.ISSUES, t.raw_issues, t.issue_fetches.repartition(7, "title"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_merge_in_two_ordered_halves_equals_one_batch(spark, sf01):
    t = Q.Tables(spark, sf01)
    batch = t.repo_fetches
    cut = batch.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    first = loading.merged(loading.REPOS, t.raw_repos, batch.where(F.col("run_id") <= cut))
    both = loading.merged(loading.REPOS, first, batch.where(F.col("run_id") > cut))
    whole = loading.merged(loading.REPOS, t.raw_repos, batch)
    assert both.exceptAll(whole).count() == 0 and whole.exceptAll(both).count() == 0


def test_create_raw_tables_is_safe_to_repeat(spark, workdir):
    first = loading.create_raw_tables(spark, workdir).collect()
    second = loading.create_raw_tables(spark, workdir).collect()
    assert first == second
    assert {r["row_count"] for r in first} == {0}
    assert [r["column_name"] for r in first if r["table_name"] == "raw_issues"] == [f.name for f in RAW_ISSUES]


def test_evolve_changes_nothing_on_current_layout(spark, sf01):
    t = Q.Tables(spark, sf01)
    again = loading.evolve_issues_layout(t.raw_issues)
    assert again.exceptAll(t.raw_issues).count() == 0
