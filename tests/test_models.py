import pytest

from repopulse import queries as Q
from repopulse.plans.sql import reference_sql
from tests.oracle import assert_same

MODEL_QUERIES = [
    "stg_repos",
    "stg_commits",
    "stg_issues",
    "dim_repositories",
    "dim_dates",
    "fact_commits",
    "fact_issues",
]
CARD_QUERIES = {
    "trending_repos": True,
    "top_raw_repos": True,
    "commit_velocity": True,
    "issue_closure": False,
    "top_issue_closure": True,
    "raw_counts": True,
    "commits_by_weekday": False,
}


@pytest.mark.parametrize("name", MODEL_QUERIES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_models_match_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, folder), folder, reference_sql(name))


@pytest.mark.parametrize("name", sorted(CARD_QUERIES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cards_match_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, folder), folder, reference_sql(name), ordered=CARD_QUERIES[name])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cards_over_materialised_facts_agree(spark, request, which):
    from repopulse.plans import cards

    folder = request.getfixturevalue(which)
    m = Q.models(spark, folder)
    pairs = [
        (cards.commit_velocity(m.fact_commits), Q.commit_velocity(spark, folder)),
        (cards.issue_closure(m.fact_issues), Q.issue_closure(spark, folder)),
        (cards.top_issue_closure(m.fact_issues), Q.top_issue_closure(spark, folder)),
        (cards.commits_by_weekday(m.fact_commits, m.dim_repositories, m.dim_dates), Q.commits_by_weekday(spark, folder)),
    ]
    for facts, staged in pairs:
        assert facts.exceptAll(staged).count() == 0 and staged.exceptAll(facts).count() == 0


def test_shared_names_repeat_facts_in_cards(spark):
    from repopulse.plans import cards, marts, staging
    from repopulse.sources.tables import RAW_COMMITS, RAW_ISSUES, RAW_REPOS
    import datetime as dt

    t = dt.datetime(2024, 12, 29, 10)
    repos = spark.createDataFrame(
        [(1, "alpha", "o1", 5, 0, None, None, "u1", t), (2, "alpha", "o2", None, 0, None, "", "u2", t), (3, "beta", "o3", 9, 0, None, None, "u3", t)],
        RAW_REPOS,
    )
    commits = spark.createDataFrame(
        [("a", "alpha", "x", "m", t, t), ("b", "ghost", "x", "m", t, t), ("c", "beta", None, "m", None, t)], RAW_COMMITS
    )
    issues = spark.createDataFrame(
        [(10, "alpha", "t", "closed", t, t + dt.timedelta(hours=36), t), (11, "alpha", "t", "closed", t, None, t), (12, None, "t", "open", t, None, t)],
        RAW_ISSUES,
    )
    m = marts.Models(repos, commits, issues)
    vel = {r["date_day"]: r["num_commits"] for r in cards.commit_velocity_from_staging(m.stg_commits, m.dim_repositories).collect()}
    assert vel == {t.date(): 3, None: 1}
    closure = {r["repo_name"]: (r["closed_issues"], r["open_issues"]) for r in cards.issue_closure_from_staging(m.stg_issues, m.dim_repositories).collect()}
    assert closure == {"alpha": (2, 2), None: (0, 1)}
    week = cards.commits_by_weekday_from_staging(m.stg_commits, m.dim_repositories).collect()
    assert [(r["repo_name"], r["day_name"], r["day_of_week"], r["num_commits"]) for r in week] == [("alpha", "Sunday   ", 0, 2)]
    trend = cards.trending_repos(m.dim_repositories).collect()
    assert [r["repo_id"] for r in trend] == [2, 3, 1]
    desc = {r["repo_id"]: r["description"] for r in staging.stg_repos(repos).collect()}
    assert desc == {1: "No description", 2: "", 3: "No description"}
    days = {r["issue_id"]: r["days_to_close"] for r in m.stg_issues.collect()}
    assert days[10] == 1.5 and days[11] is None
