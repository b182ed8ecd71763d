import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from repopulse import queries as Q
from repopulse.plans import learning
from repopulse.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_close_probability_rows_splits_and_auc(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = Tables(spark, folder).raw_issues
    out = Q.issue_close_probability(spark, folder)
    newest = raw.agg(F.max("created_at")).first()[0]
    cutoff = newest - dt.timedelta(days=30)
    rows = raw.where(F.col("created_at").isNotNull()).select("id", "created_at").collect()
    want = {}
    for r in rows:
        if r["created_at"] > cutoff:
            want[r["id"]] = "recent"
        elif r["id"] % 5 == 0:
            want[r["id"]] = "holdout"
    got = {r["issue_id"]: r["split"] for r in out.collect()}
    assert got == want
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    labels = raw.select(F.col("id").alias("issue_id"), F.col("closed_at").isNotNull().cast("double").alias("label"))
    held = out.where(F.col("split") == "holdout").join(labels, "issue_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held)
    assert auc >= 0.6


def test_forecast_follows_weekly_pattern_and_backtests(spark, sf01):
    raw = Tables(spark, sf01).raw_commits
    daily = learning.daily_commit_counts(raw)
    last = daily.agg(F.max("date_day")).first()[0]
    out = learning.commit_volume_forecast(raw).collect()
    assert [r["date_day"] for r in out] == [last + dt.timedelta(days=i) for i in range(1, 15)]
    assert all(0 <= r["lower_commits"] <= r["forecast_commits"] <= r["upper_commits"] for r in out)
    # back-test: fit without the last two weeks and compare with what happened
    cut = last - dt.timedelta(days=14)
    fitted = learning.commit_volume_forecast(raw.where(F.to_date("committed_at") <= cut)).collect()
    actual = {r["date_day"]: r["commits"] for r in daily.where(F.col("date_day") > cut).collect()}
    mae = sum(abs(r["forecast_commits"] - actual.get(r["date_day"], 0)) for r in fitted) / len(fitted)
    zero = sum(actual.get(r["date_day"], 0) for r in fitted) / len(fitted)
    assert mae < zero


def test_forecast_on_a_clean_weekly_series(spark):
    start = dt.datetime(2024, 1, 1)
    # made-up history: 10 commits on weekdays, 2 on weekend days, for 16 weeks
    rows = []
    for d in range(16 * 7):
        day = start + dt.timedelta(days=d)
        n = 2 if day.weekday() >= 5 else 10
        rows += [(f"s{d}-{i}", day + dt.timedelta(hours=1)) for i in range(n)]
    raw = spark.createDataFrame(rows, "sha string, committed_at timestamp")
    out = learning.commit_volume_forecast(raw).collect()
    for r in out:
        want = 2 if r["date_day"].weekday() >= 5 else 10
        assert abs(r["forecast_commits"] - want) < 1e-6


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_topics_label_every_issue_once(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    out = Q.issue_title_topics(spark, folder)
    ids = t.raw_issues.select("id").union(t.issue_fetches.select("id")).distinct()
    assert out.count() == ids.count() == out.select("issue_id").distinct().count()
    assert out.where("topic >= 0").select("topic").distinct().count() <= learning.TOPICS
    assert out.where("(topic = -1) != (title IS NULL)").count() == 0
    same = out.groupBy("title").agg(F.countDistinct("topic").alias("n")).where("n > 1").count()
    assert same == 0


def test_repo_forecast_on_clean_weekly_series_with_a_hot_repository(spark):
    start = dt.datetime(2024, 1, 1)
    # made-up history: repository "hot" gets 10 commits on weekdays and 2 on weekends, "cold" 1 a day
    rows = []
    for d in range(16 * 7):
        day = start + dt.timedelta(days=d)
        n = 2 if day.weekday() >= 5 else 10
        rows += [(f"h{d}-{i}", "hot", day + dt.timedelta(hours=1)) for i in range(n)]
        rows.append((f"c{d}", "cold", day + dt.timedelta(hours=2)))
    rows.append(("x", None, start))  # a commit without a repository name is ignored
    raw = spark.createDataFrame(rows, "sha string, repo_name string, committed_at timestamp")
    out = learning.repo_commit_forecast(raw).collect()
    assert len(out) == 28
    last = start + dt.timedelta(days=16 * 7 - 1)
    for r in out:
        assert last.date() < r["date_day"] <= (last + dt.timedelta(days=14)).date()
        want = 1 if r["repo_name"] == "cold" else (2 if r["date_day"].weekday() >= 5 else 10)
        assert abs(r["forecast_commits"] - want) < 1e-6
        assert r["day_of_week"] == (r["date_day"].weekday() + 1) % 7


def test_repo_forecasts_cover_every_repository(spark, sf01):
    raw = Tables(spark, sf01).raw_commits
    out = learning.repo_commit_forecast(raw)
    dated = raw.where(F.col("committed_at").isNotNull() & F.col("repo_name").isNotNull())
    assert out.select("repo_name").distinct().count() == dated.select("repo_name").distinct().count()
    assert out.groupBy("repo_name").count().where("count != 14").count() == 0
    assert out.where("lower_commits > forecast_commits or forecast_commits > upper_commits").count() == 0


def test_quiet_repository_and_rare_words_are_not_left_out(spark):
    day = dt.datetime(2024, 1, 1, 12)
    # made-up history: one repository was quiet for two years
    rows = [("a", "quiet", day)] + [(f"b{i}", "busy", day + dt.timedelta(days=700 + i)) for i in range(30)]
    out = learning.repo_commit_forecast(spark.createDataFrame(rows, "sha string, repo_name string, committed_at timestamp")).collect()
    assert {r["repo_name"] for r in out} == {"quiet", "busy"}
    assert all(r["forecast_commits"] < 0.05 for r in out if r["repo_name"] == "quiet")
    layout = "id bigint, title string, fetched_at timestamp"
    titles = ["crash on start"] * 5 + ["crash on exit"] * 5 + ["zyzzyva quokka"] * 2 + [None]
    issues = spark.createDataFrame([(i, t, day) for i, t in enumerate(titles)], layout)
    fetches = issues.where("false").selectExpr("1L AS run_id", "1L AS batch_pos", "*")
    topics = {r["issue_id"]: r for r in learning.issue_title_topics(issues, fetches, k=3).collect()}
    assert len(topics) == 13
    assert topics[12]["topic"] == -1
    assert topics[10]["topic"] == topics[11]["topic"]
    assert "zyzzyva" in topics[10]["topic_terms"]


def test_repo_forecast_matches_least_squares(spark, sf01):
    import numpy as np

    raw = Tables(spark, sf01).raw_commits
    out = {(r["repo_name"], r["date_day"]): r for r in learning.repo_commit_forecast(raw).collect()}
    rows = raw.where(F.col("committed_at").isNotNull() & F.col("repo_name").isNotNull()).select(
        "repo_name", F.to_date("committed_at").alias("d")
    ).collect()
    last = max(r["d"] for r in rows)
    start = min(r["d"] for r in rows)
    counts = {}
    for r in rows:
        counts.setdefault(r["repo_name"], {}).setdefault(r["d"], 0)
        counts[r["repo_name"]][r["d"]] += 1
    days = [start + dt.timedelta(days=i) for i in range((last - start).days + 1)]
    weight = np.array([0.5 ** ((last - d).days / learning.HALF_LIFE_DAYS) for d in days])

    def design(ds):
        x = np.zeros((len(ds), 8))
        for i, d in enumerate(ds):
            x[i, 0] = (d - last).days
            x[i, 1 + (d.weekday() + 1) % 7] = 1.0
        return x

    x = design(days)
    future = [last + dt.timedelta(days=i) for i in range(1, 15)]
    fx = design(future)
    for name in sorted(counts, key=lambda n: -sum(counts[n].values()))[:5] + sorted(counts)[:3]:
        y = np.array([counts[name].get(d, 0) for d in days], dtype=float)
        beta, *_ = np.linalg.lstsq(x * np.sqrt(weight)[:, None], y * np.sqrt(weight), rcond=None)
        sigma = np.sqrt(np.average((y - x @ beta) ** 2, weights=weight))
        for d, p in zip(future, fx @ beta):
            r = out[(name, d)]
            assert abs(r["forecast_commits"] - max(p, 0.0)) < 1e-6
            assert abs(r["upper_commits"] - max(p + 1.96 * sigma, 0.0)) < 1e-6
