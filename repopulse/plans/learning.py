"""Learned analyses: closure probability, commit volume forecast and title topics.

All three use Spark ML, so fitting and scoring are distributed: features are
hashed (no vocabulary pass, fixed width however many titles or
repositories there are), and models are fitted with Spark's estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import columns as C
from repopulse.plans.history import OBS_ORDER, observations
from repopulse.operators.ordering import order_struct
from repopulse.session import cut_lineage, shared_root

# Closure model: issues younger than this many days are scored, not learned from.
HORIZON_DAYS = 30
HOLDOUT_MODULUS = 5
TITLE_FEATURES = 1 << 14
REGULARIZATION = 0.1
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def _title_tokens(input_col: str = "title", output_col: str = "tokens") -> RegexTokenizer:
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=TOKEN_PATTERN, toLowercase=True, minTokenLength=1)


def issue_close_probability(raw_issues: DataFrame, horizon_days: int = HORIZON_DAYS, holdout_modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Probability that an issue gets closed, from its title words and its age.

    Issues created at least ``horizon_days`` before the newest creation time
    are labelled (closed or not); those with ``id % holdout_modulus == 0``
    are held out and scored, the rest train a logistic regression.  Younger
    issues are scored as ``recent``.  State and close time never reach the
    features.  Hashed repository names were tried as a third feature and
    lowered held-out accuracy (names carry no signal of their own), so the
    model uses the title and the creation time only.
    """
    issues = raw_issues.where(F.col("created_at").isNotNull())
    # one value, fetched once so that the plan does not rescan the table for it
    newest = F.lit(issues.agg(F.max("created_at")).first()[0]).cast("timestamp")
    age = C.days_between(F.col("created_at"), newest)
    data = issues.select(
        F.col("id").alias("issue_id"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.log1p(F.greatest(age, F.lit(0.0))).alias("log_age"),
        F.col("closed_at").isNotNull().cast("double").alias("label"),
        F.when(age < horizon_days, F.lit("recent"))
        .when(F.col("id") % holdout_modulus == 0, F.lit("holdout"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )
    pipeline = Pipeline(
        stages=[
            _title_tokens(),
            HashingTF(inputCol="tokens", outputCol="title_vec", numFeatures=TITLE_FEATURES),
            VectorAssembler(inputCols=["title_vec", "log_age"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=REGULARIZATION, elasticNetParam=0.0, maxIter=100),
        ]
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data.where(F.col("split") != "train"))
    return scored.select("issue_id", "split", vector_to_array("probability")[1].alias("probability"))


# --- forecast --------------------------------------------------------------------------------

FORECAST_DAYS = 14
#: Days after which a day of the history counts half as much.
HALF_LIFE_DAYS = 28


def daily_commit_counts(raw_commits: DataFrame) -> DataFrame:
    """Commits per UTC day, every day from the first to the last commit date."""
    per_day = (
        raw_commits.where(F.col("committed_at").isNotNull())
        .groupBy(C.utc_date("committed_at").alias("date_day"))
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    bounds = per_day.agg(F.min("date_day").alias("s"), F.max("date_day").alias("e"))
    spine = bounds.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    return spine.join(per_day, "date_day", "left").na.fill(0, ["commits"])


def commit_volume_forecast(raw_commits: DataFrame, days: int = FORECAST_DAYS, half_life: int = HALF_LIFE_DAYS) -> DataFrame:
    """Daily commits for ``days`` days after the last commit date, with a 95% band.

    A linear regression on the whole history with a trend and one indicator
    per weekday, in which a day counts half as much for every ``half_life``
    days of age; the band is the fitted value plus or minus 1.96 residual
    standard deviations, weighted alike.  Forecasts are never negative.
    """
    daily = daily_commit_counts(raw_commits)
    last = daily.agg(F.max("date_day")).first()[0]
    t = F.datediff(F.col("date_day"), F.lit(last)).cast("double")
    hist = daily.select(
        "date_day", t.alias("t"), F.pow(F.lit(2.0), t / half_life).alias("weight"),
        C.day_of_week("date_day").alias("dow"), F.col("commits").cast("double").alias("label"),
    )
    future = (
        daily.sparkSession.range(1, days + 1)
        .select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("date_day"))
        .select("date_day", t.alias("t"), C.day_of_week("date_day").alias("dow"))
    )
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
            VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", weightCol="weight", solver="normal", regParam=0.0),
        ]
    )
    model = pipeline.fit(hist)
    sigma = model.stages[-1].summary.rootMeanSquaredError
    pred = model.transform(future)
    return pred.select(
        "date_day",
        F.col("dow").alias("day_of_week"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_commits"),
        F.greatest(F.col("prediction") - 1.96 * sigma, F.lit(0.0)).alias("lower_commits"),
        F.greatest(F.col("prediction") + 1.96 * sigma, F.lit(0.0)).alias("upper_commits"),
    ).orderBy("date_day")


# --- topics ----------------------------------------------------------------------------------

TOPICS = 8
#: Numbers that title words are hashed to; every word counts, however rare.
WORD_FEATURES = 1 << 18
TERMS_PER_TOPIC = 5


def latest_titles(raw_issues: DataFrame, issue_fetches: DataFrame) -> DataFrame:
    """The last observed title of every issue (stored row first, then sightings in order)."""
    obs = observations(raw_issues, issue_fetches, "id", ["title"])
    newest = F.max(F.when(F.col("title").isNotNull(), order_struct(OBS_ORDER, ["title"])))
    return obs.groupBy("id").agg(newest.getField("title").alias("title"))


def issue_title_topics(raw_issues: DataFrame, issue_fetches: DataFrame, k: int = TOPICS, seed: int = 7) -> DataFrame:
    """Cluster the latest issue titles into ``k`` topics with TF-IDF and k-means.

    ``topic_terms`` lists the words that set a topic apart: frequent in it,
    rare elsewhere.  Issues never seen with a title have topic -1, without terms.
    """
    shared_root(raw_issues.sparkSession)
    # written once, as fitting and labelling read the titles many times
    titles = cut_lineage(latest_titles(raw_issues, issue_fetches))
    titled = titles.where(F.col("title").isNotNull())
    pipeline = Pipeline(
        stages=[
            _title_tokens(),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=WORD_FEATURES),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=30),
        ]
    )
    labelled = cut_lineage(pipeline.fit(titled).transform(titled).select("id", "title", "words", F.col("topic").cast("int")))
    per_topic = labelled.select("topic", F.explode(F.array_distinct("words")).alias("word")).groupBy("topic", "word").count()
    overall = per_topic.groupBy("word").agg(F.sum("count").alias("n"))
    weight = F.col("count") * F.col("count") / F.col("n")
    heaviest = Window.partitionBy("topic").orderBy(weight.desc(), "word")
    top = per_topic.join(overall, "word").withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= TERMS_PER_TOPIC)
    terms = top.groupBy("topic").agg(F.array_join(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"], " ").alias("topic_terms"))
    untitled = titles.where(F.col("title").isNull()).select("id", "title", F.lit(-1).alias("topic"))
    every = labelled.drop("words").unionByName(untitled).join(F.broadcast(terms), "topic", "left")  # one row per topic
    return every.select(F.col("id").alias("issue_id"), "title", "topic", F.coalesce("topic_terms", F.lit("")).alias("topic_terms"))


def repo_commit_forecast(raw_commits: DataFrame, days: int = FORECAST_DAYS, half_life: int = HALF_LIFE_DAYS) -> DataFrame:
    """Daily commits per repository name for ``days`` days after the last commit date.

    Per name, a least-squares fit of a trend plus one level per weekday
    over the whole calendar of the table (days without commits count as 0),
    in which a day weighs half as much for every ``half_life`` days of age,
    with a 95% band of 1.96 residual standard deviations, weighted alike.
    The fit has a closed form in weighted per-(name, weekday) sums: with
    ``S_k`` the sums over weekday ``k`` of ``t``, ``y``, ``t*t`` and ``t*y``
    and ``n_k`` its total weight,

        trend = (sum ty - sum_k St_k Sy_k / n_k) / (sum tt - sum_k St_k^2 / n_k)
        level_k = (Sy_k - trend * St_k) / n_k

    so the whole fit is built-in aggregation, combined map-side, and a name
    with a third of all commits costs one partial sum per partition.
    Every name with a dated commit gets a forecast, also one long quiet.
    """
    dated = raw_commits.where(F.col("committed_at").isNotNull() & F.col("repo_name").isNotNull())
    # one value, fetched once so that the plan does not rescan the table for it
    day = C.utc_date("committed_at")
    first, last = dated.agg(F.min(day), F.max(day)).first()
    if last is None:
        return raw_commits.sparkSession.createDataFrame([], REPO_FORECAST_SCHEMA)
    t = F.datediff(F.col("date_day"), F.lit(last)).cast("double")
    per_day = dated.select("repo_name", day.alias("date_day")).groupBy("repo_name", "date_day").agg(F.count(F.lit(1)).cast("double").alias("y"))
    # every day since the first commit, and at least one of each weekday, with its weight w, weekday k and position t
    window_days = (
        per_day.sparkSession.range(max((last - first).days + 1, 14))
        .select(F.date_sub(F.lit(last), F.col("id").cast("int")).alias("date_day"))
        .select("date_day", t.alias("t"), C.day_of_week("date_day").alias("k"), F.pow(F.lit(2.0), t / half_life).alias("w"))
    )
    # days without commits add nothing to the y sums, so only days with commits are joined;
    # the window's own t sums are the same for every name (one row per weekday, broadcast)
    calendar = window_days.groupBy("k").agg(
        F.sum("w").alias("n"), F.sum(F.col("w") * F.col("t")).alias("st"), F.sum(F.col("w") * F.col("t") * F.col("t")).alias("stt")
    )
    observed = per_day.join(F.broadcast(window_days), "date_day")
    per_k = observed.groupBy("repo_name", "k").agg(
        F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("w") * F.col("y") * F.col("y")).alias("syy"),
    )
    # each name with its seven weekdays, and the window's t sums of each weekday
    grid = (
        per_day.select("repo_name").distinct()
        .select("repo_name", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"))
        .join(F.broadcast(calendar), "k")
    )
    full = grid.join(per_k, ["repo_name", "k"], "left").na.fill(0.0, ["sy", "sty", "syy"])
    sums = full.groupBy("repo_name").agg(
        F.sum("stt").alias("tt"),
        F.sum("sty").alias("ty"),
        F.sum(F.col("st") * F.col("sy") / F.col("n")).alias("adj_ty"),
        F.sum(F.col("st") * F.col("st") / F.col("n")).alias("adj_tt"),
        F.sum("n").alias("m"),
    )
    trend = sums.select(
        "repo_name", "m", ((F.col("ty") - F.col("adj_ty")) / (F.col("tt") - F.col("adj_tt"))).alias("b")
    )
    fit = full.join(trend, "repo_name").withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    # residual sum of squares from the same sums: sum over the weekday of (y - b t - a)^2
    rss_k = (
        F.col("syy") + F.col("b") * F.col("b") * F.col("stt") + F.col("n") * F.col("a") * F.col("a")
        - 2 * F.col("b") * F.col("sty") - 2 * F.col("a") * F.col("sy") + 2 * F.col("b") * F.col("a") * F.col("st")
    )
    sigma = fit.groupBy("repo_name").agg(F.sqrt(F.greatest(F.sum(rss_k), F.lit(0.0)) / F.max("m")).alias("sigma"))
    future = (
        per_day.sparkSession.range(1, days + 1)
        .select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("date_day"))
        .select("date_day", t.alias("t"), C.day_of_week("date_day").alias("k"))
    )
    pred = (
        fit.select("repo_name", "k", "a", "b")
        .join(F.broadcast(future), "k")
        .join(sigma, "repo_name")
        .select("repo_name", "date_day", F.col("k").alias("day_of_week"), (F.col("b") * F.col("t") + F.col("a")).alias("p"), "sigma")
    )
    return pred.select(
        "repo_name",
        "date_day",
        F.col("day_of_week").cast("int"),
        F.greatest(F.col("p"), F.lit(0.0)).alias("forecast_commits"),
        F.greatest(F.col("p") - 1.96 * F.col("sigma"), F.lit(0.0)).alias("lower_commits"),
        F.greatest(F.col("p") + 1.96 * F.col("sigma"), F.lit(0.0)).alias("upper_commits"),
    )


REPO_FORECAST_SCHEMA = (
    "repo_name string, date_day date, day_of_week int, forecast_commits double, lower_commits double, upper_commits double"
)
