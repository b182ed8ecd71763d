import random

import numpy as np
from pyspark.sql import functions as F

from repopulse.operators import ordering, ranking


def test_exact_percentiles_match_numpy_with_skew_ties_and_nulls(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]  # one group with most rows and many ties
    rows += [("cold", 1.5), ("cold", -2.0), (None, 4.0), (None, 8.0), ("one", 7.0), ("cold", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: (r["p_0"], r["p_1"]) for r in ranking.exact_percentiles(df, ["g"], "v", [0.5, 0.9]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        want = np.percentile(vals, [50, 90], method="linear")
        assert abs(got[g][0] - want[0]) < 1e-9 and abs(got[g][1] - want[1]) < 1e-9


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 5, f"n{i:03d}") for i in range(200)], "score int, name string").repartition(5)
    out = ranking.global_rank(df, [F.col("score").desc(), F.col("name").asc()]).collect()
    ordered = sorted(out, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, 201))
    assert [(r["score"], r["name"]) for r in ordered] == sorted(((r["score"], r["name"]) for r in out), key=lambda t: (-t[0], t[1]))


def test_first_last_by_key_never_mixes_rows(spark):
    rows = [(1, 2, "k", None, 5), (1, 1, "k", "b", None), (0, 9, "k", "c", 7), (1, 2, "k", None, 5)]
    df = spark.createDataFrame(rows, "run_id long, batch_pos long, key string, a string, b int")
    out = ordering.first_last_by_key(df, ["key"], ["run_id", "batch_pos"], first_cols=["a", "b"], last_cols=["a", "b"],
                                     first_prefix="f_", last_prefix="l_").first()
    assert (out["f_a"], out["f_b"]) == ("c", 7)
    assert (out["l_a"], out["l_b"]) == (None, 5)


def test_ranked_keeps_top_k_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 1)], "g string, v int")
    out = ordering.ranked(df, [F.col("v").desc()], 2, partition=["g"]).collect()
    assert sorted((r["g"], r["v"], r["rank"]) for r in out) == [("a", 2, 2), ("a", 3, 1), ("b", 1, 1)]


def test_settings_scale_with_input():
    from repopulse.session import settings_for

    small = settings_for(1 << 30, 8)
    large = settings_for(100 << 40, 4000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.session.timeZone"] == "UTC"
