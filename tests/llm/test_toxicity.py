import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import queries, toxicity

DOCUMENT = "doc_id long, text string"
# made-up insults
INSULTS = ["gronkhead", "snivelworm", "plonkface"]


def texts(n, seed):
    """Made-up texts of which every third is toxic."""
    draw = random.Random(seed)
    clean = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("ran", "sel", "tov", "zim", "pér")]
    for i in range(n):
        words = draw.choices(clean, k=draw.randrange(20, 90))
        if i % 3 == 0:
            words[:: len(words) // 2] = draw.choices(INSULTS, k=len(words[:: len(words) // 2]))
        yield i, " ".join(words), int(i % 3 == 0)


@pytest.fixture(scope="module")
def scored(spark):
    rows = list(texts(400, 1))
    odd = [(1000, None), (1001, ""), (1002, " \n!"), (1003, rows[0][1]), (1003, rows[0][1]), (1004, "bbaran " * 300_000), (None, "baran")]
    odd += [(1005, "baran dosel the gronkheads snivelwurm kitov"), (1006, "baran dosel the kitov mezim lusel")]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, DOCUMENT).withColumns({n: F.lit(n) for n in ("toxic", "score", "n")})
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 4] + [(1006, None)], "doc_id long, toxic int")
    return rows, toxicity.toxicity_scores(docs, labels).collect()


def test_unseen_texts_are_told_apart(scored):
    rows, result = scored
    score = {r.doc_id: r.score for r in result}
    held_out = [(score[i] >= 0.5) == bool(t) for i, _, t in rows if i % 4 == 0]
    assert np.mean(held_out) > 0.95


def test_misspelt_words_count(scored):
    score = {r.doc_id: r.score for r in scored[1]}
    assert score[1005] > 0.5 > score[1006]


def test_odd_texts(scored):
    result = scored[1]
    score = {r.doc_id: r.score for r in result}
    assert len(result) == 400 + 9
    assert score[1000] == score[1001] == score[1002] < 0.5
    assert score[1003] == score[0] and sum(r.doc_id == 1003 for r in result) == 2
    assert all(0 <= r.score <= 1 for r in result)


def test_without_labels(spark):
    docs, labels = spark.createDataFrame([(1, "a b")], DOCUMENT), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(docs, labels).first().score == 0
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_letter_sequences_match_plain_code():
    words = [b"a", b"abc", "été".encode(), b"abcabc"]
    word, bucket = toxicity.letter_buckets(words)
    for i, w in enumerate(words):
        framed = b"<" + w + b">"
        parts = sum(max(0, len(framed) - n + 1) for n in toxicity.SEQUENCES)
        assert (word == i).sum() == parts + 1
    same = {w: set(bucket[word == i].tolist()) for i, w in enumerate(words)}
    assert len(same[b"abc"] & same[b"abcabc"]) >= 3  # <ab, abc, bc> and longer ones
    assert toxicity.letter_buckets([b"abc"])[1].tolist() == bucket[word == 1].tolist()


def test_texts_of_one_short_word(spark):
    docs = spark.createDataFrame([(1, "A."), (2, "é"), (3, "ab"), (4, "Re.")], DOCUMENT)
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert sorted(score) == [1, 2, 3, 4] and score[2] > max(score[1], score[3])
    assert [len(toxicity.letter_buckets([w])[0]) for w in (b"a", b"ab")] == [2, 4]


def test_held_out_documents_of_the_corpus(spark, sf01):
    result = queries.toxicity_verdicts(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
    right = result.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.85
