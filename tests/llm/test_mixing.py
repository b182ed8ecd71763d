from collections import defaultdict

import pytest

from repopulse.llm import mixing


def text(n, salt):
    return " ".join(f"{salt}{i}" for i in range(n))


def shares(sizes, weights, limit=3):
    """Targets by sharing what lies above a source's limit again until nothing does."""
    target, full, left = {}, set(), float(sum(sizes.values()))
    while len(full) < len(sizes):
        level = left / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in sizes if s not in full and level * weights[s] > limit * sizes[s]}
        if not over:
            return target | {s: level * weights[s] for s in sizes if s not in full}
        target |= {s: float(limit * sizes[s]) for s in over}
        left -= sum(limit * sizes[s] for s in over)
        full |= over
    return target


def test_targets_and_taken_words(documents):
    docs = documents([(i, text(20 + 37 * i % 900, f"d{i}w")) for i in range(60)] + [(60, None), (61, ""), (62, " "), (None, "a b"), (None, "a b")])
    rows = mixing.mix_amounts(docs, (5, 2, 1)).collect()
    assert len(rows) == 65
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken <= 3 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(rows, key=str) == sorted(mixing.mix_amounts(docs, (5, 2, 1)).collect(), key=str)


def test_limit_is_shared_again():
    assert shares({"a": 10, "b": 1000}, {"a": 5, "b": 1}) == {"a": 30.0, "b": 980.0}


def test_permutation_hits_every_index_once(spark):
    from pyspark.sql import functions as F

    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), 3).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(n))


def test_texts_hold_the_words_that_were_taken(documents, clashing):
    docs = clashing(documents([(i, text(300 + 50 * i, f"d{i}w")) for i in range(20)] + [(3, text(450, "d3w"))] * 2))
    amounts, words = defaultdict(int), defaultdict(int)
    for r in mixing.mix_amounts(docs, (5, 2, 1)).collect():
        amounts[r.doc_id] += r.taken
    mixed = mixing.mixed_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert all(w.startswith(f"d{r.doc_id}w") for w in r.text.split())
    assert words == {k: v for k, v in amounts.items() if v}


def test_empty_table(documents):
    empty = documents([])
    assert mixing.mix_amounts(empty, (5, 2, 1)).count() == 0
    assert mixing.mixed_documents(empty, (5, 2, 1)).count() == 0
