import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from repopulse.llm import divergence

DOCUMENT = "doc_id long, text string, lang string, source string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, min_docs, top):
    """The same audit term by term."""
    groups, langs, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found, lang = Counter(TERM.findall(lower)), lang or ""
        groups[lang, source or ""].update(found)
        langs[lang].update(found)
        docs[lang].update(found.keys())
    result = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = shares(counts), shares(langs[lang])
        others = [(-sum(f(p[t], o) for t, o in shares(c).items()), s) for (la, s), c in groups.items() if la == lang and s != source]
        over = [(-f(p[t], q[t]), t) for t in kept if counts[t] and p[t] > q[t]]
        for part, items, limit in (("pair", others, None), ("term", over, top)):
            ranked = sorted(items, key=lambda i: (i[0], i[1].encode()))[:limit]
            result += [(lang, source, part, item, -value, r) for r, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


def audit(spark, rows, **limits):
    docs = spark.createDataFrame(rows, DOCUMENT).withColumns({n: F.lit(n) for n in ("term", "n", "counts", "block", "value")})
    return sorted(map(tuple, divergence.source_divergence(docs, **limits).collect()))


def test_matches_the_plain_audit(spark, monkeypatch):
    draw = random.Random(3)
    words = ["The", "of", "ÉTÉ", "été", "naïve", "don't", "x1y", "日本", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(i, " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(60))), draw.choice(["en", "de"]), draw.choice("abcde")) for i in range(120)]
    rows += [(500, None, "en", "empty"), (501, "", None, None), (502, "alone", "fr", "a"), (503, "1 2 3", "fr", None), rows[0], rows[0]]
    monkeypatch.setattr(divergence, "BLOCK_ROWS", 4)
    assert audit(spark, rows, min_docs=3, top_terms=4) == plain_audit(rows, 3, 4)


def test_empty_table_and_one_source(spark):
    assert audit(spark, []) == []
    assert audit(spark, [(1, "a b", "en", "s")]) == []


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "SLICE", 5)
    text = "One twothree, four. Überfünf\n" * 50
    assert [t for part in divergence.terms(text) for t in part] == [b"one", b"twothree", b"four", "Überfünf".encode()] * 50


def test_shares_are_exact_for_large_counts():
    total = 8_999_999_999_999_999
    counts = np.array([0, 1, 10**12 + 7, total - 2], np.int64)
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(n) + 2) // total for n in counts]


def test_counts_are_dealt_out_once(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s")], DOCUMENT)
    plan = divergence.kept_terms(divergence.term_counts(docs), 1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
