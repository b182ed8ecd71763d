import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from repopulse.llm import phrases

DOCUMENT = "doc_id long, text string, lang string"


def plain_collocations(rows, longest, min_count, top, covered):
    """The same phrases counted one by one."""
    counts, result = defaultdict(Counter), []
    for _, text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < covered * a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(result)


def mined(spark, rows, *limits):
    docs = spark.createDataFrame(rows, DOCUMENT).withColumns({n: F.lit(n) for n in ("shard", "key", "n", "phrase", "size")})
    return sorted(map(tuple, phrases.collocations(docs.repartition(3), *limits).collect()))


def some_rows(seed):
    draw = random.Random(seed)
    words = ["the", "The", "of", "été", "x\x00y", "日本", "a-b", *(f"w{i}" for i in range(9))]
    marks = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "!"]
    passage = "once upon a time there was"
    rows = []
    for i in range(150):
        text = "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(80)))
        rows.append((i, f"{text} {passage if i % 3 else 'upon a time'} {text[:20]}", draw.choice(["en", "de", None])))
    return [*rows, (900, None, "en"), (901, "", "fr"), (902, "...", "xx"), (903, "the the the the the the", "en"), rows[0], rows[0]]


def test_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 500)
    monkeypatch.setattr(phrases, "SLICE", 300)
    rows = some_rows(5)
    assert mined(spark, rows, 5, 6, 40, 100) == plain_collocations(rows, 5, 6, 40, 100)
    assert mined(spark, rows, 4, 9, 1000, 80) == plain_collocations(rows, 4, 9, 1000, 80)


def test_index_finds_all_phrases():
    draw = np.random.default_rng(1)
    sequence = np.concatenate([[0], draw.integers(0, 5, 400), [0]]).astype(np.int32)
    for size in range(1, 7):
        want = Counter(tuple(sequence[i : i + size].tolist()) for i in range(len(sequence) - size + 1))
        words, n = phrases.phrases(sequence, size)
        assert dict(zip(map(tuple, words.tolist()), n.tolist())) == {p: c for p, c in want.items() if 0 not in p}


def test_empty_table(spark):
    assert mined(spark, []) == []
