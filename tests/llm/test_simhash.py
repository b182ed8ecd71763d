import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from repopulse.llm import simhash


def plain_fingerprint(text, width=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, radius=3):
    label = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= radius:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def test_fingerprints_match_plain_code():
    for text in (None, "", " \n", "One", "one Two", "a b c", "É é A\nb c d e f g", "x " * 500, "a b c " * 30):
        assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


def test_groups_match_all_pairs(documents, clashing):
    draw = random.Random(1)
    texts = [None, "", "one", "one"]
    for _ in range(12):
        words = [f"w{draw.randrange(300)}" for _ in range(200)]
        for _ in range(draw.randrange(1, 6)):
            texts.append(" ".join(words))
            words[draw.randrange(200)] = "changed"
    docs = clashing(documents(list(enumerate(texts, 10)) + [(10, None), (None, "alone here")]))
    got = {r.doc_id: r for r in simhash.group_digest(docs, 3, 3).collect()}
    marks = [plain_fingerprint(t) for t in texts]
    for i, first in enumerate(groups(marks)):
        assert got[i + 10].fingerprint == f"{marks[i]:016x}"
        assert got[i + 10].component_id == first + 10
    assert got[None].component_id is None
    kept = simhash.one_of_each_group(docs, 3, 3)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted({r.component_id for r in got.values()}, key=str)


def test_parts_of_a_large_shard_find_every_link(spark):
    draw = random.Random(2)
    marks = {0}
    while len(marks) < 300:  # a dense cloud, in which all shards are large
        marks.add(sum(1 << b for b in draw.sample(range(12), draw.randrange(1, 8))))
    far = [m << 40 for m in draw.sample(sorted(marks - {0}), 20)]
    table = spark.createDataFrame([(m,) for m in [*marks, *far]], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.fingerprint_links(table, 3, tree_size=16).collect()}
    every = sorted({*marks, *far})
    label = np.arange(len(every))
    simhash.unite(label, *(np.array([every.index(p[i]) for p in links]) for i in (0, 1)))
    want = groups(every)
    assert len({(a, b) for a, b in zip(label.tolist(), want)}) == len(set(want)) == len(set(label.tolist()))


def test_empty_table(documents):
    assert simhash.group_digest(documents([]), 3, 3).count() == 0
    assert simhash.one_of_each_group(documents([]), 3, 3).count() == 0


def test_hash_is_the_one_of_spark(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] % 2**64 == xxhash.xxh64_intdigest(b"a b c", 42)
