"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where over half the hashes of its word
shingles have it set.  Documents whose fingerprints differ in at most
``radius`` bits are linked, and linked documents form groups.

Fingerprints are sharded so that every link lies inside a shard: of
``radius + 1`` bit blocks two linked fingerprints agree in one, and of as many
blocks of the rest again in one.  A shard's distinct fingerprints are put in
BK-trees, in which a child hangs on its parent by its Hamming distance to it;
a search follows only edges within ``radius`` of its own distance.  Large
shards are cut into parts of bounded size: the tree of every part is sent to
the members of every part.  A tree task returns a spanning set of its links,
never all pairs.

Defined results: a null or empty text has fingerprint zero and is linked like
any other; repeated rows share a group; a group's id is its smallest doc_id
(null if it has none); an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.mixing import row_hash
from repopulse.llm.text import free_name
from repopulse.operators.components import component_labels
from repopulse.session import cut_lineage, shared_root

SEED = 42
BITS = 64
#: Fingerprints in one tree.
TREE_SIZE = 4096
#: Rows a task links at a time, beyond the end of a shard, and searches that run side by side.
BATCH_ROWS = 65_536
SEARCHES = 1024


def fingerprint(text: str | None, width: int) -> int:
    """The 64-bit fingerprint of a text over shingles of ``width`` words."""
    words = (text or "").encode().lower().split()  # of bytes, these two touch ASCII only
    if not words:
        return 0
    space, digest = b" ".join, xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter((digest(space(s), SEED) for s in shingles), np.uint64)
    ones = sum(
        np.unpackbits(hashes[i : i + BATCH_ROWS].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for i in range(0, len(hashes), BATCH_ROWS)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int, text: str = "text") -> DataFrame:
    """``docs`` with its text replaced by the column ``fingerprint``, a long."""
    rest = [c for c in docs.columns if c != text]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), width) for t in batch.column(len(rest))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(marks.view(np.int64))], [*rest, "fingerprint"])

    kept = docs.select(*rest, text)
    schema = kept.drop(text).schema.add("fingerprint", "long")
    return kept.mapInArrow(hashed, schema)


def block_masks(radius: int) -> list[int]:
    """Bit masks such that numbers differing in at most ``radius`` bits agree under one of them."""

    def cut(bits: list[int]) -> list[list[int]]:
        n = radius + 1
        return [bits[len(bits) * i // n : len(bits) * (i + 1) // n] for i in range(n)]

    masks = []
    for block in cut(list(range(BITS))):
        for part in cut([b for b in range(BITS) if b not in block]):
            mask = sum(1 << b for b in block + part)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).astype(np.uint64)).astype(np.int64)  # of signed numbers it would count the bits of |x|


class Forest:
    """One BK-tree for each group of ``marks``; ``group`` is ascending."""

    def __init__(self, marks: np.ndarray, group: np.ndarray):
        n = len(marks)
        self.marks, self.edge = marks, np.zeros(n, np.int64)
        self.groups, self.roots = np.unique(group, return_index=True)
        parent = np.full(n, n)
        waiting = np.setdiff1d(np.arange(n), self.roots)
        at = self.roots[np.searchsorted(self.groups, group[waiting])]
        while len(waiting):  # all that wait go down one level; the first to take an edge becomes its child
            d = distance(marks[waiting], marks[at])
            _, first, edge = np.unique(at * (BITS + 1) + d, return_index=True, return_inverse=True)
            child = waiting[first]
            parent[child], self.edge[child] = at[first], d[first]
            at = child[edge]
            waiting, at = waiting[at != waiting], at[at != waiting]
        self.children = np.argsort(parent, kind="stable")
        self.first = np.searchsorted(parent[self.children], np.arange(n + 1))

    def near(self, marks: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) within ``radius``, each query searching the tree of its group."""
        tree = np.minimum(np.searchsorted(self.groups, group), len(self.groups) - 1)
        query = np.flatnonzero(self.groups[tree] == group)
        node, found = self.roots[tree[query]], []
        while len(query):
            d = distance(marks[query], self.marks[node])
            found.append((query[d <= radius], node[d <= radius]))
            n = self.first[node + 1] - self.first[node]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            child = self.children[np.repeat(self.first[node], n) + step]
            follow = np.abs(self.edge[child] - np.repeat(d, n)) <= radius
            query, node = np.repeat(query, n)[follow], child[follow]
        return np.concatenate([q for q, _ in found] or [[]]).astype(int), np.concatenate([m for _, m in found] or [[]]).astype(int)


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of every pair (a, b) one label, the least; labels point to members."""
    while len(a):
        one, other = label[a], label[b]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label[:] = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]


def linked(group: np.ndarray, marks: np.ndarray, in_tree: np.ndarray, asks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links inside each group, as pairs of fingerprints."""
    tree, query = np.flatnonzero(in_tree), np.flatnonzero(asks)
    label = np.arange(len(marks))
    if len(tree):
        forest = Forest(marks[tree], group[tree])
        for i in range(0, len(query), SEARCHES):
            some = query[i : i + SEARCHES]
            q, node = forest.near(marks[some], group[some], radius)
            unite(label, some[q], tree[node])
    moved = label != np.arange(len(marks))
    return marks[moved], marks[label[moved]]


def fingerprint_links(marks: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    shards = F.array(*(F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(radius))))
    members = marks.select("fingerprint").distinct().select("fingerprint", F.explode(shards).alias("s")).select("fingerprint", "s.*")
    sizes = members.groupBy("block", "bits").count().where("count > 1")
    parts = F.expr(f"(count - 1) div {tree_size} + 1")
    cut = members.join(sizes, ["block", "bits"]).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    # part p builds the tree for itself and every later part, and searches its own tree and every earlier one
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("tree"), F.greatest(p, "part").alias("asks")))
    tasks = cut.select("block", "bits", "fingerprint", "part", F.explode(meets).alias("m")).select("block", "bits", "m.*", "part", "fingerprint")
    keys = ["block", "bits", "tree", "asks"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: np.ndarray) -> pa.RecordBatch:
            new = np.any(rows[1:, :4] != rows[:-1, :4], axis=1)
            group = np.concatenate([[0], np.cumsum(new)])
            a, b = linked(group, rows[:, 5], rows[:, 4] == rows[:, 2], rows[:, 4] == rows[:, 3], radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held, n = [], 0
        for batch in batches:
            held.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1))
            n += len(held[-1])
            if n >= BATCH_ROWS:
                rows = np.concatenate(held)
                whole = np.flatnonzero(np.any(rows[:, :4] != rows[-1, :4], axis=1))
                ready = whole[-1] + 1 if len(whole) else 0  # the last group may go on in the next batch
                if ready:
                    yield pairs(rows[:ready])
                held, n = [rows[ready:]], len(rows) - ready
        if n:
            yield pairs(np.concatenate(held))

    together = tasks.repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """Every row of ``docs`` without its text, with its fingerprint and component_id."""
    shared_root(docs.sparkSession)
    marked = cut_lineage(fingerprints(docs, width))
    labels = component_labels(fingerprint_links(marked, radius), "a", "b")
    per_mark = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    placed = per_mark.join(labels, per_mark["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    least = placed.groupBy("label").agg(F.min("first").alias("component_id"))
    return marked.join(placed.join(least, "label").select("fingerprint", "component_id"), "fingerprint")


def one_of_each_group(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id."""
    hashed = free_name(docs, "row_hash")
    rows = docs.withColumn(hashed, row_hash(docs))
    grouped = near_duplicate_groups(rows.select("doc_id", "text", F.col(hashed).alias("row")), width, radius)
    # the fingerprint stands for groups whose rows all lack a doc_id
    group = F.coalesce(F.col("component_id"), F.col("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    kept = grouped.groupBy(F.col("component_id").isNull(), group).agg(first.alias("kept")).select("kept.*")
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows[hashed] == kept["row"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", hashed]).drop(hashed)


def group_digest(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """doc_id, fingerprint as 16 hex digits, and component_id."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), width, radius)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
