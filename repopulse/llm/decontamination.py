"""Find documents that hold benchmark passages, also reworded ones.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies counted over the whole corpus.  Shards of passages are turned to
their own axes by a randomised singular value decomposition, one Spark task for
each.  Every window of every document is folded into these latent spaces, and
passages that it covers well enough are candidates.  A candidate counts if the
longest common subsequence of words covers nearly all of the passage, or covers
most of it and the window also holds the answer in full; where the benchmark
names no answer, most of a passage of ``TELLING_WORDS`` is enough if it lies
close together, as words that unrelated texts have in common are scattered.

Passages of a long item overlap, so an excerpt may begin at any of its words.
Windows overlap so that every run of words as long as a passage lies inside
one of them.  A rewording may replace the rarest words, so a window is passed
over only if it covers less than the passage's most common words weigh, as many
as a reworded copy must keep.

Defined results: null and empty texts hold nothing; rows that repeat a doc_id
are all searched; equal items are all reported; items of fewer than
``MIN_WORDS`` words are met by chance and never reported; an empty benchmark or
corpus gives an empty result; a null item_id is reported as null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.mixing import row_hash
from repopulse.llm.text import free_name
from repopulse.session import cut_lineage, shared_root

MIN_WORDS, PASSAGE_WORDS = 8, 64
#: Words between the starts of two passages of a long item.
PASSAGE_STEP = 16
#: Words between the starts of two windows; a window spans three such steps.
STEP = PASSAGE_WORDS // 2
#: Passages searched in one pass over the corpus, and in one latent space.
BLOCK_PASSAGES, SHARD_PASSAGES = 1024, 256
#: Shares of a passage's words that a copy and a reworded copy have in common with it.
COPIED, REWORDED = 0.8, 0.6
#: Of passages this long, unrelated texts have at most 0.45 of the words in common within ``SPREAD`` times their length.
TELLING_WORDS, SPREAD = 15, 1.25
SEPARATORS = bytes(i if chr(i).isalnum() or i > 127 else 32 for i in range(256))


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return (text or "").lower().encode().translate(SEPARATORS).split()


class Passage(NamedTuple):
    item_id: int | None
    words: list[bytes]
    answer: list[bytes]


def benchmark_passages(item_id: int | None, text: str | None, answer: str | None) -> list[Passage]:
    words = tokens(text)
    last = max(0, len(words) - PASSAGE_WORDS)
    cuts = [words[i : i + PASSAGE_WORDS] for i in [*range(0, last, PASSAGE_STEP), last]]
    return [Passage(item_id, w, tokens(answer)) for w in cuts if len(w) >= MIN_WORDS]


def common_words(masks: dict[bytes, int], length: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence; ``masks`` has the places of each word in the first sequence."""
    full = row = (1 << length) - 1
    for word in words:
        if here := masks.get(word, 0) & row:
            row = ((row + here) | (row - here)) & full
    return length - row.bit_count()


def close_words(masks: dict[bytes, int], length: int, words: list[bytes]) -> int:
    """The most common words within ``SPREAD`` times the length of the first sequence."""
    span = int(SPREAD * length)
    return max(common_words(masks, length, words[i : i + span]) for i in range(max(1, len(words) - span + 1)))


def places(words: list[bytes]) -> dict[bytes, int]:
    masks: dict[bytes, int] = {}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def window_counts(docs: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many steps of all documents each term occurs, and the number of steps."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found, steps = shared.value, np.zeros(len(shared.value) + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = tokens(text)
                ids = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
                steps += -(-len(words) // STEP)
                at = np.flatnonzero(ids >= 0)
                found[:-1] += np.bincount(np.unique(at // STEP * len(known) + ids[at]) % len(known), minlength=len(known))
        found[-1] = steps
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(terms) + 1, np.int64)
    total[counted["term"]] = counted["n"]
    return total[:-1], int(total[-1])


def latent_space(rows: pd.DataFrame) -> pd.DataFrame:
    """The axes of one shard's TF-IDF passages (passage, term, weight): a vector for each term and each passage."""
    passages, row = np.unique(rows["passage"], return_inverse=True)
    terms, column = np.unique(rows["term"], return_inverse=True)
    matrix = np.zeros((len(passages), len(terms)), np.float32)
    np.add.at(matrix, (row, column), rows["weight"].to_numpy(np.float32))
    rank = min(matrix.shape)
    basis = np.linalg.qr(matrix @ np.random.default_rng(0).standard_normal((len(terms), rank), np.float32))[0]
    _, _, axes = np.linalg.svd(basis.T @ matrix, full_matrices=False)
    columns = {"passages": passages, "terms": terms, "axes": axes, "places": matrix @ axes.T}
    kinds = {"passages": np.int64, "terms": np.int64, "axes": np.float32, "places": np.float32}
    return pd.DataFrame({name: [value.astype(kinds[name]).tobytes()] for name, value in columns.items()})


class Index:
    """What a task needs to search documents for one block of passages."""

    def __init__(self, docs: DataFrame, passages: list[Passage]):
        self.passages = passages
        vocabulary = sorted({w for p in passages for w in p.words})
        every = {w: i for i, w in enumerate(vocabulary)}
        seen, steps = window_counts(docs, every)
        weight = np.log((1 + steps) / (1 + seen)) + 1e-3
        rows, self.least = [], np.zeros(len(passages), np.float32)
        for i, p in enumerate(passages):
            term, n = np.unique([every[w] for w in p.words], return_counts=True)
            rows += [(i // SHARD_PASSAGES, i, int(t), float(k * weight[t])) for t, k in zip(term, n)]
            lightest = np.sort(np.repeat(weight[term] ** 2, n))
            self.least[i] = 0.999 * lightest[: int(np.ceil(REWORDED * len(p.words) - 1e-9))].sum()
        table = pd.DataFrame(rows, columns=["shard", "passage", "term", "weight"])
        used = np.unique(table["term"])
        self.terms = {vocabulary[t]: i for i, t in enumerate(used)}
        self.weight = weight[used].astype(np.float32)
        table["term"] = np.searchsorted(used, table["term"])
        schema = "passages binary, terms binary, axes binary, places binary"
        spaces = docs.sparkSession.createDataFrame(table).groupBy("shard").applyInPandas(latent_space, schema).collect()
        self.spaces = []
        for s in spaces:
            terms, found = np.frombuffer(s["terms"], np.int64), np.frombuffer(s["passages"], np.int64)
            axes = np.frombuffer(s["axes"], np.float32).reshape(-1, len(terms))
            folded = np.zeros((len(used), len(axes)), np.float32)
            folded[terms] = axes.T * self.weight[terms, None]
            vectors = np.frombuffer(s["places"], np.float32).reshape(len(found), -1)
            self.spaces.append((found, folded, vectors))
        self.distinct = [frozenset(p.words) for p in passages]
        self.masks = [(places(p.words), places(p.answer)) for p in passages]

    def candidates(self, docs: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """(document, first word of the window, passage) for every window and passage that are close enough."""
        known = self.terms
        ids = np.concatenate([np.fromiter(map(known.get, d, repeat(-1)), np.int64, len(d)) for d in docs])
        lengths = np.array([len(d) for d in docs])
        steps = -(-lengths // STEP) + 2  # two empty steps keep the windows of one document out of the next
        first_step, first_word = np.cumsum(steps) - steps, np.cumsum(lengths) - lengths
        at = np.flatnonzero(ids >= 0)
        doc = np.searchsorted(first_word, at, side="right") - 1
        step, ids = first_step[doc] + (at - first_word[doc]) // STEP, ids[at]
        for begin in range(0, steps.sum(), 1024):
            some = slice(*np.searchsorted(step, [begin, begin + 1026]))
            here, edges = np.unique(step[some], return_index=True)
            if not len(here):
                continue
            for found, folded, vectors in self.spaces:
                part = np.zeros((1026, folded.shape[1]), np.float32)
                part[here - begin] = np.add.reduceat(folded[ids[some]], edges, axis=0)
                near = (part[:-2] + part[1:-1] + part[2:]) @ vectors.T >= self.least[found]
                window, passage = np.nonzero(near)
                d = np.searchsorted(first_step, begin + window, side="right") - 1
                yield from zip(d.tolist(), ((begin + window - first_step[d]) * STEP).tolist(), found[passage].tolist())

    def held(self, docs: list[list[bytes]]) -> Iterator[tuple[int, int, float]]:
        """(document, passage, share of the passage's words in common) for every passage a document holds."""
        at = None
        for d, start, p in self.candidates(docs):
            if at != (d, start):
                at, window = (d, start), docs[d][start : start + 3 * STEP]
                known = frozenset(window)
            passage = self.passages[p]
            length = len(passage.words)
            if len(self.distinct[p] - known) > (1 - REWORDED) * length + 1e-9:
                continue
            words, answer = self.masks[p]
            share = common_words(words, length, window) / length
            if share >= COPIED:
                yield d, p, share
            elif share >= REWORDED:
                if passage.answer:
                    reworded = common_words(answer, len(passage.answer), window) == len(passage.answer)
                else:
                    reworded = length >= TELLING_WORDS and close_words(words, length, window) >= REWORDED * length
                if reworded:
                    yield d, p, share


def search(docs: DataFrame, passages: list[Passage]) -> DataFrame:
    """The columns of ``docs`` but text, with item_id and the share in common, for every passage held."""
    index = docs.sparkSession.sparkContext.broadcast(Index(docs, passages))
    keys = [c for c in docs.columns if c != "text"]

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                found = list(index.value.held([tokens(t) for t in batch.column(len(keys)).to_pylist()]))
                rows = pa.array([d for d, _, _ in found], pa.int64())
                items = pa.array([index.value.passages[p].item_id for _, p, _ in found], pa.int64())
                shares = pa.array([share for _, _, share in found], pa.float64())
                yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in batch.columns[:-1]), items, shares], [*keys, "item_id", "share"])

    ordered = docs.select(*keys, "text")
    schema = ordered.drop("text").schema.add("item_id", "long").add("share", "double")
    return ordered.mapInArrow(hits, schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it holds a passage of.

    ``docs`` has text and the columns that identify a document; ``benchmark``
    has item_id, text and possibly answer.  The benchmark is searched in
    blocks of bounded size, each against all documents.
    """
    shared_root(docs.sparkSession)
    keys = [c for c in docs.columns if c != "text"]
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
    numbered = cut_lineage(items.withColumn("block", F.expr(f"(row_number() over (order by item_id, text) - 1) div {BLOCK_PASSAGES // 2}")))
    found = docs.drop("text").withColumns({"item_id": F.lit(None).cast("long"), "share": F.lit(None).cast("double")}).where("false")
    for block in range((numbered.agg(F.max("block")).first()[0] or 0) + 1):
        rows = numbered.where(F.col("block") == block).drop("block").collect()
        passages = [p for r in rows for p in benchmark_passages(*r)]
        for begin in range(0, len(passages), BLOCK_PASSAGES):
            found = found.unionByName(search(docs, passages[begin : begin + BLOCK_PASSAGES]))
    return found.groupBy(*keys, "item_id").agg(F.max("share").alias("share"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    hashed = free_name(docs, "row_hash")
    rows = docs.withColumn(hashed, row_hash(docs))
    leaks = benchmark_leaks(rows.select(F.col("doc_id").alias("of"), F.col(hashed).alias("row"), "text"), benchmark)
    same = rows["doc_id"].eqNullSafe(leaks["of"]) & (rows[hashed] == leaks["row"])
    return rows.join(leaks, same, "left_anti").drop(hashed)
