"""Mine phrases whose words come together more often than chance.

Texts are dealt into shards of one language.  Each shard numbers its words and
indexes the row of numbers by its Burrows-Wheeler transform, forwards and
backwards.  A phrase is an interval of places in both; extending it by the
words before or after it gives the intervals, and so the counts, of
all longer phrases.  Counts of all shards are added up.

A phrase can only be frequent if the phrases inside it are.  So shards pass on
hashes of their phrases of two words first, learn which of these are frequent
over the whole corpus, drop all words outside them, and go on with phrases of
three words.  What a shard learns is about its own phrases only, so nothing is
broadcast.  Hashes only sort out: the counts reported are those of the phrases' texts.

Defined results: a null text is empty, a null language is ``und``; repeated
rows count as often as they occur; phrases end at punctuation and line ends; an
empty table gives an empty result.  A text is never cut: one that is longer
than a shard makes a larger shard.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.passages import BASE, mixed
from repopulse.llm.text import LOWER, UPPER, small_side
from repopulse.session import cut_lineage, shared_root

LONGEST, MIN_COUNT, TOP = 5, 100, 2000
#: Candidates with a longer one this frequent (in percent of their count) around them are left out.
COVERED_PERCENT = 100
#: Words of a shard, and bytes of text that are split at a time.
SHARD_WORDS, SLICE = 2_000_000, 2 << 20
#: Parts in which a language's candidates are ranked before the best of all parts are.
RANKING_PARTS = 4096
#: A full stop stands for all characters that end a phrase.
LETTERS = bytes.maketrans((UPPER + ",;:!?\n\x0b\x0c\r").encode(), (LOWER + "." * 9).encode())
SHARD = "shard long, lang string, n_words long, words binary, sequence binary, bytes long"


class Shard:
    """The words of some texts as numbers; 0 ends a phrase."""

    def __init__(self) -> None:
        self.numbers, self.parts, self.size = {b".": 0}, [np.zeros(1, np.int32)], 0
        self.waiting, self.bytes = [], 0

    def add(self, text: str) -> None:
        self.waiting.append(text.encode())
        self.bytes += len(self.waiting[-1])
        if self.bytes > SLICE:
            self.split()

    def split(self) -> None:
        words = b".".join([*self.waiting, b""]).translate(LETTERS).replace(b".", b" . ").split()
        found = pa.array(words, pa.binary()).dictionary_encode()
        number = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in found.dictionary.to_pylist()], np.int32)
        self.parts.append(number[found.indices.to_numpy()])
        self.size += len(words)
        self.waiting, self.bytes = [], 0

    def row(self, shard: int, lang: str) -> dict:
        self.split()
        sequence = np.concatenate(self.parts)
        return packed(shard, lang, int((sequence > 0).sum()), list(self.numbers), sequence)


def packed(shard: int, lang: str, n_words: int, words: list[bytes], sequence: np.ndarray) -> dict:
    raw = b" ".join(words), sequence.astype(np.int32).tobytes()
    small = [pa.compress(r, "zstd", asbytes=True) for r in raw]
    # the sizes of both are needed to unpack them
    return {"shard": shard, "lang": lang, "n_words": n_words, "words": small[0], "sequence": small[1], "bytes": len(raw[0]) << 32 | len(sequence)}


def unpacked(row: dict) -> tuple[list[bytes], np.ndarray]:
    words = pa.decompress(row["words"], row["bytes"] >> 32, "zstd", asbytes=True).split(b" ")
    return words, np.frombuffer(pa.decompress(row["sequence"], 4 * (row["bytes"] & 0xFFFFFFFF), "zstd"), np.int32)


def shards(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` as numbered words, dealt into shards of one language."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, made, open_ = TaskContext.get().partitionId() << 32, 0, {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                shard = open_.setdefault(lang, Shard())
                shard.add(text)
                if shard.size >= SHARD_WORDS:
                    made += 1
                    yield pa.RecordBatch.from_pylist([open_.pop(lang).row(first + made, lang)], schema)
        for lang, shard in open_.items():
            made += 1
            yield pa.RecordBatch.from_pylist([shard.row(first + made, lang)], schema)

    whole = pa.int64()
    schema = pa.schema(
        [("shard", whole), ("lang", pa.string()), ("n_words", whole), ("words", pa.binary()), ("sequence", pa.binary()), ("bytes", whole)]
    )
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(deal, SHARD)


class Index:
    """Backward search in a row of numbers: its places, ordered by the ``depth`` numbers from there on."""

    def __init__(self, sequence: np.ndarray, depth: int):
        rank, known = sequence.astype(np.int64), 1
        while known < depth:  # what is ranked by its first numbers is ranked again by those behind them
            step = min(known, depth - known)
            rank = np.unique(rank * (rank.max() + 1) + np.roll(rank, -step), return_inverse=True)[1]
            known += step
        order = np.argsort(rank, kind="stable")
        self.before = np.roll(sequence, 1)[order].astype(np.int64)
        self.place = np.empty(len(order), np.int64)
        self.place[np.argsort(self.before, kind="stable")] = np.arange(len(order))
        self.symbols = int(sequence.max()) + 1

    def extend(self, low: np.ndarray, other: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """(parent, word, low, other, n) of all phrases that put a word before the given ones.

        ``low`` is where a phrase's ``n`` places begin here, and ``other``
        where they begin in the index of the reversed row.
        """
        start = np.cumsum(n) - n
        parent = np.repeat(np.arange(len(n)), n)
        row = np.arange(len(parent)) + np.repeat(low - start, n)
        key, first, count = np.unique(parent * self.symbols + self.before[row], return_index=True, return_counts=True)
        parent, word = np.divmod(key, self.symbols)
        # the reversed index has a phrase's places in the order of the words before it
        other = other[parent] + np.cumsum(count) - count - start[parent]
        whole = word > 0
        return parent[whole], word[whole], self.place[row[first]][whole], other[whole], count[whole]


def phrases(sequence: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All different phrases of ``size`` words, one a row, and their counts; they grow to the left and right in turn."""
    words, n = np.unique(sequence, return_counts=True)
    low = np.cumsum(n) - n
    words, n, low = words[words > 0][:, None], n[words > 0], low[words > 0]
    other = low
    left = Index(sequence, size - 1) if size > 1 else None
    right = Index(sequence[::-1], size - 1) if size > 2 else None
    for length in range(2, size + 1):
        if length % 2 == 0:
            parent, word, low, other, n = left.extend(low, other, n)
            words = np.column_stack([word, words[parent]])
        else:
            parent, word, other, low, n = right.extend(other, low, n)
            words = np.column_stack([words[parent], word])
    return words, n


def phrase_keys(lang: str, words: list[bytes], columns: list[np.ndarray]) -> np.ndarray:
    """A hash of each phrase, whose words the columns hold one after the other."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    key = np.full(len(columns[0]), xxhash.xxh64_intdigest(lang.encode()), np.uint64)
    for column in columns:
        key = mixed(key * BASE + hashes[column])
    return key.view(np.int64)


def key_counts(shards: DataFrame, size: int) -> DataFrame:
    """(shard, key, n): hashes of the phrases of each shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, sequence = unpacked(row)
                found, n = phrases(sequence, size)
                shard = pa.array(np.full(len(n), row["shard"]))
                yield pa.RecordBatch.from_arrays([shard, pa.array(phrase_keys(row["lang"], words, list(found.T))), pa.array(n)], ["shard", "key", "n"])

    return shards.mapInArrow(count, "shard long, key long, n long")


def text_counts(shards: DataFrame, size: int) -> DataFrame:
    """(lang, phrase, size, n): the phrases of each shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, sequence = unpacked(row)
                found, n = phrases(sequence, size)
                known = pa.array([w.decode() for w in words])
                text = pc.binary_join_element_wise(*(known.take(pa.array(c)) for c in found.T), " ")
                columns = [pa.array([row["lang"]] * len(n), pa.string()), text, pa.array(np.full(len(n), size, np.int32)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    return shards.mapInArrow(count, "lang string, phrase string, size int, n long")


def narrowed(sequence: np.ndarray, frequent: np.ndarray, size: int) -> np.ndarray:
    """The words inside phrases of ``size`` words that begin where ``frequent`` says so."""
    joined = np.zeros(len(sequence), bool)  # whether a word and the next lie in the same phrase
    for k in range(size - 1):
        joined[k : k + len(frequent)] |= frequent
    kept = np.flatnonzero(joined | np.roll(joined, 1))
    ends = np.where(joined[kept], -1, 0)
    pieces = np.column_stack([sequence[kept], ends]).reshape(-1)
    return np.concatenate([[0], pieces[pieces >= 0]])


def narrow(shards: DataFrame, size: int, min_count: int) -> DataFrame:
    """``shards`` with only the words inside phrases of ``size`` words that are frequent over all shards."""
    total = F.sum("n").over(Window.partitionBy("key"))
    frequent = key_counts(shards, size).withColumn("total", total).where(F.col("total") >= min_count).select(F.col("shard").alias("of"), "key")

    def keep(shard: pa.Table, keys: pa.Table) -> pa.Table:
        rows = []
        for row in shard.to_pylist() if len(keys) else []:
            words, sequence = unpacked(row)
            columns = [sequence[k : len(sequence) - size + 1 + k] for k in range(size)]
            starts = np.isin(phrase_keys(row["lang"], words, columns), keys.column("key").to_numpy())
            for column in columns:
                starts &= column > 0
            used, sequence = np.unique(narrowed(sequence, starts, size), return_inverse=True)
            rows.append(packed(row["shard"], row["lang"], row["n_words"], [words[w] for w in used], sequence))
        return pa.Table.from_pylist(rows, shard.schema)

    return shards.groupBy("shard").cogroup(frequent.groupBy("of")).applyInArrow(keep, SHARD)


def phrase_counts(shards: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, size, n): all phrases of up to ``longest`` words that occur ``min_count`` times in their language."""
    counts = text_counts(shards, 1)
    for size in range(2, longest + 1):
        shards = cut_lineage(narrow(shards, size, min_count))
        counts = counts.unionByName(text_counts(shards, size))
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose parts attract each other most.

    A phrase with count a is cut in two parts with counts l and r where its
    score ``floor(1000 a n / (l r))`` is least; n counts all words of the language.
    """
    shared_root(docs.sparkSession)
    dealt = cut_lineage(shards(docs))
    counts = cut_lineage(phrase_counts(dealt, longest, min_count))
    sizes = dealt.groupBy("lang").agg(F.sum("n_words").alias("n"))
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    # a longer phrase is never more frequent than those inside it, so it is enough to look at one more word on either side
    parts = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    around = candidates.where("size > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("around"))
    most = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    open_ = candidates.join(most, ["lang", "phrase"], "left").where(~F.coalesce(100 * F.col("around") >= covered_percent * F.col("a"), F.lit(False)))

    cuts = open_.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    halves = cuts.selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) as left", "substring_index(phrase, ' ', k - size) as right"
    )
    known = [counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    counted = halves.join(known[0], ["lang", "left"]).join(known[1], ["lang", "right"]).join(small_side(sizes), "lang")
    # products may pass 64 bits
    score = F.expr("(cast(1000 as decimal(4)) * cast(a as decimal(16)) * cast(n as decimal(16))) div (cast(l as decimal(16)) * cast(r as decimal(16)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = counted.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    best_first = [F.desc("score"), F.desc("a"), "phrase"]
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)), F.lit(0)):
        rank = F.row_number().over(Window.partitionBy("lang", part).orderBy(*best_first))
        scored = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
