"""Score texts for toxicity by the letters their words are made of.

A word is a bag of its letter sequences (3 to 6 bytes, word borders included) and
of itself.  Each of these has a vector, found by a hash; a text's vector is the mean
over all its words, and a linear softmax turns it into a probability.  Vectors and softmax are learned together.  A word that was
never seen, such as a misspelling, gets its score from the letter sequences
that it shares with known words.

The model learns from at most ``LEARN_ROWS`` labelled texts, those whose ids
have the smallest hashes, so more data does not make it larger.  Every text is
scored whole.

Defined results: null and empty texts get the score of a text without any
evidence; repeated rows get equal scores; null labels are not learned from, and
without any label all scores are 0; texts of any length are read whole; an
empty table gives an empty result.  Of other columns only doc_id is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.passages import BASE, mixed

#: Labelled texts to learn from.
LEARN_ROWS = 8000
BUCKETS, WIDTH = 1 << 16, 8
SEQUENCES = range(3, 7)
#: Texts in a step, passes over all texts, step size, and how much a mean of many words is stretched.
BATCH, PASSES, RATE, STRETCH = 64, 10, 0.1, 20.0
#: Bytes of text that are scored at a time, beyond the end of a text.
SLICE = 4 << 20
#: Separate words: everything in ASCII but letters and digits.
BREAKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def split(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(BREAKS).split()


def letter_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) for all letter sequences of all words, and for the words themselves."""
    letters = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum([len(w) + 2 for w in words])])
    word = np.repeat(np.arange(len(words)), np.diff(starts))
    key, found = np.zeros(len(letters), np.uint64), []
    for n in range(1, SEQUENCES.stop):
        places = max(0, len(letters) - n + 1)  # none if all words together are shorter
        whole = np.flatnonzero(word[:places] == word[n - 1 :])
        key = key[:places] * BASE + letters[n - 1 :] + np.uint64(1)
        if n in SEQUENCES:
            found.append((word[whole], mixed(key[whole])))
    powers = np.cumprod(np.full(max(np.diff(starts)), BASE))
    place = np.arange(len(letters)) - starts[word]
    found.append((np.arange(len(words)), mixed(np.add.reduceat(letters * powers[place], starts[:-1]))))
    return np.concatenate([f[0] for f in found]), (np.concatenate([f[1] for f in found]) % np.uint64(BUCKETS)).astype(np.int64)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, weights) of a text; the weights of every word add up to the same."""
    words = split(text)
    if not words:
        return np.zeros(0, np.uint16), np.zeros(0, np.float32)
    found = pa.array(words, pa.binary()).dictionary_encode()
    share = np.bincount(found.indices.to_numpy()) / len(words)
    word, bucket = letter_buckets(found.dictionary.to_pylist())
    weight = np.bincount(bucket, (share / np.bincount(word))[word], BUCKETS)
    held = np.flatnonzero(weight)
    return held.astype(np.uint16), weight[held].astype(np.float32)


def learn(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Learn vectors and softmax; returns what a full share of each bucket adds to the log odds, and the log odds without any.

    Steps shrink for what has often moved (Adagrad).
    """
    draw = np.random.default_rng(0)
    values = [draw.normal(0, 0.1, shape).astype(np.float32) for shape in ((BUCKETS, WIDTH), (WIDTH, 2))] + [np.zeros(2, np.float32)]
    moved = [np.full(v.shape, 1e-8, np.float32) for v in values]
    for _ in range(PASSES):
        order = draw.permutation(len(texts))
        for some in np.split(order, range(BATCH, len(order), BATCH)):
            vectors, softmax, bias = values
            weights = np.zeros((len(some), BUCKETS), np.float32)
            for row, i in zip(weights, some):
                row[texts[i][0]] = STRETCH * texts[i][1]
            mean = weights @ vectors
            odds = mean @ softmax + bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            wrong = odds / odds.sum(1, keepdims=True)
            wrong[np.arange(len(some)), labels[some]] -= 1
            wrong /= len(some)
            for value, total, slope in zip(values, moved, (weights.T @ (wrong @ softmax.T), mean.T @ wrong, wrong.sum(0))):
                total += slope**2
                value -= RATE * slope / np.sqrt(total)
    vectors, softmax, bias = values
    return STRETCH * vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def model(docs: DataFrame, labels: DataFrame, learn_rows: int) -> tuple[np.ndarray, float]:
    """Learn from the labelled texts: features are made where the texts are, one task learns from them."""
    some = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(learn_rows).select("doc_id", "toxic")
    labelled = docs.join(F.broadcast(some), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [features(t) for t in batch.column(2).to_pylist()]
            raw = [pa.array([f[i].tobytes() for f in made], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *raw], ["doc_id", "toxic", "buckets", "weights"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            _, toxic, buckets, weights = (c.to_pylist() for c in batch.columns)
            marks += toxic
            texts += [(np.frombuffer(b, np.uint16), np.frombuffer(w, np.float32)) for b, w in zip(buckets, weights)]
        if texts:
            evidence, bias = learn(texts, np.array(marks, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([evidence.tobytes()]), pa.array([bias])], ["evidence", "bias"])

    made = labelled.select("doc_id", F.col("toxic").cast("int"), "text").mapInArrow(make, "doc_id long, toxic int, buckets binary, weights binary")
    learned = made.repartition(1).sortWithinPartitions("doc_id", "toxic").mapInArrow(fit, "evidence binary, bias double").first()
    return (np.frombuffer(learned["evidence"], np.float32), learned["bias"]) if learned else (np.zeros(BUCKETS, np.float32), -np.inf)


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_rows: int = LEARN_ROWS) -> DataFrame:
    """(doc_id, score): how likely each text is toxic, as ``labels`` (doc_id, toxic) marks it."""
    texts = docs.select("doc_id", "text")
    evidence, bias = model(texts, labels, learn_rows)

    def odds(words: list[bytes], n: list[int]) -> np.ndarray:
        """Log odds of texts with ``n`` words each; every different word is looked at once."""
        if not words:
            return np.full(len(n), bias)
        found = pa.array(words, pa.binary()).dictionary_encode()
        word, bucket = letter_buckets(found.dictionary.to_pylist())
        each = np.bincount(word, evidence[bucket]) / np.bincount(word)
        total = np.bincount(np.repeat(np.arange(len(n)), n), each[found.indices.to_numpy()], len(n))
        return total / np.maximum(n, 1) + bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result, words, n, held = [np.zeros(0)], [], [], 0
            for text in batch.column(1).to_pylist():
                some = split(text)
                words += some
                n.append(len(some))
                held += len(text or "")
                if held > SLICE:
                    result.append(odds(words, n))
                    words, n, held = [], [], 0
            result.append(odds(words, n))
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-np.concatenate(result)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return texts.mapInArrow(score, texts.select("doc_id").schema.add("score", "double"))
