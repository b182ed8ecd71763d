"""Write tokenized documents as entropy-coded token files, and read them back.

A token file is a Parquet table of segments.  A segment holds whole documents
in ascending doc_id order and one frequency table, shared by all its blocks.
Each block is coded by itself with a range asymmetric numeral system whose
``LANES`` states take turns over the tokens, so a block is decoded many tokens
at a time, and blocks are decoded side by side.  A block carries its starting
states, which make it a checkpoint to read from, and a checksum of its tokens.

Defined results: a null or empty text becomes the end token alone; a null
doc_id comes first; rows that repeat a doc_id follow each other, ordered by
text; an empty table gives a file without segments.  Texts of any length are
kept whole: a segment ends after the document that fills it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, compress, pairwise, repeat
from operator import is_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Tokens after which a segment ends, tokens in a block, and states that take turns in a block.
SEGMENT_TOKENS, BLOCK_TOKENS, LANES = 1 << 20, 1 << 16, 256
#: Frequencies of a table add up to 2**SCALE; states stay in [LOW, LOW * 2**32).
SCALE, LOW = 20, 1 << 31
#: Distinct words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Words encoded as one text; longer texts take the tokenizer more time a word.
GROUP_WORDS = 500
TOKEN = np.dtype("<u4")

SEGMENTS = """shard int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
symbols binary, frequencies binary, blocks array<struct<n_tokens: long, states: binary, words: binary, crc32: long>>"""


class WordTokenizer:
    """Encodes texts word by word, remembering words; for tokenizers that never join across white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        mark = self.tokenizer.encode("\0", add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        self.folds_case = self.ids("Aa") == self.ids("aa")
        # lower-case ASCII words need neither normalising nor splitting, so the model alone can encode them
        self.plain_words = all(self.model_ids(w) == self.ids(w) for w in ("a", "word", "tokenization"))

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN).tobytes()

    def model_ids(self, word: str) -> bytes:
        return b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(word))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The tokens of each text as little-endian 32-bit numbers."""
        parts = []
        for text in texts:
            raw = (text or "").encode()
            # special tokens are matched before case is folded, so texts that may hold one keep their case
            parts.append((raw.lower() if self.folds_case and b"<" not in raw else raw).split())
        if len(self.known) > REMEMBERED:
            self.known = {}
        words = list(chain.from_iterable(parts))
        found = list(map(self.known.get, words))
        new = list(compress(range(len(words)), map(is_, found, repeat(None))))
        self.learn(list({words[i] for i in new}))
        for i in new:
            found[i] = self.known[words[i]]
        ends = list(accumulate(map(len, parts), initial=0))
        return [b"".join(found[a:b]) for a, b in pairwise(ends)]

    def learn(self, words: list[bytes]) -> None:
        """Encode words in groups, with a mark between them that no word holds."""
        if self.plain_words:
            simple = [w for w in words if w.isalpha() and w.islower()]
            self.known.update((w, self.model_ids(w.decode())) for w in simple)
            words = list(set(words).difference(simple))
        plain = [w for w in words if self.mark is not None and b"\0" not in w]
        self.known.update((w, self.ids(w.decode())) for w in set(words) - set(plain))
        groups = [plain[i : i + GROUP_WORDS] for i in range(0, len(plain), GROUP_WORDS)]
        joined = [b" \0 ".join(group).decode() for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, TOKEN)
            marks, raw = np.flatnonzero(ids == self.mark), ids.tobytes()
            if len(marks) == len(group) - 1:
                ends = [*(marks * TOKEN.itemsize).tolist(), len(raw)]
                starts = [0, *(end + TOKEN.itemsize for end in ends)]
                self.known.update((w, raw[a:b]) for w, a, b in zip(group, starts, ends))
            else:
                self.known.update((w, self.ids(w.decode())) for w in group)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, kept from task to task; Spark already keeps every core busy."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts, all above 0, to frequencies of at least 1 that add up to 2**SCALE."""
    scaled = 1 + counts * ((1 << SCALE) - len(counts)) // counts.sum()
    scaled[scaled.argmax()] += (1 << SCALE) - scaled.sum()
    return scaled


def encode_blocks(tokens: np.ndarray) -> dict:
    """The frequency table and coded blocks of a segment's tokens."""
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    index, counts = (np.cumsum(counts > 0) - 1)[tokens], counts[symbols]
    freq = frequencies(counts).astype(np.uint64)
    start = np.cumsum(freq) - freq
    n_blocks = -(-len(tokens) // BLOCK_TOKENS)
    steps = -(-len(tokens) // (n_blocks * LANES))
    padded = np.full(n_blocks * steps * LANES, freq.argmax())
    padded[: len(tokens)] = index
    grid = padded.reshape(n_blocks, steps, LANES)
    state = np.full((n_blocks, LANES), LOW, np.uint64)
    words = np.zeros(grid.shape, np.uint32)
    spilled = np.zeros(grid.shape, bool)
    for s in range(steps - 1, -1, -1):  # backwards, so that decoding runs forwards
        f, c = freq[grid[:, s]], start[grid[:, s]]
        full = state >= f << np.uint64(63 - SCALE)
        spilled[:, s], words[:, s] = full, state
        state = np.where(full, state >> np.uint64(32), state)
        quotient = state // f
        state = (quotient << np.uint64(SCALE)) + (state - quotient * f) + c
    size = steps * LANES
    blocks = []
    for b in range(n_blocks):
        own = tokens[b * size : (b + 1) * size]
        coded = {"states": state[b].astype("<u8").tobytes(), "words": words[b][spilled[b]].astype("<u4").tobytes()}
        blocks.append({"n_tokens": len(own), **coded, "crc32": zlib.crc32(own.astype(TOKEN).tobytes())})
    return {"symbols": symbols.astype(TOKEN).tobytes(), "frequencies": freq.astype("<u4").tobytes(), "blocks": blocks}


def decode_blocks(symbols: bytes, freqs: bytes, blocks: list[dict]) -> np.ndarray:
    """The tokens of some or all blocks of a segment; raises ValueError if one fails its checksum."""
    symbol, freq = np.frombuffer(symbols, TOKEN), np.frombuffer(freqs, "<u4").astype(np.uint64)
    start, owner = np.cumsum(freq) - freq, np.repeat(np.arange(len(freq)), freq.astype(np.int64))
    state = np.stack([np.frombuffer(b["states"], "<u8") for b in blocks]).astype(np.uint64)
    words = np.concatenate([np.frombuffer(b["words"], "<u4") for b in blocks] + [np.zeros(1, "<u4")]).astype(np.uint64)
    read = np.cumsum([0] + [len(b["words"]) // 4 for b in blocks[:-1]])
    steps = max(-(-b["n_tokens"] // LANES) for b in blocks)
    found = np.zeros((len(blocks), steps, LANES), np.int64)
    for s in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        i = found[:, s] = owner[slot]
        state = freq[i] * (state >> np.uint64(SCALE)) + slot - start[i]
        low = state < LOW
        at = np.minimum(read[:, None] + np.cumsum(low, axis=1) - 1, len(words) - 1)
        state = np.where(low, (state << np.uint64(32)) | words[at], state)
        read = read + low.sum(axis=1)
    parts = [symbol[row.reshape(-1)[: b["n_tokens"]]] for row, b in zip(found, blocks)]
    for part, b in zip(parts, blocks):
        if zlib.crc32(part.tobytes()) != b["crc32"]:
            raise ValueError("a token block fails its checksum")
    return np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Tokenize ``docs`` (doc_id, text), end each document with ``end_id``, and write token files to ``path``.

    ``definition`` is the JSON text of a tokenizer; it travels with the job,
    so workers need no file of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], TOKEN).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = word_tokenizer(shared.value), TaskContext.get().partitionId()
        ids, held, size, segment = [], [], 0, 0

        def packed() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(held), TOKEN)
            lengths = [len(d) // TOKEN.itemsize for d in held]
            row = {"shard": shard, "segment": segment, "n_tokens": len(tokens), "doc_ids": ids, "doc_tokens": lengths}
            return pa.RecordBatch.from_pylist([row | encode_blocks(tokens)], schema)

        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                some = batch.slice(begin, 256)
                for doc_id, tokens in zip(some.column(0).to_pylist(), tokenizer.encode(some.column(1).to_pylist())):
                    ids.append(doc_id)
                    held.append(tokens + end)
                    size += len(held[-1])
                    if size >= SEGMENT_TOKENS * TOKEN.itemsize:
                        yield packed()
                        ids, held, size, segment = [], [], 0, segment + 1
        if held:
            yield packed()

    block = pa.struct([("n_tokens", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
    schema = pa.schema(
        [("shard", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
        + [("doc_tokens", pa.list_(pa.int64())), ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(block))]
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: shard, segment, doc_id, their place in the segment, n_tokens and token bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                raw = decode_blocks(row["symbols"], row["frequencies"], row["blocks"]).tobytes()
                lengths = np.array(row["doc_tokens"])
                starts = np.cumsum(lengths) - lengths
                width = TOKEN.itemsize
                columns = [
                    pa.array(np.full(len(lengths), row["shard"], np.int32)),
                    pa.array(np.full(len(lengths), row["segment"], np.int32)),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts),
                    pa.array(lengths),
                    pa.array([raw[a * width : (a + n) * width] for a, n in zip(starts, lengths)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "segment", "doc_id", "place", "n_tokens", "tokens"])

    schema = "shard int, segment int, doc_id long, place long, n_tokens long, tokens binary"
    return spark.read.schema(SEGMENTS).parquet(path).mapInArrow(decode, schema)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """(shard, segment, start): how many tokens stand before each segment in the whole set of files."""
    sizes = spark.read.schema(SEGMENTS).parquet(path).select("shard", "segment", "n_tokens")
    def before(w: WindowSpec) -> Column:
        return F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    inside = sizes.select("shard", "segment", before(Window.partitionBy("shard").orderBy("segment")).alias("inside"))
    return inside.join(shards, "shard").select("shard", "segment", (F.col("shard_start") + F.col("inside")).alias("start"))


def token_digest(docs: DataFrame, path: str, definition: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files and return, read back from them, where each document starts, its length and checksum."""
    spark = docs.sparkSession
    write_token_files(docs, path, definition, end_id)
    read = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    placed = read.join(segment_starts(spark, path), ["shard", "segment"])
    return placed.select("doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
