"""Audit how much the sources of a language differ in the words they use.

Every source's share of each kept term is compared with that of every other
source, and with that of the whole language to name the terms it overuses.

Terms that all sources use equally often are interchangeable, so the
vocabulary is reordered to put them side by side: only one row for each
combination of counts remains, with the number of its terms.  A source's
counts over this order form a run-length column.  Two sources are compared by
cutting their columns at the run boundaries of both and weighing the
difference of each piece with its length.  Blocks of the vocabulary are compared in
separate tasks and summed.

All arithmetic is on whole numbers.  A share is ``1 + floor(SCALE * (n + 2) /
(N + 2 V))`` for n occurrences among N of V kept terms, and two shares p and q
differ by ``floor((p - q)^2 / (p + q))``.

Defined results: a null text, lang or source counts as an empty one; a source
without terms still gets its shares, and one whose language keeps no term
differs by 0 from the others; a source alone in its language has no pairs;
repeated rows count as documents of their own; texts of any length are read
in slices; an empty table gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.text import present, small_side
from repopulse.session import cut_lineage, shared_root

SCALE = 1_000_000_000
#: Documents a term must occur in, and terms reported for each source.
MIN_DOCS, TOP_TERMS = 10, 10
#: Different terms a task counts before it passes its counts on, and bytes of a text it splits at a time.
HELD_TERMS, SLICE = 400_000, 4 << 20
#: Rows of the reordered vocabulary that are compared in one task.
BLOCK_ROWS = 16_384
#: Letters and everything beyond ASCII make up terms; all other characters part them.
BREAKS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in lists, one for each slice of it."""
    letters = text.encode().translate(BREAKS).lower()  # of bytes, this touches ASCII only
    at = 0
    while at < len(letters):
        end = letters.find(b" ", at + SLICE)
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, and documents that hold it.

    Tasks add up what they read, so it is only added up again once all rows of
    a term are together.  Every source has a row with an empty term, so that
    sources without terms are known too.
    """

    def rows(counts: dict, held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            group = [pa.repeat(name, len(found)) for name in (lang, source)]
            numbers = [pa.array(list(c), pa.int64()) for c in (found.values(), map(held[lang, source].__getitem__, found))]
            yield pa.RecordBatch.from_arrays([*group, pa.array(list(found), pa.binary()).cast(pa.string()), *numbers], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, known = {}, {}, 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                group = lang, source
                if group not in counts:
                    counts[group], held[group] = Counter({b"": 0}), Counter({b"": 0})
                before, inside = len(counts[group]), set()
                for part in terms(text):
                    counts[group].update(part)
                    inside.update(part)
                held[group].update(inside)
                known += len(counts[group]) - before + 1
                if known > HELD_TERMS:
                    yield from rows(counts, held)
                    counts, held, known = {}, {}, 0
        if counts:
            yield from rows(counts, held)

    names = ["lang", "source", "term", "n", "docs"]
    partial = docs.select(*(present(F.col(c)).alias(c) for c in ("lang", "source", "text"))).mapInArrow(
        count, "lang string, source string, term string, n long, docs long"
    )
    return partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str) -> Column:
    """The share of ``n`` occurrences, where ``total`` is N + 2 V; decimals hold products beyond 64 bits."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10)) * cast({n} + 2 as decimal(19))) div cast({total} as decimal(19))")


def shares(n: np.ndarray, total: int) -> np.ndarray:
    """The same for an array, by long division: three digits at a time stay within 64 bits."""
    result, rest = np.zeros(len(n), np.int64), n + 2
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        result = result * 1000 + digits
    return result + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def runs(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values in a column begin."""
    return np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))


def block_differences(columns: pd.DataFrame, vocabulary: pd.DataFrame) -> pd.DataFrame:
    """(lang, source, item, value) for every two sources of a language over one block of its vocabulary.

    ``columns`` holds source and total of each source, ``vocabulary`` the
    counts by source and the number of terms that have these counts.
    """
    names = columns["source"].tolist()
    place = {s: i for i, s in enumerate(names)}
    used = vocabulary["counts"].tolist()
    counts = np.zeros((len(names), len(used)), np.int64)
    for term, row in enumerate(used):
        for c in row:
            counts[place[c["source"]], term] = c["n"]
    # ordered by one source after the other, terms that sources use equally often come to lie together
    order = np.lexsort(counts) if len(used) else np.zeros(0, np.int64)
    lengths = np.concatenate([[0], np.cumsum(vocabulary["terms"].to_numpy(np.int64)[order])])
    encoded = []
    for column, total in zip(counts[:, order], columns["total"]):
        begins = runs(column) if len(column) else np.zeros(0, np.int64)
        encoded.append((begins, shares(column[begins], total)))
    found = []
    for i, (mine, p) in enumerate(encoded):
        for j, (theirs, q) in enumerate(encoded[:i]):
            cuts = np.union1d(mine, theirs)
            pieces = np.diff(lengths[np.append(cuts, len(used))])
            f = difference(p[np.searchsorted(mine, cuts, "right") - 1], q[np.searchsorted(theirs, cuts, "right") - 1])
            found.append((names[i], names[j], int((f * pieces).sum())))
    result = pd.DataFrame(found, columns=["source", "item", "value"])
    result.insert(0, "lang", columns["lang"].iloc[0] if len(columns) else "")
    return result


def kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, n, counts): terms in enough documents of a language, with their occurrences in each source.

    The empty term of a language is kept as well and lists all its sources.
    """
    docs = F.sum("docs").over(Window.partitionBy("lang", "term"))
    by_source = F.array_sort(F.collect_list(F.struct("source", "n")))
    frequent = counts.select("lang", "source", "term", "n", docs.alias("docs")).where((F.col("docs") >= min_docs) | (F.col("term") == ""))
    return frequent.groupBy("lang", "term").agg(F.sum("n").alias("n"), by_source.alias("counts"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how much sources differ, and by which terms.

    Rows of part ``pair`` compare a source with each other source of its
    language; rows of part ``term`` name the terms it uses most above the
    language's share.
    """
    shared_root(docs.sparkSession)
    found = cut_lineage(kept_terms(term_counts(docs), min_docs))
    kept = found.where("term != ''")
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("all"))
    used = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    sources = cut_lineage(
        found.where("term = ''").select("lang", F.explode("counts.source").alias("source")).join(used, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0).select("lang", "source", (F.col("n") + 2 * F.col("v")).alias("total"), (F.col("all") + 2 * F.col("v")).alias("lang_total"))
    )
    alike = cut_lineage(kept.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms")))
    blocks = alike.groupBy("lang").agg(F.expr(f"(count(1) - 1) div {BLOCK_ROWS} + 1").alias("blocks"))
    placed = alike.join(small_side(blocks), "lang").select(F.col("lang").alias("of"), F.pmod(F.xxhash64("counts"), "blocks").alias("place"), "counts", "terms")
    columns = sources.join(blocks, "lang", "left").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"), "source", F.greatest("total", F.lit(1)).alias("total")
    )
    compared = columns.groupBy("lang", "block").cogroup(placed.groupBy("of", "place")).applyInPandas(
        block_differences, "lang string, source string, item string, value long"
    )
    once = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sides = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = once.select("lang", F.explode(sides).alias("s"), "value").select("lang", "s.source", F.lit("pair").alias("part"), "s.item", "value")

    each = kept.select("lang", "term", F.col("n").alias("all"), F.explode("counts").alias("c")).select("lang", "term", "all", "c.*")
    shared = each.join(small_side(sources), ["lang", "source"]).select("lang", "source", "term", share("n", "total").alias("p"), share("all", "lang_total").alias("q"))
    over = shared.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(best)) for part in (pairs, over)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
