"""Quality rules applied as a short-circuit cascade.

Every rule is a condition under which a document is rejected.  A document is
kept when no rule rejects it, so the order of the rules never changes the
result, only the work: a document stops at the first rule that rejects it.
The cascade times each rule and counts its rejections on a bounded sample,
then runs the rules with most rejections per second first.

Defined results: a null or empty text has no words and is rejected for being
short; repeated rows are judged alike; an empty table gives an empty table;
other columns of the input pass through untouched, whatever their names.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.text import WORD, let, present, without, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Rows the order of the rules is estimated on; more rows only sharpen the estimate.
SAMPLE_ROWS = 1000


class Rule(NamedTuple):
    """A document is rejected where ``rejects`` is true."""

    name: str
    rejects: Column


def repeated_window_words(w: Column, width: int = 3) -> Column:
    """Of an array of words, those in a window of ``width`` words found twice or more, the first one included."""

    def windows(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.size(w) - (width - 1))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *(w[i + k] for k in range(1, width))))

    def covered(places: Column) -> Column:
        # places are the ascending starts of repeated windows; each adds the words the one before did not cover
        new = F.transform(places, lambda at, k: F.when(k == 0, width).otherwise(F.least(F.lit(width), at - places[k - 1])))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, k: ((k > 0) & (F.get(ordered, k - 1)["h"] == x["h"])) | (F.get(ordered, k + 1)["h"] == x["h"]),
        )
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        found = let(let(ordered, repeated), covered)
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(found)

    return F.when(F.size(w) < width, 0).otherwise(let(windows(w), count)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the text."""
    lines = F.filter(F.split(present(text), "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def symbols(text: Column) -> Column:
    """Characters of ``SYMBOLS``; texts without any, the most, are only scanned."""
    held = F.length(text) - F.length(without(text, SYMBOLS))
    return F.when(text.rlike(f"[{SYMBOLS}]"), held).otherwise(0).cast("long")


def measures(text: Column, w: Column) -> dict[str, Column]:
    """What the rules count in a text and its words ``w``, by name."""
    return {
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": symbols(present(text)),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_window_words(w),
    }


def base_rules(m: dict[str, Column]) -> list[Rule]:
    """The two rules no document may break: enough words, and not mostly repeated ones."""
    return [
        Rule("few_words", m["n_words"] < MIN_WORDS),
        Rule("repeated_words", 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]),
    ]


def prose_rules(text: Column, m: dict[str, Column]) -> list[Rule]:
    """Rules that tell prose in any language from markup, tables, shouting and number lists."""
    whole = present(text)
    return [
        Rule("symbols", 10 * m["n_symbols"] > m["n_words"]),
        Rule("word_length", (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
        Rule("repeated_lines", 2 * m["n_dup_lines"] > F.size(F.split(whole, "\n"))),
        Rule("capitals", 2 * F.regexp_count(whole, F.lit(r"\p{Lu}")) > m["word_chars"]),
        Rule("exclamations", whole.contains("!") & (5 * (F.length(whole) - F.length(without(whole, "!"))) > m["n_words"])),
        Rule("digits", whole.rlike("[0-9]") & (2 * F.regexp_count(whole, F.lit("[0-9]")) > m["word_chars"])),
    ]


def cascade_order(sample: DataFrame, rules: list[Rule]) -> list[str]:
    """Names of the rules by falling rejections per second, each measured alone on ``sample``."""
    held = sample.persist()
    try:
        held.count()
        scored = []
        for rule in rules:
            start = time.perf_counter()
            rejected = held.select(F.count(F.when(rule.rejects, 1))).first()[0]
            scored.append((rejected / max(time.perf_counter() - start, 1e-6), rule.name))
    finally:
        held.unpersist()
    return [name for _, name in sorted(scored, key=lambda x: -x[0])]


def passes(rules: list[Rule], order: list[str]) -> Column:
    """True where no rule rejects; a rule is only evaluated where those before it in ``order`` let the text pass."""
    verdict = F.lit(True)
    for rule in sorted(rules, key=lambda r: order.index(r.name), reverse=True):
        verdict = F.when(rule.rejects, False).otherwise(verdict)
    return verdict


def all_rules(text: Column, m: dict[str, Column]) -> list[Rule]:
    return base_rules(m) + prose_rules(text, m)


def keep_good(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that pass every rule, with their columns as they came.

    Texts are cut into words once; a measure is taken only when a rule that
    needs it has its turn.
    """
    whole = F.col(text)
    sample = docs.select(whole.alias("text"), words(whole).alias("words")).limit(sample_rows)
    order = cascade_order(sample, all_rules(F.col("text"), measures(F.col("text"), F.col("words"))))
    return docs.where(let(words(whole), lambda w: passes(all_rules(whole, measures(whole, w)), order)))


def quality_verdicts(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per document, its counts, whether it breaks a base rule, and whether the cascade keeps it."""
    text = F.col("text")

    def counts(w: Column) -> Column:
        return F.struct(*(c.alias(name) for name, c in measures(text, w).items()))

    measured = docs.select("doc_id", "text", let(words(text), counts).alias("counts")).select("doc_id", "text", "counts.*")
    m = {name: F.col(name) for name in measured.columns[2:]}
    few, repeated = base_rules(m)
    verdict = passes(all_rules(text, m), cascade_order(measured.limit(sample_rows), all_rules(text, m)))
    return measured.select("doc_id", *m, (few.rejects | repeated.rejects).alias("base_failed"), verdict.alias("kept"))
