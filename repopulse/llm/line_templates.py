"""Drop lines that follow a template recurring across documents.

Lines are parsed by a tree of fixed depth: the first level is the number of
tokens, the next ones are the leading tokens, with tokens that hold a digit
taken as variable.  In a leaf that enough documents reach, a token stays part
of a line's template if enough documents have it at that place, and becomes a
variable field otherwise.  A line is dropped when enough documents hold its
template and at least half of the template's tokens are fixed.

Defined results: a null text stays null and an empty one empty; lines without
a word are never dropped; documents are told apart by doc_id, so repeated rows
count once and are cleaned alike, and rows without a doc_id count as one
document; an empty table gives an empty result.  Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.text import WORD, free_name, let, present, small_side
from repopulse.session import cut_lineage, shared_root

#: Documents that make a template recurring, and leading tokens that the tree branches on.
MIN_DOCS, LEADING = 20, 3
FIELD = "<*>"


def leaf(line: Column) -> Column:
    """The place of a line in the tree, as a hash of its branch."""

    def branch(tokens: Column) -> Column:
        leading = [F.get(tokens, F.lit(i)) for i in range(LEADING)]
        return F.xxhash64(F.size(tokens), *(generalised(t) for t in leading))

    return let(F.split(line, " "), branch)


def generalised(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), FIELD).otherwise(token)


def worded_lines(text: Column) -> Column:
    """The different lines of a text that hold a word."""
    return F.array_distinct(F.filter(F.split(present(text), "\n"), lambda line: line.rlike(WORD)))


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """Hashes of the lines whose template recurs, and (doc_id, line) for all lines in busy leaves."""
    shared_root(docs.sparkSession)
    leaves = docs.select(F.explode(F.array_distinct(F.transform(worded_lines(F.col("text")), leaf))).alias("leaf"))
    busy = cut_lineage(leaves.groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf"))
    lines = docs.select("doc_id", F.explode(worded_lines(F.col("text"))).alias("words")).withColumn("leaf", leaf(F.col("words")))
    held = cut_lineage(lines.join(small_side(busy), "leaf").withColumn("line", F.xxhash64("words")).distinct())

    distinct = held.groupBy("leaf", "line").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"))
    tokens = distinct.select("leaf", "line", "n", F.posexplode(F.split("words", " ")).alias("at", "token")).withColumn(
        "token", generalised(F.col("token"))
    )
    fixed = tokens.where(F.col("token") != FIELD).groupBy("leaf", "at", "token").agg(F.sum("n").alias("docs"))
    fixed = fixed.where(F.col("docs") >= min_docs).select("leaf", "at", "token", F.lit(True).alias("fixed"))
    marked = tokens.join(fixed, ["leaf", "at", "token"], "left")
    template = F.sort_array(F.collect_list(F.struct("at", F.when(F.col("fixed"), F.col("token")).otherwise(FIELD).alias("token"))))
    templates = (
        marked.groupBy("leaf", "line")
        .agg(F.xxhash64(template).alias("template"), F.count("fixed").alias("n_fixed"), F.count(F.lit(1)).alias("n_tokens"))
        .where("2 * n_fixed >= n_tokens")
        .select("line", F.xxhash64("leaf", "template").alias("template"))
    )
    of_line = cut_lineage(templates)
    pairs = held.select("doc_id", "line")
    in_docs = pairs.join(small_side(of_line), "line").select("template", "doc_id").distinct().groupBy("template").count()
    recurring = in_docs.where(F.col("count") >= min_docs)
    return cut_lineage(of_line.join(recurring, "template").select("line").distinct()), pairs


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, dropped: str = "n_dropped") -> DataFrame:
    """``docs`` without the lines whose template recurs, and how many lines each text lost."""
    recurring, pairs = recurring_lines(docs.select("doc_id", "text"), min_docs)
    drops, of = free_name(docs, "drops"), free_name(docs, "of")
    found = pairs.join(small_side(recurring), "line").groupBy(F.col("doc_id").alias(of)).agg(F.collect_set("line").alias(drops))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found[of]), "left")

    def cleaned(lines: Column) -> Column:
        kept = F.filter(lines, lambda line: ~F.array_contains(F.col(drops), F.xxhash64(line)))
        return let(kept, lambda k: F.struct(F.array_join(k, "\n").alias("text"), (F.size(lines) - F.size(k)).alias("n")))

    as_it_was = F.struct(F.col("text").alias("text"), F.lit(0).alias("n"))
    result = F.when(F.col(drops).isNull(), as_it_was).otherwise(let(F.split("text", "\n"), cleaned))
    columns = [F.col(drops)["text"].alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return joined.withColumn(drops, result).select(*columns, F.col(drops)["n"].alias(free_name(docs, dropped)))
