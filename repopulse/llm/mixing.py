"""Mix the sources of a corpus to target weights by packed blocks.

The words of each source form one stream, packed into blocks of
``BLOCK_WORDS``.  A source fills as many output slots as its target needs.
Each slot draws the output shard it lands in, so the source counts of a shard
are a multinomial draw with the target weights, while the totals over all
shards meet the targets to the word.  A pseudorandom permutation per source
maps slots to block indices, and slots and blocks are joined by that index.
A source below its target repeats: every block is used once before any is
used again.

Targets share the size of the whole corpus by weight.  None exceeds
``MAX_REPEATS`` times its source; what lies above is shared again among the
others, so no document is taken more than ``MAX_REPEATS`` times either.

Defined results: a null or empty text has size 0 and is never taken; a null
source is a source of its own, ordered last; rows that repeat a doc_id, or
a whole row, are documents of their own; an empty table gives an empty mix.
The draws hash the seed with stable numbers, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from repopulse.llm.text import GAP, WORD, count_words, free_name, let
from repopulse.session import cut_lineage, shared_root

BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
MAX_REPEATS = 3
#: Documents that are laid out together; a source with more is laid out in parts.
CHUNK_ROWS = 20_000
ROUNDS = 24


def source_targets(sizes: DataFrame, cycle: tuple[int, ...], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add source_no and target to one row per source (source, source_size).

    Sources take the weights of ``cycle`` in order of their names.  The fair
    level is the greatest of the levels that come out when the sources that
    reach their limit first are taken as full: any other choice of full
    sources leaves less for the rest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    no = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (no % len(cycle) + 1).cast("int"))
    weighed = sizes.select("source", "source_size", no.alias("source_no"), weight.alias("weight")).withColumn(
        "limit", (max_repeats * F.col("source_size")).cast("double")
    )
    first_full = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    full = total_before("limit", first_full)
    open_weight = F.sum("weight").over(first_full.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def permuted(index: Column, n: Column, *key: Column | int) -> Column:
    """Where a pseudorandom permutation of 0..n-1, chosen by ``key``, sends ``index``.

    Every round pairs the numbers up by a drawn sum, and each pair draws
    whether its two numbers trade places.
    """
    seeds = [F.lit(k) if isinstance(k, int) else k for k in key]

    def trade(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(i, *seeds), n) - x, n)
        return let(partner, lambda p: F.when(F.xxhash64(F.greatest(x, p), i, *seeds) % 2 == 0, x).otherwise(p))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), trade)


def total_before(column: str, order: WindowSpec) -> Column:
    """Sum of ``column`` over the rows before this one."""
    return F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def laid_out(docs: DataFrame, cycle: tuple[int, ...], max_repeats: int) -> tuple[DataFrame, DataFrame]:
    """Every document with where it starts in its source's stream, and the sources with their targets."""
    chunks = max(1, -(-docs.count() // CHUNK_ROWS))
    sized = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    parts = sized.groupBy("source", "chunk").agg(F.sum("size").alias("part_size"))
    sources = cut_lineage(source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), cycle, max_repeats))
    offsets = parts.withColumn("offset", total_before("part_size", Window.partitionBy("source").orderBy("chunk")))
    same_source = offsets["source"].eqNullSafe(sources["source"])
    parts = offsets.join(sources, same_source).select(
        offsets["source"].alias("of"), F.col("chunk").alias("part"), "offset", "source_no", "source_size", "target"
    )
    order = Window.partitionBy("source", "chunk").orderBy("doc_id", "row_hash", "size")
    placed = sized.withColumns({"row": F.row_number().over(order), "start": total_before("size", order)})
    same_part = placed["source"].eqNullSafe(parts["of"]) & (placed["chunk"] == parts["part"])
    placed = placed.join(parts, same_part).withColumn("start", F.col("start") + F.col("offset"))
    return placed.drop("of", "part", "offset"), sources


def filled_slots(sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """One row per output slot: its source, the block it takes, how many of its words, and its shard."""
    wanted = sources.where("source_size > 0 and target > 0").selectExpr(
        "source_no", "source_size", f"(source_size - 1) div {block_words} as last", "cast(round(target) as bigint) as quota"
    )
    passes = F.sequence(F.lit(0), F.expr("(quota - 1) div source_size").cast("int"))
    words = F.least(F.col("source_size"), F.col("quota") - F.col("pass") * F.col("source_size"))
    per_pass = wanted.where("quota > 0").withColumn("pass", F.explode(passes)).withColumn("words", words)
    per_pass = per_pass.withColumn("top", F.expr(f"(words - 1) div {block_words}"))
    groups = per_pass.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"top div {SHARD_SLOTS}"))))
    # the groups are few rows but make many slots, so their number of tasks is set by hand
    all_slots = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0] / block_words
    spread = groups.repartition(1 + int(all_slots / SHARD_SLOTS / 4), "source_no", "pass", "group")
    in_group = F.sequence(F.col("group") * SHARD_SLOTS, F.least(F.col("top"), (F.col("group") + 1) * SHARD_SLOTS - 1))
    slots = spread.withColumn("slot", F.explode(in_group))
    # the last block of a source may be short, so it stays last and every slot before it is full
    block = F.when(F.col("slot") == F.col("last"), F.col("last")).otherwise(
        permuted(F.col("slot"), F.greatest(F.col("last"), F.lit(1)), F.col("source_no"), seed)
    )
    shards = max(1, round(all_slots / SHARD_SLOTS))
    return slots.select(
        "source_no",
        "pass",
        block.alias("block"),
        F.least(F.lit(block_words), F.col("words") - F.col("slot") * block_words).alias("slot_words"),
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "pass", "slot"), F.lit(shards)).alias("shard"),
    )


def mix(
    docs: DataFrame,
    cycle: tuple[int, ...],
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """What the mix takes of every document.

    ``docs`` has doc_id, source, row_hash and size.  The result holds a row
    per document and slot that takes words of it (one row with nulls for a
    document that is left out): the pass, the shard, the first word taken
    (from 0) and the number of words taken.
    """
    placed, sources = laid_out(docs, cycle, max_repeats)
    blocks = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + greatest(size, 1) - 1) div {block_words}"))
    pieces = placed.withColumn("block", F.explode(blocks))
    slots = filled_slots(sources, block_words, seed)
    # both sides grow with the corpus, so the slots must not be broadcast however small they look before they are made
    taken = pieces.where("size > 0").join(slots.hint("merge"), ["source_no", "block"], "left")
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.coalesce("slot_words", F.lit(0)))
    taken = taken.withColumns({"first": first - F.col("start"), "n_taken": F.greatest(end - first, F.lit(0))})
    columns = ["doc_id", "source", "row_hash", "row", "chunk", "size", "source_size", "target", "pass", "shard", "first", "n_taken"]
    left_out = placed.where("size = 0").withColumns(
        {"pass": F.lit(None).cast("int"), "shard": F.lit(None).cast("long"), "first": F.lit(None).cast("long"), "n_taken": F.lit(0).cast("long")}
    )
    return taken.select(columns).unionByName(left_out.select(columns))


def sized_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, source, a hash of the whole row and the number of words, written once so that texts are read once."""
    shared_root(docs.sparkSession)
    return cut_lineage(docs.select("doc_id", "source", row_hash(docs).alias("row_hash"), count_words(F.col(text)).alias("size")))


def row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(*(F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith(("map", "variant", "array", "struct"))))


def mix_amounts(docs: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """Per document, its size, its source's size and target, and how many words the mix takes of it."""
    taken = mix(sized_documents(docs), cycle)
    per_row = taken.groupBy("chunk", "source", "row", "doc_id", "size", "source_size", "target")
    return per_row.agg(F.coalesce(F.sum("n_taken"), F.lit(0)).alias("taken")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mixed_documents(docs: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document has a row for each pass that takes words of it.  Nearly all
    rows hold the whole text; the last pass of a source may take parts.
    """
    hashed, taken, of, of_row = (free_name(docs, name) for name in ("row_hash", "taken", "of", "of_row"))
    ranges = (
        mix(sized_documents(docs), cycle)
        .where("n_taken > 0")
        .groupBy("chunk", "source", "row", "doc_id", "row_hash", "size", "pass")
        .agg(F.sort_array(F.collect_list(F.struct("first", "n_taken"))).alias("ranges"), F.sum("n_taken").alias("words"))
        .select(F.col("doc_id").alias(of), F.col("row_hash").alias(of_row), F.struct("size", "words", "ranges").alias(taken))
    )
    # rows equal in every column are interchangeable, so one of them serves all
    rows = docs.withColumn(hashed, row_hash(docs)).dropDuplicates(["doc_id", hashed])
    joined = rows.join(ranges, rows["doc_id"].eqNullSafe(ranges[of]) & (rows[hashed] == ranges[of_row]))
    pieces = F.regexp_extract_all("text", F.lit(f"{WORD}(?:{GAP})?"), 0)
    part = let(
        pieces,
        lambda p: F.array_join(
            F.flatten(F.transform(F.col(taken)["ranges"], lambda r: F.slice(p, (r["first"] + 1).cast("int"), r["n_taken"].cast("int")))), ""
        ),
    )
    whole = F.col(taken)["words"] == F.col(taken)["size"]
    return joined.withColumn("text", F.when(whole, F.col("text")).otherwise(part)).select(docs.columns)
