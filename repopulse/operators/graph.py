"""Graph algorithms on the repository graph linked through shared authors.

Two repository names are linked when one author committed to both.  The
graph is never materialised as name pairs: one busy author would emit the
square of their repository count.  Both algorithms work on the bipartite
edge list ``(author, repo)`` instead, whose size is linear in the data:

* connected components contract the edge list until no edge is left
  (:mod:`repopulse.operators.components`);
* weighted PageRank, with weight = number of shared authors, factors the
  transfer through authors: the mass repository j receives is
  ``sum over its authors a of (T_a - x_j)``, where ``x_i = s_i / W_i`` and
  ``T_a`` sums ``x_i`` over the repositories of ``a``.

For PageRank the edge list is partitioned once by repository and once by
author and kept cached with that partitioning, so rounds never move edges,
only per-author and per-repository partial results.  The per-round state is
checkpointed in the shared folder, so plans stay small and a lost executor
costs at most one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import columns as C
from repopulse.operators.components import component_labels
from repopulse.operators.ranking import global_rank
from repopulse.session import cut_lineage, shared_root

DAMPING = 0.85
TOLERANCE = 1e-12
MAX_ROUNDS = 500


def author_repo_edges(*commit_tables: DataFrame) -> DataFrame:
    """Distinct (author, repo) pairs of named authors, placeholder excluded."""
    parts = [
        t.select(F.col("author_name").alias("author"), F.col("repo_name").alias("repo"))
        for t in commit_tables
    ]
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    return edges.where(
        F.col("author").isNotNull() & (F.col("author") != C.UNKNOWN_AUTHOR) & F.col("repo").isNotNull()
    ).distinct()


def repo_nodes(*commit_tables: DataFrame) -> DataFrame:
    parts = [t.select(F.col("repo_name").alias("repo")) for t in commit_tables]
    nodes = parts[0]
    for p in parts[1:]:
        nodes = nodes.unionByName(p)
    return nodes.where(F.col("repo").isNotNull()).distinct()


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _held(df: DataFrame) -> DataFrame:
    """Keep a hash-partitioned edge list in memory (spilling to disk) for all rounds.

    Unlike a checkpoint, a cached plan keeps its partitioning, so every
    round joins against it without moving the edges again; a lost block is
    rebuilt from the short lineage of the edge list.
    """
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.count()
    return held


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every repository with the least repository name of its component.

    Authors and repositories are the nodes of one graph, so a busy author
    adds an edge per repository and never a pair of repositories.
    """
    ends = edges.select(F.concat(F.lit("a"), "author").alias("author"), F.concat(F.lit("r"), "repo").alias("repo"))
    labels = component_labels(ends, "author", "repo").where(F.col("node").startswith("r"))
    linked = labels.select(F.col("node").alias("key"), "label")
    keyed = nodes.select("repo", F.concat(F.lit("r"), "repo").alias("key"))
    placed = keyed.join(linked, "key", "left").select("repo", F.coalesce("label", "key").alias("label"))
    parts = placed.groupBy("label").agg(F.min("repo").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return placed.join(parts, "label").select(F.col("repo").alias("repo_name"), "component", "component_size")


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """PageRank where a repository passes its score to others in proportion to shared authors.

    A repository sharing no author with another spreads its score evenly
    over all nodes.  Iterates until the L1 change of the scores is below
    ``tolerance``, and raises an error if it has not settled after
    ``max_rounds``; the change shrinks by at least the damping factor each
    round, so that many rounds never happen with a damping well below 1.
    The edges are partitioned once by repository and once by author, and the scores stay
    partitioned by repository, so rounds move only partial sums.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    parts = _partitions(nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "repo_name string, score double")
    degree = edges.groupBy("author").agg(F.count(F.lit(1)).alias("deg"))
    weighted = edges.join(degree, "author")
    by_repo = _held(weighted.select("repo", "author").repartition(parts, "repo"))
    by_author = _held(weighted.select("author", "repo").repartition(parts, "author"))
    out_weight = weighted.groupBy("repo").agg(F.sum(F.col("deg") - 1).alias("W"), F.count(F.lit(1)).alias("authors"))
    base = nodes.join(out_weight, "repo", "left").select(
        "repo", F.coalesce("W", F.lit(0)).cast("double").alias("W"), F.coalesce("authors", F.lit(0)).alias("authors")
    )
    scores = cut_lineage(base.withColumn("s", F.lit(1.0 / n)))
    share = F.when(F.col("W") > 0, F.col("s") / F.col("W")).otherwise(F.lit(0.0))
    for _ in range(max_rounds):
        x = scores.select("repo", share.alias("x"))
        per_author = by_repo.join(x, "repo").groupBy("author").agg(F.sum("x").alias("T"))
        gathered = by_author.join(per_author, "author").groupBy("repo").agg(F.sum("T").alias("sumT"))
        dangling = scores.where(F.col("W") == 0).agg(F.coalesce(F.sum("s"), F.lit(0.0))).scalar()
        new = scores.join(gathered, "repo", "left").select(
            "repo",
            "W",
            "authors",
            "s",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping)
                * (F.coalesce(F.col("sumT"), F.lit(0.0)) - F.col("authors") * share + dangling / F.lit(float(n)))
            ).alias("s_new"),
        )
        new = cut_lineage(new)
        change = new.agg(F.sum(F.abs(F.col("s_new") - F.col("s")))).first()[0]
        scores = new.select("repo", "W", "authors", F.col("s_new").alias("s"))
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {max_rounds} rounds")
    by_repo.unpersist()
    by_author.unpersist()
    return scores.select(F.col("repo").alias("repo_name"), F.col("s").alias("score"))


def rank_by_score(scores: DataFrame) -> DataFrame:
    """Rank 1 for the highest score, ties by name; a range-partitioned sort, not one task."""
    return global_rank(scores, [F.col("score").desc(), F.col("repo_name").asc()], "rank")
