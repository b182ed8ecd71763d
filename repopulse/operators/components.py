"""Connected components of a graph given as an edge list.

Every round each node joins the neighbour (or itself) that comes first in a
pseudorandom order drawn for the round, and the nodes that joined the same one
become one node of the next, smaller graph.  At least a constant share of the
nodes disappears per round on average, so even a long chain takes a number of
rounds that grows with the logarithm of its length.  The loop ends only when
no edge is left.  Each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.session import cut_lineage, shared_root


def component_labels(edges: DataFrame, one: str, other: str) -> DataFrame:
    """(node, label) for every node that has an edge to another; the label is the least node of the component.

    ``one`` and ``other`` name the two end columns, of one type without nulls.
    """
    shared_root(edges.sparkSession)
    ends = edges.select(F.col(one).alias("v"), F.col(other).alias("w")).where("v != w")
    live = cut_lineage(ends.unionByName(ends.select(F.col("w").alias("v"), F.col("v").alias("w"))).distinct())
    found = live.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    step = 0
    while not live.isEmpty():
        step += 1
        joined = cut_lineage(
            live.groupBy("v")
            .agg(F.min(_drawn(step, F.col("w"))).alias("first"))
            .select("v", F.least(F.col("first"), _drawn(step, F.col("v")))["node"].alias("to"))
        )
        onto = joined.select(F.col("v").alias("w"), F.col("to").alias("w_to"))
        live = cut_lineage(
            live.join(joined, "v")
            .join(onto, "w")
            .where(F.col("to") != F.col("w_to"))
            .select(F.col("to").alias("v"), F.col("w_to").alias("w"))
            .distinct()
        )
        moved = found.join(joined, found["root"] == joined["v"], "left")
        found = cut_lineage(moved.select("node", F.coalesce("to", "root").alias("root")))
    least = found.groupBy("root").agg(F.min("node").alias("label"))
    return found.join(least, "root").select("node", "label")


def _drawn(step: int, node: Column) -> Column:
    """The node with its place in the order of this round in front."""
    return F.struct(F.xxhash64(F.lit(step), node).alias("place"), node.alias("node"))
