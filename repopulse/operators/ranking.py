"""Exact ranks and percentiles that never put one group on one task.

A group may hold a third of all rows.  Instead of sorting each group inside
one window partition, rows are range-partitioned on ``(group..., value)``,
so a large group spans many partitions of bounded size.  Each partition
counts its rows per group; a small table of those counts (one row per
partition and group present in it) gives every partition its offset within
the group, and rows are numbered locally.  The partitioned data is
checkpointed first so that partition numbers stay fixed if a task reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import cut_lineage, shared_root


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (groups may be null)."""
    if not keys:
        raise ValueError("join_on needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def cumulative_before(df: DataFrame, groups: Sequence[str], order: Sequence[Column], weight: str, name: str = "_before") -> DataFrame:
    """Add the sum of ``weight`` over the rows that precede each row in its group."""
    shared_root(df.sparkSession)
    parts = cut_lineage(
        df.repartitionByRange(*[F.col(g) for g in groups], *order).withColumn("_pid", F.spark_partition_id())
    )
    per_part = parts.groupBy("_pid", *groups).agg(F.sum(weight).alias("_part_w"))
    earlier_parts = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", *groups, F.coalesce(F.sum("_part_w").over(earlier_parts), F.lit(0)).alias("_off"))
    earlier_rows = Window.partitionBy("_pid", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn("_loc", F.coalesce(F.sum(weight).over(earlier_rows), F.lit(0)))
    out = join_on(local, offsets, ["_pid", *groups]).withColumn(name, F.col("_off") + F.col("_loc"))
    return out.drop("_pid", "_off", "_loc")


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order``, ties broken by the order columns only."""
    cols = df.columns
    ranked = cumulative_before(df.withColumn("_one", F.lit(1)), [], order, "_one", "_before")
    return ranked.select(*cols, (F.col("_before") + 1).cast("long").alias(name))


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Continuous percentiles per group: position p*(n-1) in sorted order, interpolated.

    Equal values are first counted per group (map-side), then ranked with
    :func:`cumulative_before`; only the rows holding the needed positions
    reach the final step.  Returns the groups and one column ``p_<i>`` per
    probability.
    """
    vals = df.where(F.col(value).isNotNull())
    counted = vals.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    before = cumulative_before(counted, groups, [F.col(value)], "_c", "_b")
    sizes = counted.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    targets = sizes.select(
        *groups,
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])).alias("_t"),
        "_n",
    ).select(*groups, "_t.i", "_t.p", (F.col("_t.p") * (F.col("_n") - 1)).alias("_pos"))
    targets = targets.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    hit = join_on(before, targets, list(groups)).where(
        ((F.col("_lo") >= F.col("_b")) & (F.col("_lo") < F.col("_b") + F.col("_c")))
        | ((F.col("_hi") >= F.col("_b")) & (F.col("_hi") < F.col("_b") + F.col("_c")))
    )
    at = hit.select(
        *groups, "i", "_pos", "_lo", "_hi",
        F.when((F.col("_lo") >= F.col("_b")) & (F.col("_lo") < F.col("_b") + F.col("_c")), F.col(value)).alias("_vlo"),
        F.when((F.col("_hi") >= F.col("_b")) & (F.col("_hi") < F.col("_b") + F.col("_c")), F.col(value)).alias("_vhi"),
    )
    per_target = at.groupBy(*groups, "i", "_pos", "_lo").agg(F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"))
    interp = per_target.select(
        *groups, "i", (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("_q")
    )
    wide = interp.groupBy(*groups).agg(*[F.max(F.when(F.col("i") == i, F.col("_q"))).alias(f"p_{i}") for i in range(len(probs))])
    return wide
