"""First and last rows per key by an explicit order, and top-k ranking.

Fetch rows carry their arrival order in ``(run_id, batch_pos)``; rows equal
in both are replayed copies of one row.  Taking the first or last row of a
key is a ``min``/``max`` over a struct whose leading fields are the order
columns.  That is an ordinary aggregate, so Spark combines it map-side and a
key holding a third of all rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_struct(order: Sequence[str], values: Sequence[str], name: str = "_o") -> Column:
    """A struct ``(order..., values...)`` whose natural ordering is the row order."""
    return F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], *[F.col(v) for v in values]).alias(name)


def first_last_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first_cols: Sequence[str] = (),
    last_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    first_prefix: str = "",
    last_prefix: str = "",
) -> DataFrame:
    """One row per key with the columns of its first and of its last row by ``order``.

    Values are never mixed across rows: all ``first_cols`` come from one row
    and all ``last_cols`` from one row, nulls included.
    """
    aggs: list[Column] = []
    if first_cols:
        aggs.append(F.min(order_struct(order, first_cols)).alias("_first"))
    if last_cols:
        aggs.append(F.max(order_struct(order, last_cols)).alias("_last"))
    grouped = df.groupBy(*keys).agg(*aggs, *extra_aggs)
    out = [F.col(k) for k in keys]
    out += [F.col(f"_first.{c}").alias(first_prefix + c) for c in first_cols]
    out += [F.col(f"_last.{c}").alias(last_prefix + c) for c in last_cols]
    rest = [c for c in grouped.columns if c not in ("_first", "_last") and c not in keys]
    return grouped.select(*out, *rest)


def without_copies(df: DataFrame, order: Sequence[str] = ("run_id", "batch_pos")) -> DataFrame:
    """Drop replayed copies: rows equal in the order columns are one row."""
    return df.dropDuplicates(list(order))


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None, partition: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... by ``order`` (within ``partition``) and keep the first ``k``.

    With a limit Spark plans a partial top-k per input partition before the
    exchange (WindowGroupLimit), so only ``k`` rows per partition and group
    move, even for a global ranking.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out
