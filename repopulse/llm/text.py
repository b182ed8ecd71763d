"""Column helpers shared by the text operators.

A word is a maximal run of characters other than the six ASCII white-space
characters.  A null text holds no word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def present(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def count_words(text: Column) -> Column:
    return F.regexp_count(present(text), F.lit(WORD)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order, as an array."""
    return F.filter(F.split(present(text), GAP), lambda w: w != "")


def without(text: Column, characters: str) -> Column:
    """``text`` with every occurrence of the given characters removed."""
    return F.translate(text, characters, "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all other characters stay."""
    return F.translate(text, UPPER, LOWER)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small_side(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df``, written before and of a few numbers a row, marked for broadcast if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df
