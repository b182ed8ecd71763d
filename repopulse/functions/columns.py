"""Built-in column expressions for dates, durations and text.

Everything here is a plain Catalyst expression, so it runs inside whole-stage
code generation; none of it calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Text a repository gets when it has no description.
NO_DESCRIPTION = "No description"
# Name the extractor gives a commit whose author is missing.
UNKNOWN_AUTHOR = "unknown"
# Characters of a commit message kept in the staging preview.
PREVIEW_CHARS = 200


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant; the session time zone is pinned to UTC."""
    return F.to_date(col(ts))


def date_key(d: str | Column) -> Column:
    """Integer key such as 20241230 for a date."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")


def day_of_week(d: str | Column) -> Column:
    """Weekday numbered from Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(col(d)) - 1).cast("int")


def day_name(d: str | Column) -> Column:
    """English day name, right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(col(d), "EEEE"), 9, " ")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds with fractions; null when either is null."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1_000_000.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days with fractions; null when either is null."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_DAY))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_HOUR))


def first_line(text: str | Column) -> Column:
    """Text before the first line feed; a carriage return before it stays."""
    return F.substring_index(col(text), "\n", 1)


def preview(text: str | Column, chars: int = PREVIEW_CHARS) -> Column:
    """First ``chars`` code points of a text."""
    return F.left(col(text), F.lit(chars))


def char_length(text: str | Column) -> Column:
    """Length in code points; no normalisation, so a decomposed accent counts two."""
    return F.char_length(col(text)).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant or date."""
    return F.trunc(F.to_date(col(ts)), "month")


def freshness_status(age_seconds: Column, warn_days: float = 1, error_days: float = 3) -> Column:
    """pass up to ``warn_days``, warn up to ``error_days``, error beyond or when unknown."""
    return (
        F.when(age_seconds.isNull(), F.lit("error"))
        .when(age_seconds <= warn_days * SECONDS_PER_DAY, F.lit("pass"))
        .when(age_seconds <= error_days * SECONDS_PER_DAY, F.lit("warn"))
        .otherwise(F.lit("error"))
    )


def iso_instant(text: str | Column) -> Column:
    """Parse ISO-8601 text honouring ``Z`` or a ``+hh:mm`` offset; null when unparsable."""
    return F.try_to_timestamp(col(text))
