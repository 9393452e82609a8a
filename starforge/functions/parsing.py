"""Strict text-to-value parsers built from Spark expressions.

Each parser returns null for text that is not exactly in the expected form,
never raising, so dirty rows stay in the data with a null value. All of
them run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted by the strict parsers, anchored at both ends.
DAY_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
INT_LAYOUT = r"^-?[0-9]+\z"

# The token that stands for a missing value in exported text fields.
NULL_TOKEN = "NULL"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token_to_null(c: str | Column, token: str = NULL_TOKEN) -> Column:
    """The text itself, or null where it equals the null token."""
    c = _col(c)
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def strict_day(c: str | Column) -> Column:
    """Parse exactly ``yyyy-MM-dd`` into a date; anything else gives null.

    A time part, single-digit fields or an impossible day (``2019-02-30``)
    give null.
    """
    c = _col(c)
    layout_ok = (F.length(c) == 10) & c.rlike(DAY_LAYOUT)
    return F.when(layout_ok, F.try_to_date(c, "yyyy-MM-dd"))


def strict_int(c: str | Column) -> Column:
    """Parse an optional minus sign and digits into an int; else null.

    Surrounding spaces, a plus sign, decimals and out-of-range values give
    null.
    """
    c = _col(c)
    return F.when(c.rlike(INT_LAYOUT), c.try_cast("int"))


def strict_timestamp(c: str | Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` into a timestamp without zone.

    Every field must have its full width and the date and time must exist;
    otherwise the result is null. The result does not depend on the session
    time zone.
    """
    c = _col(c)
    layout_ok = (F.length(c) == 19) & c.rlike(TIME_LAYOUT)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    built = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(layout_ok, built)


def strip_line_feeds(c: str | Column) -> Column:
    """Delete every line feed (U+000A), inserting nothing; other characters stay."""
    return F.translate(_col(c), "\n", "")
