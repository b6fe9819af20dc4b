"""Date column functions: strict and lenient day parsing and calendar periods.

A day is valid only when its text is exactly ``yyyy-MM-dd`` and names a real
calendar day, so ``2021-02-30``, ``2023-6-5``, a time suffix or a leading space
are all rejected. The pattern check runs before the parser, which keeps the
parser from accepting looser spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.functions.common import as_col

DAY_FORMAT = "yyyy-MM-dd"


def is_day_text(col: str | Column) -> Column:
    """True when the text has the exact ``yyyy-MM-dd`` shape (ASCII digits)."""
    c = as_col(col)
    return (F.length(c) == 10) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def parse_day(col: str | Column) -> Column:
    """Lenient parse: the date for valid ``yyyy-MM-dd`` text, else null.

    Once the shape is checked, a plain cast to date reads exactly the
    ``yyyy-MM-dd`` text and rejects days that do not exist, and it is cheaper
    than a pattern-driven parser.
    """
    c = as_col(col)
    return F.when(is_day_text(c), c.try_cast("date"))


def parse_day_strict(col: str | Column, what: str = "date") -> Column:
    """Strict parse: null stays null, any other unreadable text fails the job."""
    c = as_col(col)
    day = parse_day(c)
    return F.when(
        c.isNotNull() & day.isNull(),
        F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), c, F.lit("'"))),
    ).otherwise(day)


def require_days(df: DataFrame, col: str, what: str = "date") -> None:
    """Fails, before any row is used, when a non-null text of ``col`` is not a
    valid day. Reads only that column."""
    df.agg(F.max(parse_day_strict(col, what))).collect()


def quarter_start(col: str | Column) -> Column:
    """First day of the calendar quarter."""
    return F.trunc(as_col(col), "quarter")


def quarter_end(col: str | Column) -> Column:
    """Last day of the calendar quarter."""
    return F.last_day(F.add_months(quarter_start(col), 2))


def quarter_label(col: str | Column) -> Column:
    """Quarter as text such as ``2020Q1``."""
    c = as_col(col)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def month_start(col: str | Column) -> Column:
    """First day of the calendar month."""
    return F.trunc(as_col(col), "month")


def utc_day(col: str | Column) -> Column:
    """Day of a point in time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(col)) / 86400).cast("int"))


def quarter_index(col: str | Column) -> Column:
    """Consecutive quarter number (year * 4 + quarter - 1), for calendar offsets."""
    c = as_col(col)
    return F.year(c) * 4 + F.quarter(c) - 1


def year_range(col: str | Column, lo: int, hi: int) -> Column:
    """Half-open day range covering years ``lo`` to ``hi`` inclusive.

    Written as a range on the day rather than ``year(day)`` so that it can be
    pushed to a scan partitioned or sorted by day.
    """
    c = as_col(col)
    return (c >= F.make_date(F.lit(lo), F.lit(1), F.lit(1))) & (
        c < F.make_date(F.lit(hi + 1), F.lit(1), F.lit(1))
    )
