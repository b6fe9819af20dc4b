"""Numeric column functions: reading numbers from text, rounding and formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from portflow.functions.common import as_col
from portflow.functions.text import strip_outer

# Texts that fit an exact type with room for their sum.
_EXACT_TEXT = r"^[+-]?[0-9]{1,28}(\.[0-9]{1,6})?$"
_EXACT = "decimal(34,6)"


def is_plain_decimal(col: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number: an optional sign,
    digits, and optionally a point followed by digits. ``..``, empty text and
    thousands separators are not numbers."""
    return F.coalesce(strip_outer(col).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), F.lit(False))


def plain_decimal(col: str | Column) -> Column:
    """The number in the text when it is a plain decimal, else null."""
    return F.when(is_plain_decimal(col), strip_outer(col).try_cast("double"))


def sum_plain(col: str | Column) -> Column:
    """Sum of the plain decimals among the texts, null when there is none.

    Numbers of up to 28 digits before the point and six after it are added
    exactly, so that equal sums are equal whatever the order of addition; all
    others are added as doubles.
    """
    c = strip_outer(col)
    fits = c.rlike(_EXACT_TEXT)
    exact = F.sum(F.when(fits, c.try_cast(_EXACT))).cast("double")
    rest = F.sum(F.when(~fits, plain_decimal(col)))
    return F.when(exact.isNotNull() | rest.isNotNull(), F.coalesce(exact, F.lit(0.0)) + F.coalesce(rest, F.lit(0.0)))


def zero_if_null(col: str | Column) -> Column:
    """Null becomes 0 so that the value is usable in sums."""
    return F.coalesce(as_col(col), F.lit(0))


def numeric_or_zero(col: str | Column) -> Column:
    """Any readable number (NaN excluded) as a double, else 0."""
    d = as_col(col).cast("string").try_cast("double")
    return F.coalesce(F.nanvl(d, F.lit(None).cast("double")), F.lit(0.0))


def pct_change(value: Column, base: Column) -> Column:
    """``(value / base - 1) * 100``; null when the base is null or 0."""
    return (F.try_divide(value.cast("double"), F.nullif(base.cast("double"), F.lit(0.0))) - 1) * 100


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when ``den`` is null or 0."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def round_half_up(col: str | Column, digits: int = 0) -> Column:
    """Rounds half towards positive infinity, keeping a double result."""
    scale = float(10**digits)
    return F.floor(as_col(col) * scale + 0.5) / F.lit(scale)


def format_count(col: str | Column) -> Column:
    """Whole number with ',' between groups of three digits."""
    return F.format_number(as_col(col).cast("long"), 0)


def format_fixed(col: str | Column, digits: int = 1) -> Column:
    """Number with a fixed count of decimals; null stays null."""
    c = as_col(col)
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}f", c))


def mercator_x(lon: str | Column) -> Column:
    """Mercator x on the unit sphere: longitude in radians."""
    return F.radians(as_col(lon))


def mercator_y(lat: str | Column) -> Column:
    """Mercator y on the unit sphere: ln(tan(pi/4 + latitude/2))."""
    return F.log(F.tan(F.lit(math.pi / 4) + F.radians(as_col(lat)) / 2))


def sqrt_scale(value: Column, max_value: Column, lo: float, hi: float) -> Column:
    """``lo + (hi - lo) * sqrt(value / max)`` with a domain starting at 0.

    ``lo`` when the maximum is 0; null for a negative value.
    """
    v = value.cast("double")
    return (
        F.when(v < 0, F.lit(None).cast("double"))
        .when(max_value == 0, F.lit(float(lo)))
        .otherwise(F.lit(float(lo)) + F.lit(float(hi - lo)) * F.sqrt(v / max_value.cast("double")))
    )
