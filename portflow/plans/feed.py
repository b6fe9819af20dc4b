"""Shared preparation of the arrivals feed and its dimensions.

The feed arrives as text: a day is usable only when its text is exactly
``yyyy-MM-dd`` naming a real day; counts may be null and then add 0;
entry-point names match the entry-point table exactly; country codes match
after outer white space is removed and letters are upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.functions.dates import parse_day
from portflow.functions.numbers import zero_if_null
from portflow.functions.text import is_alpha3, normalize_key, title_word
from portflow.operators.joins import bounded_broadcast


def with_day(arrivals: DataFrame) -> DataFrame:
    """Adds ``day`` (null when the date text is unusable) and its ``year``."""
    day = parse_day("date")
    return arrivals.withColumn("day", day).withColumn("year", F.year("day"))


def dated(arrivals: DataFrame) -> DataFrame:
    """Rows with a usable day, with ``day`` and ``year`` added."""
    return with_day(arrivals.where(F.col("date").isNotNull())).where(F.col("day").isNotNull())


def in_years(arrivals: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows whose usable day falls in years ``lo`` to ``hi`` inclusive.

    A valid ``yyyy-MM-dd`` text of those years sorts between ``lo-01-01`` and
    ``hi-12-31``, so that text range is added first: it is a necessary
    condition that Parquet can use to skip row groups.
    """
    pre = arrivals.where(
        (F.col("date") >= F.lit(f"{lo:04d}-01-01")) & (F.col("date") <= F.lit(f"{hi:04d}-12-31"))
    )
    return dated(pre).where(F.col("year").between(lo, hi))


def sum0(col: str | Column) -> Column:
    """Sum in which a null adds 0 and an all-null group gives 0."""
    c = F.col(col) if isinstance(col, str) else col
    return zero_if_null(F.sum(c))


def clean_country(col: str = "country") -> Column:
    """Country code with outer white space removed and upper-cased."""
    return normalize_key(col)


def valid_reason() -> Column:
    """The first validation check a feed row fails, or null when it is valid.

    Checks in order: a usable day, a non-null entry point, a country code that
    cleans to three letters A-Z, and a non-null, non-negative count.
    """
    # Most codes are three plain letters and need no cleaning to be judged.
    coded = F.when(F.col("country").rlike("^[A-Za-z]{3}$"), F.lit(True)).otherwise(is_alpha3(clean_country()))
    return (
        F.when(parse_day("date").isNull(), F.lit("bad_date"))
        .when(F.col("poe").isNull(), F.lit("no_poe"))
        .when(~coded, F.lit("bad_country"))
        .when(F.col("arrivals").isNull() | (F.col("arrivals") < 0), F.lit("bad_count"))
    )


def poe_lookup(poe: DataFrame, *fields: str) -> DataFrame:
    """Entry-point attributes keyed by exact name, ready for a broadcast join.

    Entry-point names are unique, so joining on them never multiplies rows.
    """
    return bounded_broadcast(poe.select(F.col("poe").alias("__poe"), *fields))


def attach_poe(df: DataFrame, poe: DataFrame, *fields: str) -> DataFrame:
    """Left-joins entry-point ``fields`` by exact name; null when unmatched."""
    return df.join(poe_lookup(poe, *fields), F.col("poe") == F.col("__poe"), "left").drop("__poe")


def mode_of(type_col: str = "type") -> Column:
    """Entry-point type written as a word: 'AIR ' becomes 'Air'."""
    return title_word(type_col)
