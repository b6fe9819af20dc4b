"""Aggregations: sums by keys, roll-ups to several levels, profiles and pivots.

Sums are computed with Spark's partial (map-side) and final aggregation, so
a hot key, such as one entry point carrying a large part of the feed, is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    drop_null_keys: bool = False,
) -> DataFrame:
    """Sums measures by keys; output name -> input column.

    A null value adds 0 and an all-null group gives 0. Measures whose input
    column is absent are skipped. ``drop_null_keys`` leaves out rows with any
    null key.
    """
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    aggs = [
        F.coalesce(F.sum(F.col(col)), F.lit(0)).alias(name)
        for name, col in measures.items()
        if col in df.columns
    ]
    return src.groupBy(*keys).agg(*aggs)


def rollup_levels(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measure: str,
    out: str,
) -> DataFrame:
    """Re-aggregates a table to several key sets in one pass.

    ``levels`` maps a level name to its keys. The result has a ``level`` column
    and every key of every level, null where the level does not group by it.
    Uses grouping sets, so the input is scanned and shuffled once.
    """
    all_keys: list[str] = []
    for keys in levels.values():
        all_keys.extend(k for k in keys if k not in all_keys)
    level_of: Column | None = None
    for name, keys in levels.items():
        mask = sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in keys)
        cond = F.col("__gid") == mask
        level_of = F.when(cond, F.lit(name)) if level_of is None else level_of.when(cond, F.lit(name))
    grouped = df.groupingSets([list(keys) for keys in levels.values()], *all_keys).agg(
        F.grouping_id(*all_keys).alias("__gid"),
        F.coalesce(F.sum(measure), F.lit(0)).alias(out),
    )
    return grouped.select(level_of.alias("level"), *all_keys, out)


def profile_counts(df: DataFrame, distinct: Sequence[str], prefix: str = "distinct_") -> DataFrame:
    """One row: the row count and the exact number of distinct non-null values
    of each listed column."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_distinct(F.col(c)).alias(f"{prefix}{c}") for c in distinct],
    )


def quarterly_sum(df: DataFrame, date: str, measure: str, out: str, quarter: str = "quarter") -> DataFrame:
    """Sums ``measure`` per calendar quarter (first day); empty quarters give no row."""
    return df.where(F.col(date).isNotNull()).groupBy(F.trunc(F.col(date), "quarter").alias(quarter)).agg(
        F.coalesce(F.sum(measure), F.lit(0)).alias(out)
    )


def peak_total(df: DataFrame, keys: Sequence[str], measure: str, out: str = "peak") -> DataFrame:
    """The largest per-key sum, as one row."""
    return df.groupBy(*keys).agg(F.sum(measure).alias("__s")).agg(F.max("__s").alias(out))
