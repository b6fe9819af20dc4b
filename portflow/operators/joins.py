"""Joins of a fact table with small dimension tables.

Dimensions (entry points, countries, region map, sector lists) are reference
tables of a few hundred rows. ``bounded_broadcast`` proves that bound with a
capped count before hinting a broadcast; above the bound the join is left to
Spark's shuffle joins, so a grown dimension never floods executor memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.functions.common import as_col

# Largest dimension, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; in that case no hint is given.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def enrich_left(
    df: DataFrame,
    dim: DataFrame,
    left_on: str | Column,
    right_on: str,
    fields: Sequence[str],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join keeping every fact row and attaching ``fields`` of ``dim``.

    A dimension key listed twice multiplies the fact row, as a plain left join
    does; use ``lookup_one`` first when that is not wanted. A null key never
    matches.
    """
    key = "__dim_key"
    right = dim.select(F.col(right_on).alias(key), *fields)
    return df.join(bounded_broadcast(right, max_rows), as_col(left_on) == F.col(key), "left").drop(key)


def keep_listed(
    df: DataFrame, listed: DataFrame, on: Sequence[tuple[str | Column, str]]
) -> DataFrame:
    """Keeps the rows of ``df`` whose key appears in ``listed`` (a semi-join).

    ``on`` pairs a column of ``df`` with a column of ``listed``. No key is
    collected to the Spark driver; the list is joined like any table.
    """
    right_cols = [F.col(r).alias(f"__k{i}") for i, (_, r) in enumerate(on)]
    right = listed.select(*right_cols)
    cond = [as_col(l_) == F.col(f"__k{i}") for i, (l_, _) in enumerate(on)]
    return df.join(bounded_broadcast(right), cond, "left_semi")


def drop_listed(
    df: DataFrame, listed: DataFrame, on: Sequence[tuple[str | Column, str]]
) -> DataFrame:
    """Keeps the rows of ``df`` whose key is missing from ``listed`` (an anti-join).

    A null key on the left has no match and is kept; filter it first if needed.
    """
    right_cols = [F.col(r).alias(f"__k{i}") for i, (_, r) in enumerate(on)]
    right = listed.select(*right_cols)
    cond = [as_col(l_) == F.col(f"__k{i}") for i, (l_, _) in enumerate(on)]
    return df.join(bounded_broadcast(right), cond, "left_anti")


def one_per_key(
    dim: DataFrame, key: str | Column, order_by: Sequence[str | Column], key_name: str = "key"
) -> DataFrame:
    """One row per non-null key: the row that sorts first by ``order_by``.

    Built as an aggregation with ``min_by`` over a struct of the ordering, so it
    runs as a partial and final aggregate rather than a window over each key.
    """
    order = F.struct(*[as_col(c) for c in order_by])
    row = F.struct(*[F.col(c) for c in dim.columns])
    return (
        dim.withColumn(key_name, as_col(key))
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.min_by(row, order).alias("__row"))
        .select(key_name, "__row.*")
    )


def map_values(col: str | Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Recodes a column through a literal map, with ``default`` for the rest."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    looked = F.try_element_at(F.create_map(*pairs), as_col(col))
    return looked if default is None else F.coalesce(looked, F.lit(default))


def enrich_flagged(
    df: DataFrame, dim: DataFrame, on: str, fields: Sequence[str], flag: str = "_merge"
) -> DataFrame:
    """Left join that marks each row 'both' or 'left_only'."""
    right = dim.select(F.col(on).alias("__dim_key"), *fields, F.lit(True).alias("__hit"))
    joined = df.join(bounded_broadcast(right), F.col(on) == F.col("__dim_key"), "left")
    return joined.withColumn(
        flag, F.when(F.col("__hit"), F.lit("both")).otherwise(F.lit("left_only"))
    ).drop("__dim_key", "__hit")


def enrich_inner(df: DataFrame, dim: DataFrame, on: str, fields: Sequence[str]) -> DataFrame:
    """Keeps rows whose key is in ``dim`` and attaches ``fields``; each
    matching dimension row contributes."""
    right = dim.select(F.col(on).alias("__dim_key"), *fields)
    return df.join(bounded_broadcast(right), F.col(on) == F.col("__dim_key"), "inner").drop("__dim_key")


def lookup(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    right_on: str,
    fields: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Attaches at most one dimension row per key (the first by ``order_by``),
    nulls on a miss; never changes the row count."""
    one = one_per_key(dim, right_on, order_by, key_name="__dim_key").select("__dim_key", *fields)
    return df.join(bounded_broadcast(one), as_col(left_on) == F.col("__dim_key"), "left").drop("__dim_key")


def align_series(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Joins two aggregated series on their period keys, keeping shared periods."""
    return df.join(other, list(on), "inner")
