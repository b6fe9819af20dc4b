"""Joins of large tables with small ones, and with totals of keys that may be very frequent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType


def _bytes_of(rows: DataFrame) -> Column:
    """About how many bytes each row takes up in memory."""
    size = F.lit(32)
    for field in rows.schema:
        if isinstance(field.dataType, ArrayType):
            size += 16 + 8 * F.greatest(F.coalesce(F.size(field.name), F.lit(0)), F.lit(0))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size += 16 + F.coalesce(F.octet_length(field.name), F.lit(0))
        else:
            size += 16
    return size


def sent_if_small(rows: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """The same rows, computed once, to be joined with a large table: up to
    `most_bytes` of them are sent to the large table, which then stays where it is;
    with more, both are shuffled to meet."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if (rows.agg(F.sum(_bytes_of(rows))).first()[0] or 0) <= most_bytes else rows


def join_totals(rows: DataFrame, totals: DataFrame, key: str, most_rows: int = 100_000) -> DataFrame:
    """`rows` with the columns of `totals`, which has one row for each `key` and says
    in `n_rows` how many rows that has.

    `totals` are read more than once, so they should be checkpointed. Rows of keys with
    over `most_rows` stay where they are, so that no task gathers them: the totals of such
    keys, at most one for `most_rows` rows, go to them."""
    busy = totals.where(F.col("n_rows") > most_rows)
    if busy.isEmpty():
        return rows.join(totals.drop("n_rows"), key)
    busy = F.broadcast(busy)
    quiet = rows.join(F.broadcast(busy.select(key)), key, "left_anti").join(totals.where(F.col("n_rows") <= most_rows), key)
    return quiet.unionByName(rows.join(busy, key)).drop("n_rows")


def select_keys(docs: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Rows of `docs` whose `key` is in the only column of `keys` (`how` "left_semi"), or
    is not ("left_anti"). Null keys are equal to each other."""
    name = "_".join(["key", *docs.columns])
    return docs.join(sent_if_small(keys.toDF(name).distinct()), key.eqNullSafe(F.col(name)), how)
