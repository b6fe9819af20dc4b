"""Ranks and running sums over all rows of a large table.

A window without a partition key gathers the whole table in one task. Here the
different values of the measure are put in order by a range shuffle, counted per
partition, and each partition starts from the sums of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portflow.operators.joins import bounded_broadcast


def overall_standing(df: DataFrame, measure: str) -> DataFrame:
    """``df`` with ``rank``, ``dense_rank``, ``running_total`` and ``grand_total`` by
    falling ``measure``.

    Equal values share a rank and a running total, which sums all rows with at least
    as much. Nulls come last and add nothing. The totals are null when every value is."""
    falling = F.col("__value").desc_nulls_last()
    values = df.groupBy(F.col(measure).alias("__value")).agg(F.count(F.lit(1)).alias("rows"), F.sum(measure).alias("sum"))
    # The partition numbers must not change when a lost task is run again.
    parts = values.repartitionByRange(falling).withColumn("part", F.spark_partition_id()).checkpoint()
    sums = parts.groupBy("part").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("values"), F.sum("sum").alias("sum"))
    # One row per partition, so one task can add them up.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("rows", "values", "sum")],
                         F.sum("sum").over(Window.partitionBy()).alias("grand_total"))
    inside = Window.partitionBy("part").orderBy(falling)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = parts.join(F.broadcast(before), "part").select(
        "__value",
        (F.col("rows_before") + F.sum("rows").over(so_far) - F.col("rows") + 1).alias("rank"),
        (F.col("values_before") + F.row_number().over(inside)).alias("dense_rank"),
        (F.col("sum_before") + F.coalesce(F.sum("sum").over(so_far), F.lit(0))).alias("running_total"),
        "grand_total",
    )
    return df.join(bounded_broadcast(standing), F.col(measure).eqNullSafe(F.col("__value"))).drop("__value")
