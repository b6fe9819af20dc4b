"""Approximate per-group statistics that stay cheap on the whole feed.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketch; both merge partial sketches map-side, so no group's rows
are gathered in one place. Heavy hitters need no sketch here: totals per
(year, entry point) are an ordinary partial aggregation whose output is one
row per entry point and year, so they are computed exactly and filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.plans.feed import clean_country, dated, sum0
from portflow.sources.tables import Tables


def approx_country_counts(arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cleaned country codes and exact rows per (poe, year)."""
    rows = dated(arrivals).where(F.col("poe").isNotNull())
    return rows.groupBy("poe", "year").agg(
        F.approx_count_distinct(clean_country(), rsd).cast("double").alias("n_countries_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_distinct_countries_by_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct source countries per entry point and year."""
    return approx_country_counts(Tables(spark, data_dir).arrivals)


def heavy_entry_points(arrivals: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Entry points carrying at least ``threshold`` of their year's arrivals.

    The year's total is the sum of the (poe, year) totals, a window over the
    aggregated rows partitioned by year.
    """
    totals = dated(arrivals).where(F.col("poe").isNotNull()).groupBy("year", "poe").agg(
        sum0("arrivals").alias("total")
    )
    year_total = F.sum("total").over(Window.partitionBy("year"))
    return (
        totals.withColumn("T", year_total)
        .where(F.col("total") >= F.lit(threshold) * F.col("T"))
        .select("year", "poe", F.col("total").cast("double").alias("total_est"))
    )


def approx_top_entry_points(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Entry points with at least one percent of the year's arrivals."""
    return heavy_entry_points(Tables(spark, data_dir).arrivals, threshold)


def daily_quantiles(arrivals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of daily totals per (poe, year).

    Daily totals are summed first; the percentile sketch then returns observed
    daily totals whose rank is within ``1 / accuracy`` of the target rank.
    """
    daily = (
        dated(arrivals)
        .where(F.col("poe").isNotNull())
        .groupBy("poe", "year", "day")
        .agg(sum0("arrivals").alias("daily"))
    )
    q = F.percentile_approx("daily", [0.5, 0.9], accuracy)
    return daily.groupBy("poe", "year").agg(F.count(F.lit(1)).alias("n_days"), q.alias("__q")).select(
        "poe",
        "year",
        "n_days",
        F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p90"),
    )


def approx_daily_quantiles_by_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily arrivals per entry point."""
    return daily_quantiles(Tables(spark, data_dir).arrivals)
