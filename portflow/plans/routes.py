"""Routes in use, estimated from stored daily summaries.

A route is a pair of source country and entry point. Each day's routes are kept as a
sketch of fixed size; sketches of any days can be merged, so that a period is answered
without reading the feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.plans.feed import clean_country, dated
from portflow.session import run_dir
from portflow.sources.tables import Tables

# Binary logarithm of a sketch's registers: about 1.1 % standard error.
SKETCH_BITS = 13
SUMMARY = "day date, routes binary, n_rows bigint"


def write_daily_routes(arrivals: DataFrame, path: str) -> None:
    """Writes one summary per day with arrivals: a sketch of its routes and the number
    of its rows."""
    rows = dated(arrivals).select("poe", clean_country().alias("country"), "day", "arrivals").where("poe is not null and country is not null and arrivals > 0")
    route = F.xxhash64("poe", "country")
    rows.groupBy("day").agg(F.hll_sketch_agg(route, SKETCH_BITS).alias("routes"), F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").parquet(path)


def active_routes(summaries: DataFrame, window: int = 28) -> DataFrame:
    """Routes and rows of the ``window`` days up to each day that has a summary."""
    later = F.explode(F.sequence(F.lit(0), F.lit(window - 1)))
    counted = summaries.withColumn("later", later).select(F.date_add("day", F.col("later")).alias("day"), "routes", "n_rows")
    return counted.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("routes")).cast("double").alias("routes_est"), F.sum("n_rows").alias("n_rows"))


def active_routes_trailing(spark: SparkSession, data_dir: str, window: int = 28, out_dir: str | None = None) -> DataFrame:
    """How many routes were in use over the days before each date."""
    path = out_dir or run_dir(spark, "daily_routes")
    write_daily_routes(Tables(spark, data_dir).arrivals, path)
    return active_routes(spark.read.schema(SUMMARY).parquet(path), window)
