"""Views and data-quality reports of the raw arrivals feed.

These keep the feed's seven columns as delivered and add or select; the
reports aggregate by small keys (bucket, key, single row) with partial
aggregation, so a hot entry point or country does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions.dates import parse_day, utc_day
from portflow.plans.feed import clean_country, dated, in_years, sum0, valid_reason, with_day
from portflow.sources.tables import ARRIVALS_COLUMNS, Tables


def arrivals_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its parsed day and year; unreadable dates are null."""
    return with_day(Tables(spark, data_dir).arrivals).withColumn("year", F.col("year").cast("int"))


def zero_filled(arrivals: DataFrame) -> DataFrame:
    """Counts with null replaced by 0, every row kept."""
    counts = ["arrivals", "arrivals_male", "arrivals_female"]
    return arrivals.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in counts})


def arrivals_counts_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with null counts turned into 0."""
    return zero_filled(Tables(spark, data_dir).arrivals)


def arrivals_in_year(spark: SparkSession, data_dir: str, lo: int = 2023, hi: int = 2023) -> DataFrame:
    """Feed rows whose usable day falls in years lo to hi inclusive."""
    return in_years(Tables(spark, data_dir).arrivals, lo, hi).select(*ARRIVALS_COLUMNS)


def unreadable_dates(arrivals: DataFrame) -> DataFrame:
    """Feed rows whose date is null or not a usable day, as delivered."""
    return arrivals.where(parse_day("date").isNull())


def invalid_arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed rows whose date cannot be read, with the original text."""
    return unreadable_dates(Tables(spark, data_dir).arrivals)


def quarantined(arrivals: DataFrame) -> DataFrame:
    """Feed rows failing validation, with the first reason they fail."""
    return arrivals.withColumn("reason", valid_reason()).where(F.col("reason").isNotNull())


def arrivals_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed rows that fail validation, each with its first failing check."""
    return quarantined(Tables(spark, data_dir).arrivals)


def copies(arrivals: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """One row per distinct delivered line with its number of copies.

    Nearly every line is a group of its own, so that what a task holds grows with its
    lines: there are as many tasks as keep these near ``rows_per_task``."""
    tasks = max(1, -(-arrivals.count() // rows_per_task))
    return arrivals.repartition(tasks, *ARRIVALS_COLUMNS).groupBy(*ARRIVALS_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def arrivals_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated lines removed, keeping how often each occurred."""
    return copies(Tables(spark, data_dir).arrivals)


LAG_BUCKETS = [("0-1", 1), ("2-7", 7), ("8-30", 30), ("31-90", 90), ("91-365", 365)]


def load_lag(arrivals: DataFrame) -> DataFrame:
    """Rows, visitors and the largest lag per load-lag bucket.

    The lag is counted in whole days from the described day to the UTC date of
    ``loaded_at`` (from epoch seconds, so the session time zone plays no part).
    """
    rows = dated(arrivals).withColumn("lag", F.datediff(utc_day("loaded_at"), F.col("day")))
    bucket = F.when(F.col("lag") < 0, F.lit("early"))
    for name, hi in LAG_BUCKETS:
        bucket = bucket.when(F.col("lag") <= hi, F.lit(name))
    bucket = bucket.otherwise(F.lit(">365"))
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum0("arrivals").alias("arrivals"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows are loaded relative to their day, by lag bucket."""
    return load_lag(Tables(spark, data_dir).arrivals)


def repeated_keys(arrivals: DataFrame) -> DataFrame:
    """(poe, country, day) keys carried by two or more rows, with how their
    counts and load times differ.

    The feed is shuffled once, by day: both the different counts of a key and the key
    itself are then grouped in place."""
    rows = (
        dated(arrivals)
        .where(F.col("poe").isNotNull() & F.col("country").isNotNull())
        .select("poe", clean_country().alias("country"), "day", "arrivals", "loaded_at")
        .repartition("day")
    )
    g = rows.groupBy("poe", "country", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("arrivals").alias("n_distinct_arrivals"),
        F.min("arrivals").alias("min_arrivals"),
        F.max("arrivals").alias("max_arrivals"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return g.where(F.col("n_rows") >= 2)


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals keys delivered more than once."""
    return repeated_keys(Tables(spark, data_dir).arrivals)


def feed_profile(arrivals: DataFrame) -> DataFrame:
    """Row count, distinct raw texts, null counts and the load-time range."""
    return arrivals.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("poe").alias("distinct_poe"),
        F.count_distinct("country").alias("distinct_country"),
        F.count_distinct("date").alias("distinct_date"),
        F.count(F.when(F.col("arrivals").isNull(), F.lit(1))).alias("null_arrivals"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def arrivals_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and distinct-value counts of the feed with its load-time range."""
    return feed_profile(Tables(spark, data_dir).arrivals)
