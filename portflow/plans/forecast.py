"""Monthly forecasts of arrivals per entry point.

A forecast is a level times a season. The season of an entry point is the share of
its visitors that each calendar month brings in its normal years, those with at
least three quarters of its best year's visitors; as single entry points are noisy,
it is drawn towards the season of all of them. The level follows the latest months
most closely: every month earlier counts a quarter less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.functions.dates import month_start
from portflow.functions.numbers import ratio
from portflow.plans.feed import dated, sum0
from portflow.sources.tables import Tables

NORMAL_SHARE = 0.75
# Years that the season of all entry points counts for beside an entry point's own.
COMMON_YEARS = 10
# What a month counts for, against the one after it, in the level.
FADE = 0.75


def monthly_totals(arrivals: DataFrame, cut: dt.date) -> DataFrame:
    """Arrivals per entry point and month, with the month's ``age``: 0 for the last one
    before ``cut``, negative from there on."""
    month = month_start("day")
    age = F.lit(cut.year * 12 + cut.month - 1) - F.year("month") * 12 - F.month("month")
    totals = dated(arrivals).where(F.col("poe").isNotNull()).groupBy("poe", month.alias("month")).agg(sum0("arrivals").alias("total"))
    return totals.withColumn("age", age)


def seasons(history: DataFrame) -> DataFrame:
    """(poe, back, season): a month's arrivals relative to the average month, ``back``
    counting calendar months backwards from the last one."""
    yearly = history.groupBy("poe", F.floor(F.col("age") / 12).alias("year"), (F.col("age") % 12).alias("back")).agg(F.sum("total").alias("total"))
    year = F.sum("total").over(Window.partitionBy("poe", "year"))
    best = F.max("in_year").over(Window.partitionBy("poe"))
    normal = yearly.withColumn("in_year", year).withColumn("best", best).where(F.col("in_year") >= NORMAL_SHARE * F.col("best"))
    own = normal.groupBy("poe", "back").agg(F.sum("total").alias("own"))
    years = normal.groupBy("poe").agg(F.count_distinct("year").alias("years"), F.sum("total").alias("all_own"))
    common = own.groupBy("back").agg(F.sum("own").alias("common"))
    common = common.select(F.col("back").alias("b"), ratio(F.col("common"), F.sum("common").over(Window.partitionBy())).alias("common"))
    # Twelve rows per entry point, also for months in which it never had visitors.
    grid = years.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(11))))
    grid = grid.join(own, ["poe", "back"], "left").join(F.broadcast(common), F.col("back") == F.col("b"), "left")
    shared = F.coalesce("common", F.lit(0.0))
    share = F.coalesce(ratio(F.coalesce("own", F.lit(0)), F.col("all_own")), shared)
    return grid.select("poe", "back", (12 * (F.col("years") * share + COMMON_YEARS * shared) / (F.col("years") + COMMON_YEARS)).alias("season"))


def levels(history: DataFrame, season: DataFrame) -> DataFrame:
    """(poe, level): the average month's arrivals, from faded sums of the arrivals and
    of the seasons since the entry point's first month."""
    faded = history.groupBy("poe").agg(F.sum(F.col("total") * F.pow(F.lit(FADE), F.col("age"))).alias("faded"), F.max("age").alias("first"))
    # How often each calendar month occurred since then, faded: a geometric sum.
    times = F.floor((F.col("first") - F.col("back")) / 12) + 1
    weight = F.pow(F.lit(FADE), F.col("back")) * (1 - F.pow(F.lit(FADE), 12 * times)) / (1 - FADE**12)
    expected = season.join(faded, "poe").groupBy("poe").agg(F.sum(F.col("season") * weight).alias("expected"), F.first("faded").alias("faded"))
    return expected.select("poe", F.greatest(F.coalesce(ratio(F.col("faded"), F.col("expected")), F.lit(0.0)), F.lit(0.0)).alias("level"))


def forecast(arrivals: DataFrame, cut: dt.date) -> DataFrame:
    """A row per entry point with arrivals before ``cut`` and month of the year from
    there: the forecast from earlier rows alone, what then came, and what came in the
    same month a year earlier."""
    totals = monthly_totals(arrivals, cut).checkpoint()
    history = totals.where("age >= 0")
    season = seasons(history)
    known = totals.select(F.col("poe").alias("p"), F.col("age").alias("a"), "total")
    newest = totals.agg(F.min("age").alias("newest"))
    months = season.join(levels(history, season), "poe").crossJoin(F.broadcast(newest)).withColumn("ahead", 11 - F.col("back"))
    at = lambda age: (F.col("poe") == F.col("p")) & (F.col("a") == age)
    came = months.join(known, at(-1 - F.col("ahead")), "left").drop("p", "a").withColumnRenamed("total", "came")
    both = came.join(known, at(F.col("back")), "left")
    return both.select(
        "poe",
        F.add_months(F.lit(cut), F.col("ahead")).alias("month"),
        (F.col("level") * F.greatest("season", F.lit(0.0))).alias("forecast"),
        F.when(-1 - F.col("ahead") >= F.col("newest"), F.coalesce("came", F.lit(0))).alias("actual"),
        F.coalesce("total", F.lit(0)).alias("last_year"),
    )


def arrivals_forecast(spark: SparkSession, data_dir: str, cut: str = "2024-01-01") -> DataFrame:
    """Each entry point's expected arrivals in the twelve months from ``cut``, the first
    day of a month, beside what then came and what came a year earlier."""
    return forecast(Tables(spark, data_dir).arrivals, dt.date.fromisoformat(cut))
