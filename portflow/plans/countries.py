"""Source-country analyses: yearly shares, growth and the gender split.

All of them aggregate the feed by (country, year) or to a single row first;
windows then run per year or per country over those aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.functions.numbers import format_fixed, ratio, round_half_up
from portflow.functions.text import classify_codes
from portflow.operators.clean import filter_choice
from portflow.operators.reshape import fold
from portflow.operators.windows import growth_calendar
from portflow.plans.feed import clean_country, dated, in_years, sum0
from portflow.sources.tables import Tables

# Country codes of the donut chart's two named super-regions (exact codes).
ASIA_CODES = ("SGP", "THA", "IDN", "CHN", "BRN", "AFG", "MYS", "PHL", "VNM", "KHM", "LAO", "MMR", "JPN", "KOR")
EUROPE_CODES = ("GBR", "FRA", "DEU", "ITA", "ESP", "NLD", "SWE", "NOR", "DNK")


def _country_rows(arrivals: DataFrame) -> DataFrame:
    return dated(arrivals).where(F.col("country").isNotNull()).withColumn("country", clean_country())


def yearly_country_shares(arrivals: DataFrame) -> DataFrame:
    """Arrivals per (year, country) and the share of the year's arrivals."""
    g = _country_rows(arrivals).groupBy("year", "country").agg(sum0("arrivals").alias("arrivals"))
    year_total = F.sum("arrivals").over(Window.partitionBy("year"))
    return g.withColumn("share", ratio(F.col("arrivals"), year_total))


def country_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source country's arrivals and share of the year's arrivals."""
    return yearly_country_shares(Tables(spark, data_dir).arrivals)


def male_shares(arrivals: DataFrame) -> DataFrame:
    """Male share per (country, year) over rows reporting both genders."""
    both = F.col("arrivals_male").isNotNull() & F.col("arrivals_female").isNotNull()
    g = _country_rows(arrivals).groupBy("country", "year").agg(
        sum0(F.when(both, F.col("arrivals_male"))).cast("long").alias("male"),
        sum0(F.when(both, F.col("arrivals_female"))).cast("long").alias("female"),
        F.count(F.when(~both, F.lit(1))).alias("rows_without_gender"),
    )
    return g.select(
        "country",
        "year",
        "male",
        "female",
        ratio(F.col("male"), F.col("male") + F.col("female")).alias("male_share"),
        "rows_without_gender",
    )


def gender_ratio_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of male visitors per source country and year."""
    return male_shares(Tables(spark, data_dir).arrivals)


def yearly_country_growth(arrivals: DataFrame) -> DataFrame:
    """Yearly arrivals per country with growth against the previous calendar year."""
    g = _country_rows(arrivals).groupBy("country", "year").agg(sum0("arrivals").alias("arrivals"))
    return g.withColumn("yoy_pct", growth_calendar("arrivals", "year", 1, by=["country"]))


def yoy_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly arrivals per source country with year-on-year growth."""
    return yearly_country_growth(Tables(spark, data_dir).arrivals)


def donut_split(
    arrivals: DataFrame,
    year: int = 2020,
    choice: str = "All",
    asia_codes: Sequence[str] = ASIA_CODES,
    europe_codes: Sequence[str] = EUROPE_CODES,
) -> DataFrame:
    """Male and female arrivals of a year and super-region with percentages.

    The feed collapses to one row of two sums (a global aggregate), which is
    folded into one row per gender; the percentages are over those rows.
    """
    rows = in_years(arrivals, year, year).withColumn(
        "super_region",
        classify_codes("country", [("Asia", asia_codes), ("Europe", europe_codes)], "Others"),
    )
    rows = filter_choice(rows, "super_region", choice)
    sums = rows.agg(F.sum("arrivals_male").alias("Male"), F.sum("arrivals_female").alias("Female"))
    long = fold(sums, [], ["Male", "Female"], "Gender", "total").where(F.col("total") > 0)
    grand = F.sum("total").over(Window.partitionBy())
    pct = round_half_up(F.col("total") / grand * 100, 0)
    return long.select(
        "Gender",
        F.col("total").cast("long").alias("total"),
        grand.cast("long").alias("grand_total"),
        pct.cast("double").alias("pct"),
    ).withColumn("pct_label", F.concat(format_fixed("pct", 1), F.lit("%")))


def gender_split(
    spark: SparkSession,
    data_dir: str,
    year: int = 2020,
    choice: str = "All",
    asia_codes: Sequence[str] = ASIA_CODES,
    europe_codes: Sequence[str] = EUROPE_CODES,
) -> DataFrame:
    """Gender totals and percentages of a year and super-region (donut chart)."""
    return donut_split(Tables(spark, data_dir).arrivals, year, choice, asia_codes, europe_codes)


def donut_label(split: DataFrame) -> DataFrame:
    """One row, even for an empty split: both percentages and a combined label."""
    row = split.agg(
        F.max(F.when(F.col("Gender") == "Male", F.col("pct"))).alias("Male"),
        F.max(F.when(F.col("Gender") == "Female", F.col("pct"))).alias("Female"),
    )
    male = F.concat(format_fixed("Male", 1), F.lit("%"))
    female = F.concat(format_fixed("Female", 1), F.lit("%"))
    return row.select(
        "Male",
        "Female",
        male.alias("male_pct"),
        female.alias("female_pct"),
        F.concat(F.lit("Male "), male, F.lit(" • Female "), female).alias("center_label"),
    )


def gender_summary(
    spark: SparkSession,
    data_dir: str,
    year: int = 2020,
    choice: str = "All",
    asia_codes: Sequence[str] = ASIA_CODES,
    europe_codes: Sequence[str] = EUROPE_CODES,
) -> DataFrame:
    """Centre label of the donut chart."""
    return donut_label(gender_split(spark, data_dir, year, choice, asia_codes, europe_codes))
