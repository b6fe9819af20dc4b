"""What the interactive charts draw, at every setting of their controls.

The feed is summed once by year, entry point and country; all charts and settings
follow from these sums. A setting is a year, a choice of super-region, or both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions.text import classify_codes
from portflow.operators.reshape import fold
from portflow.operators.topk import category_position, top_k_with_ties, top_n_groups
from portflow.plans import entry_points, flow, sectors
from portflow.plans.countries import ASIA_CODES, EUROPE_CODES
from portflow.plans.feed import attach_poe, dated, sum0
from portflow.session import run_dir
from portflow.sources.csv import csv_scan, csv_sink
from portflow.sources.tables import Tables

YEARS = (2020, 2021, 2022, 2023)
CHOICES = ("All", "Asia", "Europe", "Others")
AREA_ORDER = ("Transportation and storage", "Accommodation", "Food and beverage", "Private education services",
              "Private health services", "Tourism agencies")


def _settings(super_region: Column, choices: Sequence[str]) -> Column:
    """A row for each choice that shows the given super-region."""
    return F.explode(F.filter(F.array(*[F.lit(c) for c in dict.fromkeys(choices)]), lambda c: (c == "All") | (c == super_region)))


def chart_tables(arrivals: DataFrame, poe: DataFrame, countries: DataFrame, years: Sequence[int], choices: Sequence[str]) -> DataFrame:
    """One row per mark that a chart draws at one setting. A setting at which a chart
    draws nothing has no rows."""
    base = dated(arrivals).groupBy("year", "poe", "country").agg(
        sum0("arrivals").alias("arrivals"), F.sum("arrivals_male").alias("Male"), F.sum("arrivals_female").alias("Female")).checkpoint()
    chosen = base.where(F.col("year").isin(list(years)))

    def marks(df: DataFrame, chart: str, label: str, value: str, year: str | None = None, choice: str | None = None,
              region: str | None = None, segment: str | None = None) -> DataFrame:
        text = lambda c: (F.col(c) if c else F.lit(None)).cast("string")
        return df.select(F.lit(chart).alias("chart"), (F.col(year) if year else F.lit(None)).cast("int").alias("year"), text(choice).alias("choice"),
                         F.col(label).alias("label"), text(region).alias("region"), text(segment).alias("segment"), F.col(value).cast("long").alias("value"))

    by_entry = chosen.groupBy("year", "poe").agg(sum0("arrivals").alias("total"))
    located = attach_poe(by_entry, poe, "lat", "long").where("lat is not null and long is not null")
    group = classify_codes("country", [("Asia", ASIA_CODES), ("Europe", EUROPE_CODES)], "Others")
    sexes = chosen.select("year", "Male", "Female", _settings(group, choices).alias("choice"))
    sexes = sexes.groupBy("year", "choice").agg(F.sum("Male").alias("Male"), F.sum("Female").alias("Female"))
    modes = flow.mode_totals(flow.with_flow_keys(base, poe, countries, with_type=True))
    modes = modes.withColumn("choice", _settings(F.col("super_region"), choices))
    return (
        marks(top_k_with_ties(by_entry, "total", 10, by=["year"]), "bar", "poe", "total", year="year")
        .unionByName(marks(located, "map", "poe", "total", year="year"))
        .unionByName(marks(fold(sexes, ["year", "choice"], ["Male", "Female"], "Gender", "total").where("total > 0"),
                           "donut", "Gender", "total", year="year", choice="choice"))
        .unionByName(marks(top_n_groups(modes, flow.STACK_KEYS, "Total", 3, by=["choice"]), "stacked", "country_label", "Total",
                           choice="choice", region="super_region", segment="type"))
    )


def chart_tables_for_all_settings(spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS, choices: Sequence[str] = CHOICES,
                                  out_dir: str | None = None) -> DataFrame:
    """Writes what the bar, map, donut and stacked charts draw at every setting as
    headed CSV, so that the page need not load the feed, and returns it."""
    t = Tables(spark, data_dir)
    tables, out = chart_tables(t.arrivals, t.poe, t.countries, years, choices), out_dir or run_dir(spark, "jobs", "charts")
    csv_sink(tables, out, order_by=["chart", "year", "choice", F.desc("value")], single_file=True)
    return csv_scan(spark, out, tables.schema)


def chart_category_order(spark: SparkSession, data_dir: str, order: Sequence[str] = AREA_ORDER) -> DataFrame:
    """Place of every category on the bar, stacked and area charts: by falling total,
    on the area chart after the labels of ``order``."""
    total = lambda df, chart, label, value: df.groupBy(F.col(label).alias("label")).agg(F.sum(value).cast("double").alias("total")).withColumn("chart", F.lit(chart))
    rest = total(entry_points.top_entry_points(spark, data_dir), "bar", "poe", "TotalArrivals").unionByName(
        total(flow.top_countries_by_mode(spark, data_dir), "stacked", "country_label", "Total"))
    area = total(sectors.sector_shares(spark, data_dir), "area", "desc_en", "value")
    placed = rest.withColumn("position", category_position("label", "total", by=["chart"])).unionByName(
        area.withColumn("position", category_position("label", "total", order)))
    return placed.select("chart", "label", "total", "position")
