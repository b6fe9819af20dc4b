"""The flow job over CSV files, for feeds that are exchanged as such."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions.numbers import numeric_or_zero
from portflow.operators.clean import normalize_headers
from portflow.plans import flow
from portflow.plans.jobs import write_flow_tables
from portflow.session import run_dir
from portflow.sources.checked import checked_source
from portflow.sources.csv import csv_scan, csv_text


def flow_from_csv(spark: SparkSession, arrivals: str, poe: str, countries: str, out_dir: str | None = None) -> DataFrame:
    """Runs the flow job over three headed CSV data sets and returns the detail table
    that it wrote.

    Case and outer white space of headers don't matter. The arrivals need the columns
    poe, country, date and arrivals, the entry points poe and state; country metadata
    that is missing or lacks code, name or continent is left out. Counts that are no
    numbers add 0. A measure that the feed lacks gives no column."""
    def opened(name: str, path: str, columns: list[str], required: bool = True) -> DataFrame | None:
        df, _ = checked_source(spark, name, path, columns, required, csv_text, flow.canonical_name if name == "countries" else lambda c: c.strip().lower())
        return None if df is None else normalize_headers(df)

    feed = opened("arrivals", arrivals, ["poe", "country", "date", "arrivals"])
    points = opened("poe", poe, ["poe", "state"])
    meta = opened("countries", countries, list(flow.COUNTRY_SYNONYMS), required=False)
    measures = [c for c in flow.MEASURES if c in feed.columns]
    count = lambda c: F.coalesce(numeric_or_zero(c).try_cast("bigint"), F.lit(0)).alias(c)
    feed = feed.select("poe", "country", "date", *map(count, measures))
    paths = write_flow_tables(feed, points, meta, None, out_dir or run_dir(spark, "jobs", "csv_flow"))
    columns = ["year int", *[f"{k} string" for k in flow.DETAIL_KEYS[1:]], *[f"{flow.MEASURES[m]} bigint" for m in measures]]
    return csv_scan(spark, paths["detail"], ", ".join(columns))
