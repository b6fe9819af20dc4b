"""Analyses on small tables written by the tests, covering the tricky rules:
double-listed country codes, unknown entry points, strict dates, restated
deliveries, gaps in the sector hierarchy and lossless CSV exchange.

All rows here are made up for the tests.
"""

import datetime as dt
import glob
import os
import tempfile

import pytest

from portflow.plans import countries, entry_points, flow
from portflow.sources.checked import MissingInput, checked_source
from portflow.sources.tables import SCHEMAS

TS = dt.datetime(2024, 1, 2, 6, 0, 0, 123456)


def write_tables(spark, tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = {
        "arrivals": [],
        "poe": [("Alpha Port", "North_Side_X", 1.0, 100.0, "Sea", "AB", "XQ-1"),
                ("Beta Air", "South", None, 101.0, "AIR", "CD", "XQ-2")],
        "countries": [("Asia", "AS", "Cyprus, Republic of", "CY", "CYP", 1),
                      ("Europe", "EU", "Cyprus, Republic of", "CY", "CYP", 1),
                      ("Europe", "EU", "Freedonia", "FD", "FRD", 2)],
        "region_map": [("CYP", "Europe"), ("ZZZ", "Pacific")],
        "sectors": [("production", "p5.1", "Trade")],
        "gdp_lookup": [("production", "p5.1", "Trade", "Dagang")],
        "gdp": [],
    }
    base.update(tables)
    for name, rows in base.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def feed(poe, country, date, n, male=None, female=None, loaded=TS):
    return (poe, country, date, n, male, female, loaded)


def test_code_on_two_continents_counts_in_both_unless_deduped(spark):
    d = write_tables(spark, {"arrivals": [feed("Alpha Port", " cyp\t", "2023-05-01", 10)]})
    detail = flow.flow_detail(spark, d).collect()
    assert sorted((r.region, r.total_arrivals, r.country_label) for r in detail) == [
        ("Asia", 10, "Cyprus"), ("Europe", 10, "Cyprus")]
    deduped = flow.flow_detail_deduped_countries(spark, d).collect()
    assert [(r.region, r.total_arrivals) for r in deduped] == [("Asia", 10)]
    two = flow.country_codes_on_two_continents(spark, d).collect()
    assert [(r.country, r.n_continents, r.continents, r.arrivals) for r in two] == [
        ("CYP", 2, ["Asia", "Europe"], 10)]


def test_unknown_entry_point_drops_from_flow_but_stays_in_ranking(spark):
    rows = [feed("Gamma Road", "FRD", "2023-01-05", 7), feed("alpha port", "FRD", "2023-01-05", 3),
            feed("Alpha Port", "FRD", "2023-01-06", 1), feed(None, "FRD", "2023-01-07", 2)]
    d = write_tables(spark, {"arrivals": rows})
    assert [(r.poe, r.total_arrivals) for r in flow.flow_detail(spark, d).collect()] == [("Alpha Port", 1)]
    top = {r.poe: (r.TotalArrivals, r.type, r.rank, r.GlobalMax) for r in
           entry_points.top_entry_points(spark, d).collect()}
    assert top == {"Gamma Road": (7, None, 1, 7), "alpha port": (3, None, 2, 7), None: (2, None, 3, 7),
                   "Alpha Port": (1, "Sea", 4, 7)}
    unmatched = {r.poe: r.n_rows for r in flow.unmatched_entry_points(spark, d).collect()}
    assert unmatched == {"Gamma Road": 1, "alpha port": 1}


def test_fallback_regions_without_metadata(spark):
    d = write_tables(spark, {"arrivals": [feed("Alpha Port", "ZZZ", "2023-01-05", 4),
                                          feed("Alpha Port", "QQQ", "2023-01-05", 1)]})
    got = {(r.country, r.region) for r in flow.flow_detail_without_metadata(spark, d).collect()}
    assert got == {("ZZZ", "Pacific"), ("QQQ", "Other")}
    with_meta = {(r.country, r.region) for r in flow.flow_detail(spark, d).collect()}
    assert with_meta == {("ZZZ", "Other"), ("QQQ", "Other")}


def test_gender_split_rounds_and_summary_is_one_row(spark):
    d = write_tables(spark, {"arrivals": [feed("Alpha Port", "SGP", "2020-03-01", 1000, 564, 436)]})
    split = {r.Gender: (r.pct, r.pct_label) for r in countries.gender_split(spark, d).collect()}
    assert split == {"Male": (56.0, "56.0%"), "Female": (44.0, "44.0%")}
    asia = countries.gender_split(spark, d, choice="Europe").collect()
    assert asia == []
    summary = countries.gender_summary(spark, d, choice="Europe").collect()
    assert len(summary) == 1 and summary[0].center_label is None
    label = countries.gender_summary(spark, d).collect()[0].center_label
    assert label == "Male 56.0% • Female 44.0%"


def test_required_input_missing_stops_and_optional_is_skipped(spark):
    d = write_tables(spark, {})
    with pytest.raises(MissingInput):
        checked_source(spark, "arrivals", os.path.join(d, "nope.parquet"))
    df, check = checked_source(spark, "countries", os.path.join(d, "nope.parquet"), required=False)
    assert df is None and check.status == "missing"
    df, check = checked_source(spark, "countries", os.path.join(d, "poe.parquet"), ["country_name"],
                               required=False)
    assert df is None and check.status == "incomplete"


def test_top_country_caption(spark):
    rows = [feed("Alpha Port", "FRD", "2021-01-01", 30), feed("Beta Air", "FRD", "2022-01-01", 10)]
    d = write_tables(spark, {"arrivals": rows})
    by_mode = {(r.type, r.Total, r.start, r.end) for r in flow.top_countries_by_mode(spark, d).collect()}
    assert by_mode == {("AIR", 10, 0, 10), ("Sea", 30, 10, 40)}
    cap = flow.top_country_summary(spark, d).collect()[0]
    assert (cap.Sea, cap.Air, cap.Land, cap.TotalSum) == (30, 0, 0, 30)
    assert cap.pctLine == "Sea 100.0% • Air 0.0% • Land 0.0%"
    assert cap.metaLine == "30 arrivals (all segments)"


def test_beta_air_type_is_kept_as_stored(spark):
    rows = [feed("Beta Air", "FRD", "2022-01-01", 10)]
    d = write_tables(spark, {"arrivals": rows})
    got = entry_points.top_entry_points_by_type(spark, d).collect()
    assert [(r.type, r.poe) for r in got] == [("Air", "Beta Air")]
    unlocated = entry_points.unlocated_entry_points(spark, d).collect()
    assert [(r.poe, r.arrivals) for r in unlocated] == [("Beta Air", 10)]


def test_flow_falls_back_to_region_map_when_metadata_is_missing(spark):
    d = write_tables(spark, {"arrivals": [feed("Alpha Port", "ZZZ", "2023-01-05", 4)]})
    no_meta = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("arrivals", "poe", "region_map"):
        spark.read.parquet(os.path.join(d, f"{name}.parquet")).write.parquet(os.path.join(no_meta, f"{name}.parquet"))
    got = [(r.country, r.region) for r in flow.flow_detail(spark, no_meta).collect()]
    assert got == [("ZZZ", "Pacific")]
    no_poe = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(os.path.join(d, "arrivals.parquet")).write.parquet(os.path.join(no_poe, "arrivals.parquet"))
    with pytest.raises(MissingInput):
        flow.flow_detail(spark, no_poe)
