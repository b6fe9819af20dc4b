"""The charts' tables for all settings, their category order, and forecasts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from portflow.operators.standing import overall_standing
from portflow.plans import charts, countries, entry_points, flow, forecast
from portflow.sources.tables import Tables
from test_plans import feed, write_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_setting_equals_its_query(spark, data_root, scratch, folder):
    d = os.path.join(data_root, folder)
    got = {tuple(r) for r in charts.chart_tables_for_all_settings(spark, d, [2019, 2023], ["All", "Asia", "Nowhere"], f"{scratch}/out").collect()}
    expected = []
    for year in (2019, 2023):
        expected += [("bar", year, None, r.poe, None, None, r.TotalArrivals) for r in entry_points.top_entry_points(spark, d, year).collect()]
        expected += [("map", year, None, r.poe, None, None, r.arrivals_total) for r in entry_points.entry_point_map(spark, d, year).collect()]
        for choice in ("All", "Asia", "Nowhere"):
            expected += [("donut", year, choice, r.Gender, None, None, r.total) for r in countries.gender_split(spark, d, year, choice).collect()]
    for choice in ("All", "Asia", "Nowhere"):
        rows = flow.top_countries_by_mode(spark, d, choice).collect()
        expected += [("stacked", None, choice, r.country_label, r.super_region, r.type, r.Total) for r in rows]
    assert got == set(expected) and len(got) == len(expected) > 50


def test_standing_equals_a_window_over_all_rows(spark):
    rows = [(i % 7 if i % 3 else 1000 + i % 50, i) for i in range(400)] + [(None, 1), (None, 2), (0, 3)]
    table = spark.createDataFrame(rows, "n long, id long")
    got = overall_standing(table, "n").collect()
    for r in got:
        larger = [n for n, _ in rows if n is not None and (r.n is None or n > r.n)]
        assert r["rank"] == len(larger) + 1 and r["dense_rank"] == len(set(larger)) + 1
        assert r["running_total"] == sum(larger) + sum(n for n, _ in rows if n is not None and n == r.n)
        assert r["grand_total"] == sum(n or 0 for n, _ in rows)
    assert sorted(r.id for r in got) == sorted(i for _, i in rows)
    assert overall_standing(table.where("n is null"), "n").first()["grand_total"] is None
    assert overall_standing(table.limit(0), "n").collect() == []


@pytest.mark.parametrize("folder, worst", [("sf0.001", 0.9), ("sf0.01", 0.9), ("odd", 0.9)])
def test_forecast_beats_last_year_and_ignores_later_rows(spark, data_root, folder, worst):
    arrivals = Tables(spark, os.path.join(data_root, folder)).arrivals.checkpoint()
    cut = dt.date(2024, 1, 1)
    rows = forecast.forecast(arrivals, cut).collect()
    assert sum(abs(r.forecast - r.actual) for r in rows) <= worst * sum(abs(r.last_year - r.actual) for r in rows)
    assert all(0 <= r.forecast < 1e12 for r in rows) and len({(r.poe, r.month) for r in rows}) == len(rows) == 12 * len({r.poe for r in rows})
    later = arrivals.withColumn("arrivals", F.when(F.col("date") >= "2024-01-01", 7).otherwise(F.col("arrivals"))).where("date < '2024-06-01'")
    changed = {(r.poe, r.month): r for r in forecast.forecast(later, cut).collect()}
    assert all(changed[r.poe, r.month].forecast == pytest.approx(r.forecast, rel=1e-12) for r in rows)
    assert all((r.actual is None) == (r.month > dt.date(2024, 5, 1)) for r in changed.values())


def test_forecast_of_sparse_entry_points(spark):
    rows = [feed("New", "FRD", "2023-12-05", 40), feed("Gone", "FRD", "2019-02-05", 12), feed("Zero", "FRD", "2023-01-05", None),
            feed("Later", "FRD", "2024-02-01", 9), feed("New", "FRD", "2024-02-03", 5), feed("New", "FRD", "0001-01-01", 1), feed(None, "FRD", "2023-01-01", 3)]
    d = write_tables(spark, {"arrivals": rows})
    got = {(r.poe, r.month.month): r for r in forecast.arrivals_forecast(spark, d).collect()}
    assert {p for p, _ in got} == {"New", "Gone", "Zero"}
    assert all(r.forecast == 0 for (p, _), r in got.items() if p == "Zero") and got["Gone", 2].forecast < 1e-3
    assert got["New", 2].actual == 5 and got["New", 1].actual == 0 and got["New", 3].actual is None and got["New", 12].last_year == 40
    assert forecast.arrivals_forecast(spark, write_tables(spark, {})).collect() == []
