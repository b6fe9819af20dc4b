"""Approximate statistics against brute-force answers computed with pandas
from the same rows."""

import os

import pandas as pd
import pytest

from portflow.plans import approx
from portflow.plans.feed import clean_country, dated

FOLDERS = ["sf0.001", "odd"]


def brute_rows(spark, data_dir):
    from portflow.sources.tables import Tables

    rows = dated(Tables(spark, data_dir).arrivals).where("poe IS NOT NULL")
    return rows.select("poe", "year", "day", "arrivals", clean_country().alias("c")).toPandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw = brute_rows(spark, d)
    exact = raw.groupby(["poe", "year"]).agg(n=("c", "nunique"), rows=("c", "size")).reset_index()
    est = approx.approx_distinct_countries_by_entry_point(spark, d).toPandas()
    m = exact.merge(est, on=["poe", "year"], how="outer", validate="one_to_one")
    assert len(m) == len(exact) == len(est)
    assert (m["rows"] == m["n_rows"]).all()
    rel = (m["n_countries_est"] - m["n"]).abs() / m["n"].where(m["n"] > 0)
    assert (rel.dropna() <= 0.05).mean() >= 0.95
    assert (m.loc[m["n"] == 0, "n_countries_est"] == 0).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_cover_one_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw = brute_rows(spark, d)
    raw["arrivals"] = raw["arrivals"].fillna(0)
    tot = raw.groupby(["year", "poe"])["arrivals"].sum().reset_index()
    tot["T"] = tot.groupby("year")["arrivals"].transform("sum")
    got = approx.approx_top_entry_points(spark, d).toPandas()
    m = tot.merge(got, on=["year", "poe"], how="left")
    must = m[m["arrivals"] >= 0.01 * m["T"]]
    assert must["total_est"].notna().all()
    never = m[m["arrivals"] < 0.005 * m["T"]]
    assert never["total_est"].isna().all()
    kept = m[m["total_est"].notna()]
    assert ((kept["total_est"] - kept["arrivals"]).abs() <= 0.01 * kept["arrivals"].abs()).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_quantiles_are_observed_totals_near_the_rank(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw = brute_rows(spark, d)
    raw["arrivals"] = raw["arrivals"].fillna(0)
    daily = raw.groupby(["poe", "year", "day"])["arrivals"].sum().reset_index()
    got = approx.approx_daily_quantiles_by_entry_point(spark, d).toPandas()
    groups = dict(tuple(daily.groupby(["poe", "year"])))
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = sorted(groups[(r.poe, r.year)]["arrivals"].tolist())
        n = len(vals)
        assert r.n_days == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1.0)
