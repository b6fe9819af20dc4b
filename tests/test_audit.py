"""Analyses with expected rows written by hand.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest

from portflow.plans import entry_points
from test_plans import feed, write_tables


def test_shares_and_recovery_by_entry_type(spark):
    rows = [feed("Alpha Port", "FRD", "2019-01-05", 40), feed("Alpha Port", "FRD", "2023-02-01", 30), feed("Beta Air", "FRD", "2023-02-01", 10)]
    d = write_tables(spark, {"arrivals": rows})
    shares = {(r.year, r.type): r.share for r in entry_points.entry_type_shares_by_year(spark, d).collect()}
    assert shares == {(2019, "Sea"): 1.0, (2023, "Sea"): 0.75, (2023, "Air"): 0.25}
    recovery = entry_points.recovery_by_entry_type(spark, d)
    now = [r.asDict() for r in recovery.collect() if r.quarter == dt.date(2023, 1, 1) and r.type == "Sea"]
    assert len(now) == 1 and 75.0 in now[0].values()
