"""General operators on small rows built here."""

import pytest


from portflow.operators.aggregate import peak_total, quarterly_sum
from portflow.operators.clean import filter_choice, filter_equals, having_positive, numeric_or_drop
from portflow.operators.joins import enrich_flagged, enrich_inner, lookup, map_values


def test_lookup_never_multiplies_rows(spark):
    facts = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "code string")
    dim = spark.createDataFrame([("A", "Asia", "x"), ("A", "Europe", "y")], "code string, cont string, name string")
    out = lookup(facts, dim, "code", "code", ["cont"], ["cont", "name"])
    assert out.count() == 4
    assert sorted((r.code or "", r.cont or "") for r in out.collect()) == [("", ""), ("A", "Asia"), ("A", "Asia"),
                                                                           ("B", "")]
    flagged = enrich_flagged(facts, dim.limit(1), "code", ["cont"])
    assert sorted((r.code or "", r._merge) for r in flagged.collect()) == [
        ("", "left_only"), ("A", "both"), ("A", "both"), ("B", "left_only")]
    assert enrich_inner(facts, dim, "code", ["cont"]).count() == 4


def test_map_values_with_default(spark):
    df = spark.createDataFrame([("SGP",), ("XXX",), (None,)], "c string")
    got = [r[0] for r in df.select(map_values("c", {"SGP": "ASEAN"}, "Other")).collect()]
    assert got == ["ASEAN", "Other", "Other"]


def test_filters(spark):
    df = spark.createDataFrame([("abs", "p0", "12"), ("abs", "p1", "x"), ("qoq", "p0", "..")],
                               "series string, sector string, value string")
    assert filter_equals(df, {"series": "abs", "sector": "p0"}).count() == 1
    assert filter_choice(df, "series", "All").count() == 3
    assert filter_choice(df, "series", "qoq").count() == 1
    assert [r.value for r in numeric_or_drop(df, "value").collect()] == [12.0]
    pos = having_positive(spark.createDataFrame([("a", 0), ("b", 2), ("c", None)], "k string, v long"), ["k"], "v")
    assert [r.k for r in pos.collect()] == ["b"]


def test_quarterly_sum_and_peak(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2020, 2, 1), 1), (dt.date(2020, 3, 31), 2), (dt.date(2020, 4, 1), 4),
                                (None, 8)], "d date, v long")
    got = {r.quarter: r.n for r in quarterly_sum(df, "d", "v", "n").collect()}
    assert got == {dt.date(2020, 1, 1): 3, dt.date(2020, 4, 1): 4}
    assert peak_total(df, ["d"], "v").collect()[0].peak == 8
