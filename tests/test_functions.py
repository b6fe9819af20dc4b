"""Column functions and operators on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portflow.functions import (
    clean_label,
    is_plain_decimal,
    normalize_key,
    parse_day,
    parse_day_strict,
    plain_decimal,
    quarter_end,
    quarter_label,
    round_half_up,
    short_name,
    super_region,
    title_word,
)
from portflow.operators.aggregate import group_sum, rollup_levels
from portflow.operators.clean import ColumnCollision, normalize_headers, resolve_aliases
from portflow.operators.windows import growth_by_rows, growth_calendar, rank_desc, stack_bounds


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_parse_day_accepts_only_exact_real_days(spark):
    texts = ["2021-02-28", "2021-02-30", "2023-6-5", "2024-02-29T00:00:00", " 2022-08-14",
             "03/04/2021", "NA", "", None, "2021-01-01\n", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = col_values(df, parse_day("d"))
    assert got == [dt.date(2021, 2, 28), None, None, None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29)]


def test_strict_parse_fails_on_bad_text_and_keeps_null(spark):
    ok = spark.createDataFrame([("2020-02-10",), (None,)], "d string")
    assert col_values(ok, parse_day_strict("d")) == [dt.date(2020, 2, 10), None]
    bad = spark.createDataFrame([("2020-02-30",)], "d string")
    with pytest.raises(Exception, match="unreadable"):
        bad.select(parse_day_strict("d")).collect()


def test_quarter_end_and_label(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 10),), (dt.date(2021, 12, 31),)], "d date")
    assert col_values(df, quarter_end("d")) == [dt.date(2020, 3, 31), dt.date(2021, 12, 31)]
    assert col_values(df, quarter_label("d")) == ["2020Q1", "2021Q4"]


def test_normalize_key_strips_every_outer_space(spark):
    df = spark.createDataFrame([("\tabc ",), (" xyz　",), (None,), ("a b",)], "c string")
    assert col_values(df, normalize_key("c")) == ["ABC", "XYZ", None, "A B"]


def test_short_name_and_clean_label(spark):
    df = spark.createDataFrame([("Korea, Republic of", "a_b_c"), ("Chad", None)], "n string, s string")
    assert col_values(df, short_name("n")) == ["Korea", "Chad"]
    assert col_values(df, clean_label("s")) == ["a b_c", ""]


def test_plain_decimal(spark):
    texts = ["12", "12.5", "-3", "+4", " 7 ", "1,234.5", "..", "", None, "1.", ".5", "1e3", "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert col_values(df, plain_decimal("v")) == [12.0, 12.5, -3.0, 4.0, 7.0] + [None] * 8
    assert col_values(df, is_plain_decimal("v")) == [True] * 5 + [False] * 8


def test_round_half_up(spark):
    df = spark.createDataFrame([(56.4,), (56.5,), (43.6,), (-0.5,)], "x double")
    assert col_values(df, round_half_up("x")) == [56.0, 57.0, 44.0, 0.0]


def test_super_region_matches_value_against_pattern(spark):
    df = spark.createDataFrame([("East Asia",), ("ASEAN",), ("Europe",), (None,), ("asia",)], "r string")
    assert col_values(df, super_region("r")) == ["Asia", "Asia", "Europe", "Others", "Others"]


def test_title_word(spark):
    df = spark.createDataFrame([("AIR",), (" sea ",), (None,)], "t string")
    assert col_values(df, title_word("t")) == ["Air", "Sea", None]


def test_rank_keeps_ties_and_dense_rank_keeps_groups(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 7), ("d", 5)], "k string, v long")
    ranked = df.withColumn("r", rank_desc("v")).withColumn("d", rank_desc("v", dense=True))
    assert sorted(r.k for r in ranked.where("r <= 2").collect()) == ["a", "b"]
    assert sorted(r.k for r in ranked.where("d <= 2").collect()) == ["a", "b", "c"]


def test_growth_by_rows_and_calendar(spark):
    df = spark.createDataFrame([(2020 * 4 + 0, 100), (2020 * 4 + 2, 150), (2020 * 4 + 3, 0), (2021 * 4, 5)],
                               "q int, v long")
    out = df.select("q", growth_by_rows("v", "q").alias("rows"), growth_calendar("v", "q").alias("cal"))
    got = {r.q: (r.rows, r.cal) for r in out.collect()}
    assert got[8080] == (None, None)
    assert got[8082] == (50.0, None)
    assert got[8083] == (-100.0, -100.0)
    assert got[8084] == (None, None)


def test_stack_bounds_follow_order(spark):
    df = spark.createDataFrame([("g", "b", 2), ("g", "a", 1), ("g", None, 4)], "g string, t string, v long")
    start, end = stack_bounds("v", [F.col("t").asc_nulls_first()], by=["g"])
    got = {r.t: (r.s, r.e) for r in df.select("t", start.alias("s"), end.alias("e")).collect()}
    assert got == {None: (0, 4), "a": (4, 5), "b": (5, 7)}


def test_group_sum_skips_absent_measures_and_nulls_add_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 3)], "k string, m long")
    out = group_sum(df, ["k"], {"total": "m", "other": "missing_column"})
    assert out.columns == ["k", "total"]
    assert {r.k: r.total for r in out.collect()} == {"a": 0, "b": 3}


def test_rollup_levels_sum_to_total(spark):
    df = spark.createDataFrame([("x", "p", 1), ("x", "q", 2), ("y", "p", 4)], "r string, c string, v long")
    out = rollup_levels(df, {"detail": ["r", "c"], "region": ["r"], "total": []}, "v", "t")
    by_level = {}
    for row in out.collect():
        by_level.setdefault(row.level, 0)
        by_level[row.level] += row.t
    assert by_level == {"detail": 7, "region": 7, "total": 7}


def test_headers_normalise_and_synonyms_resolve(spark):
    df = spark.createDataFrame([("a", "b")], "` Continent ` string, ISO3 string")
    out = resolve_aliases(normalize_headers(df), {"continent_name": ["continent_name", "continent"],
                                                  "three_letter_country_code": ["iso3"]})
    assert out.columns == ["continent_name", "three_letter_country_code"]
    clash = spark.createDataFrame([("a", "b")], "`A` string, `a ` string")
    with pytest.raises(ColumnCollision):
        normalize_headers(clash)
