"""Plan checks: no query runs Python per row, year filters reach the scan,
and dimension joins are broadcast."""

import contextlib
import io
import os
import re

import pytest
from portflow.plans import flow
from portflow.plans.feed_reports import arrivals_in_year


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_year_range_is_pushed_to_the_scan(spark, data_root):
    df = arrivals_in_year(spark, os.path.join(data_root, "sf0.001"), 2021, 2022)
    text = plan_text(df)
    assert "PushedFilters" in text and "2021-01-01" in text and "2022-12-31" in text


def test_dimension_join_is_broadcast(spark, data_root):
    text = plan_text(flow.flow_detail(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in text


def test_repeated_keys_shuffle_the_feed_once(spark, data_root):
    from portflow.plans.feed_reports import duplicate_keys_report

    text = plan_text(duplicate_keys_report(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("\nArguments: hashpartitioning(") == 1


def test_copies_are_counted_by_more_tasks_in_a_larger_feed(spark):
    from portflow.plans.feed_reports import copies

    feed = spark.range(1800).selectExpr(
        "concat('Port ', id % 7) AS poe", "concat('AB', id % 9) AS country", "concat('2023-01-0', 1 + id % 5) AS date", "id AS arrivals", "id + 1 AS arrivals_male",
        "nullif(id, 5) AS arrivals_female", "timestamp_seconds(1672639200 + id) AS loaded_at")
    once, twice = (copies(rows, rows_per_task=500) for rows in (feed, feed.union(feed)))
    assert (once.rdd.getNumPartitions(), twice.rdd.getNumPartitions()) == (4, 8)
    assert twice.selectExpr("sum(n_copies)", "count(*)").first()[:] == (3600, 1800)
