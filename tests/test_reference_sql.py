"""Every query with a reference SQL statement gives the same rows as DuckDB
running that statement, on the smallest data folder and on the odd one
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from portflow.catalog import QUERIES
from portflow.plans import reference_sql, reference_sql_names
from support import assert_same_rows, duck, duck_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = spark_rows(QUERIES[name](spark, data_dir))
    want = duck_rows(duck(data_dir), reference_sql(name))
    assert_same_rows(got, want, rel=1e-7, abs_=1e-6, context=f"{name}@{folder}")
