"""Helpers for comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

import duckdb
import pandas as pd

TABLES = ["arrivals", "poe", "countries", "region_map", "sectors", "gdp_lookup", "gdp"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders (and odd)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal_types()):
        return float(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def decimal_types():
    import decimal

    return (decimal.Decimal,)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v).__name__) if v is not None else "", _round_key(v)) for v in row)


def _round_key(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    return str(v)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
        isinstance(a, bool) or isinstance(b, bool)
    ):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _arrow_rows(table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm(c[i]) for c in cols) for i in range(table.num_rows)]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return list(table.column_names), _arrow_rows(table)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    return list(table.column_names), _arrow_rows(table)


def assert_same_rows(
    got: tuple[list[str], list[tuple]],
    want: tuple[list[str], list[tuple]],
    rel: float = 1e-9,
    abs_: float = 1e-6,
    context: str = "",
) -> None:
    """Same column names and the same multiset of rows, floats within tolerance."""
    gcols, grows = got
    wcols, wrows = want
    assert gcols == wcols, f"{context}: columns {gcols} != {wcols}"
    assert len(grows) == len(wrows), f"{context}: {len(grows)} rows != {len(wrows)} rows"
    gs = sorted(grows, key=_key)
    ws = sorted(wrows, key=_key)
    for i, (g, w) in enumerate(zip(gs, ws)):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            raise AssertionError(f"{context}: row {i} differs:\n got  {g}\n want {w}")


def first_differences(got: Iterable[tuple], want: Iterable[tuple], n: int = 5) -> list[str]:
    g = set(got)
    w = set(want)
    return [f"only got: {r}" for r in list(g - w)[:n]] + [f"only want: {r}" for r in list(w - g)[:n]]
