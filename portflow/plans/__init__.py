"""End-to-end analyses over the arrivals feed and the quarterly output table.

Each public query function takes ``(spark, data_dir)`` plus keyword
parameters and returns a lazy ``DataFrame``. Many queries also have a
reference statement in SQL (a ``<query>.sql`` file beside the code) that
states the same result over the input tables registered as views; the test
suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement of a query, by query name."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
