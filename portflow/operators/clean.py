"""Column-name and row cleaning of delivered tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnCollision(ValueError):
    """Two column names become equal after normalising."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strips outer white space from column names and lower-cases them.

    Fails when two names collide afterwards. Works on the plan only.
    """
    names = [c.strip().lower() for c in df.columns]
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ColumnCollision(f"column name '{n}' occurs twice after normalising")
        seen.add(n)
    return df.toDF(*names)


def resolve_aliases(df: DataFrame, synonyms: Mapping[str, Sequence[str]]) -> DataFrame:
    """Renames, for each canonical name, the first candidate present to it.

    Candidates are tried in order; a canonical name that is already present is
    its own first candidate when listed so. Column order is unchanged.
    """
    renames: dict[str, str] = {}
    present = list(df.columns)
    for canonical, candidates in synonyms.items():
        for cand in candidates:
            if cand in present and cand not in renames:
                if cand != canonical:
                    renames[cand] = canonical
                break
    return df.withColumnsRenamed(renames) if renames else df


def fill_missing(df: DataFrame, fills: Mapping[str, object | Column]) -> DataFrame:
    """Replaces nulls of each column by a constant or by another column."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in fills.items()}
    )


def drop_invalid(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows with a null (or NaN) in any listed column."""
    return df.na.drop(subset=list(cols))


def filter_choice(df: DataFrame, col: str | Column, choice: str, all_value: str = "All") -> DataFrame:
    """Equality filter that ``all_value`` turns off (the filter is then left out
    of the plan, not evaluated per row)."""
    if choice == all_value:
        return df
    c = F.col(col) if isinstance(col, str) else col
    return df.where(c == F.lit(choice))


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows matching every column = value pair."""
    out = df
    for c, v in conditions.items():
        out = out.where(F.col(c) == F.lit(v))
    return out


def having_positive(df: DataFrame, keys: Sequence[str], measure: str, out: str = "total") -> DataFrame:
    """Group totals that are valid and above 0."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(out)).where(F.col(out) > 0)


def numeric_or_drop(df: DataFrame, col: str) -> DataFrame:
    """Reads ``col`` as a plain decimal number and drops rows where it is not one."""
    from portflow.functions.numbers import plain_decimal

    return df.withColumn(col, plain_decimal(col)).where(F.col(col).isNotNull())
