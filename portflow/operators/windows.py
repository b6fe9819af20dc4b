"""Window operators: ranks, growth, rebasing, stacking and shares.

Apply them to aggregated rows (one row per period, entry point, country...).
A window without ``by`` runs in a single task, which is fine for a few
hundred aggregated rows and wrong for a raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from portflow.functions.common import as_col
from portflow.functions.numbers import pct_change, ratio


def _spec(by: Sequence[str | Column] = ()):
    return Window.partitionBy(*[as_col(c) for c in by]) if by else Window.partitionBy()


def rank_desc(measure: str | Column, by: Sequence[str | Column] = (), dense: bool = False) -> Column:
    """Rank by ``measure``, largest first: ties share a rank; ``dense`` leaves
    no gaps after ties. Nulls rank last."""
    w = _spec(by).orderBy(as_col(measure).desc_nulls_last())
    return (F.dense_rank() if dense else F.rank()).over(w).cast("int")


def group_total(measure: str | Column, by: Sequence[str | Column] = ()) -> Column:
    """The group's total of ``measure`` on every row of the group."""
    return F.sum(as_col(measure)).over(_spec(by))


def share_of_total(measure: str | Column, by: Sequence[str | Column] = ()) -> Column:
    """The row's share of its group's total; null when the total is 0."""
    return ratio(as_col(measure), group_total(measure, by))


def growth_by_rows(
    measure: str | Column, order: str | Column, lag: int = 1, by: Sequence[str | Column] = ()
) -> Column:
    """Percent change from ``lag`` rows earlier in ``order``.

    Rows compare by position: a missing period shifts the comparison. Null on
    the first ``lag`` rows and over a zero base.
    """
    w = _spec(by).orderBy(as_col(order))
    return pct_change(as_col(measure), F.lag(as_col(measure), lag).over(w))


def value_periods_back(
    measure: str | Column, period_index: str | Column, periods: int, by: Sequence[str | Column] = ()
) -> Column:
    """The value of the row exactly ``periods`` periods earlier on a calendar
    index (for example a consecutive quarter number), null when that period has
    no row. A gap is never bridged by an older period."""
    w = _spec(by).orderBy(as_col(period_index)).rangeBetween(-periods, -periods)
    return F.max(as_col(measure)).over(w)


def growth_calendar(
    measure: str | Column, period_index: str | Column, periods: int = 1, by: Sequence[str | Column] = ()
) -> Column:
    """Percent change against the period exactly ``periods`` earlier."""
    return pct_change(as_col(measure), value_periods_back(measure, period_index, periods, by))


def rebase_index(measure: str | Column, order: str | Column, by: Sequence[str | Column] = ()) -> Column:
    """``measure`` as a percentage of the first row's value in ``order``."""
    w = _spec(by).orderBy(as_col(order)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ratio(as_col(measure), F.first(as_col(measure)).over(w)) * 100


def stack_bounds(
    measure: str | Column, order: Sequence[Column], by: Sequence[str | Column] = ()
) -> tuple[Column, Column]:
    """Start and end of each segment when the group's rows are stacked from 0
    in ``order``: start is the sum of earlier segments, end = start + measure."""
    w = _spec(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(as_col(measure)).over(w)
    return end - as_col(measure), end


def stack_normalized(
    measure: str | Column, order: Sequence[Column], by: Sequence[str | Column] = ()
) -> tuple[Column, Column, Column]:
    """Each segment's share of its group and its cumulative 0-1 bounds."""
    start, end = stack_bounds(measure, order, by)
    total = group_total(measure, by)
    return ratio(as_col(measure), total), ratio(start, total), ratio(end, total)
