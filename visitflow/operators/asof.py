"""Backward as-of lookups with a minimum and a maximum gap.

A range self-join is quadratic in a patient's visits, which is infeasible for a shared patient
number with millions of visits. Since all rows with the same key and day have the same result, they
are first aggregated to one row, the lookup runs as a window over those rows, and the result is
joined back. Even a hot key's window is then bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from visitflow.periods import Lookback


def lookback_window(
    keys: Sequence[str], date_col: str, min_gap: int, max_gap: int | None = None
) -> WindowSpec:
    """Return a per-key window of rows ``min_gap`` to ``max_gap`` days before the current row."""
    start = Window.unboundedPreceding if max_gap is None else -max_gap
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, -min_gap)
    )


def latest_in_lookback(
    keys: Sequence[str], date_col: str, value_col: str, lookback: Lookback
) -> Column:
    """Return the latest (date, value) in the lookback, or null. Expects one row per key and day."""
    # An unbounded-preceding frame is evaluated incrementally; a sliding one is recomputed per row.
    latest = F.last(F.struct(date_col, value_col)).over(
        lookback_window(keys, date_col, lookback.min_gap)
    )
    return F.when(F.datediff(date_col, latest[date_col]) <= lookback.max_gap, latest)


def get_daily_max(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return the maximum ``value_col`` per key and day, or null if all values are null."""
    return df.groupBy(*keys, date_col).agg(F.max(value_col).alias(value_col))
