"""Event proximity filtering and interval merging on wall-clock timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.joins import lookup_join


def time_bucket(time_col: str, width: timedelta) -> Column:
    """Return the index of the bucket of size ``width`` that contains a wall-clock timestamp."""
    seconds = int(width.total_seconds())
    if seconds < 1 or width != timedelta(seconds=seconds):
        raise ValueError(
            f"a bucket must be a positive number of whole seconds, not {width}"
        )
    return F.expr(
        f"(`{time_col}` - TIMESTAMP_NTZ '0001-01-01') div INTERVAL '{seconds}' SECOND"
    )


def filter_by_nearby_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    keep_matched: bool = True,
) -> DataFrame:
    """Keep rows with a same-key event within ``max_gap``, or the rest if ``keep_matched`` is false.

    Events are aggregated to the first and last timestamp per bucket of width ``max_gap``. Those two
    determine matches for the bucket and its neighbours, so each row has at most three join
    candidates regardless of how many events its key has. Events with a null key never match.
    """
    event_ranges = (
        events.dropna(subset=list(keys))
        .groupBy(*keys, time_bucket(time_col, max_gap).alias("_bucket"))
        .agg(
            (F.min(time_col) - max_gap).alias("_from"),
            (F.max(time_col) + max_gap).alias("_to"),
        )
        .withColumn(
            "_bucket", F.explode(F.sequence(F.col("_bucket") - 1, F.col("_bucket") + 1))
        )
    )
    bucketed = df.withColumn("_bucket", time_bucket(time_col, max_gap))
    in_range = F.col(time_col).between(F.col("_from"), F.col("_to"))
    how = "left_semi" if keep_matched else "left_anti"
    return lookup_join(bucketed, event_ranges, [*keys, "_bucket"], how, in_range).drop(
        "_bucket"
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    Other columns are summed. A single event is a zero-length interval, and the output can be merged
    again with later events. Intervals starting in the same bucket of width ``max_gap`` always
    merge, so they are pre-aggregated; the window then has one row per bucket, even for a hot key.
    """
    measures = [
        name for name in intervals.columns if name not in (*keys, start_col, end_col)
    ]
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in measures),
    ]
    window = Window.partitionBy(*keys).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, time_bucket(start_col, max_gap).alias("_bucket"))
        .agg(*agg_exprs)
        .withColumn("_opens", F.col(start_col) > previous_max_end + max_gap)
        .withColumn("_spell", F.count_if("_opens").over(window))
        .groupBy(*keys, "_spell")
        .agg(*agg_exprs)
        .drop("_spell")
    )
