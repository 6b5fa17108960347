"""Daily time series: date spines, gap filling, consecutive-day runs and rolling distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.operators.joins import lookup_join
from visitflow.periods import Period, date_literal


def build_date_spine(spark: SparkSession, period: Period, date_col: str) -> DataFrame:
    """Return one row per day of the period."""
    return expand_by_day(spark.range(1, numPartitions=1), period, date_col).drop("id")


def expand_by_day(df: DataFrame, period: Period, date_col: str) -> DataFrame:
    """Explode each row into one row per day of the period."""
    return df.withColumn(date_col, F.explode(period.days()))


def fill_gaps(spine: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join ``counts`` onto ``spine`` by all spine columns, filling missing counts with 0."""
    measures = [name for name in counts.columns if name not in spine.columns]
    return lookup_join(spine, counts, spine.columns, "left").fillna(0, measures)


def with_run_start(
    df: DataFrame, keys: Sequence[str], date_col: str, start_col: str
) -> DataFrame:
    """Add the start date of each row's run of consecutive days. Expects one row per key and day."""
    window = Window.partitionBy(*keys).orderBy(date_col)
    is_consecutive = F.datediff(date_col, F.lag(date_col).over(window)).eqNullSafe(1)
    with_starts = df.withColumn(start_col, F.when(~is_consecutive, F.col(date_col)))
    return with_starts.withColumn(start_col, F.max(start_col).over(window))


def count_rolling_distinct(
    df: DataFrame,
    groups: DataFrame,
    date_col: str,
    item_col: str,
    period: Period,
    span: int,
) -> DataFrame:
    """Count distinct items per group, daily (``on_day``) and over ``span`` days (``in_span``).

    Every row of ``groups`` gets a row for every day of the period. Instead of being exploded to
    each day it covers, an occurrence emits +1 on its own day and -1 when it expires or the item
    occurs again. The running sum of those deltas is the exact trailing count.
    """
    keys = groups.columns
    is_relevant = F.col(item_col).isNotNull() & period.extended_back(span - 1).contains(
        date_col
    )
    occurrences = df.filter(is_relevant).select(*keys, item_col, date_col).distinct()
    next_date = F.lead(date_col).over(
        Window.partitionBy(*keys, item_col).orderBy(date_col)
    )
    intervals = occurrences.withColumn(
        "_until", F.least(F.date_add(date_col, span), next_date)
    )

    first_day = date_literal(period.first)
    start_event = F.struct(
        F.greatest(date_col, first_day).alias(date_col),
        (F.col(date_col) >= first_day).alias("seen"),
        F.lit(1).alias("step"),
    )
    end_event = F.struct(
        F.greatest("_until", first_day).alias(date_col),
        F.lit(False).alias("seen"),
        F.lit(-1).alias("step"),
    )
    deltas = (
        intervals.select(*keys, F.inline(F.array(start_event, end_event)))
        .groupBy(*keys, date_col)
        .agg(F.count_if("seen").alias("on_day"), F.sum("step").alias("step"))
    )
    running_total = F.sum("step").over(Window.partitionBy(*keys).orderBy(date_col))
    series = fill_gaps(expand_by_day(groups, period, date_col), deltas)
    return series.select(*keys, date_col, "on_day", running_total.alias("in_span"))
