"""Forecasts of appointment, referral and telemedicine visits per facility.

Most facilities have too few visits to estimate their own trend or weekly seasonality. A forecast
is therefore the product of three components, each estimated at a level with enough data:

* the weekly total across all facilities for the visit type, extrapolated from a linear trend
  fitted to all training days, with more weight on recent weeks;
* the facility's share of that total, also weighted by recency;
* the weekday's share of the facility's weekly visits, shrunk toward the pooled share.

All three use sums over the daily counts, so every series is fitted in a single aggregation.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.models.classifier import report_metrics
from visitflow.operators.joins import lookup_join
from visitflow.operators.series import expand_by_day
from visitflow.periods import ANALYSIS_DAY, HISTORY_START, Period, date_literal
from visitflow.plans.visit_types import compute_daily_counts
from visitflow.reports import COUNTED_CODES, VISIT_TYPE_COUNTS
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import materialize, new_temp_path

_SERIES_KEY = ("hoscode", "export_code")
_DAYS_PER_WEEK = 7
_SHARE_HALF_LIFE_DAYS = 120
# Visit count at which a facility's own seasonality and the pooled seasonality have equal weight.
_SEASONALITY_PRIOR_VISITS = 50


def visit_type_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date = HISTORY_START,
    last: date = ANALYSIS_DAY,
    horizon: int = 14,
    trend_half_life_weeks: float = 13,
) -> DataFrame:
    """Forecast the ``horizon`` days ending on ``last``, training on the preceding days.

    ``actual`` is the count observed so far. Squared errors are saved under ``target`` for the
    forecast and two baselines: each series' daily mean, and seasonal naive (last week repeated).
    The trend uses every training day, with weights that halve every ``trend_half_life_weeks``.
    """
    training = Period(start, last - timedelta(horizon))
    holdout = Period.trailing(last, horizon)
    if training.length < 2 * _DAYS_PER_WEEK:
        raise ValueError("a forecast needs at least two weeks to learn from")
    counts = materialize(
        compute_daily_counts(open_tables(spark, source), Period(start, last))
        .withColumnsRenamed(dict(zip(VISIT_TYPE_COUNTS, COUNTED_CODES)))
        .unpivot(
            ["hoscode", "visit_date"], list(COUNTED_CODES), "export_code", "actual"
        )
        .filter(F.col("actual") > 0)
    )
    trend = _LinearTrend(training, trend_half_life_weeks)
    predictions = _predict(_fit(counts, training, trend), training, trend, holdout)
    with_actuals = materialize(
        lookup_join(predictions, counts, [*_SERIES_KEY, "visit_date"], "left").fillna(
            0, ["actual"]
        )
    )
    squared_errors = [
        F.sum(F.pow(F.col(name) - F.col("actual"), 2)).alias(f"{name}_squared_error")
        for name in ("forecast", "daily_mean", "last_week")
    ]
    report_metrics(
        with_actuals.agg(*squared_errors), target or new_temp_path(spark, "forecast")
    )
    return with_actuals.select(*_SERIES_KEY, "visit_date", "actual", "forecast")


class _LinearTrend:
    """Weighted least-squares fit of daily counts against week, as sums over days with visits."""

    def __init__(self, training: Period, half_life_weeks: float) -> None:
        weeks = [-(age_days // _DAYS_PER_WEEK) for age_days in range(training.length)]
        weights = [2 ** (week / half_life_weeks) for week in weeks]
        mean_week = fmean(weeks, weights)
        variance = fmean([(week - mean_week) ** 2 for week in weeks], weights)
        week = F.ceil(
            F.datediff("visit_date", date_literal(training.last)) / _DAYS_PER_WEEK
        )
        weighted_count = (
            _DAYS_PER_WEEK
            * F.col("actual")
            * F.pow(2.0, week / half_life_weeks)
            / sum(weights)
        )
        self.weeks_after_middle = week - mean_week
        self.level = F.sum(weighted_count)
        self.slope = F.sum(weighted_count * self.weeks_after_middle) / variance


def _fit(counts: DataFrame, training: Period, trend: _LinearTrend) -> DataFrame:
    """Compute per-series sums for the forecast and baselines. Days without visits contribute 0."""
    age_days = F.datediff(date_literal(training.last), "visit_date")

    def sum_by_weekday(visits: Column) -> Column:
        by_day = (
            F.when(F.weekday("visit_date") == day, visits)
            for day in range(_DAYS_PER_WEEK)
        )
        return F.array(*(F.zeroifnull(F.sum(value)) for value in by_day))

    return (
        counts.filter(training.contains("visit_date"))
        .groupBy(*_SERIES_KEY)
        .agg(
            F.sum("actual").alias("visits"),
            F.sum(F.col("actual") * F.pow(0.5, age_days / _SHARE_HALF_LIFE_DAYS)).alias(
                "weight"
            ),
            trend.level.alias("level"),
            trend.slope.alias("slope"),
            sum_by_weekday(F.col("actual")).alias("weekdays"),
            sum_by_weekday(F.when(age_days < _DAYS_PER_WEEK, F.col("actual"))).alias(
                "latest_weekdays"
            ),
        )
    )


def _predict(
    fitted: DataFrame, training: Period, trend: _LinearTrend, holdout: Period
) -> DataFrame:
    def pooled_sum(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("export_code", "visit_date"))

    weekday = F.weekday("visit_date")
    weekday_visits = F.col("weekdays")[weekday]
    trend_estimate = (
        pooled_sum("level") + pooled_sum("slope") * trend.weeks_after_middle
    )
    weekly_total = F.greatest(trend_estimate, F.lit(0))
    facility_share = F.col("weight") / pooled_sum("weight")
    pooled_seasonality = pooled_sum(weekday_visits) / pooled_sum("visits")
    seasonality = (weekday_visits + _SEASONALITY_PRIOR_VISITS * pooled_seasonality) / (
        F.col("visits") + _SEASONALITY_PRIOR_VISITS
    )
    return expand_by_day(fitted, holdout, "visit_date").select(
        *_SERIES_KEY,
        "visit_date",
        (weekly_total * facility_share * seasonality).alias("forecast"),
        (F.col("visits") / training.length).alias("daily_mean"),
        F.col("latest_weekdays")[weekday].alias("last_week"),
    )
