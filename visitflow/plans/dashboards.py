"""Dashboard views of daily visit-type counts: area rollups, trends, rankings and network totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.operators.graphs import find_ancestors
from visitflow.operators.series import fill_gaps, expand_by_day
from visitflow.periods import REPORTED_PERIOD, Period
from visitflow.plans.visit_types import compute_daily_counts
from visitflow.reports import TELEMEDICINE_COUNT, VISIT_TYPE, VISIT_TYPE_COUNTS
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import materialize

_AREA_LEVELS = ("province", "district", "hoscode")
_DAYS_PER_WEEK = 7


def visit_type_area_rollup(
    spark: SparkSession, source: Source, period: Period = REPORTED_PERIOD
) -> DataFrame:
    """Roll up monthly counts by facility, district and province, with a total for the whole area.

    Unregistered facilities have a null province and district. ``area_level`` distinguishes these
    groups from subtotal rows, whose lower-level columns are also null.
    """
    tables = open_tables(spark, source)
    monthly_counts = (
        compute_daily_counts(tables, period)
        .groupBy(F.trunc("visit_date", "month").alias("visit_month"), "hoscode")
        .agg(*_sum_visit_type_counts())
        .join(tables.registry().select(*_AREA_LEVELS), "hoscode", "left")
        .withColumn("named", F.col("hoscode").isNotNull())
    )
    area_level = (
        F.when(F.grouping("province") == 1, "total")
        .when(F.grouping("district") == 1, "province")
        .when(F.grouping("hoscode") == 1, "district")
        .otherwise("facility")
    )
    grouping_sets = [
        ("visit_month", *_AREA_LEVELS[:depth]) for depth in range(len(_AREA_LEVELS) + 1)
    ]
    return (
        monthly_counts.groupingSets(grouping_sets, "visit_month", *_AREA_LEVELS)
        .agg(
            area_level.alias("area_level"),
            F.count_if("named").alias("facilities"),
            *_sum_visit_type_counts(),
        )
        .select(
            "visit_month", "area_level", *_AREA_LEVELS, "facilities", *VISIT_TYPE_COUNTS
        )
    )


def telemedicine_trend(
    spark: SparkSession, source: Source, period: Period = REPORTED_PERIOD
) -> DataFrame:
    """Compute the rolling seven-day telemedicine share and running total per facility and day."""
    counts = materialize(compute_daily_counts(open_tables(spark, source), period))
    date_spine = expand_by_day(
        counts.select("hoscode").distinct(), period, "visit_date"
    )
    facility_window = Window.partitionBy("hoscode").orderBy("visit_date")
    rolling_window = facility_window.rowsBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    share = F.try_divide("telemedicine_7d", "counted_7d")
    return (
        fill_gaps(date_spine, counts)
        .withColumn("telemedicine_7d", F.sum(TELEMEDICINE_COUNT).over(rolling_window))
        .withColumn("counted_7d", F.sum(VISIT_TYPE.total()).over(rolling_window))
        .select(
            "hoscode",
            "visit_date",
            "telemedicine_7d",
            "counted_7d",
            share.alias("share_7d"),
            F.lag(share, _DAYS_PER_WEEK)
            .over(facility_window)
            .alias("share_week_before"),
            F.sum(TELEMEDICINE_COUNT)
            .over(facility_window)
            .alias("telemedicine_to_date"),
        )
    )


def telemedicine_ranking(
    spark: SparkSession, source: Source, period: Period = REPORTED_PERIOD
) -> DataFrame:
    """Rank registered facilities by telemedicine share within each facility type.

    Ties get the same rank. A facility with no counted visits has a null share and rank.
    """
    tables = open_tables(spark, source)
    totals = (
        compute_daily_counts(tables, period)
        .groupBy("hoscode")
        .agg(
            F.sum(TELEMEDICINE_COUNT).alias("telemedicine"),
            F.sum(VISIT_TYPE.total()).alias("counted"),
        )
    )
    facilities = (
        tables.registry().select("hoscode", "hosptype").join(totals, "hoscode", "left")
    )
    peer_window = Window.partitionBy("hosptype")
    # Unlike a double, 25 decimal places distinguish any two ratios of counts below a trillion.
    exact_share = F.try_divide(
        F.col("telemedicine").cast("decimal(13,0)"),
        F.col("counted").cast("decimal(24,0)"),
    )
    rank = F.rank().over(peer_window.orderBy(exact_share.desc_nulls_last()))
    return facilities.fillna(0).select(
        "*",
        F.try_divide("telemedicine", "counted").alias("telemedicine_share"),
        F.when(F.col("counted") > 0, rank).alias("place"),
        F.try_divide(
            F.sum("telemedicine").over(peer_window), F.sum("counted").over(peer_window)
        ).alias("peer_share"),
    )


def facility_network_totals(
    spark: SparkSession, source: Source, period: Period = REPORTED_PERIOD
) -> DataFrame:
    """Sum the counts for each facility and all its descendants in the supervision hierarchy.

    ``depth`` is the number of hops to the farthest member. Each member is counted once, even if
    the hierarchy contains a cycle.
    """
    tables = open_tables(spark, source)
    counts_by_member = compute_daily_counts(tables, period).groupBy(
        F.col("hoscode").alias("member")
    )
    return (
        find_ancestors(tables["hospital"], "hospcode", "parent_hospcode")
        .join(counts_by_member.agg(*_sum_visit_type_counts()), "member", "left")
        .groupBy(F.col("ancestor").alias("hoscode"))
        .agg(
            F.count("*").alias("members"),
            F.max("steps").alias("depth"),
            *_sum_visit_type_counts(),
        )
        .fillna(0)
    )


def _sum_visit_type_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in VISIT_TYPE_COUNTS]
