"""Visit-type report: counts of appointment, referral and telemedicine visits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.text import is_missing
from visitflow.periods import ANALYSIS_DAY, REPORTING_START, Period
from visitflow.reports import COUNTED_CODES, REPORT_KEY
from visitflow.sources.tables import Source, Tables, open_tables


def filter_visits_by_period(visits: DataFrame, period: Period) -> DataFrame:
    """Filter visits to the period and add a ``visit_date`` column."""
    return visits.filter(period.contains("vstdate")).withColumn(
        "visit_date", F.to_date("vstdate")
    )


def with_export_code(visits: DataFrame, tables: Tables) -> DataFrame:
    """Left join visits to the local-code lookup to add ``export_code``.

    Duplicate lookup keys yield one row per match. Unmatched visits get a null ``export_code``.
    """
    return visits.join(
        tables["ovstist"].select("ovstist", "export_code"), "ovstist", "left"
    )


def aggregate_visit_types(
    weighted_visits: DataFrame, tables: Tables, codes: Sequence[str] = COUNTED_CODES
) -> DataFrame:
    """Sum ``weight`` by facility and ``visit_date``, with one column per national code.

    ``all_types`` sums all visits regardless of code. Supports streaming DataFrames. A negative
    weight retracts a visit.
    """
    sums_by_code = [
        F.sum(F.when(F.col("export_code") == code, F.col("weight")).otherwise(0)).alias(
            f"visit_type_{code}"
        )
        for code in codes
    ]
    return (
        with_export_code(weighted_visits, tables)
        .withColumn("hoscode", tables.facility())
        .groupBy(*REPORT_KEY)
        .agg(*sums_by_code, F.sum("weight").alias("all_types"))
    )


def compute_daily_counts(
    tables: Tables, period: Period, codes: Sequence[str] = COUNTED_CODES
) -> DataFrame:
    """Return unsorted visit-type counts for each facility and day with at least one visit."""
    # Pre-aggregate to shrink the lookup join, which is skewed because its few codes are hot keys.
    weighted_visits = (
        filter_visits_by_period(tables["ovst"], period)
        .groupBy("hcode", "visit_date", "ovstist")
        .agg(F.count("*").alias("weight"))
    )
    return aggregate_visit_types(weighted_visits, tables, codes).drop("all_types")


def visit_type_daily(
    spark: SparkSession,
    source: Source,
    today: date = ANALYSIS_DAY,
    start: date = REPORTING_START,
    codes: Sequence[str] = COUNTED_CODES,
) -> DataFrame:
    """Count visits by facility, day and national type from ``start`` through ``today``.

    Inputs are not deduplicated, so duplicate visit rows or lookup codes count each time. A day
    with only other visit types yields a row of zeros; a day without visits yields no row.
    """
    counts = compute_daily_counts(
        open_tables(spark, source), Period(start, today), codes
    )
    return counts.withColumn("visit_date", F.col("visit_date").cast("string")).orderBy(
        *REPORT_KEY
    )


def typed_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the visit-level detail for the counts, with facility, date and national code.

    ``from_config`` flags visits that defaulted to the home facility. ``registered`` flags visits
    whose facility is in the receiver's registry.
    """
    tables = open_tables(spark, source)
    registry = tables.registry().select("hoscode", F.lit(True).alias("registered"))
    return (
        with_export_code(tables["ovst"], tables)
        .withColumn("hoscode", tables.facility())
        .join(registry, "hoscode", "left")
        .select(
            "visit_id",
            "hoscode",
            is_missing(F.col("hcode")).alias("from_config"),
            F.col("registered").isNotNull().alias("registered"),
            F.to_date("vstdate").alias("visit_date"),
            "export_code",
        )
    )


def visit_code_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per facility, which local visit-type codes the daily counts omit or double-count.

    A code is ``unmapped`` if it has no lookup row and ``ambiguous`` if it has several. Otherwise
    it is ``counted`` or ``not_counted``, depending on its national code.
    """
    tables = open_tables(spark, source)
    usage = (
        tables["ovst"]
        .select(tables.facility(), "ovstist", F.to_date("vstdate").alias("day"))
        .groupBy("hoscode", "ovstist")
        .agg(
            F.count("*").alias("visits"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    mappings = (
        tables["ovstist"]
        .groupBy("ovstist")
        .agg(
            F.count("*").alias("lookup_rows"),
            F.bool_or(F.col("export_code").isin(*COUNTED_CODES)).alias("counted"),
        )
    )
    finding = (
        F.when(F.col("lookup_rows").isNull(), "unmapped")
        .when(F.col("lookup_rows") > 1, "ambiguous")
        .when(F.col("counted"), "counted")
        .otherwise("not_counted")
    )
    return usage.join(mappings, "ovstist", "left").select(
        *usage.columns,
        F.zeroifnull("lookup_rows").alias("lookup_rows"),
        finding.alias("finding"),
    )
