"""Distinct patient counts, the chronic patient register and visit number collision detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.diagnoses import (
    CHRONIC_PATTERN,
    DIABETES_PATTERN,
    HYPERTENSION_PATTERN,
)
from visitflow.functions.text import is_full_match
from visitflow.operators.frames import union_all
from visitflow.operators.graphs import connected_components
from visitflow.operators.joins import lookup_join
from visitflow.operators.series import count_rolling_distinct
from visitflow.periods import (
    ALL_DATES,
    ANALYSIS_DAY,
    HISTORY,
    RESTATED_DAYS,
    DEFAULT_LOOKBACK,
    Period,
    date_literal,
)
from visitflow.plans.baskets import BASKET_KEY, drug_lines
from visitflow.plans.visit_types import filter_visits_by_period
from visitflow.sinks.stored_table import StoredTable
from visitflow.sources.tables import Source, Tables, open_tables
from visitflow.workspace import materialize, new_temp_path

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_LG_K = 14


def daily_distinct_patients(
    spark: SparkSession,
    source: Source,
    period: Period = HISTORY,
    span: int = RESTATED_DAYS,
) -> DataFrame:
    """Count exact distinct patients per registered facility, daily and over a rolling ``span``."""
    tables = open_tables(spark, source)
    visits = filter_visits_by_period(tables["ovst"], period.extended_back(span - 1))
    patient_visits = visits.select(tables.facility(), "hn", "visit_date")
    facilities = tables.registry().select("hoscode")
    counts = count_rolling_distinct(
        patient_visits, facilities, "visit_date", "hn", period, span
    )
    return counts.withColumnsRenamed(
        {"on_day": "patients", "in_span": f"patients_{span}d"}
    )


def patient_sketches(tables: Tables, period: Period = ALL_DATES) -> DataFrame:
    """Compute the visit count and a HyperLogLog sketch of patients per facility and month."""
    # The sketch ignores empty strings, so hash first to count an empty patient number too.
    return (
        filter_visits_by_period(tables["ovst"], period)
        .dropna(subset="hn")
        .select(
            tables.facility(), F.trunc("visit_date", "month").alias("visit_month"), "hn"
        )
        .groupBy("hoscode", "visit_month")
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg(F.xxhash64("hn"), _SKETCH_LG_K).alias("sketch"),
        )
    )


def merge_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Aggregate visits and estimated patients by facility-month, facility, month and overall."""
    grains = F.lit(["facility_month", "facility", "month", "total"])
    return (
        sketches.cube("hoscode", "visit_month")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("visits").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
        .select("grain", "hoscode", "visit_month", "visits", "patients")
    )


def approx_distinct_patients(
    spark: SparkSession, source: Source, target_path: str | None = None
) -> DataFrame:
    """Estimate distinct patients at every grain from compact sketches written to ``target_path``.

    Sketches are mergeable, so a patient seen in several months or facilities counts once in a
    total, and totals do not require rescanning the visits.
    """
    sketch_table = StoredTable(
        spark, target_path or new_temp_path(spark, "patient_sketches")
    )
    sketch_table.replace(patient_sketches(open_tables(spark, source)))
    return merge_patient_sketches(sketch_table.read())


def chronic_patient_register(
    spark: SparkSession,
    source: Source,
    today: date = ANALYSIS_DAY,
    lapse_days: int = DEFAULT_LOOKBACK.max_gap,
) -> DataFrame:
    """List patients who received drugs for hypertension or diabetes, and flag those who lapsed.

    A patient has lapsed if their latest basket of any kind is more than ``lapse_days`` days old.
    """
    tables = open_tables(spark, source)
    code = F.col("icd10")
    condition_flags = (
        tables["ovstdiag"]
        .filter(is_full_match(code, CHRONIC_PATTERN) & F.col("vn").isNotNull())
        .groupBy("vn")
        .agg(
            F.bool_or(is_full_match(code, HYPERTENSION_PATTERN)).alias("hypertension"),
            F.bool_or(is_full_match(code, DIABETES_PATTERN)).alias("diabetes"),
        )
    )
    baskets = drug_lines(tables, Period(last=today)).select(*BASKET_KEY).distinct()
    cohort_date = F.when(F.col("hypertension") | F.col("diabetes"), F.col("vstdate"))
    return (
        lookup_join(baskets, condition_flags, ["vn"], "left")
        .groupBy("hn")
        .agg(
            F.bool_or("hypertension").alias("hypertension"),
            F.bool_or("diabetes").alias("diabetes"),
            F.min(cohort_date).alias("first_cohort_date"),
            F.count_distinct(cohort_date).alias("cohort_days"),
            F.max("vstdate").alias("last_basket_date"),
        )
        .filter(F.col("cohort_days") > 0)
        .withColumn(
            "lapsed", F.datediff(date_literal(today), "last_basket_date") > lapse_days
        )
    )


def entangled_patient_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of patient numbers linked by reused visit numbers.

    Diagnoses and procedures are keyed by visit number alone, so the repeat-medication report
    conflates them within a component. Each patient on a shared visit is linked only to that
    visit's lowest patient number, which yields the same components as linking every pair.
    """
    tables = open_tables(spark, source)
    patient_visits = (
        union_all(tables[name].select("hn", "vn") for name in ("ovst", "opitemrece"))
        .filter((F.col("hn") != "") & (F.col("vn") != ""))
        .distinct()
    )
    visit_stats = patient_visits.groupBy("vn").agg(
        F.min("hn").alias("first_hn"), F.count("*").alias("patients")
    )
    edges = materialize(
        lookup_join(
            patient_visits, visit_stats.filter(F.col("patients") > 1), ["vn"]
        ).select("hn", "first_hn")
    )
    components = connected_components(edges).toDF("hn", "group_hn")
    component_sizes = components.groupBy("group_hn").agg(
        F.count("*").alias("group_size")
    )
    shared_visit_counts = edges.groupBy("hn").agg(F.count("*").alias("shared_visits"))
    return lookup_join(components, component_sizes, ["group_hn"]).join(
        shared_visit_counts, "hn"
    )
