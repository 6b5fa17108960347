"""The repeat-medication report and its visit-level detail.

The report counts hypertension and diabetes patients with the same diagnoses and drugs as at a prior
visit, whose refill could therefore have been handled remotely.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.signatures import format_diagnosis_codes, format_drug_totals
from visitflow.functions.text import is_full_match
from visitflow.operators.frames import union_all
from visitflow.operators.joins import lookup_join
from visitflow.operators.keyed import get_latest_per_key, sample_per_group
from visitflow.operators.series import build_date_spine, fill_gaps, expand_by_day
from visitflow.periods import (
    ALL_DATES,
    ANALYSIS_DAY,
    REPORTED_PERIOD,
    RESTATED_DAYS,
    RESTATED_PERIOD,
    Period,
)
from visitflow.plans.baskets import BASKET_KEY
from visitflow.plans.pairing import (
    DEFAULT_RULES,
    RepeatRules,
    RepeatSearch,
    compare_pairs,
    deduplicate_pairs,
    get_paired_basket_keys,
)
from visitflow.reports import REPEAT_COUNT, TELEMEDICINE_CODE
from visitflow.sources.tables import Source, Tables, open_tables
from visitflow.workspace import materialize


def summarize_repeats(repeats: DataFrame, tables: Tables, period: Period) -> DataFrame:
    """Aggregate repeats into one report record per day for the home facility, unsorted."""
    spine = build_date_spine(tables.spark, period, "vstdate")
    return _build_report_records(repeats, spine).select(
        tables.home_facility().alias("hoscode"), "*"
    )


def _build_report_records(repeats: DataFrame, spine: DataFrame) -> DataFrame:
    # Date spine rows have a null hn, so they ensure a record per day without affecting the counts.
    return (
        union_all([repeats.select(*spine.columns, "hn").dropna(), spine])
        .groupBy(*spine.columns)
        .agg(F.count_distinct("hn").alias(REPEAT_COUNT))
        .withColumn("vstdate", F.col("vstdate").cast("string"))
        .withColumnRenamed("vstdate", "visit_date")
    )


def remed_summary(
    spark: SparkSession,
    source: Source,
    today: date = ANALYSIS_DAY,
    days: int = RESTATED_DAYS,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the patients with a repeat on each of the last ``days`` days, newest first."""
    tables = open_tables(spark, source)
    period = Period.trailing(today, days)
    records = summarize_repeats(
        RepeatSearch(tables, period, rules).repeats(), tables, period
    )
    return records.coalesce(1).sortWithinPartitions(F.desc("visit_date"))


def remed_by_facility(
    spark: SparkSession,
    source: Source,
    period: Period = RESTATED_PERIOD,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the repeat-medication report for every facility at once from pooled data.

    Each facility's data is evaluated independently. Every facility that is registered or has any
    billing line gets one row per day.
    """
    tables = open_tables(spark, source)
    billing_facilities = tables["opitemrece"].select(tables.facility())
    facilities = (
        billing_facilities.union(tables.registry().select("hoscode"))
        .dropna()
        .distinct()
    )
    repeats = RepeatSearch(tables, period, rules, per_facility=True).repeats()
    return _build_report_records(repeats, expand_by_day(facilities, period, "vstdate"))


def cohort_visits(
    spark: SparkSession,
    source: Source,
    period: Period = RESTATED_PERIOD,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """List the period's hypertension and diabetes visits that had drugs and no procedure."""
    search = RepeatSearch(open_tables(spark, source), period, rules)
    eligible_baskets = materialize(search.tested())
    cohort_codes = F.filter("codes", lambda code: is_full_match(code, rules.cohort))
    formatted_codes = search.codes(eligible_baskets).select(
        "vn",
        format_diagnosis_codes(cohort_codes).alias("cohort_codes"),
        format_diagnosis_codes(F.col("codes")).alias("diagnoses"),
    )
    return lookup_join(eligible_baskets, formatted_codes, ["vn"])


def repeat_visits(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_DATES,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """List each visit that repeats an earlier one, with the drugs and diagnoses that they share."""
    search = RepeatSearch(open_tables(spark, source), period, rules)
    pairs = search.pairs()
    codes = search.codes(get_paired_basket_keys(pairs))
    repeats = (
        compare_pairs(pairs, search.contents(pairs), codes)
        .filter("is_repeat")
        .withColumn("drugs", format_drug_totals(F.col("contents")))
        .select(*BASKET_KEY, "prior_vn", "prior_date", "drugs")
    )
    formatted_codes = codes.select(
        "vn", format_diagnosis_codes(F.col("codes")).alias("diagnoses")
    )
    return lookup_join(repeats, formatted_codes, ["vn"])


def build_repeat_series(
    tables: Tables, period: Period, rules: RepeatRules = DEFAULT_RULES
) -> DataFrame:
    """Build a daily series of eligible (tested), paired and repeat patient counts."""
    search = RepeatSearch(tables, period, rules)
    eligible_baskets = materialize(search.tested())
    pairs = materialize(deduplicate_pairs(search.with_prior(eligible_baskets)))
    outcomes = search.compare(pairs).select("hn", "vstdate", "is_repeat")
    counts = (
        union_all([eligible_baskets.select("hn", "vstdate"), outcomes])
        .groupBy("hn", F.col("vstdate").alias("visit_date"))
        .agg(F.bool_or("is_repeat").alias("repeated"))
        .groupBy("visit_date")
        .agg(
            F.count("*").alias("tested_patients"),
            F.count("repeated").alias("paired_patients"),
            F.count_if("repeated").alias("repeat_patients"),
        )
    )
    series = fill_gaps(build_date_spine(tables.spark, period, "visit_date"), counts)
    return series.withColumn(
        "repeat_share", F.try_divide("repeat_patients", "paired_patients")
    )


def compare_repeat_sets(
    repeats: DataFrame, is_after: Column, period: Period, count_cols: tuple[str, str]
) -> DataFrame:
    """Count daily patients in the before and after repeat sets, and how many were gained or lost."""
    counts = (
        repeats.groupBy(F.col("vstdate").alias("visit_date"), "hn")
        .agg(F.bool_or(~is_after).alias("before"), F.bool_or(is_after).alias("after"))
        .groupBy("visit_date")
        .agg(
            F.count_if("before").alias(count_cols[0]),
            F.count_if("after").alias(count_cols[1]),
            F.count_if(~F.col("before")).alias("gained"),
            F.count_if(~F.col("after")).alias("lost"),
        )
    )
    return fill_gaps(
        build_date_spine(repeats.sparkSession, period, "visit_date"), counts
    )


def remed_by_visit_type(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTED_PERIOD,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Count telemedicine repeats and patients with an in-person repeat, per facility.

    The facility and visit type come from the latest visit record with the same patient and visit
    number. Repeats with no matching visit record are excluded.
    """
    tables = open_tables(spark, source)
    keys = ["hn", "vn"]
    repeats = RepeatSearch(tables, period, rules).repeats().select(*keys)
    records = (
        tables["ovst"].select(*keys, "visit_id", "hcode", "ovstist").dropna(subset=keys)
    )
    visits = get_latest_per_key(
        lookup_join(records, repeats, keys, "left_semi"), keys, ["visit_id"]
    )
    telemedicine_codes = (
        tables["ovstist"]
        .filter(F.col("export_code") == TELEMEDICINE_CODE)
        .select("ovstist", F.lit(True).alias("remote"))
        .distinct()
    )
    return (
        visits.join(telemedicine_codes, "ovstist", "left")
        .withColumn("hoscode", tables.facility())
        .groupBy("hoscode")
        .agg(
            F.count("*").alias("repeats"),
            F.count("remote").alias("telemedicine_repeats"),
            F.count_distinct(F.when(F.col("remote").isNull(), F.col("hn"))).alias(
                "other_patients"
            ),
        )
        .withColumn(
            "telemedicine_share", F.col("telemedicine_repeats") / F.col("repeats")
        )
    )


def repeat_audit_sample(
    spark: SparkSession,
    source: Source,
    size: int = 50,
    seed: int = 0,
    period: Period = ALL_DATES,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Draw a stratified sample of ``size`` repeats and ``size`` non-repeat pairs per month.

    The sample is intended for chart review and is deterministic for a given seed and input. Use
    ``stratum_size`` to weight findings back to all pairs.
    """
    search = RepeatSearch(open_tables(spark, source), period, rules)
    month = F.trunc("vstdate", "month").alias("visit_month")
    pairs = materialize(search.outcomes().select("hn", "vn", month, "is_repeat"))
    strata = ["visit_month", "is_repeat"]
    sizes = pairs.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    return lookup_join(
        sample_per_group(pairs, strata, ["hn", "vn"], size, seed), sizes, strata
    )
