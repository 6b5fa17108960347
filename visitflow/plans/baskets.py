"""Drug baskets and diagnosis sets used to compare visits.

A *basket* is a (patient, visit number, date) combination with at least one billed drug line. Its
*contents* are the total quantity of each drug.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.diagnoses import (
    CHRONIC_PATTERN,
    DIABETES_PATTERN,
    HYPERTENSION_PATTERN,
    any_code_matches,
)
from visitflow.functions.signatures import format_diagnosis_codes, format_drug_totals
from visitflow.functions.text import is_full_match
from visitflow.operators.asof import lookback_window, get_daily_max, latest_in_lookback
from visitflow.operators.joins import lookup_join
from visitflow.periods import ALL_DATES, DEFAULT_LOOKBACK, Lookback, Period
from visitflow.sources.tables import Source, Tables, open_tables

BASKET_KEY = ("hn", "vn", "vstdate")


def drug_lines(tables: Tables, period: Period | None = None) -> DataFrame:
    """Return billed drug lines with a patient number. Null dates are kept if no period is given."""
    lines = tables["opitemrece"].filter(F.col("hn").isNotNull())
    if period is not None:
        lines = lines.filter(period.contains("vstdate"))
    return lines.join(tables["drugitems"].select("icode"), "icode", "left_semi")


def collect_basket_contents(
    lines: DataFrame, scope_cols: Sequence[str] = (), gathered: bool = False
) -> DataFrame:
    """Collect each basket's ``contents``: (icode, total) sorted by code, excluding null totals.

    Lines are summed before they are collected, so the number of drugs bounds the array size.
    Set ``gathered`` to skip a shuffle when a join has already co-located each basket's lines.
    """
    key_cols = [*scope_cols, *BASKET_KEY]
    totals = lines.groupBy(*key_cols, "icode").agg(F.sum("qty").alias("total"))
    if not gathered:
        # The sum spreads a basket across partitions, so a partial collect would gain nothing.
        totals = totals.repartition(*key_cols)
    entry = F.when(F.col("total").isNotNull(), F.struct("icode", "total"))
    return totals.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(entry)).alias("contents")
    )


def collect_basket_drugs(lines: DataFrame) -> DataFrame:
    """Collect each basket's sorted, distinct drug codes as ``drugs``, regardless of quantity."""
    return lines.groupBy(*BASKET_KEY).agg(
        F.sort_array(F.collect_set("icode")).alias("drugs")
    )


def collect_diagnosis_codes(
    diagnoses: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect each visit number's sorted, distinct diagnosis codes as ``codes``."""
    return diagnoses.groupBy(*scope_cols, "vn").agg(
        F.sort_array(F.collect_set("icd10")).alias("codes")
    )


def filter_cohort_visits(
    df: DataFrame, tables: Tables, cohort: str = CHRONIC_PATTERN
) -> DataFrame:
    """Keep the rows whose visit number has a diagnosis matching the ``cohort`` pattern."""
    in_cohort = is_full_match(F.col("icd10"), cohort) & F.col("vn").isNotNull()
    cohort_visits = tables["ovstdiag"].filter(in_cohort).select("vn").distinct()
    return lookup_join(df, cohort_visits, ["vn"], "left_semi")


def prior_basket(patient_key: Sequence[str], lookback: Lookback) -> Column:
    """Return a window expression for the patient's latest (vstdate, vn) in the lookback."""
    return latest_in_lookback(patient_key, "vstdate", "vn", lookback).alias("prior")


def flatten_prior(df: DataFrame) -> DataFrame:
    """Flatten ``prior`` into ``prior_vn`` and ``prior_date``, dropping rows where it is null."""
    return (
        df.filter(F.col("prior").isNotNull())
        .withColumns(
            {"prior_vn": F.col("prior.vn"), "prior_date": F.col("prior.vstdate")}
        )
        .drop("prior")
    )


def find_prior_baskets(
    lines: DataFrame, lookback: Lookback, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Find the prior basket to compare with for each patient and date that has a basket.

    Selects the latest basket in the lookback window, breaking ties by highest visit number.
    """
    patient_key = [*scope_cols, "hn"]
    patient_days = get_daily_max(lines, patient_key, "vstdate", "vn")
    return flatten_prior(
        patient_days.select(
            *patient_key, "vstdate", prior_basket(patient_key, lookback)
        )
    )


def drug_baskets(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each visit's billed lines into a canonical signature of drugs and quantities."""
    return collect_basket_contents(drug_lines(open_tables(spark, source))).select(
        *BASKET_KEY,
        F.size("contents").alias("drug_count"),
        format_drug_totals(F.col("contents")).alias("signature"),
    )


def diagnosis_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each visit's diagnoses into a canonical set, and flag hypertension and diabetes."""
    codes = F.col("codes")
    return collect_diagnosis_codes(open_tables(spark, source)["ovstdiag"]).select(
        "vn",
        F.size(codes).alias("code_count"),
        format_diagnosis_codes(codes).alias("signature"),
        any_code_matches(codes, HYPERTENSION_PATTERN).alias("hypertension"),
        any_code_matches(codes, DIABETES_PATTERN).alias("diabetes"),
    )


def prior_visits(
    spark: SparkSession, source: Source, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Match each dated basket to the same patient's latest basket in the lookback window.

    Baskets within the minimum gap are skipped, so the match is not always the previous visit.
    """
    baskets = _get_basket_keys(open_tables(spark, source))
    pairs = lookup_join(
        baskets, find_prior_baskets(baskets, lookback), ["hn", "vstdate"], "left"
    )
    return pairs.withColumn("gap_days", F.datediff("vstdate", "prior_date"))


def lookback_candidates(
    spark: SparkSession, source: Source, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """For each dated basket, count the patient's baskets in the lookback and those too recent."""
    baskets = _get_basket_keys(open_tables(spark, source))
    candidate_window = lookback_window(
        ["hn"], "vstdate", lookback.min_gap, lookback.max_gap
    )
    max_gap_window = lookback_window(["hn"], "vstdate", 1, lookback.max_gap)
    candidate_count = F.zeroifnull(F.sum("count").over(candidate_window))
    daily_counts = (
        baskets.groupBy("hn", "vstdate")
        .count()
        .select(
            "hn",
            "vstdate",
            candidate_count.alias("candidates"),
            (F.zeroifnull(F.sum("count").over(max_gap_window)) - candidate_count).alias(
                "too_recent"
            ),
            F.min("vstdate").over(candidate_window).alias("first_candidate_date"),
            F.max("vstdate").over(candidate_window).alias("last_candidate_date"),
        )
    )
    return lookup_join(baskets, daily_counts, ["hn", "vstdate"])


def _get_basket_keys(tables: Tables) -> DataFrame:
    return drug_lines(tables, ALL_DATES).select(*BASKET_KEY).distinct()
