"""Measure how late-arriving rows change a day's repeat-medication count after it is first reported.

Each day is evaluated in two point-in-time *views*: as of that day's last run, and a final view with
all rows. A view is identified by its run date; the final view uses the day after the period. Each
row is tagged with the first view in which it is visible, so the tables are read for all views
together, and only the few baskets that a view actually compares are rebuilt as of that view.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.diagnoses import CHRONIC_PATTERN
from visitflow.functions.text import is_full_match
from visitflow.operators.asof import lookback_window
from visitflow.operators.frames import union_all
from visitflow.operators.joins import lookup_join
from visitflow.periods import (
    RESTATED_PERIOD,
    RUN_TIMES,
    DEFAULT_LOOKBACK,
    Lookback,
    Period,
    combine_date_time,
    date_literal,
)
from visitflow.plans.baskets import (
    BASKET_KEY,
    collect_basket_contents,
    collect_diagnosis_codes,
    drug_lines,
    flatten_prior,
)
from visitflow.plans.pairing import compare_pairs, get_paired_basket_keys
from visitflow.plans.repeats import compare_repeat_sets
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import materialize

_VIEW_KEY = ["view"]


def remed_late_row_drift(
    spark: SparkSession,
    source: Source,
    period: Period = RESTATED_PERIOD,
    run_time: time = RUN_TIMES[-1],
    lookback: Lookback = DEFAULT_LOOKBACK,
    cohort: str = CHRONIC_PATTERN,
) -> DataFrame:
    """Compare each day's count as of that day's ``run_time`` with its final count.

    ``gained`` and ``lost`` count the patients added and removed by late-arriving rows.
    """
    tables = open_tables(spark, source)
    final_view = F.date_add(date_literal(period.last), 1)
    visible_from = F.greatest(
        F.least(_first_visible_day(run_time), final_view), date_literal(period.first)
    )
    lines, diagnoses, procedures = (
        df.withColumn("seen_from", visible_from)
        for df in (
            drug_lines(tables, period.extended_back(lookback.max_gap)),
            tables["ovstdiag"].dropna(subset=["vn", "icd10"]),
            tables["doctor_operation"].dropna(subset="vn"),
        )
    )

    cohort_diagnoses = diagnoses.filter(is_full_match(F.col("icd10"), cohort))
    eligible = _get_eligible_baskets_by_view(
        lines.filter(period.contains("vstdate")),
        cohort_diagnoses,
        procedures,
        final_view,
    )
    priors = _find_prior_baskets_by_view(lines, period, lookback, final_view)
    pairs = materialize(lookup_join(eligible, priors, ["hn", "vstdate", "view"]))

    basket_keys = get_paired_basket_keys(pairs, _VIEW_KEY)
    contents = collect_basket_contents(
        _get_visible_rows(lines, basket_keys, list(BASKET_KEY)), _VIEW_KEY
    )
    codes = collect_diagnosis_codes(
        _get_visible_rows(diagnoses, basket_keys, ["vn"]), _VIEW_KEY
    )
    repeats = compare_pairs(pairs, contents, codes, _VIEW_KEY).filter("is_repeat")
    return compare_repeat_sets(
        repeats, F.col("view") == final_view, period, ("first_count", "final_count")
    )


def _first_visible_day(run_time: time) -> Column:
    """Return the date of the first daily run at or after a row's ``loaded_at``."""
    load_date = F.to_date("loaded_at")
    return F.date_add(
        load_date,
        (F.col("loaded_at") > combine_date_time(load_date, run_time)).cast("int"),
    )


def _explode_views(df: DataFrame, final_view: Column) -> DataFrame:
    return df.withColumn("view", F.explode(F.array("vstdate", final_view)))


def _get_eligible_baskets_by_view(
    lines: DataFrame,
    cohort_diagnoses: DataFrame,
    procedures: DataFrame,
    final_view: Column,
) -> DataFrame:
    """Return the baskets with a drug line, a cohort diagnosis and no procedure as of each view."""
    baskets = lines.groupBy(*BASKET_KEY).agg(F.min("seen_from").alias("billed"))
    findings = union_all(
        [
            cohort_diagnoses.select("vn", F.col("seen_from").alias("coded")),
            procedures.select("vn", F.col("seen_from").alias("operated")),
        ]
    )
    visits = findings.groupBy("vn").agg(
        F.min("coded").alias("coded"), F.min("operated").alias("operated")
    )
    return (
        _explode_views(lookup_join(baskets, visits, ["vn"]), final_view)
        .filter(
            "billed <= view AND coded <= view AND (operated IS NULL OR operated > view)"
        )
        .select(*BASKET_KEY, "view")
    )


def _find_prior_baskets_by_view(
    lines: DataFrame, period: Period, lookback: Lookback, final_view: Column
) -> DataFrame:
    """Find the latest visible basket in the lookback window for each patient, date and view."""
    # Keep at most one row per patient, date and view to bound the size of the collected list.
    arrivals = lines.groupBy("hn", "vstdate", "seen_from").agg(F.max("vn").alias("vn"))
    candidate_window = lookback_window(
        ["hn"], "vstdate", lookback.min_gap, lookback.max_gap
    )
    candidates = F.collect_list(F.struct("vstdate", "vn", "seen_from")).over(
        candidate_window
    )
    patient_days = arrivals.withColumn("candidates", candidates).filter(
        period.contains("vstdate")
    )
    visible_candidates = F.filter(
        "candidates", lambda basket: basket["seen_from"] <= F.col("view")
    )
    priors = _explode_views(patient_days, final_view).select(
        "hn", "vstdate", "view", F.array_max(visible_candidates).alias("prior")
    )
    return flatten_prior(priors).distinct()


def _get_visible_rows(
    df: DataFrame, basket_keys: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return each row once per view in which it is visible and matches ``basket_keys``."""
    view_keys = basket_keys.select(*join_keys, "view").distinct()
    return lookup_join(
        df, view_keys, join_keys, condition=F.col("seen_from") <= F.col("view")
    )
