"""Funnel and sensitivity analyses of the repeat-medication counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.functions.diagnoses import CODE_NORMALIZERS, any_code_matches
from visitflow.functions.signatures import equal_and_nonempty, digests_equal, set_digest
from visitflow.operators.asof import get_daily_max
from visitflow.operators.frames import union_all
from visitflow.operators.joins import lookup_join
from visitflow.operators.series import build_date_spine, fill_gaps
from visitflow.periods import RESTATED_PERIOD, Lookback, Period
from visitflow.plans.baskets import BASKET_KEY, prior_basket, flatten_prior
from visitflow.plans.pairing import (
    DEFAULT_RULES,
    RepeatRules,
    RepeatSearch,
    join_pair_details,
    deduplicate_pairs,
    get_paired_basket_keys,
)
from visitflow.plans.repeats import compare_repeat_sets
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import materialize

# Listed in the order the criteria are evaluated.
FUNNEL_OUTCOMES = (
    "no_diagnosis",
    "not_in_cohort",
    "procedure",
    "no_earlier_basket",
    "other_date_kept",
    "diagnoses_differ",
    "drugs_differ",
    "repeat",
)
SWEPT_LOOKBACKS = tuple(
    Lookback(*bounds) for bounds in product((1, 14, 20, 28), (60, 100, 180))
)


def remed_criteria_funnel(
    spark: SparkSession,
    source: Source,
    period: Period = RESTATED_PERIOD,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the baskets and patients excluded by each criterion, per day.

    Every basket has exactly one outcome, so each day's basket counts sum to its total.
    """
    search = RepeatSearch(open_tables(spark, source), period, rules)
    screened = materialize(_assign_funnel_outcomes(search))
    is_pending = F.col("outcome").isNull()
    comparison_outcome = (
        F.when(~F.col("same_diagnoses"), "diagnoses_differ")
        .when(~F.col("same_drugs"), "drugs_differ")
        .otherwise("repeat")
    )
    compared = search.compare(screened.filter(is_pending)).withColumn(
        "outcome", comparison_outcome
    )
    counts = (
        union_all([screened.filter(~is_pending), compared])
        .groupBy(F.col("vstdate").alias("visit_date"), "outcome")
        .agg(F.count("*").alias("baskets"), F.count_distinct("hn").alias("patients"))
    )
    spine = build_date_spine(spark, period, "visit_date")
    return fill_gaps(
        spine.withColumn("outcome", F.explode(F.lit(list(FUNNEL_OUTCOMES)))), counts
    )


def _assign_funnel_outcomes(search: RepeatSearch) -> DataFrame:
    """Assign each basket in the period an ``outcome``, or null if its pair still needs comparing."""
    visit_flags = (
        search.findings(search.baskets())
        .groupBy("vn")
        .agg(
            F.bool_or(search.in_cohort()).alias("in_cohort"),
            F.max("operated").alias("operated"),
        )
    )
    paired_date = F.when(F.col("prior_date").isNotNull(), F.col("vstdate"))
    latest_paired_date = F.max(paired_date).over(Window.partitionBy("hn", "vn"))
    outcome = (
        F.when(F.col("in_cohort").isNull(), "no_diagnosis")
        .when(~F.col("in_cohort"), "not_in_cohort")
        .when(F.col("operated"), "procedure")
        .when(F.col("prior_date").isNull(), "no_earlier_basket")
        .when(F.col("vstdate") != latest_paired_date, "other_date_kept")
    )
    baskets = search.with_prior(
        lookup_join(search.baskets(), visit_flags, ["vn"], "left"), "left"
    )
    return baskets.select(
        *BASKET_KEY, "prior_vn", "prior_date", outcome.alias("outcome")
    )


def remed_gap_sweep(
    spark: SparkSession,
    source: Source,
    lookbacks: Sequence[Lookback] = SWEPT_LOOKBACKS,
    period: Period = RESTATED_PERIOD,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Count paired and repeat patients per day for each lookback range.

    Pairs are selected independently per range, so a wider range can lower a count. All ranges share
    one window over each patient's visit dates, and basket contents are computed only once.
    """
    if not lookbacks:
        raise ValueError("there is no look-back to sweep")
    longest = max(lookbacks, key=lambda lookback: lookback.max_gap)
    search = RepeatSearch(
        open_tables(spark, source), period, replace(rules, lookback=longest)
    )
    gap_cols = ["min_gap", "max_gap"]
    gap_literals = {
        lb: [F.lit(getattr(lb, c)).alias(c) for c in gap_cols] for lb in lookbacks
    }

    prior_structs = [
        F.struct(*bounds, prior_basket(["hn"], lb))
        for lb, bounds in gap_literals.items()
    ]
    priors = flatten_prior(
        get_daily_max(search.lines, ["hn"], "vstdate", "vn")
        .select("hn", "vstdate", F.array(*prior_structs).alias("choices"))
        .filter(period.contains("vstdate"))
        .select("hn", "vstdate", F.inline("choices"))
    )
    pairs = lookup_join(search.tested(), priors, ["hn", "vstdate"])
    counts = (
        search.compare(materialize(deduplicate_pairs(pairs, gap_cols)))
        .groupBy(*gap_cols, F.col("vstdate").alias("visit_date"), "hn")
        .agg(F.bool_or("is_repeat").alias("repeated"))
        .groupBy(*gap_cols, "visit_date")
        .agg(
            F.count("*").alias("paired_patients"),
            F.count_if("repeated").alias("repeat_patients"),
        )
    )
    all_ranges = F.inline(
        F.array(*(F.struct(*bounds) for bounds in gap_literals.values()))
    )
    return fill_gaps(
        build_date_spine(spark, period, "visit_date").select(all_ranges, "*"), counts
    )


def remed_code_cleanup(
    spark: SparkSession,
    source: Source,
    period: Period = RESTATED_PERIOD,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare daily counts using exact, case-insensitive and fully normalized diagnosis codes.

    Source databases differ in whether ``i10`` or ``I10 `` equals ``I10``. Normalization does not
    affect basket pairing or drug contents, so those are computed once for all three variants.
    """
    search = RepeatSearch(
        open_tables(spark, source), period, replace(rules, code_reading="exact")
    )
    code_variants = F.array(
        *(normalize(F.col("icd10")) for normalize in CODE_NORMALIZERS.values())
    )
    eligible_baskets = search.tested(
        in_cohort=any_code_matches(code_variants, rules.cohort)
    )
    pairs = materialize(deduplicate_pairs(search.with_prior(eligible_baskets)))

    digest_cols = []
    for name, normalize in CODE_NORMALIZERS.items():
        codes = F.sort_array(
            F.array_distinct(F.array_compact(F.transform("codes", normalize)))
        )
        in_cohort = any_code_matches(codes, rules.cohort)
        digest_cols.append(F.when(in_cohort, set_digest(codes)).alias(name))
    code_digests = search.codes(get_paired_basket_keys(pairs)).select(
        "vn", *digest_cols
    )
    details = lookup_join(search.contents(pairs), code_digests, ["vn"])

    same_codes = [
        F.bool_or(digests_equal(name, f"prior_{name}")).alias(name)
        for name in CODE_NORMALIZERS
    ]
    counts = (
        join_pair_details(pairs, details)
        .filter(equal_and_nonempty(F.col("contents"), F.col("prior_contents")))
        .groupBy(F.col("vstdate").alias("visit_date"), "hn")
        .agg(*same_codes)
        .groupBy("visit_date")
        .agg(*(F.count_if(name).alias(f"{name}_count") for name in CODE_NORMALIZERS))
    )
    return fill_gaps(build_date_spine(spark, period, "visit_date"), counts)


def remed_copy_impact(
    spark: SparkSession,
    source: Source,
    period: Period = RESTATED_PERIOD,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare daily counts before and after deduplicating billing lines.

    The report sums duplicate lines, which distorts quantities. ``gained`` counts patients who have
    a repeat only after deduplication, and ``lost`` counts those who have one only before it.
    """
    tables = open_tables(spark, source)
    search = RepeatSearch(tables, period, rules)
    pairs = search.pairs()
    deduped_lines = (
        tables["opitemrece"].select("line_id", *search.lines.columns).distinct()
    )
    deduped_search = RepeatSearch(
        tables.replacing(opitemrece=deduped_lines), period, rules
    )
    repeats = union_all(
        variant.compare(pairs)
        .filter("is_repeat")
        .withColumn("after", F.lit(variant is deduped_search))
        for variant in (search, deduped_search)
    )
    return compare_repeat_sets(
        repeats, F.col("after"), period, ("reported_count", "corrected_count")
    )
