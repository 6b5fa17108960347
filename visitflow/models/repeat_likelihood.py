"""Prediction of whether a chronic patient's upcoming visit will only repeat prior medication."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.diagnoses import any_code_matches
from visitflow.models.classifier import (
    evaluate_predictions,
    report_metrics,
    score,
    train_and_save_model,
)
from visitflow.operators.asof import lookback_window
from visitflow.operators.frames import create_literal_df
from visitflow.operators.joins import lookup_join
from visitflow.periods import ANALYSIS_DAY, REPORTING_START, Period
from visitflow.plans.baskets import BASKET_KEY
from visitflow.plans.pairing import (
    DEFAULT_RULES,
    RepeatRules,
    RepeatSearch,
    compare_pairs,
    deduplicate_pairs,
    get_paired_basket_keys,
)
from visitflow.sources.tables import Source, Tables, open_tables
from visitflow.workspace import materialize, new_temp_path

FEATURES = (
    "gap_weeks",
    "prior_drugs",
    "prior_diagnoses",
    "prior_in_cohort",
    "repeat_log_odds",
    "last_outcome",
)


def repeat_likelihood_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    held_out_from: date = REPORTING_START,
    today: date = ANALYSIS_DAY,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Train on pairs before ``held_out_from`` and predict the repeat probability of the rest.

    A likely repeat can be offered as a remote refill. The model and its holdout metrics are saved
    under ``target``, which must not already contain a model.
    """
    target = target or new_temp_path(spark, "repeat_likelihood")
    examples = materialize(
        build_repeat_examples(open_tables(spark, source), today, rules)
    )
    is_holdout = Period(first=held_out_from).contains("vstdate")
    train_and_save_model(
        examples.filter(~is_holdout).select(*FEATURES, "is_repeat"),
        create_literal_df(
            spark, [[0] * len(FEATURES)], dict.fromkeys(FEATURES, "double")
        ),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        "is_repeat",
        target,
    )
    scored = score(examples.filter(is_holdout), target, [*BASKET_KEY, "is_repeat"])
    report_metrics(evaluate_predictions(scored, "is_repeat"), target)
    return scored


def build_repeat_examples(
    tables: Tables, today: date, rules: RepeatRules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated pairs through ``today`` with ``is_repeat`` and pre-visit features.

    Features come from the prior basket and the patient's comparison outcomes up to the minimum
    lookback gap before the visit. The history includes pairs dropped by deduplication, because
    deduplication depends on later dates and would leak future information.
    """
    search = RepeatSearch(tables, Period(last=today), rules)
    pairs = materialize(search.with_prior(search.tested()))
    codes = search.codes(get_paired_basket_keys(pairs)).withColumns(
        {
            "diagnoses": F.log1p(F.size("codes")),
            "in_cohort": any_code_matches(F.col("codes"), rules.cohort).cast("int"),
        }
    )
    comparisons = materialize(
        compare_pairs(pairs, search.contents(pairs), codes).select(
            *BASKET_KEY,
            "is_repeat",
            F.floor(F.datediff("vstdate", "prior_date") / 7).alias("gap_weeks"),
            F.log1p(F.size("prior_contents")).alias("prior_drugs"),
            "prior_diagnoses",
            "prior_in_cohort",
        )
    )
    history_features = _build_history_features(comparisons, rules.lookback.min_gap)
    examples = lookup_join(
        deduplicate_pairs(comparisons), history_features, ["hn", "vstdate"]
    )
    return examples.fillna(0, list(FEATURES))


def _build_history_features(comparisons: DataFrame, min_gap: int) -> DataFrame:
    """Summarize comparison outcomes at least ``min_gap`` days earlier, per patient and day."""
    daily_counts = comparisons.groupBy("hn", "vstdate").agg(
        F.count_if("is_repeat").alias("repeats"),
        F.count_if(~F.col("is_repeat")).alias("changes"),
    )
    window = lookback_window(["hn"], "vstdate", min_gap)
    log_repeats, log_changes = (
        F.log1p(F.sum(name).over(window)) for name in ("repeats", "changes")
    )
    return daily_counts.select(
        "hn",
        "vstdate",
        (log_repeats - log_changes).alias("repeat_log_odds"),
        F.last(F.signum(F.col("repeats") - F.col("changes")))
        .over(window)
        .alias("last_outcome"),
    )
