"""Drug-based classification of hypertension and diabetes visits with a missing diagnosis."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.diagnoses import CHRONIC_PATTERN
from visitflow.functions.text import is_full_match
from visitflow.models.classifier import (
    evaluate_predictions,
    report_metrics,
    score,
    train_and_save_model,
)
from visitflow.operators.frames import create_literal_df, union_all
from visitflow.operators.joins import lookup_join
from visitflow.periods import ALL_DATES, REPORTING_START, date_literal
from visitflow.plans.baskets import BASKET_KEY, collect_basket_drugs, drug_lines
from visitflow.sources.tables import Source, Tables, open_tables
from visitflow.workspace import materialize, new_temp_path


def build_drug_vectorizer(tables: Tables) -> CountVectorizerModel:
    """Build a vectorizer from ``drugs`` to ``features``, with one index per ``drugitems`` code."""
    drug_codes = (
        tables["drugitems"]
        .dropna(subset="icode")
        .select(F.array("icode").alias("drugs"))
    )
    # The vocabulary must be non-empty, even when the drug list is empty.
    placeholder = create_literal_df(tables.spark, [([""],)], {"drugs": "array<string>"})
    fitted = CountVectorizer(inputCol="drugs").fit(union_all([drug_codes, placeholder]))
    # Codes with equal frequency have no defined order, so sort to keep seeded runs reproducible.
    return CountVectorizerModel.from_vocabulary(
        sorted(fitted.vocabulary), "drugs", "features"
    )


def uncoded_cohort_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    held_out_from: date = REPORTING_START,
    cohort: str = CHRONIC_PATTERN,
) -> DataFrame:
    """Predict whether a basket belongs to the cohort using only its drugs.

    The model is trained on diagnosed baskets before ``held_out_from`` and scores all others.
    A high ``probability`` where ``in_cohort`` is null or false suggests a missing or misspelt
    diagnosis. The model and its holdout metrics are saved under ``target``, which must not already
    contain a model.
    """
    tables = open_tables(spark, source)
    target = target or new_temp_path(spark, "uncoded_cohort")
    labels = (
        tables["ovstdiag"]
        .groupBy("vn")
        .agg(F.bool_or(is_full_match(F.col("icd10"), cohort)).alias("in_cohort"))
    )
    unlabelled = collect_basket_drugs(drug_lines(tables, ALL_DATES).dropna(subset="vn"))
    baskets = materialize(lookup_join(unlabelled, labels, ["vn"], "left"))

    is_training = F.col("in_cohort").isNotNull() & (
        F.col("vstdate") < date_literal(held_out_from)
    )
    train_and_save_model(
        baskets.filter(is_training).select("drugs", "in_cohort"),
        create_literal_df(spark, [([],)], {"drugs": "array<string>"}),
        build_drug_vectorizer(tables),
        "in_cohort",
        target,
    )
    scored = score(baskets.filter(~is_training), target, [*BASKET_KEY, "in_cohort"])
    report_metrics(evaluate_predictions(scored, "in_cohort"), target)
    return scored
