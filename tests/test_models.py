"""Tests for model accuracy on holdout data and for leakage of future data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows, run_sql
from visitflow.models.cohort import uncoded_cohort_model
from visitflow.models.forecast import visit_type_forecast
from visitflow.models.models_sql import (
    CURRENT_DRUGS,
    HOLDOUT_PAIRS,
    SCORED_BASKETS,
    VISIT_TYPE_SERIES,
)
from visitflow.models.repeat_likelihood import (
    FEATURES,
    build_repeat_examples,
    repeat_likelihood_model,
)
from visitflow.models.segments import patient_regimen_segments
from visitflow.sinks.stored_table import StoredTable
from visitflow.sources.tables import open_tables


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    margins = np.subtract.outer(scores[labels].to_numpy(), scores[~labels].to_numpy())
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize(
    ("model", "rows", "label", "least_area"),
    [
        (repeat_likelihood_model, HOLDOUT_PAIRS, "is_repeat", 0.65),
        (uncoded_cohort_model, SCORED_BASKETS, "in_cohort", 0.9),
    ],
    ids=["repeats", "cohort"],
)
def test_classifiers_meet_holdout_auc_threshold_and_write_metrics(
    spark, sample, awkward, tmp_path, model, rows, label, least_area
):
    for data_dir, output_dir in ((awkward, None), (sample, str(tmp_path))):
        predictions = model(spark, data_dir, output_dir).toArrow()
        assert_matches_sql(predictions.drop_columns("probability"), data_dir, rows)
        assert predictions.to_pandas().probability.between(0, 1).all()

    labelled_pdf = predictions.to_pandas().dropna(subset=label).astype({label: bool})
    auc = area_under_roc(labelled_pdf[label], labelled_pdf.probability)
    assert auc >= least_area
    assert labelled_pdf.probability.mean() == pytest.approx(
        labelled_pdf[label].mean(), abs=0.1
    )
    metrics = StoredTable(spark, f"{tmp_path}/quality").read().first()
    assert metrics.examples == len(labelled_pdf)
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize(
    "model",
    [
        repeat_likelihood_model,
        uncoded_cohort_model,
        visit_type_forecast,
        patient_regimen_segments,
    ],
)
def test_models_handle_empty_training_data(spark, empty, model):
    assert model(spark, empty).collect() == []


def test_repeat_features_do_not_leak_target_basket_or_later_visits(spark, awkward):
    tables = open_tables(spark, awkward)
    cutoff = date(2026, 4, 20)
    is_recent = F.col("vstdate") >= cutoff
    perturbed_items_df = tables["opitemrece"].withColumn(
        "qty",
        F.when(is_recent, F.col("line_id").cast("decimal(18,4)")).otherwise(
            F.col("qty")
        ),
    )

    def get_examples(source):
        return (
            build_repeat_examples(source, date(2026, 5, 2)).where(is_recent).toArrow()
        )

    original = get_examples(tables)
    perturbed = get_examples(tables.replacing(opitemrece=perturbed_items_df))
    assert any(original["is_repeat"].to_pylist()) and not any(
        perturbed["is_repeat"].to_pylist()
    )
    input_cols = ["hn", "vn", *FEATURES]
    assert_same_rows(
        perturbed.select(input_cols), as_tuples(original.select(input_cols))
    )


def test_forecast_outperforms_mean_and_seasonal_naive_baselines(
    spark, sample, tmp_path
):
    history_pdf = run_sql(sample, VISIT_TYPE_SERIES).to_pandas()
    days = pd.date_range("2025-08-01", "2026-05-02").date

    def pivot_by_date(pdf, value_col):
        return pdf.pivot(
            index=["hoscode", "export_code"], columns="visit_date", values=value_col
        )

    series = pivot_by_date(history_pdf, "visits").reindex(columns=days).fillna(0)
    series = series[series.iloc[:, :-14].sum(axis=1) > 0]
    train = series.to_numpy()[:, :-14]
    actual = series.to_numpy()[:, -14:]

    result_pdf = visit_type_forecast(spark, sample, str(tmp_path)).toArrow().to_pandas()
    forecast = pivot_by_date(result_pdf, "forecast")
    assert forecast.index.equals(series.index) and (forecast >= 0).all(axis=None)
    assert (pivot_by_date(result_pdf, "actual").to_numpy() == actual).all()
    assert forecast.to_numpy().sum() == pytest.approx(actual.sum(), rel=0.25)
    predictions = (
        forecast.to_numpy(),
        train.mean(axis=1, keepdims=True),
        np.tile(train[:, -7:], 2),
    )
    errors = [((prediction - actual) ** 2).sum() for prediction in predictions]
    assert errors[0] < min(errors[1:])
    assert list(
        StoredTable(spark, f"{tmp_path}/quality").read().first()
    ) == pytest.approx(errors)


def test_forecast_does_not_use_holdout_period(spark, awkward):
    tables = open_tables(spark, awkward)
    train_tables = tables.replacing(ovst=tables["ovst"].where("vstdate < '2026-04-19'"))
    expected = as_tuples(visit_type_forecast(spark, tables).drop("actual"))
    assert_same_rows(visit_type_forecast(spark, train_tables).drop("actual"), expected)


def test_earliest_training_data_affects_forecast_trend(spark, sample):
    tables = open_tables(spark, sample)
    early_visits_df = tables["ovst"].where("vstdate < '2025-09-01'")
    totals = [
        visit_type_forecast(spark, source).groupBy().sum("forecast").first()[0]
        for source in (
            tables,
            tables.replacing(ovst=tables["ovst"].union(early_visits_df)),
        )
    ]
    assert totals[1] < 0.99 * totals[0]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_segments_reduce_variance_and_report_exact_distances(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    drugs_pdf = run_sql(data_dir, CURRENT_DRUGS).to_pandas()
    vectors = pd.crosstab(drugs_pdf.hn, drugs_pdf.icode)
    result_pdf = (
        patient_regimen_segments(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    )
    assert sorted(result_pdf.hn) == list(vectors.index)

    patients_pdf = result_pdf.set_index("hn").loc[vectors.index]
    centroids = vectors.groupby(patients_pdf.segment).transform("mean")
    assert set(patients_pdf.segment) <= set(range(8))
    assert (patients_pdf.drug_count == vectors.sum(axis=1)).all()
    assert np.allclose(patients_pdf.distance, ((vectors - centroids) ** 2).sum(axis=1))
    assert (
        patients_pdf.distance.sum()
        <= 0.8 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    assert (
        patients_pdf.segment.groupby(vectors.apply(tuple, axis=1)).nunique().max() == 1
    )
    for profile in StoredTable(spark, str(tmp_path)).read().collect():
        members = vectors[patients_pdf.segment == profile.segment]
        assert profile.patients == len(members)
        assert profile.mean == pytest.approx(members.mean()[members.any()].to_dict())
