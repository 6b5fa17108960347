"""Test the additive model and the quality scores on held-out rows."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from visitflow.llm.additive_model import fit_additive_model
from visitflow.llm.corpus import sample_labelled_docs, read_table
from visitflow.llm.quality_classifier import (
    FEATURES,
    fit_quality_model,
    quality_score,
    quality_scores,
    extract_text_features,
)


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(1).random((6000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def accuracy(model) -> float:
        return np.mean((model.probability(features[4000:]) > 0.5) == labels[4000:])

    pairwise_model = fit_additive_model(features[:4000], labels[:4000], pairs=1)
    assert (1, 3) in pairwise_model.tables and accuracy(pairwise_model) > 0.95
    assert accuracy(fit_additive_model(features[:4000], labels[:4000], pairs=0)) < 0.6


def test_model_learns_non_monotonic_shape_function():
    features = np.random.default_rng(2).random((3000, 1))
    model = fit_additive_model(features, (abs(features[:, 0] - 0.5) < 0.2).astype(int))
    assert model.probability(np.array([[0.1], [0.5], [0.9]])).round().tolist() == [
        0,
        1,
        0,
    ]


def test_extracts_expected_features_from_short_text():
    features = extract_text_features(
        pa.array(["x y", "Go go go!\n$5 each.\nGo go go!", None])
    )
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        {
            "words": 8,
            "word_length": 21 / 8,
            "short_word_share": 7 / 8,
            "distinct_word_share": 5 / 8,
            "top_word_share": 2 / 8,
            "doubled_word_share": 0,
            "repeated_triple_share": 1 / 8,
            "line_length": 8 / 3,
            "repeated_line_share": 1 / 3,
            "capital_share": 2 / 28,
            "digit_share": 1 / 28,
            "symbol_share": 1 / 28,
            "exclamation_share": 2 / 28,
            "pause_share": 1 / 28,
            "space_share": 7 / 28,
        }
    )
    assert not features[2].any() and not extract_text_features(pa.array([""])).any()


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")]
    )
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, None), (None, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, label int")
    assert sorted(sample_labelled_docs(docs, labels, 10).collect()) == [
        (1, "a", 1),
        (3, "", 0),
    ]
    assert sample_labelled_docs(docs, labels, 1).count() == 1


def test_edge_case_scores_depend_only_on_text(spark):
    docs, labels = make_labelled_corpus(spark, range(300))
    model = fit_quality_model(with_conflicting_columns(docs), labels)
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    duplicated_df = documents(spark, list(enumerate(texts * 2)))
    scored_df = duplicated_df.select("doc_id", quality_score("text", model))
    scores = [score for _, score in sorted(scored_df.collect())]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[: len(texts)] == scores[len(texts) :]


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    scores = {row.doc_id: row for row in quality_scores(spark, sample).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())
    labels = read_table(spark, sample, "labels")
    held_out_rows = [row for row in labels.collect() if scores[row.doc_id].held_out]
    for quality in (0, 1):
        predictions = [
            scores[row.doc_id].predicted
            for row in held_out_rows
            if row.quality == quality
        ]
        assert predictions.count(quality) / len(predictions) > 0.9

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out_rows])
    flipped_labels = labels.withColumn(
        "quality", F.abs(F.col("quality") - is_held_out.cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_scores_default_to_half_without_labels(spark, no_corpus):
    assert quality_scores(spark, no_corpus).collect() == []
    docs, labels = make_labelled_corpus(spark, range(3))
    model = fit_quality_model(docs, labels.limit(0))
    assert docs.select(quality_score("text", model)).distinct().collect() == [(0.5,)]
