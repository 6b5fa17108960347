"""Test text statistics against expected values and SQL, and learned rules on held-out rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from visitflow.llm.corpus import read_table
from visitflow.llm.corpus_sql import TEXT_COUNTS
from visitflow.llm.decision_lists import Condition, first_matching_rule, learn_rules
from visitflow.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    fit_quality_rules,
    quality_verdicts,
    compute_text_statistics,
)


def make_numbered_text(num_words: int) -> str:
    return " ".join(map(str, range(100, 100 + num_words)))


def test_text_statistics_match_expected_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n\x0b\n \n": (0, 0, 0, 0, 0, True),
        "a a a": (3, 3, 0, 0, 0, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "a b c x a\nb\tc A b c": (10, 10, 0, 0, 6, True),
        "<🙂>\n\n<🙂>\n\n<🙂>\r\n<🙂>": (4, 12, 8, 2, 4, True),
        "no break": (1, 8, 0, 0, 0, True),
        make_numbered_text(49): (49, 147, 0, 0, 0, True),
        make_numbered_text(50): (50, 150, 0, 0, 0, False),
        make_numbered_text(30) + " z" * 30: (60, 120, 0, 0, 30, False),
        make_numbered_text(30) + " z" * 31: (61, 121, 0, 0, 31, True),
        "z " * 200_000: (200_000, 200_000, 0, 0, 200_000, True),
    }
    stats_df = compute_text_statistics(
        with_conflicting_columns(documents(spark, list(enumerate(cases))))
    )
    expected = [(i, *counts) for i, counts in enumerate(cases.values())]
    assert_same_rows(
        stats_df.select("row.doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )


def test_text_statistics_match_reference_sql(
    spark, sample, no_corpus, tmp_path, assert_states
):
    edge_case_df = documents(spark, list(enumerate([*EDGE_CASE_TEXTS, prose(1, 5000)])))
    edge_case_df.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{no_corpus}/labels.parquet")
    for corpus_dir in (sample, str(tmp_path), no_corpus):
        assert_states(
            TEXT_COUNTS,
            quality_verdicts(spark, corpus_dir).drop("kept", "rule"),
            corpus_dir,
        )


def test_learns_conjunction_and_second_rule_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = rng.random((6000, 3))
    true_labels = (features[:, 0] > 0.7) & (features[:, 1] <= 0.5) | (
        features[:, 2] > 0.9
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.02)
    rules = learn_rules(dict(zip("abc", features[:4000].T)), noisy_labels[:4000])
    holdout_df = spark.createDataFrame(
        features[4000:].tolist(), "a double, b double, c double"
    )
    predictions = [
        row[0] is not None
        for row in holdout_df.select(first_matching_rule(rules)).collect()
    ]
    assert np.mean(predictions == true_labels[4000:]) > 0.98


def test_returns_name_of_first_matching_rule(spark):
    rules = [
        (Condition("id", True, 1), Condition("id", False, 2)),
        (Condition("id", True, 0),),
    ]
    result_df = spark.range(4).select("id", first_matching_rule(rules))
    assert_same_rows(
        result_df, [(0, None), (1, "id > 0"), (2, "id > 1 AND id <= 2"), (3, "id > 0")]
    )


def test_learned_rules_filter_holdout_without_python_udfs_or_shuffle(
    spark, tmp_path, capsys
):
    rules = fit_quality_rules(*make_labelled_corpus(spark, range(400)))
    holdout_df = with_conflicting_columns(
        make_labelled_corpus(spark, range(400, 600))[0]
    )
    holdout_df.union(holdout_df.filter("doc_id = 401")).write.parquet(
        f"{tmp_path}/docs"
    )
    filtered_df = drop_low_quality(spark.read.parquet(f"{tmp_path}/docs"), rules)
    assert filtered_df.columns == holdout_df.columns
    expected = [(i,) for i in [401, *range(400, 600)] if i % 4]
    assert_same_rows(filtered_df.select("doc_id"), expected)
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert plan.count("sort_array") == 1


def test_quality_verdicts_match_sample_labels(spark, sample):
    verdicts_df = quality_verdicts(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    expected = ~F.col("base_failed") & (F.col("quality") == 1)
    accuracy_expr = F.avg((F.col("kept") == expected).cast("int"))
    accuracy, invalid_kept_count = verdicts_df.agg(
        accuracy_expr, F.expr("count_if(kept AND base_failed)")
    ).first()
    assert accuracy > 0.98 and invalid_kept_count == 0
