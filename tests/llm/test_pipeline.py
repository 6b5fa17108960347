"""Test that each corpus pipeline stage passes its filtered output to the next stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    documents,
    junk,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from visitflow.llm.corpus import materialize_shared


def test_each_stage_produces_expected_output(spark, tmp_path):
    corpus, labels = make_labelled_corpus(spark, range(200))
    labels.withColumnRenamed("label", "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    passage = prose(900, 120)
    rows = [
        (300, None),
        (301, "12345 " * 80),
        (302, junk(303, 100)),
        (303, prose(303, 10)),
        *[(304, prose(304, 200))] * 2,
        (305, prose(304, 200) + " the"),
        (306, f"{prose(306, 100)} {passage}"),
        (307, f"{prose(307, 100)} {passage} {prose(308, 100)}"),
        (308, prose(309, 20_000)),
    ]
    columns = {"lang": F.lit("en"), "source": F.lit(None).cast("string")}
    docs = corpus.union(documents(spark, rows)).withColumns(columns)
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )

    dropped_ids = {}
    remaining_ids = {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_shared(stage(spark, docs, str(tmp_path)))
        assert result_df.dtypes == docs.dtypes
        docs, rows_by_id = result_df, {row.doc_id: row for row in result_df.collect()}
        dropped_ids[name], remaining_ids = remaining_ids - rows_by_id.keys(), set(
            rows_by_id
        )
    assert dropped_ids == {
        "language_id": {300, 301},
        "quality_rules": {*range(0, 200, 4), 302, 303},
        "near_duplicates": {305},
        "repeated_passages": set(),
    }
    assert docs.count() == len(rows_by_id)
    assert (
        passage in rows_by_id[306].text
        and passage[150:-150] not in rows_by_id[307].text
    )
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    assert {
        row.doc_id for row in corpus_pipeline.packing(spark, docs, "").collect()
    } == remaining_ids


def test_pipeline_end_to_end(spark, sample, no_corpus):
    pieces = corpus_pipeline.run(spark, sample)
    completeness_checks = (
        pieces.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens")).collect()
    )
    assert len(completeness_checks) > 500 and all(row[1] for row in completeness_checks)
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
