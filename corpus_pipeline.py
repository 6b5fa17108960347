"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the ``documents``
schema; the last returns the token ids of each document piece and its position in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.corpus import read_table, materialize_shared
from visitflow.llm.language_id import filter_by_language
from visitflow.llm.near_duplicates import drop_near_duplicates
from visitflow.llm.packing import build_training_pieces
from visitflow.llm.quality_rules import drop_low_quality, fit_quality_rules
from visitflow.llm.repeated_passages import drop_repeats
from visitflow.workspace import scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not in one of the corpus languages."""
    return filter_by_language(docs)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or rejected by a learned rule."""
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return drop_low_quality(docs, fit_quality_rules(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and passages, keeping the first occurrence."""
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark):
            df = materialize_shared(stage(spark, df, sf_dir), scoped=False)
    return df
