"""Corpus table schemas and DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.session import changed_settings
from visitflow.workspace import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Several copies of each Arrow batch are held in memory, mostly outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which has at least the columns in :data:`SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def materialize_shared(df: DataFrame, scoped: bool = True) -> DataFrame:
    """:func:`materialize` ``df`` in the shared directory and clean up its shuffle files."""
    with changed_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df, scoped=scoped)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per ``doc_id``, chosen by text hash so reruns select the same text."""
    id_window = Window.partitionBy("doc_id").orderBy("choice")
    return (
        docs.select(
            "doc_id", F.struct("*").alias("row"), F.xxhash64("text").alias("choice")
        )
        .withColumn("place", F.row_number().over(id_window))
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return (doc_id, text, label) for up to ``max_rows`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Other label values and documents with
    conflicting labels are ignored. Documents are deduplicated by id.
    """
    consistent_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .select("doc_id", "label")
    )
    # Downsample first so that each partition does not send a full max_rows to the global limit.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = consistent_labels.filter(
        sample_key <= (2 * max_rows + 100) / max(consistent_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    return deduplicate_by_id(
        select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    )
