"""Score text quality with an additive model over document-level features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.additive_model import AdditiveModel, fit_additive_model
from visitflow.llm.corpus import sample_labelled_docs, read_table, select_texts
from visitflow.llm.ragged import (
    matrix_to_list_array,
    offsets_to_row_indices,
    reduce_rows,
    make_text_udf,
)
from visitflow.llm.words import tokenize, hash_spans
from visitflow.operators.frames import spread

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000

# Each character set defines a "<name>_share" feature: the fraction of a text's bytes in that set.
_CHARACTER_SETS = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "symbol": "#$%&*<>|",
    "exclamation": "!?",
    "pause": ",.:;",
    "space": string.whitespace,
}
FEATURES = (
    "words",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_triple_share",
    "line_length",
    "repeated_line_share",
    *(f"{name}_share" for name in _CHARACTER_SETS),
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. Null or empty texts yield all zeros."""
    words = tokenize(texts)
    n_texts = len(texts)
    word_counts = np.diff(words.offsets)
    word_rows = offsets_to_row_indices(words.offsets)
    word_lengths = words.ends - words.starts
    codes = words.codes.astype(np.uint64) + 1

    def average_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, n_texts) / np.maximum(word_counts, 1)

    def count_values_by_row(
        row_indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and frequency of each distinct (row, value) pair."""
        keys = row_indices << 40 | (values & (2**40 - 1)).astype(np.int64)
        unique_keys, freqs = np.unique(keys, return_counts=True)
        return unique_keys >> 40, freqs

    unique_word_rows, word_freqs = count_values_by_row(word_rows, codes)
    max_word_freqs = reduce_rows(
        word_freqs,
        np.searchsorted(unique_word_rows, np.arange(n_texts + 1)),
        np.maximum,
    )
    is_adjacent_repeat = (codes[1:] == codes[:-1]) & (word_rows[1:] == word_rows[:-1])
    trigram_starts = np.flatnonzero(word_rows[2:] == word_rows[:-2])
    trigram_rows, trigram_freqs = count_values_by_row(
        word_rows[trigram_starts], hash_spans(codes, trigram_starts, trigram_starts + 3)
    )
    line_offsets = words.line_offsets()
    line_rows, line_freqs = count_values_by_row(
        word_rows[line_offsets[:-1]],
        hash_spans(codes, line_offsets[:-1], line_offsets[1:]),
    )
    line_counts = np.maximum(np.bincount(line_rows, line_freqs, n_texts), 1)
    byte_keys = offsets_to_row_indices(words.byte_offsets) << 8 | words.data
    byte_freqs = np.bincount(byte_keys, minlength=n_texts << 8).reshape(n_texts, 256)
    byte_counts = np.maximum(np.diff(words.byte_offsets), 1)
    return np.column_stack(
        [
            word_counts,
            average_per_word(word_rows, word_lengths),
            average_per_word(word_rows[word_lengths <= 3]),
            average_per_word(unique_word_rows),
            max_word_freqs / np.maximum(word_counts, 1),
            average_per_word(word_rows[1:][is_adjacent_repeat]),
            average_per_word(trigram_rows, trigram_freqs - 1),
            word_counts / line_counts,
            np.bincount(line_rows, line_freqs - 1, n_texts) / line_counts,
            *(
                byte_freqs[:, list(characters.encode())].sum(axis=1) / byte_counts
                for characters in _CHARACTER_SETS.values()
            ),
        ]
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a quality model on the texts of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for good). Null and conflicting labels are ignored,
    and duplicate rows count once. With no labels, the model scores every text 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "array<double>",
    )
    sample = (
        sample_labelled_docs(docs, labels, max_rows)
        .select("doc_id", "label", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy())


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that a text is good, from the text alone. Null is treated as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    return make_text_udf(score_batch, "double")(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained without the 25% ``held_out`` split."""
    docs = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    model = fit_quality_model(docs, labels.filter(~is_held_out))
    scores = spread(select_texts(docs)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
