"""Identify languages by combining text, markup and URL features with Bayes' rule.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a trigram model. The reliability of declared languages and the
language priors per suffix, domain and host are estimated from the corpus itself. A long text
therefore overrides a wrong declaration, while a short one relies on its declaration and host.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.corpus import read_table, materialize_shared
from visitflow.llm.ragged import (
    get_string_buffers,
    matrix_to_list_array,
    reduce_rows,
    split_batches,
    make_text_udf,
)
from visitflow.operators.frames import spread, union_all
from visitflow.operators.joins import lookup_join

UNKNOWN_LANGUAGE = "und"
MAX_LANGUAGES = 256
MAX_TRAINING_ROWS = 50_000

_NUM_HASH_BUCKETS = 2**16
# Expected fraction of any text that fits no language, such as names, code and quotations.
_FOREIGN_SHARE = 0.05
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
_HOST_PATTERN = r"^(?:[\w+.-]+://)?(?:[^/?#@]*@)?([^/?#:]*)"
# Handles country-code second-level domains, as in example.co.uk.
_DOMAIN_PATTERN = r"([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+))$"
# Ordered from least to most specific.
_HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Trigram log-probabilities for each of ``languages``; the last is the unknown language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Score each text per language, relative to its best score. Null if it has no letters."""
        trigrams, offsets = _hash_trigrams(texts)
        sums = [
            reduce_rows(log_probs[trigrams], offsets, dtype=np.float64)
            for log_probs in self.log_probabilities
        ]
        # Each byte is in three trigrams, and must not count as three independent observations.
        scores = np.column_stack(sums) / 3
        relative_scores = matrix_to_list_array(
            scores - scores.max(axis=1, keepdims=True)
        )
        return pc.if_else(np.diff(offsets) > 0, relative_scores, None)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased byte trigrams around each letter, and per-text offsets."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(" ", lowered, " ", "")
    )
    is_letter = (data >= 0x80) | (data - ord("a") < 26)
    letters = (data * is_letter).astype(np.uint32)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[is_letter[1:-1]]
    buckets = (trigrams * np.uint32(0x9E3779B1) >> 16).astype(np.intp)
    return buckets, np.append(0, reduce_rows(is_letter, offsets).cumsum())


def _language_code(tag: Column) -> Column:
    """Extract the lowercase primary subtag (``de`` for ``de-AT``); null if missing or ``und``."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1)
    return F.when(~code.isin("", UNKNOWN_LANGUAGE), code)


def fit_text_model(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> TextModel:
    """Fit a trigram model of ``text`` by ``lang`` on about ``max_rows`` hash-sampled rows.

    Rows without a language code are ignored. To bound the model size, more than
    :data:`MAX_LANGUAGES` distinct codes raise ``ValueError``.
    """
    code = _language_code(F.col("lang"))
    labelled_docs = docs.filter(code.isNotNull()).select(code.alias("lang"), "text")
    row_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(row_counts)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_HASH_BUCKETS), np.int64)
        for batch in split_batches(batches):
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                counts[language] += np.bincount(
                    _hash_trigrams(texts)[0], minlength=_NUM_HASH_BUCKETS
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch([cells, counts.ravel()[cells]], names=["cell", "uses"])

    counts = np.zeros((len(languages) + 1, _NUM_HASH_BUCKETS))
    if languages:
        # Stratify the sample equally by language so that rare languages are represented.
        language_index = (
            F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        )
        fractions = F.lit(
            [max_rows / len(languages) / row_counts[language] for language in languages]
        )
        sampled_docs = labelled_docs.filter(
            F.xxhash64("text") / 2.0**64 + 0.5 <= fractions[language_index]
        )
        cells = materialize_shared(
            sampled_docs.select(language_index.alias("language"), "text")
            .mapInArrow(count_trigrams, "cell long, uses long")
            .groupBy("cell")
            .agg(F.sum("uses").alias("uses"))
        ).toArrow()
        counts.ravel()[cells["cell"].to_numpy()] = cells["uses"].to_numpy()
    counts[-1] = 1
    has_trigrams = counts.any(axis=1)
    frequencies = counts[has_trigrams] / counts[has_trigrams].sum(axis=1, keepdims=True)
    smoothed = (1 - _FOREIGN_SHARE) * frequencies + _FOREIGN_SHARE / _NUM_HASH_BUCKETS
    model_languages = tuple(
        lang
        for lang, observed in zip([*languages, UNKNOWN_LANGUAGE], has_trigrams)
        if observed
    )
    return TextModel(model_languages, np.log(smoothed).astype(np.float32))


def _extract_features(
    df: DataFrame, model: TextModel, text: Column, url: Column, declared: Column
) -> DataFrame:
    log_likelihood_udf = make_text_udf(model.log_likelihoods, "array<double>")
    raw_host = F.rtrim(
        F.regexp_extract(F.lower(F.trim(url)), _HOST_PATTERN, 1), F.lit(".")
    )
    # Valid hostnames are at most 253 characters long.
    host = F.when(F.length(raw_host) <= 253, raw_host).otherwise("")
    return df.select(
        F.struct("*").alias("row"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        F.regexp_extract(host, _DOMAIN_PATTERN, 1).alias("domain"),
        host.alias("host"),
        _language_code(declared).alias("declared"),
        log_likelihood_udf(text).alias("log_likelihoods"),
    )


def extract_document_features(docs: DataFrame, model: TextModel) -> DataFrame:
    """Extract language features from each document's ``text``, using ``source`` as the host.

    The input columns are nested in the ``row`` struct to avoid name collisions.
    """
    return _extract_features(
        docs, model, F.col("text"), F.col("source"), F.lit(None).cast("string")
    )


def extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract language features from each page's visible text, ``lang`` attribute and ``url``."""
    visible_text = F.regexp_replace("html", _MARKUP_PATTERN, " ")
    return _extract_features(
        pages,
        model,
        visible_text,
        F.col("url"),
        F.regexp_extract("html", _HTML_LANG_PATTERN, 1),
    )


@dataclass(frozen=True)
class CorpusPriors:
    """Language priors estimated from a corpus.

    ``hosts`` holds each host's ``weights``: row counts by language plus inherited pseudo-counts.
    ``reliability`` is the fraction of declared languages that agree with the text.
    """

    hosts: DataFrame
    reliability: float


def _normalize_weights(weights: Column) -> Column:
    total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    return F.zip_with(
        weights,
        F.array_repeat(total, F.size(weights)),
        lambda weight, norm: weight / norm,
    )


def _text_probabilities() -> Column:
    """Return text-only language probabilities, the row's contribution to its host's counts."""
    return _normalize_weights(
        F.transform("log_likelihoods", lambda value: F.exp(value))
    )


def _subtract_counts(counts: Column, excluded_counts: Column) -> Column:
    return F.zip_with(
        counts,
        excluded_counts,
        lambda total, excluded: F.greatest(total - excluded, F.lit(1e-12)),
    )


def estimate_priors(
    features: DataFrame, model: TextModel, smoothing: float = 10.0
) -> CorpusPriors:
    """Aggregate counts by host, domain and suffix, smoothing each level towards its parent.

    Each group inherits ``smoothing`` pseudo-counts, distributed like its parent excluding the
    group itself. A sparse host therefore backs off to its domain, and a new domain to its suffix.
    Rows without a host form one group.
    """
    language_indices = range(len(model.languages))
    summed_counts = F.array(
        *(F.sum(F.col("counts")[i]) for i in language_indices)
    ).alias("counts")
    declared_position = F.array_position(
        F.lit(list(model.languages)), F.col("declared")
    ).cast("int")
    agreement = F.get(F.col("counts"), declared_position - 1)
    host_counts = materialize_shared(
        features.filter(F.col("log_likelihoods").isNotNull())
        .select(*_HOST_LEVELS, "declared", _text_probabilities().alias("counts"))
        .groupBy(*_HOST_LEVELS)
        .agg(
            summed_counts,
            F.sum(agreement).alias("agreeing"),
            F.count(agreement).alias("declaring"),
        )
    )
    global_counts, total_agreement, num_declared = host_counts.agg(
        summed_counts, F.sum("agreeing"), F.sum("declaring")
    ).first()

    parent_df = None
    for depth in range(1, len(_HOST_LEVELS) + 1):
        keys = _HOST_LEVELS[:depth]
        level_df = (
            host_counts
            if keys == _HOST_LEVELS
            else host_counts.groupBy(*keys).agg(summed_counts)
        )
        if parent_df is None:
            level_df = level_df.withColumn(
                "weights", F.lit([(count or 0.0) + 1 for count in global_counts])
            )
        else:
            level_df = lookup_join(level_df, parent_df, keys[:-1])
        parent_prior = _normalize_weights(
            _subtract_counts(F.col("weights"), F.col("counts"))
        )
        weights = F.zip_with(
            "counts", parent_prior, lambda count, prior: count + smoothing * prior
        )
        parent_df = level_df.select(*keys, weights.alias("weights"))
    reliability = ((total_agreement or 0) + 9) / ((num_declared or 0) + 10)
    return CorpusPriors(
        materialize_shared(parent_df.select("host", "weights")), reliability
    )


def identify_languages(
    features: DataFrame,
    model: TextModel,
    priors: CorpusPriors,
    wanted: Sequence[str] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return (row, host, declared, text_language, language, probability, kept) per input row.

    ``text_language`` is the text-only prediction. A row is ``kept`` if the total probability of
    the ``wanted`` languages (default: all known to the model) is at least ``min_probability``.
    A model with no known languages rejects no scorable text. Each row's own contribution is
    subtracted from its host prior to avoid double counting.

    Text that is null, has no letters or fits no language is labelled ``und`` and not kept.
    Ties are broken alphabetically by code. Unknown declarations and hosts are ignored.
    Duplicate rows get the same prediction.
    """
    languages = F.lit(list(model.languages))
    wanted = list(wanted or model.languages[:-1] or model.languages)
    mismatch_probability = (1 - priors.reliability) / max(len(model.languages) - 1, 1)
    host_prior = F.coalesce(
        _subtract_counts(F.col("weights"), _text_probabilities()),
        F.lit([1.0] * len(model.languages)),
    )
    scores = F.zip_with(
        "log_likelihoods",
        host_prior,
        lambda log_likelihood, prior: F.exp(log_likelihood) * prior,
    )

    def weight_by_declaration(weight: Column, language: Column) -> Column:
        is_declared = language == F.col("declared")
        return weight * F.when(is_declared, priors.reliability).otherwise(
            mismatch_probability
        )

    def argmax_language(score_col: str) -> Column:
        position = F.array_position(score_col, F.array_max(score_col)).cast("int")
        return F.coalesce(F.get(languages, position - 1), F.lit(UNKNOWN_LANGUAGE))

    posterior = _normalize_weights(F.zip_with(scores, languages, weight_by_declaration))
    wanted_indices = [
        i for i, language in enumerate(model.languages) if language in wanted
    ]
    wanted_probability = sum(
        (F.col("posterior")[i] for i in wanted_indices), F.lit(0.0)
    )
    return (
        lookup_join(features, priors.hosts, ["host"], "left")
        .withColumn("posterior", posterior)
        .select(
            "row",
            "host",
            "declared",
            argmax_language("log_likelihoods").alias("text_language"),
            argmax_language("posterior").alias("language"),
            F.coalesce(F.array_max("posterior"), F.lit(0.0)).alias("probability"),
            F.coalesce(wanted_probability >= min_probability, F.lit(False)).alias(
                "kept"
            ),
        )
    )


def filter_by_language(
    docs: DataFrame, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Return the documents in a ``wanted`` language (default: any known language), unchanged.

    The model is trained on their own ``lang`` labels. Predictions depend only on text and source,
    so rejected rows are anti-joined on those rather than on ids.
    """
    model = fit_text_model(docs)
    join_keys = ["digest", "source"]
    features = extract_document_features(spread(docs.select("text", "source")), model)
    row_key = F.struct(F.md5("row.text").alias("digest"), "row.source")
    features = materialize_shared(features.withColumn("row", row_key))
    predictions = identify_languages(
        features, model, estimate_priors(features, model), wanted
    )
    rejected_keys = materialize_shared(
        predictions.filter(~F.col("kept")).select("row.*").distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.md5("text").alias("digest"), "source"
    )
    return lookup_join(keyed_docs, rejected_keys, join_keys, "left_anti").select(
        "row.*"
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and page. Each row has a ``doc_id`` or ``page_id``."""
    docs, pages = (
        read_table(spark, data_dir, table) for table in ("documents", "pages")
    )
    model = fit_text_model(docs)
    sources = {
        "doc_id": extract_document_features(
            spread(docs.select("doc_id", "text", "source")), model
        ),
        "page_id": extract_page_features(
            spread(pages.select("page_id", "url", "html")), model
        ),
    }
    features = materialize_shared(
        union_all(
            df.withColumn("row", F.struct(f"row.{key}")) for key, df in sources.items()
        )
    )
    predictions = identify_languages(features, model, estimate_priors(features, model))
    return predictions.select("row.*", *predictions.columns[1:])
