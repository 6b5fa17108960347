"""Filter texts with interpretable rules learned from the statistics of labelled documents.

Statistics and rules are row-level built-in Spark expressions, so applying them needs no Python UDF
and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.corpus import sample_labelled_docs, read_table, select_texts
from visitflow.llm.decision_lists import Rule, first_matching_rule, learn_rules

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Features available to rules in addition to n_words, as (numerator, denominator) columns.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, which stops the optimizer from inlining their expressions
    into downstream filters and lambdas, where they would be evaluated repeatedly."""
    columns_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute text counts and ratios for each row, preserving the input in the ``row`` struct.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by any trigram that occurs more than once. ``base_failed`` flags texts that are
    too short or too repetitive. Null text is treated as empty, and a zero denominator yields 0.
    """
    text = F.col("text")
    words = F.col("words")
    n_words = F.size("words")
    df = docs.select(
        F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text")
    )
    df = _with_columns_no_inline(
        df,
        words=F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )

    # Sorting makes equal trigrams adjacent, so finding repeats is O(n log n) rather than O(n^2).
    n_trigrams = F.greatest(n_words - 2, F.lit(0))
    shifted_words = [
        F.slice(words, shift + 1, n_trigrams).alias(f"word_{shift}")
        for shift in range(3)
    ]
    positions = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("place")
    df = _with_columns_no_inline(
        df, windows=F.sort_array(F.arrays_zip(*shifted_words, positions))
    )

    def get_positions_if_equal(left: Column, right: Column) -> Column:
        first_equal, second_equal, third_equal = (
            left[f"word_{i}"] == right[f"word_{i}"] for i in range(3)
        )
        word_positions = (
            trigram["place"] + shift for trigram in (left, right) for shift in range(3)
        )
        return F.when(
            third_equal & second_equal & first_equal, F.array(*word_positions)
        )

    repeat_positions = F.zip_with(
        "windows", F.slice("windows", 2, n_trigrams), get_positions_if_equal
    )
    counts = {
        "n_words": n_words,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(
            F.array_distinct(F.flatten(F.array_compact(repeat_positions)))
        ),
        "n_lines": F.size("lines"),
        "n_exclamations": F.regexp_count(text, F.lit("[!?]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }
    df = _with_columns_no_inline(
        df, **{name: count.cast("long") for name, count in counts.items()}
    )
    ratios = [
        (F.col(numerator) / F.greatest(denominator, F.lit(1))).alias(name)
        for name, (numerator, denominator) in _RATIOS.items()
    ]
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return df.select("row", *COUNT_COLUMNS, base_failed.alias("base_failed"), *ratios)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules to reject the low-quality texts that pass the base filter.

    Training uses at most ``max_rows`` labelled documents. ``labels`` has ``doc_id`` and ``label``
    (1 for good). Null and conflicting labels are ignored, and duplicate rows count once. No rules
    are returned unless both classes are present.
    """
    feature_names = [*_RATIOS, "n_words"]
    passing_stats = compute_text_statistics(
        sample_labelled_docs(docs, labels, max_rows)
    ).filter(~F.col("base_failed"))
    sample = sorted(
        passing_stats.select("row.doc_id", "row.label", *feature_names).collect()
    )
    _, label_values, *feature_values = (
        np.array(sample, np.float64).reshape(-1, len(feature_names) + 2).T
    )
    return learn_rules(dict(zip(feature_names, feature_values)), label_values == 0)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``kept`` and the first rejecting ``rule``, if any, to :func:`compute_text_statistics`.

    Each row is evaluated independently, regardless of its other columns or any duplicates.
    """
    evaluated = compute_text_statistics(docs).withColumn(
        "rule", first_matching_rule(rules)
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the unmodified rows that pass the base filter and are not rejected by any rule."""
    return apply_quality_rules(docs, rules).filter("kept").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Learn rules from the quality labels and return each document's counts and filter result."""
    docs = select_texts(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    evaluated = apply_quality_rules(docs, fit_quality_rules(docs, labels))
    return evaluated.select("row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule")
