"""Deduplicate passages across a corpus by hashing lines and word shingles.

Each text is split into units, which are normalised and hashed. The digests are grouped over the
whole corpus; the earliest occurrence of each is kept and the rest are removed. Units are either:

* **Lines**. Lines shorter than ``line_words`` words, such as headings, can recur by chance, so they
  count as duplicates only if they appear in at least ``boilerplate_docs`` documents.
* **Shingles** of ``stretch_words`` words (40 by default), which catch passages that were pasted
  mid-line or rewrapped. They are selected by winnowing (Schleimer et al., 2003), so every duplicate
  of 50 words or more contains a selected shingle within ten words of either end.

A second pass checks all shingles that extend just past a duplicate span, without winnowing. This
removes duplicates of 50 words or more in full, while emitting only one shingle in six elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from visitflow.llm.corpus import read_table, materialize_shared, select_texts
from visitflow.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_batches,
)
from visitflow.llm.words import (
    TokenizedTexts,
    tokenize,
    hash_spans,
    hash_strings,
    find_word_boundaries,
)
from visitflow.operators.frames import spread
from visitflow.operators.joins import lookup_join
from visitflow.session import RUNTIME_SETTINGS, changed_settings

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# The key includes the text hash because document ids may not be unique.
_ROW_KEY = ["doc_id", "text_hash"]
_UNIT_SCHEMA = (
    "doc_id long, text_hash int, digest_high long, digest_low int, start int, end int"
)
_EXTRACTED_UNIT_SCHEMA = f"{_UNIT_SCHEMA}, again boolean, short boolean"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CLEANED_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class UnitConfig:
    """Line and shingle settings. Any ``passage_words`` consecutive words contain a full shingle."""

    line_words: int = 20
    stretch_words: int = 40
    passage_words: int = 50
    boilerplate_docs: int = 10

    def __post_init__(self) -> None:
        if self.line_words < 1 or not 1 <= self.stretch_words <= self.passage_words:
            raise ValueError(
                "units need a word at least, and a stretch must fit into a passage"
            )

    @property
    def slack(self) -> int:
        """Maximum number of words in a passage before or after its selected shingle."""
        return self.passage_words - self.stretch_words

    def find(
        self, texts: pa.Array, end_ranges: pa.ListArray | None = None
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each unit's row index, plus columns with its 96-bit digest, word span and flags.

        Units are compared by their words after NFKC normalisation and lowercasing. If ``end_ranges``
        (ascending word index ranges) is given, the units are all shingles ending in those ranges.
        ``again`` flags units that occur earlier in the same text, and ``short`` flags lines with
        fewer than ``line_words`` words.
        """
        words = tokenize(texts)
        normalised = pc.utf8_lower(pc.utf8_normalize(words.distinct, "NFKC"))
        high, low = (half[words.codes] for half in hash_strings(normalised))
        word_rows = offsets_to_row_indices(words.offsets)
        if end_ranges is None:
            line_offsets = words.line_offsets()
            shingle_starts = self._stretch_starts(high, word_rows)
            starts = np.concatenate([line_offsets[:-1], shingle_starts])
            ends = np.concatenate(
                [line_offsets[1:], shingle_starts + self.stretch_words]
            )
            is_short = np.pad(
                np.diff(line_offsets) < self.line_words, (0, len(shingle_starts))
            )
        else:
            ends = self._stretch_ends(words, end_ranges)
            starts = ends - self.stretch_words
            is_short = np.zeros(len(ends), bool)

        # Give a short line a different digest from a shingle with the same words.
        digests = hash_spans(high, starts, ends) ^ is_short
        order = np.lexsort((starts, digests))
        starts = starts[order]
        ends = ends[order]
        digests = digests[order]
        is_short = is_short[order]
        low_digests = hash_spans(low, starts, ends)
        rows = word_rows[starts]
        is_repeat = np.zeros(len(rows), bool)
        is_repeat[1:] = (digests[1:] == digests[:-1]) & (rows[1:] == rows[:-1])
        # Trim repeats that overlap their first occurrence, which must stay intact.
        first_occurrence = np.maximum.accumulate(
            np.where(is_repeat, 0, np.arange(len(rows)))
        )
        starts = np.where(is_repeat, np.maximum(starts, ends[first_occurrence]), starts)

        non_empty = np.flatnonzero(starts < ends)
        non_empty = non_empty[np.argsort(starts[non_empty])]
        text_start = words.offsets[rows[non_empty]]
        return rows[non_empty], {
            "digest_high": digests[non_empty].view(np.int64),
            "digest_low": low_digests[non_empty].astype(np.int32),
            "start": (starts[non_empty] - text_start).astype(np.int32),
            "end": (ends[non_empty] - text_start).astype(np.int32),
            "again": is_repeat[non_empty],
            "short": is_short[non_empty],
        }

    def _stretch_starts(self, hashes: np.ndarray, word_rows: np.ndarray) -> np.ndarray:
        """Return the start index of the minimum-hash shingle in each passage-sized window."""
        last_offset = self.passage_words - 1
        passage_starts = np.flatnonzero(
            word_rows[last_offset:] == word_rows[: max(len(word_rows) - last_offset, 0)]
        )
        if not len(passage_starts):
            return passage_starts
        starts = np.arange(len(hashes) - self.stretch_words + 1)
        shingle_hashes = hash_spans(hashes, starts, starts + self.stretch_words)
        # Compute a sliding minimum, doubling the window until it covers a passage.
        window_min = shingle_hashes << 32 | starts.view(np.uint64)
        width = 1
        while width <= self.slack:
            step = min(width, self.slack + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        is_selected = np.zeros(len(hashes), bool)
        is_selected[window_min[passage_starts].astype(np.uint32)] = True
        return np.flatnonzero(is_selected)

    def _stretch_ends(
        self, words: TokenizedTexts, end_ranges: pa.ListArray
    ) -> np.ndarray:
        """Return the distinct shingle end offsets that fall within each text's ``end_ranges``."""
        rows = offsets_to_row_indices(
            lengths_to_offsets(end_ranges.value_lengths().to_numpy())
        )
        first, last = (field.to_numpy() for field in end_ranges.flatten().flatten())
        starts = words.offsets[rows] + np.maximum(first, self.stretch_words)
        stops = np.minimum(words.offsets[rows] + last, words.offsets[rows + 1]) + 1
        starts[1:] = np.maximum(starts[1:], np.maximum.accumulate(stops)[:-1])
        return concat_ranges(starts, np.maximum(stops - starts, 0))


def _extract_units(texts: DataFrame, config: UnitConfig) -> DataFrame:
    """Return one row per unit (line or shingle) of each text."""
    input_columns = [name for name in ("text", "around") if name in texts.columns]

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, columns = config.find(*batch.select(input_columns).columns)
            yield pa.record_batch(
                {key: batch[key].take(rows) for key in _ROW_KEY} | columns
            )

    return materialize_shared(
        texts.mapInArrow(extract_from_batches, _EXTRACTED_UNIT_SCHEMA)
    )


def _find_duplicate_units(units: DataFrame, is_frequent: Column) -> DataFrame:
    """Return units whose digest meets ``is_frequent``; ``is_repeat`` flags all but the earliest."""
    duplicate_digests = materialize_shared(
        units.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("earliest"), is_frequent.alias("often_enough"))
        .where("often_enough")
        .drop("often_enough")
    )
    is_repeat = F.col("again") | (F.col("doc_id") > F.col("earliest"))
    duplicates = units.join(duplicate_digests, _DIGEST_COLUMNS).withColumn(
        "is_repeat", is_repeat
    )
    return materialize_shared(duplicates.drop("again", "short", "earliest"))


def _find_boundary_repeats(repeats: DataFrame, slack: int) -> DataFrame:
    """Merge repeats into spans and keep the repeats within ``slack`` words of a span boundary."""
    start = F.col("start")
    end = F.col("end")
    cut_start = F.col("cut_start")
    window = Window.partitionBy(*_ROW_KEY).orderBy(start)
    preceding, cumulative = (
        window.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0)
    )
    new_span_start = F.when(
        F.coalesce(F.max(end).over(preceding), F.lit(-1)) < start, start
    )
    return (
        repeats.distinct()
        .withColumn("cut_start", new_span_start)
        .withColumn("cut_start", F.max(cut_start).over(cumulative))
        .withColumn(
            "cut_end", F.max(end).over(Window.partitionBy(*_ROW_KEY, cut_start))
        )
        .where(F.least(start - cut_start, F.col("cut_end") - end) < max(slack, 1))
    )


def _compute_boundary_shifts(boundary_repeats: DataFrame, slack: int) -> DataFrame:
    """Return the range of shifts that move a unit past a span boundary, per digest and direction."""
    left_margin = F.col("start") - F.col("cut_start")
    right_margin = F.col("cut_end") - F.col("end")
    backward_range = [F.lit(-slack), F.when(F.col("cut_start") > 0, -left_margin - 1)]
    shift_ranges = F.stack(
        F.lit(2), *backward_range, right_margin + 1, F.lit(slack)
    ).alias("least", "most")
    return (
        boundary_repeats.select(*_DIGEST_COLUMNS, shift_ranges)
        .where(F.col("least") <= F.col("most"))
        .groupBy(*_DIGEST_COLUMNS, (F.col("most") > 0).alias("forwards"))
        .agg(F.min("least").alias("least"), F.max("most").alias("most"))
    )


def _find_repeated_spans(docs: DataFrame, config: UnitConfig) -> DataFrame:
    """Return repeated word spans as (doc_id, text_hash, start, end). Spans may overlap."""
    texts = spread(select_texts(docs).dropna(subset="doc_id")).withColumn(
        "text_hash", F.hash("text")
    )
    end_range = F.struct(
        *((F.col("end") + F.col(bound)).alias(bound) for bound in ("least", "most"))
    )
    is_duplicate = F.count("*") > 1
    is_boilerplate = F.count_distinct("doc_id") >= config.boilerplate_docs
    with changed_settings(docs.sparkSession, RUNTIME_SETTINGS):
        units = _extract_units(texts, config)
        boilerplate = _find_duplicate_units(units.where(F.col("short")), is_boilerplate)
        coarse_matches = _find_duplicate_units(
            units.where(~F.col("short")), is_duplicate
        )
        boundary_repeats = materialize_shared(
            _find_boundary_repeats(coarse_matches.where("is_repeat"), config.slack)
        )
        # Rescan earlier occurrences too, since extending a match needs shingles from both copies.
        rescan_ranges = materialize_shared(
            coarse_matches.join(
                materialize_shared(
                    _compute_boundary_shifts(boundary_repeats, config.slack)
                ),
                _DIGEST_COLUMNS,
            )
            .groupBy(*_ROW_KEY)
            .agg(F.sort_array(F.collect_set(end_range)).alias("around"))
        )
        fine_matches = _find_duplicate_units(
            _extract_units(texts.join(rescan_ranges, _ROW_KEY), config), is_duplicate
        )
    merged_spans = boundary_repeats.select(*_ROW_KEY, "cut_start", "cut_end")
    return (
        fine_matches.union(boilerplate)
        .where("is_repeat")
        .select(*_ROW_KEY, "start", "end")
        .union(merged_spans)
    )


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove word spans (sorted by start); return the text and the removed code point ranges."""
    word_starts, word_ends = find_word_boundaries(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    starts = word_starts[starts]
    ends = word_ends[ends - 1]
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    byte_spans: list[tuple[int, int]] = []
    for start, end in zip(
        [starts[0], *starts[gaps + 1]], [*max_ends[gaps], max_ends[-1]]
    ):
        if byte_spans and not text[byte_spans[-1][1] : start].strip():
            start = byte_spans.pop()[0]
        # Remove whitespace after the span too, but keep the line break of a partly retained line.
        whitespace_pattern = (
            rb"\s*" if text[start - 1 : start] in (b"", b"\n") else rb"[ \t]*"
        )
        byte_spans.append(
            (start, re.compile(whitespace_pattern).match(text, end).end())
        )
    parts = [
        text[start:end].decode()
        for start, end in pairwise([0, *chain(*byte_spans), len(text)])
    ]
    char_offsets = list(accumulate(map(len, parts)))
    return {
        "text": "".join(parts[::2]),
        "removed": list(zip(char_offsets[::2], char_offsets[1::2])),
    }


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    cleaned, offset = [], 0
    for text, count in zip(texts, spans.value_lengths().fill_null(0).to_pylist()):
        row_slice = slice(offset, offset := offset + count)
        if count:
            cleaned.append(
                _remove_spans(
                    text.as_buffer().to_pybytes(), starts[row_slice], ends[row_slice]
                )
            )
        else:
            cleaned.append({"text": None, "removed": []})
    return pa.array(cleaned, _CLEANED_TEXT_TYPE)


def remove_repeated_spans(
    docs: DataFrame, config: UnitConfig = UnitConfig()
) -> DataFrame:
    """Remove repeated spans and return (row, text, removed) for each input row.

    ``row`` is the original row as a struct and ``text`` is the cleaned text. ``removed`` lists the
    removed spans as zero-based, half-open (start, end) code point ranges in the original text.
    The first occurrence in the smallest ``doc_id`` is kept intact, even if a repeat overlaps it.
    Rows that share an id are not deduplicated against each other. Rows with a null text or id are
    left unchanged.
    """
    spans = (
        _find_repeated_spans(docs, config)
        .groupBy(*_ROW_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.hash("text").alias("text_hash")
    )
    text = F.col("row.text")
    cleaned = F.arrow_udf(
        _remove_spans_batch, from_arrow_type(_CLEANED_TEXT_TYPE)
    ).asNondeterministic()(F.when(F.col("spans").isNotNull(), text), "spans")
    return (
        lookup_join(rows, spans, _ROW_KEY, "left")
        .select("row", cleaned.alias("cleaned"))
        .select(
            "row", F.coalesce("cleaned.text", text).alias("text"), "cleaned.removed"
        )
    )


def drop_repeats(docs: DataFrame, config: UnitConfig = UnitConfig()) -> DataFrame:
    """Remove repeated spans from ``text`` and drop documents that contained only repeats."""
    is_fully_removed = (F.size("removed") > 0) & ~F.col("text").rlike(r"\S")
    cleaned = F.col("row").withField("text", F.col("text"))
    return (
        remove_repeated_spans(docs, config)
        .where(~is_fully_removed)
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text, removed spans and removed character count."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed_chars = F.coalesce(
        F.length("row.text") - F.length("text"), F.lit(0)
    ).cast("long")
    return cleaned.select(
        "row.doc_id", "text", "removed", n_removed_chars.alias("n_removed_chars")
    )
