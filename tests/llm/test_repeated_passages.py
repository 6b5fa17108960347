"""Test span deduplication against hand-computed cases and a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from visitflow.llm.corpus import read_table
from visitflow.llm.repeated_passages import (
    UnitConfig,
    remove_repeated_spans,
    drop_repeats,
    texts_without_repeats,
)


def cut(spark, rows, units: UnitConfig = UnitConfig()) -> list[tuple]:
    records = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows)), units
    ).collect()
    for record in records:
        text = record.row.text
        for start, end in reversed(record.removed):
            text = text[:start] + text[end:]
        assert text == record.text
    results = [
        (record.row.doc_id, record.text, list(map(tuple, record.removed)))
        for record in records
    ]
    return sorted(results, key=lambda result: (result[0] or 0, result[1] or ""))


def find_boilerplate_word_indices(rows, units: UnitConfig) -> dict[int, set[int]]:
    """Return word indices per document for common short lines, excluding their first occurrence."""
    occurrences_by_line = defaultdict(list)
    duplicate_indices = defaultdict(set)
    for doc_id, text in sorted(rows):
        word_offset = 0
        for line in text.lower().split("\n"):
            words = tuple(re.findall(r"[^\x20\x09-\x0D]+", line))
            if len(words) < units.line_words:
                occurrences_by_line[words].append((doc_id, word_offset))
            word_offset += len(words)
    for words, occurrences in occurrences_by_line.items():
        if len(dict(occurrences)) >= units.boilerplate_docs:
            for doc_id, word_offset in occurrences[1:]:
                duplicate_indices[doc_id].update(
                    range(word_offset, word_offset + len(words))
                )
    return duplicate_indices


def assert_only_repeats_removed(
    rows, removed_spans: dict, units: UnitConfig = UnitConfig()
) -> None:
    """Assert that duplicate passages and boilerplate are fully removed.

    Any other removed word must belong to a duplicate span of at least ``units.line_words`` words.
    """
    boilerplate = find_boilerplate_word_indices(rows, units)
    ngrams_by_size = {units.line_words: {}, units.passage_words: {}}
    for doc_id, text in sorted(rows):
        matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        words, spans = [m[0].lower() for m in matches], removed_spans[doc_id]
        removed_indices = {
            i
            for i, m in enumerate(matches)
            if any(start <= m.start() < end for start, end in spans)
        }
        allowed_removals = set(boilerplate[doc_id])
        required_removals = set(boilerplate[doc_id])
        for size, first_occurrences in ngrams_by_size.items():
            for i in range(len(words) - size + 1):
                first_seen = first_occurrences.setdefault(
                    hash(tuple(words[i : i + size])), (doc_id, i)
                )
                if first_seen == (doc_id, i):
                    continue
                allowed_removals.update(range(i, i + size))
                if size == units.passage_words:
                    first_end = first_seen[1] + size if first_seen[0] == doc_id else 0
                    required_removals.update(range(max(i, first_end), i + size))
        assert required_removals <= removed_indices <= allowed_removals


def test_keeps_first_occurrence_of_line_and_reports_original_offsets(spark):
    rows = [
        (9, "née 🙂\n ＳＥＥ  you\tsoon \r\nend"),
        (2, "Hi\nsee you soon\nbye now\nsee you soon\nHi"),
        (5, "see you soon\n\nbye now\nsee you"),
    ]
    assert cut(spark, rows, UnitConfig(line_words=2)) == [
        (2, "Hi\nsee you soon\nbye now\nHi", [(24, 37)]),
        (5, "see you", [(0, 22)]),
        (9, "née 🙂\n \r\nend", [(7, 21)]),
    ]


def test_removes_short_line_at_document_frequency_threshold(spark):
    # The footer and headings are synthetic test data.
    footer = "All rights reserved."
    bodies = {i: f"Summary\ntext {i}\n" for i in range(1, 10)} | {10: "text 10\n"}
    unchanged_rows = [
        (11, "Note\n" * 12),
        *[(12, "Note")] * 12,
        (13, f"It says: {footer}"),
    ]
    rows = [(i, text + footer) for i, text in bodies.items()]
    rows[0] = (1, f"{bodies[1]}{footer}\n{footer.upper()}")
    expected = bodies | {1: f"{bodies[1]}{footer}\n"}
    assert [row[:2] for row in cut(spark, rows + unchanged_rows)] == [
        *expected.items(),
        *unchanged_rows,
    ]


def test_detects_inline_and_rewrapped_duplicate_passages(spark):
    passage = [f"p{i}" for i in range(50)]
    contexts = {i: (prose(i, 30), prose(100 + i, 30)) for i in range(1, 9)}
    rows = [
        (i, " \n"[i % 2].join([prefix, *passage, suffix]))
        for i, (prefix, suffix) in contexts.items()
    ]
    first_row, *remaining_rows = cut(spark, rows)
    assert first_row == (*rows[0], [])
    for doc_id, text, removed_spans in remaining_rows:
        assert text.startswith(contexts[doc_id][0]) and text.endswith(
            contexts[doc_id][1]
        )
        assert len(removed_spans) == 1 and set(passage).isdisjoint(text.split())


def test_self_repeating_text_keeps_prefix(spark):
    ((_, text, _),) = cut(spark, [(1, "ha " * 100_000)])
    assert len(text.split()) == 40


def test_handles_edge_case_rows(spark):
    line = prose(1, 25).replace("\n", " ")
    long_text = prose(2, 60_000)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, long_text),
        (40, line),
        (40, line),
        (None, line),
        (50, "own"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*unchanged_rows, *[(50, line)] * 300])
    )
    deduplicated_df = drop_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), unchanged_rows)
    assert not len(UnitConfig().find(pa.array([""]))[0])


@pytest.mark.parametrize(
    "units", [UnitConfig(), UnitConfig(4, 6, 15), UnitConfig(8, 8, 8)]
)
def test_fully_deduplicates_overlapping_excerpts(spark, units):
    rng = random.Random(1)
    source_words = prose(1, 4000).split()

    def sample_excerpt() -> list[str]:
        start = rng.randrange(len(source_words))
        unique_words = [str(rng.random()) for _ in range(rng.choice([0, 1, 5, 30]))]
        return source_words[start : start + rng.randint(5, 120)] + unique_words

    texts = [sample_excerpt() + sample_excerpt() + sample_excerpt() for _ in range(120)]
    texts += rng.sample(texts, 20)
    wrapped_texts = (
        "".join(word + rng.choice(" " * 20 + "\n") for word in text) for text in texts
    )
    rows = list(enumerate(wrapped_texts))
    removed_spans = {doc_id: spans for doc_id, _, spans in cut(spark, rows, units)}
    assert_only_repeats_removed(rows, removed_spans, units)


def test_removes_only_duplicate_spans_from_sample(spark, sample):
    results = texts_without_repeats(spark, sample).collect()
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    assert_only_repeats_removed(rows, {row.doc_id: row.removed for row in results})
    assert sum(row.n_removed_chars for row in results) > 0


def test_empty_corpus_returns_no_rows(spark, no_corpus):
    assert texts_without_repeats(spark, no_corpus).collect() == []
