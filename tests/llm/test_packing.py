"""Test that sequence packing matches brute-force placement and never drops or duplicates tokens."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from visitflow.llm.corpus import read_table
from visitflow.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from visitflow.llm.vocabularies import resolve_tokenizer_path

TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def expected_token_bytes(text: str | None) -> bytes:
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2],
        "<u4",
    ).tobytes()


def check_sequence_lengths(pieces, max_length: int) -> list[int]:
    """Assert that each sequence is contiguous and within ``max_length``, and return the lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= max_length
    return list(lengths.values())


def test_placement_minimizes_sum_of_squares():
    rng, packer, fill_levels = random.Random(1), SumOfSquaresPacker(20), []

    def sum_of_squares(bin_index: int, size: int) -> int:
        new_levels = [
            level + size * (i == bin_index) for i, level in enumerate([*fill_levels, 0])
        ]
        return sum(
            count**2 for level, count in Counter(new_levels).items() if 0 < level < 20
        )

    for size in rng.choices(range(1, 21), k=300):
        candidate_bins = [
            i for i, level in enumerate([*fill_levels, 0]) if level + size <= 20
        ]
        bin_index, offset = packer.place(size)
        assert sum_of_squares(bin_index, size) == min(
            sum_of_squares(i, size) for i in candidate_bins
        )
        fill_levels += [0] * (bin_index == len(fill_levels))
        assert offset == fill_levels[bin_index]
        fill_levels[bin_index] += size
    assert packer.counts[1:20].tolist() == [
        fill_levels.count(level) for level in range(1, 20)
    ]


def test_splits_edge_case_documents_into_full_windows_and_remainder(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(1, 30_000)),
        (None, "no id"),
        (60, "a " * 63),
    ]
    rows += [(70, "twice")] * 2
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, rows)), TOKENIZER_PATH, 64
    ).collect()
    check_sequence_lengths(pieces, 64)
    expected = Counter(
        (doc_id, offset // 4, len(token_bytes) // 4, token_bytes[offset : offset + 256])
        for doc_id, text in rows
        for token_bytes in [expected_token_bytes(text)]
        for offset in range(0, len(token_bytes), 256)
    )
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces)
        == expected
    )


def test_sequence_ids_do_not_collide_across_coalesced_partitions(spark):
    docs = documents(spark, [(i, "a b c") for i in range(40)]).repartition(4)
    assert (
        sum(
            check_sequence_lengths(
                pack_documents(docs, TOKENIZER_PATH, 8).coalesce(1).collect(), 8
            )
        )
        == 160
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    texts = ["a " * 12, "b " * 4, "c c"]
    pieces = pack_documents(
        documents(spark, list(enumerate(texts))).coalesce(1), TOKENIZER_PATH, 14
    )
    first, second = (
        assemble_sequences(pieces, 14, pad_id=7).orderBy("sequence_id").collect()
    )
    assert tuple(first)[1:] == (13, [0], expected_token_bytes(texts[0]) + b"\7\0\0\0")
    assert tuple(second)[1:] == (
        8,
        [0, 5],
        expected_token_bytes(texts[1]) + expected_token_bytes(texts[2]),
    )


def test_packs_all_sample_tokens_with_little_padding(spark, sample):
    bytes_by_doc = {
        d.doc_id: expected_token_bytes(d.text)
        for d in read_table(spark, sample, "documents").collect()
    }
    pieces = packed_pieces(spark, sample).orderBy("start").collect()
    token_counts = Counter()
    for piece in pieces:
        assert piece.start == token_counts[piece.doc_id]
        token_counts[piece.doc_id] += piece.length
        piece_bytes = bytes_by_doc[piece.doc_id][
            4 * piece.start : 4 * (piece.start + piece.length)
        ]
        assert (piece.ids_crc32, 4 * piece.doc_tokens) == (
            zlib.crc32(piece_bytes),
            len(bytes_by_doc[piece.doc_id]),
        )
    assert token_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in bytes_by_doc.items()
    }
    lengths = check_sequence_lengths(pieces, 4096)
    assert sum(lengths) / (4096 * len(lengths)) > 0.97


def test_empty_corpus_returns_no_rows(spark, no_corpus):
    assert packed_pieces(spark, no_corpus).collect() == []
