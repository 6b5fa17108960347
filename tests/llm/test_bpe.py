"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from visitflow.llm.bpe import bpe_round_trip, decode, encode, build_word_table
from visitflow.llm.corpus import read_table
from visitflow.llm.vocabularies import (
    WordEncoder,
    split_words,
    read_tokenizer,
    resolve_tokenizer_path,
)

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
WORD_TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")
ENCODERS = [
    WordEncoder(read_tokenizer(path)) for path in (TOKENIZER_PATH, WORD_TOKENIZER_PATH)
]
FRAGMENTS = [*" \n\t\r.,'!1asS  　\u0085́éΣ中\x1c", "'s", "<|endoftext|>", "the"]


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_splitting_preserves_token_ids(texts):
    words, offsets = split_words(pa.array(texts))
    for encoder in ENCODERS:
        ids = encoder.encode(words)
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert ids[start:end].flatten().to_pylist() == reference_token_ids(
                text, encoder.tokenizer
            )


def test_character_encoding_matches_reference_in_any_position():
    words = [
        template.format(chr(c))
        for c in range(0x600)
        for template in ("{0}", " A{0}", "\n{0}{0}é")
    ]
    for encoder in ENCODERS:
        expected = [reference_token_ids(word, encoder.tokenizer) for word in words]
        assert encoder.encode(pa.array(words)).to_pylist() == expected


@pytest.mark.parametrize("common_words", [0, 300, 100_000])
def test_encode_matches_reference_for_any_broadcast_size(spark, common_words):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(1, 80_000)),
        (None, "no id"),
        (None, "none either"),
    ]
    rows += [(60, "the same row")] * 3 + [(60, "the same id only")]
    actual = encode(
        with_conflicting_columns(documents(spark, rows)), TOKENIZER_PATH, common_words
    ).collect()
    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_word_table_has_one_row_per_distinct_word(spark):
    words_df = build_word_table(
        documents(spark, [(1, "a cat, a cat"), (2, "a cat")]), TOKENIZER_PATH
    )
    assert_same_rows(
        words_df.select("word", "uses"), [("a", 2), (" cat", 3), (",", 1), (" a", 1)]
    )


def test_decode_matches_reference_for_arbitrary_ids(spark):
    id_lists = [
        [],
        [50256, 64],
        [127],
        [127, 102, 127],
        [99_999, 64],
        list(range(50_257))[::-1] * 22,
    ]
    rows = list(enumerate([*id_lists, None, [None, -1, 64]]))
    df = spark.createDataFrame(rows, "id int, ids array<int>").coalesce(2)
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert_same_rows(
        df.select("id", decode(df["ids"], TOKENIZER_PATH)), list(enumerate(expected))
    )


def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path):
    config = json.loads(Path(TOKENIZER_PATH).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        read_tokenizer(str(tmp_path / "other.json"))


def test_round_trip_hashes_match_reference_ids_and_original_text(spark, sample):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.text))
        for row in read_table(spark, sample, "documents").collect()
        for ids in [reference_token_ids(row.text)]
    ]
    assert_same_rows(bpe_round_trip(spark, sample), expected)


def test_empty_corpus_returns_no_rows(spark, no_corpus):
    assert bpe_round_trip(spark, no_corpus).collect() == []
