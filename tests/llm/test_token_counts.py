"""Test token counts against the SentencePiece reference tokenizer."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from visitflow.llm.corpus import read_table
from visitflow.llm.token_counts import PieceCounter, token_counts
from visitflow.llm.vocabularies import resolve_tokenizer_path

TOKENIZER_PATH = resolve_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)


@pytest.fixture(scope="module")
def counter() -> PieceCounter:
    return PieceCounter(TOKENIZER_PATH)


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    num_tokens = len(REFERENCE_TOKENIZER.encode(text or ""))
    return doc_id, len((text or "").encode()), num_tokens, num_tokens > 4096


@settings(max_examples=150)
@given(st.lists(st.text() | st.text("  aeinst-=.\n▁", max_size=400), min_size=1))
def test_counts_match_reference_tokenizer(counter, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(REFERENCE_TOKENIZER.encode(t)) for t in texts
    ]


def test_long_pre_token_counts_match_reference_tokenizer(counter):
    texts = [" " * 100_001, "a" * 100_001, "".join(prose(1, 20_000).split())]
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(REFERENCE_TOKENIZER.encode(t)) for t in texts
    ]


def test_handles_edge_case_rows_and_token_limit_boundary(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (70, "twice"), (70, "twice")]
    rows += [(80, " ".join("a" * 4096)), (81, " ".join("a" * 4097))]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [expected_row(*row) for row in rows]
    assert [row[2:] for row in expected[-2:]] == [(4096, False), (4097, True)]
    assert_same_rows(token_counts(spark, str(tmp_path)), expected)


def test_sample_counts_match_reference_tokenizer(spark, sample):
    docs = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    assert_same_rows(token_counts(spark, sample), [expected_row(*row) for row in docs])


def test_empty_corpus_returns_no_rows(spark, no_corpus):
    assert token_counts(spark, no_corpus).collect() == []
