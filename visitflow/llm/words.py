"""Whitespace tokenization of text batches and hashing of token spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from visitflow.llm.ragged import to_string_array, get_string_buffers, lengths_to_offsets

# The 64-bit golden ratio constant. The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokenized batch where word ``i`` is ``data[starts[i]:ends[i]]``, or ``distinct[codes[i]]``.

    Text ``t`` starts at word index ``offsets[t]`` and byte offset ``byte_offsets[t]``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def line_offsets(self) -> np.ndarray:
        """Return the first word index of each non-blank line, followed by the total word count."""
        after_line_feed = np.searchsorted(
            self.starts, np.flatnonzero(self.data == 0x0A)
        )
        return np.union1d(after_line_feed, self.offsets)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_word_boundaries(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words in texts that begin at ``byte_offsets``."""
    in_word = _is_word_byte(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[byte_offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, byte_offsets = get_string_buffers(texts)
    starts, ends = find_word_boundaries(data, byte_offsets)
    encoded = to_string_array(
        data[_is_word_byte(data)], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    return TokenizedTexts(
        data,
        byte_offsets,
        starts,
        ends,
        offsets,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per string, as an array of shape (2, n)."""
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, as_bytes)), "<u8")
        .reshape(-1, 2)
        .T
    )


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an order-sensitive, position-independent hash of each span ``hashes[start:end]``.

    Uses a polynomial hash over prefix sums, so the cost per span is independent of its length.
    """
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    span_hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    span_hashes = (span_hashes ^ (span_hashes >> 32)) * np.uint64(_HASH_BASE)
    return span_hashes ^ (span_hashes >> 32)
