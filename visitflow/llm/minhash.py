"""Shingle sets and their b-bit MinHash signatures.

See Li and König, "b-Bit Minwise Hashing" (2010). Two sets share a minimum with a probability equal
to their Jaccard similarity. Only the lowest bits of a hash of each minimum are kept, so different
minima collide with probability ``2**-bits``, which the estimator corrects for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from visitflow.llm.ragged import matrix_to_list_array, lengths_to_offsets, concat_ranges
from visitflow.llm.words import tokenize, hash_spans, hash_strings

SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, buckets array<long>, signature array<long>,"
    " parities array<long>"
)
_PARITY_BITS = 1024
_HASH_BATCH_SIZE = 128


def _murmur3_fmix32(values: np.ndarray) -> np.ndarray:
    """Apply MurmurHash3's 32-bit finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ values >> 16) * np.uint32(0x85EBCA6B)
    values = (values ^ values >> 13) * np.uint32(0xC2B2AE35)
    return values ^ values >> 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words, with Jaccard threshold ``percent``.

    LSH banding and the similarity estimate each have a false negative rate of about ``miss_rate``
    for pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    minima: int = 512
    bits: int = 2
    band_rows: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100 or self.minima % 64:
            raise ValueError(
                "percent must lie between 1 and 99, and 64 must divide minima"
            )
        if self.bands * self.band_rows > self.minima:
            raise ValueError("so low a similarity needs more minima or fewer band_rows")

    @property
    def bands(self) -> int:
        band_match_prob = (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    @property
    def least_estimate(self) -> float:
        """The estimate cutoff reached by all but ``miss_rate`` of pairs at the threshold."""
        mismatch_prob = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        tail_prob, n = 0.0, self.minima
        for mismatches in range(n, -1, -1):
            log_binom = (
                math.lgamma(n + 1)
                - math.lgamma(mismatches + 1)
                - math.lgamma(n - mismatches + 1)
            )
            log_prob = mismatches * math.log(mismatch_prob) + (
                n - mismatches
            ) * math.log1p(-mismatch_prob)
            if (
                tail_prob := tail_prob + math.exp(log_binom + log_prob)
            ) > self.miss_rate:
                break
        return self._corrected(mismatches)

    def _corrected(self, mismatches):
        return 1 - mismatches / self.minima / (1 - 2.0**-self.bits)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words = tokenize(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        ends = starts + np.repeat(
            np.minimum(word_counts, self.shingle_words), shingle_counts
        )
        hashes = hash_spans(hash_strings(words.distinct)[0][words.codes], starts, ends)
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(shingle_counts))
        )
        return [
            np.append(row[:1], row[1:][row[1:] != row[:-1]]) for row in sorted_hashes
        ]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the :data:`SKETCH_SCHEMA` fields, packing signatures as one plane per kept bit.

        For ``parities``, shingles are hashed into bins, and a bit is set for each odd-sized bin.
        """
        sets = self.shingle_sets(texts)
        seeds = pa.array(map(str, range(self.minima)), pa.string())
        permutations = hash_strings(seeds)[0].astype(np.uint32) | 1
        minima = np.full((len(sets), self.minima), 2**32 - 1, np.uint32)
        parities = np.zeros((len(sets), _PARITY_BITS), bool)
        for row_minima, row_parities, shingles in zip(minima, parities, sets):
            row_parities[:] = (
                np.bincount(
                    (shingles % _PARITY_BITS).astype(int), minlength=_PARITY_BITS
                )
                % 2
            )
            # Zero would be the minimum under every permutation.
            values = np.maximum(shingles.astype(np.uint32), 1)[:, None]
            for start in range(0, len(values), _HASH_BATCH_SIZE):
                permuted = values[start : start + _HASH_BATCH_SIZE] * permutations
                np.minimum(row_minima, permuted.min(axis=0), out=row_minima)

        # Salt each minimum with its index so that different bands do not share a bucket.
        num_banded = self.bands * self.band_rows
        salted = (
            minima[:, :num_banded] | np.arange(1, num_banded + 1, dtype=np.uint64) << 32
        ).ravel()
        band_starts = np.arange(0, len(salted), self.band_rows)
        buckets = hash_spans(salted, band_starts, band_starts + self.band_rows).view(
            np.int64
        )
        # A product's low bits depend only on its factors' low bits. Without mixing, the low bits
        # of two shingles would match under either all permutations or none.
        mixed = _murmur3_fmix32(minima)
        bit_planes = [np.packbits(mixed >> bit & 1, axis=1) for bit in range(self.bits)]
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": matrix_to_list_array(buckets.reshape(len(sets), self.bands)),
            "signature": matrix_to_list_array(np.hstack(bit_planes).view(np.int64)),
            "parities": matrix_to_list_array(
                np.packbits(parities, axis=1).view(np.int64)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity along the last axis of two signature arrays."""
        plane_pairs = zip(
            np.split(left, self.bits, axis=-1), np.split(right, self.bits, axis=-1)
        )
        mismatch_bits = 0
        for left_plane, right_plane in plane_pairs:
            mismatch_bits = mismatch_bits | left_plane ^ right_plane
        return self._corrected(
            np.bitwise_count(mismatch_bits.view(np.uint64)).sum(axis=-1)
        )

    def could_be_similar(
        self, size_sums: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Prefilter pairs by their summed set sizes and parities, with no false negatives.

        Each differing parity bit implies at least one shingle in the symmetric difference.
        """
        hamming_distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(
            axis=-1, dtype=np.int64
        )
        return 100 * (size_sums - hamming_distance) >= self.percent * (
            size_sums + hamming_distance
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )
