"""Count SentencePiece BPE tokens with merges vectorised across a batch of pre-tokens.

The distinct pre-tokens of a batch are stored in one ragged array. Each step merges the lowest-rank
pair of every pre-token in a few array operations, and drops pre-tokens with no mergeable pair.
"""

from __future__ import annotations

import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from visitflow.llm.corpus import read_table, select_texts
from visitflow.llm.ragged import (
    to_string_array,
    get_string_buffers,
    lengths_to_offsets,
    reduce_rows,
    make_text_udf,
)
from visitflow.llm.vocabularies import resolve_tokenizer_path
from visitflow.operators.frames import spread

CONTEXT_TOKENS = 4096
_SPACE_MARK = "▁"
_NO_MERGE_RANK = 2**30
# Each step is linear in the remaining symbols, so one step per merge is too slow for input such as
# a million spaces. Sequences unfinished after this many steps use an equivalent heap-based merge.
_STEPS = 64


class PieceCounter:
    """Array-based token counter for a SentencePiece BPE model with byte fallback.

    A symbol is a piece id, or ``unknown`` for an out-of-vocabulary character. Adjacent symbols merge
    if their concatenation is a piece, highest score first and leftmost on ties. A model is rejected
    unless the token count of each of its pieces matches the count from ``sentencepiece``.
    """

    def __init__(self, model_path: str) -> None:
        self.library = processor = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self.unknown = len(processor)
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(processor))]
        )
        self.rank = np.append(
            np.unique(-scores, return_inverse=True)[1], _NO_MERGE_RANK
        )

        code_point_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self.symbol = np.full(max(code_point_to_id) + 2, self.unknown, np.int32)
        self.symbol[list(code_point_to_id)] = list(code_point_to_id.values())
        self.merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self.pairs = pa.array(self.merges.keys(), pa.int64())
        self.results = np.array([*self.merges.values(), self.unknown], np.int32)

        probes = [*vocab, "\U0010fffd\U0010fffd"]
        expected = [len(encoded) for encoded in processor.encode(probes, num_threads=1)]
        if self.count(pa.array(probes)).to_pylist() != expected:
            raise ValueError(
                f"{model_path} is not a plain BPE model with byte fallback"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        normalized = [self.library.normalize(text or "") for text in texts.to_pylist()]
        unescaped = pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalized], pa.string()
        )
        data, offsets = get_string_buffers(unescaped)
        # Spaces occur only at the start of a piece, so split before each run of spaces.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = to_string_array(data, boundaries).dictionary_encode()
        counts = self._count_each(pre_tokens.dictionary)[pre_tokens.indices.to_numpy()]
        return pa.array(reduce_rows(counts, np.searchsorted(boundaries, offsets)))

    def _count_each(self, pre_tokens: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        joined = get_string_buffers(pre_tokens)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        symbols = self.symbol.take(code_points, mode="clip")
        # Byte fallback encodes an out-of-vocabulary character as one token per UTF-8 byte.
        extra_bytes = (
            (code_points > 0x7F).astype(np.int8)
            + (code_points > 0x7FF)
            + (code_points > 0xFFFF)
        )
        extra_tokens = reduce_rows(
            extra_bytes * (symbols == self.unknown), lengths_to_offsets(lengths)
        )
        return self._survivors(symbols, lengths) + extra_tokens

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or ``unknown`` if it cannot merge."""
        pair_indices = pc.index_in(left.astype(np.int64) << 32 | right, self.pairs)
        return self.results[pair_indices.fill_null(-1).to_numpy()]

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols in each sequence after applying all merges."""
        counts = lengths.astype(np.int64)
        active = np.arange(len(lengths))
        # End each sequence with an unmergeable sentinel to prevent merges across sequences.
        symbols = np.insert(symbols, lengths_to_offsets(lengths)[1:], self.unknown)
        merged = self._merged(symbols, np.roll(symbols, -1))
        for _ in range(_STEPS):
            if not len(active):
                break
            sizes = counts[active] + 1
            rank_and_position = self.rank[merged] << 32 | np.arange(len(merged))
            best = np.minimum.reduceat(
                rank_and_position, lengths_to_offsets(sizes)[:-1]
            )
            can_merge = best >> 32 != _NO_MERGE_RANK
            positions = best[can_merge] & 0xFFFFFFFF
            active = active[can_merge]
            counts[active] -= 1
            symbols[positions] = merged[positions]
            left = np.concatenate([positions - 1, positions])
            right = np.concatenate([positions, positions + 2])
            merged[left] = self._merged(symbols[left], symbols[right])
            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            merged = merged[keep_mask]
        for sequence, (start, end) in zip(
            active, pairwise(lengths_to_offsets(counts[active] + 1))
        ):
            counts[sequence] -= self._merges_left(symbols[start:end].tolist())
        return counts

    def _merges_left(self, symbols: list[int]) -> int:
        """Count the remaining merges of one sentinel-terminated sequence using a heap."""
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(pos: int) -> int | None:
            return self.merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (piece_id := lookup_merge(pos)) is not None:
                heapq.heappush(heap, (int(self.rank[piece_id]), pos, piece_id))

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        n_merges = 0
        while heap:
            _, pos, piece_id = heapq.heappop(heap)
            if lookup_merge(pos) == piece_id:
                removed_pos = next_pos[pos]
                n_merges = n_merges + 1
                symbols[pos], symbols[removed_pos] = piece_id, self.unknown
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return n_merges


def token_count(text: Column | str, model_path: str) -> Column:
    """Return the ``sentencepiece`` token count of each text, excluding BOS and EOS tokens.

    Null and empty texts count as zero. Strings such as ``<s>`` are treated as ordinary text. Rows
    are counted independently, so there is no shuffle and duplicates or other columns have no effect.
    """
    return make_text_udf(PieceCounter(model_path).count, "long", 4 * 2**20)(text)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's UTF-8 byte and token counts, flagging those over the context limit."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    sizes = spread(select_texts(read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count("text", model_path).alias("n_tokens"),
    )
    return sizes.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
