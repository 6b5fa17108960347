"""Pack tokenized documents into training sequences with online sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Each partition packs
its own documents in a streaming pass, so there is no shuffle and no key skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.corpus import read_table, materialize_shared, select_texts
from visitflow.llm.ragged import (
    to_string_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from visitflow.llm.vocabularies import (
    WordEncoder,
    split_words,
    read_tokenizer,
    resolve_tokenizer_path,
)

WINDOW = 4096
EOS_TOKEN_ID = 2
_BYTES_PER_TOKEN = 4
_MAX_CACHE_BYTES = 32 * 2**20
_PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


class SumOfSquaresPacker:
    """Online bin packer that balances the number of windows at each fill level.

    ``counts[h]`` is the number of partially filled windows holding ``h`` tokens. Each piece is
    placed to minimize the sum of squared counts, with ties going to the fullest window. This keeps
    many gap sizes available, so later pieces tend to fill one exactly.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.counts = np.zeros(window + 1, np.int32)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]
        self._opened = 0
        # Cost deltas when a window leaves or enters a fill level. Empty and full windows cost 0.
        self._leaving = np.full(window + 1, np.inf, np.float32)
        self._entering = np.ones(window + 1, np.float32)
        self._leaving[0] = self._entering[window] = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign a piece of ``size`` tokens to a window and return (window id, offset)."""
        cost_deltas = self._leaving[: self.window + 1 - size] + self._entering[size:]
        fill_level = self.window - size - int(cost_deltas[::-1].argmin())
        if fill_level:
            window_id = self._windows[fill_level].pop()
            self._recount(fill_level)
        else:
            window_id, self._opened = self._opened, self._opened + 1
        if fill_level + size < self.window:
            self._windows[fill_level + size].append(window_id)
            self._recount(fill_level + size)
        return window_id, fill_level

    def _recount(self, fill_level: int) -> None:
        self.counts[fill_level] = count = len(self._windows[fill_level])
        self._leaving[fill_level] = 1 - 2 * count if count else np.inf
        self._entering[fill_level] = 1 + 2 * count


class _CachingEncoder:
    """Text encoder that caches token ids per word and calls the tokenizer only on cache misses."""

    def __init__(self, tokenizer_json: str) -> None:
        self._encoder = WordEncoder(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words, offsets = split_words(texts)
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = self._encoder.encode(encoded.dictionary[n_cached:])
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids_by_word = self._ids.take(encoded.indices[n_cached:])
        return ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[
            offsets
        ].astype(np.int64)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    Each document is tokenized and terminated with ``eos_id``. Only documents longer than a window
    are split, into full windows and a remainder. ``start`` is the piece's token position in the
    document, ``offset`` is its position in the sequence, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers.

    A null or empty text yields only the EOS token. Every row is packed, even if its ``doc_id`` is
    null or duplicated, and other columns are ignored. Sequence ids are unique but not consecutive.
    Larger partitions pack more tightly.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(tokenizer_broadcast.value)
        packer = SumOfSquaresPacker(window)
        for batch in split_batches(batches, size=4 * 2**20):
            base_sequence_id = batch["partition"][0].as_py() << 32
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // window)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
            lengths = np.minimum(doc_tokens[row_indices] - starts, window)
            window_ids, window_offsets = np.array(
                [packer.place(size) for size in lengths.tolist()]
            ).T
            binary_ids = to_string_array(
                ids.view(np.uint8),
                lengths_to_offsets(lengths) * _BYTES_PER_TOKEN,
                binary=True,
            )
            metadata = [
                starts,
                lengths,
                doc_tokens[row_indices],
                base_sequence_id + window_ids,
                window_offsets,
            ]
            columns = [batch["doc_id"].take(row_indices), *metadata, binary_ids]
            yield pa.record_batch(columns, names=[*_PIECE_COLUMNS, "ids"])

    schema = ", ".join(f"{name} long" for name in _PIECE_COLUMNS) + ", ids binary"
    # Wrap in a generator, or the optimizer folds this to 0 for a DataFrame built from literals.
    partition_id = F.explode(F.array(F.spark_partition_id()))
    return (
        select_texts(docs)
        .withColumn("partition", partition_id)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's pieces and return (sequence_id, n_tokens, offsets, ids).

    ``offsets`` holds the piece start positions, for attention masking. ``ids`` is padded to the
    window size unless the sequence length is a power of two. Pieces are materialized first because
    a retried task may read its rows in a different order, and two packings must never be mixed.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.sum("length")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_BYTES_PER_TOKEN, "little").hex()), pad_length)
    )
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        materialize_shared(pieces)
        .groupBy("sequence_id")
        .agg(
            n_tokens.alias("n_tokens"),
            sorted_pieces["offset"].alias("offsets"),
            F.concat(concatenated_ids, padding).alias("ids"),
        )
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and add a CRC-32 checksum of each piece's ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's placement: the output of :func:`build_training_pieces` minus ``ids``."""
    return build_training_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")
