"""BPE encoding with a distinct-word lookup table, and decoding with a token piece table.

A corpus has far fewer distinct words than total words, so each is encoded once and its token ids
are joined back to every occurrence. The most frequent words are the hot keys of that join. A
bounded number of them are broadcast and never shuffled; the rest go through a shuffle join.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.corpus import read_table, materialize_shared, select_texts
from visitflow.llm.ragged import (
    to_list_array,
    to_string_array,
    get_string_buffers,
    lengths_to_offsets,
    iter_row_slices,
    split_batches,
)
from visitflow.llm.vocabularies import (
    WordEncoder,
    split_words,
    load_tokenizer,
    read_tokenizer,
    resolve_tokenizer_path,
)
from visitflow.operators.frames import spread
from visitflow.operators.joins import lookup_join

Batches = Iterator[pa.RecordBatch]

# Limits on the count and byte length of broadcast words: at most 45 MB including token ids.
MAX_COMMON_WORDS = 2**18
_MAX_COMMON_WORD_BYTES = 32
# The join key includes a text hash because doc_id may be null or duplicated.
_ROW_KEY = ["doc_id", "text_hash"]
_SLICE_BYTES = 4 * 2**20
_IDS_PER_BATCH = 2**20


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return (word, uses, ids) for every distinct word in the documents."""
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, size=_SLICE_BYTES):
            word_counts = split_words(batch["text"])[0].value_counts()
            yield pa.record_batch(word_counts.flatten(), names=["word", "uses"])

    def add_token_ids(batches: Batches) -> Batches:
        encoder = WordEncoder(tokenizer_json.value)
        for batch in batches:
            yield batch.append_column("ids", encoder.encode(batch["word"]))

    return (
        spread(select_texts(docs))
        .mapInArrow(count_words, "word string, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(add_token_ids, "word string, uses long, ids array<int>")
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    common_words: int = MAX_COMMON_WORDS,
    finish: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    schema: str = "doc_id long, ids array<int>",
) -> DataFrame:
    """Return (doc_id, ids) per row, matching ``tokenizers`` with no special tokens added.

    Null text is treated as empty and yields no ids. Rows with a null or duplicate ``doc_id`` are
    encoded normally. Other columns are ignored. ``common_words`` affects only performance.

    ``finish`` can convert each output batch to another ``schema`` in the same Python worker.
    Running it as a separate step would require a second worker in every task.
    """
    if not 0 <= common_words < 2**21:
        raise ValueError("common_words must lie between 0 and 2**21 - 1")
    word_table = materialize_shared(build_word_table(docs, tokenizer_path))
    common_lookup = docs.sparkSession.sparkContext.broadcast(
        _collect_common_words(word_table, common_words)
    )
    texts = spread(select_texts(docs)).withColumn("text_hash", F.hash("text"))

    rare_words = materialize_shared(
        _extract_rare_words(texts, common_lookup)
        .join(word_table, "word")
        .drop("word", "uses")
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    rare_ids = materialize_shared(
        rare_words.groupBy(*_ROW_KEY).agg(ordered_ids.alias("rare_ids"))
    )
    # A broadcast join would put the Python steps before and after it in one task, with two workers.
    joined = lookup_join(
        _encode_word_slots(texts, common_lookup),
        rare_ids.hint("merge"),
        _ROW_KEY,
        "left",
    )
    return joined.mapInArrow(
        lambda batches: map(
            finish, _assemble_token_ids(batches, common_lookup.value[1])
        ),
        schema,
    )


def _collect_common_words(
    word_table: DataFrame, limit: int
) -> tuple[pa.Array, pa.ListArray]:
    """Collect up to ``limit`` short words and their token ids, most frequent first."""
    short_words = word_table.filter(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    frequency_bucket = F.floor(8 * F.log2("uses"))
    min_bucket, total_words = float("inf"), 0
    for bucket, num_words in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (total_words := total_words + num_words) > limit:
            break
        min_bucket = bucket
    top_words = (
        short_words.filter(frequency_bucket >= min_bucket)
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    ids = top_words["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    return top_words["word"].combine_chunks().cast(pa.string()), ids


def _lookup_word_slots(
    texts: pa.Array, common_words: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return words, row offsets and slots (1-based indices into ``common_words``, 0 if rare)."""
    words, offsets = split_words(texts)
    return words, offsets, pc.index_in(words, common_words).fill_null(-1).to_numpy() + 1


def _extract_rare_words(texts: DataFrame, common_lookup: Broadcast) -> DataFrame:
    def explode_rare_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, size=_SLICE_BYTES):
            words, offsets, slots = _lookup_word_slots(
                batch["text"], common_lookup.value[0]
            )
            rare_indices = np.flatnonzero(slots == 0)
            row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
            position = pa.array(rare_indices - offsets[row_indices], pa.int32())
            keys = batch.select(_ROW_KEY).take(row_indices)
            yield keys.append_column("position", position).append_column(
                "word", words.take(rare_indices)
            )

    return texts.mapInArrow(
        explode_rare_words, "doc_id long, text_hash int, position int, word string"
    )


def _encode_word_slots(texts: DataFrame, common_lookup: Broadcast) -> DataFrame:
    """Encode each text as varint word slots, about a quarter of its original size."""

    def encode_slots(batches: Batches) -> Batches:
        for batch in split_batches(batches, size=_SLICE_BYTES):
            _, offsets, slots = _lookup_word_slots(
                batch["text"], common_lookup.value[0]
            )
            yield batch.select(_ROW_KEY).append_column(
                "layout", _to_varints(slots, offsets)
            )

    return texts.mapInArrow(encode_slots, "doc_id long, text_hash int, layout binary")


def _assemble_token_ids(batches: Batches, common_ids: pa.ListArray) -> Batches:
    """Replace each slot in ``layout`` with the token ids of its common or rare word."""
    for batch in split_batches(batches, "layout", 2**19):
        slots, offsets = _from_varints(batch["layout"])
        rare_ids = batch["rare_ids"].flatten().cast(common_ids.type)
        slots[slots == 0] = len(common_ids) + 1 + np.arange(len(rare_ids))
        ids_by_word = pa.concat_arrays([common_ids, rare_ids]).take(slots - 1)
        ids = to_list_array(ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets])
        yield pa.record_batch([batch["doc_id"], ids], names=["doc_id", "ids"])


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of integers below 2**21 as varints: 7 bits per byte plus a continuation bit."""
    byte_offsets = lengths_to_offsets(1 + (values >= 2**7) + (values >= 2**14))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values & 0x7F | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_string_array(data, byte_offsets[offsets], binary=True)


def _from_varints(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_string_buffers(rows)
    last_positions = np.flatnonzero(data < 0x80)
    sizes = np.diff(last_positions, prepend=-1)
    values = data[last_positions].astype(np.int64)
    for lookback in (1, 2):
        pending = np.flatnonzero(sizes > lookback)
        values[pending] = (
            values[pending] << 7 | data[last_positions[pending] - lookback] & 0x7F
        )
    return values, np.searchsorted(last_positions, offsets)


def build_piece_table(tokenizer_path: str) -> pa.Table:
    """Return an (id, piece) table mapping each id of a byte-level vocabulary to its bytes."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    if (json.loads(tokenizer_json)["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{tokenizer_path} has no byte-level decoder")
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)).difference(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    vocabulary = load_tokenizer(tokenizer_json).get_vocab(with_added_tokens=True)
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    ids = pa.array(vocabulary.values(), pa.int32())
    return pa.table({"id": ids, "piece": pa.array(pieces, pa.binary())})


def _join_pieces(token_ids: pa.Array, piece_table: pa.Table) -> Iterator[memoryview]:
    """Look up each row's token ids in an (id, piece) table and concatenate the pieces."""
    # Ids are small integers, so an array serves as the index. Unknown ids map to an empty piece.
    vocab_ids = piece_table["id"].to_numpy()
    id_to_index = np.full(vocab_ids.max() + 2, len(vocab_ids), np.int32)
    id_to_index[vocab_ids] = np.arange(len(vocab_ids))
    pieces = pa.concat_arrays([*piece_table["piece"].chunks, pa.array([b""])])
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    for row_slice in iter_row_slices(offsets, _IDS_PER_BATCH):
        flat_ids = (
            token_ids[row_slice].flatten().fill_null(-1).to_numpy().view(np.uint32)
        )
        data, starts = get_string_buffers(
            pieces.take(id_to_index.take(flat_ids, mode="clip"))
        )
        bounds = starts[
            offsets[row_slice.start : row_slice.stop + 1] - offsets[row_slice.start]
        ]
        yield from (data[start:end].data for start, end in pairwise(bounds))


def _decode_token_ids(token_ids: pa.Array, piece_table: pa.Table) -> list[str]:
    return [
        str(text, "utf-8", "replace") for text in _join_pieces(token_ids, piece_table)
    ]


def decode(token_ids: Column, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, matching ``tokenizers``.

    Special tokens are included, null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD,
    and a null array yields an empty string. The piece table is bounded by the vocabulary size, so
    it is sent to every task for a map-side lookup, avoiding an explode and a shuffle.
    """
    piece_table = build_piece_table(tokenizer_path)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(_decode_token_ids(batch, piece_table))

    return F.arrow_udf(decode_batch, "string")(token_ids.cast("array<int>"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 of the ids and text.

    The ids are hashed as comma-separated decimal numbers.
    """
    path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    piece_table = build_piece_table(path)
    decimal_table = piece_table.set_column(
        1, "piece", [[b",%d" % token_id for token_id in piece_table["id"].to_pylist()]]
    )

    def compute_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        serialized_ids = _join_pieces(batch["ids"], decimal_table)
        texts = _decode_token_ids(batch["ids"], piece_table)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": batch["ids"].value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    hashlib.sha256(ids[1:]).hexdigest() for ids in serialized_ids
                ],
                "decoded_sha256": [
                    hashlib.sha256(text.encode()).hexdigest() for text in texts
                ],
            }
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode(
        read_table(spark, data_dir, "documents"),
        path,
        finish=compute_digests,
        schema=schema,
    )
