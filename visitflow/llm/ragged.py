"""Executor-side helpers for ragged arrays: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate bytes of text a task processes at a time. A single longer text is never split.
SLICE_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(
    values: np.ndarray,
    offsets: np.ndarray,
    ufunc: np.ufunc = np.add,
    dtype: type = np.int64,
) -> np.ndarray:
    """Reduce each row with ``ufunc`` (sum by default). Empty rows yield 0."""
    result = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    result[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return result


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes (zero-copy) and offsets, treating nulls as empty."""
    strings = strings.cast(pa.large_binary())
    if strings.null_count:
        strings = strings.fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, binary: bool = False
) -> pa.Array:
    """Build a string or binary array from its buffers. Inverse of :func:`get_string_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary() if binary else pa.string(), len(offsets) - 1, buffers
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_row_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of whole rows, each covering about ``size`` values."""
    start_rows = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    return (
        slice(start, end) for start, end in pairwise([*start_rows, len(offsets) - 1])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches, each with about ``size`` bytes of ``column``."""
    for batch in batches:
        for row_slice in iter_row_slices(get_string_buffers(batch[column])[1], size):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to whole texts, about ``size`` bytes at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = iter_row_slices(get_string_buffers(texts)[1], size)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    # Mark as nondeterministic so the optimizer does not inline it into each filter on its result.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
