"""NumPy and Arrow helpers for vectorized processing of text batches.

A ragged array is a flat array plus its `offsets`: row `i` is `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(len(row_indices)) - offsets[row_indices]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, counting true values for booleans. Empty rows sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows with positive `sizes` into balanced slices of at most `max_size` plus one row."""
    offsets = lengths_to_offsets(sizes)
    num_slices = max(1, -(-offsets[-1] // max_size))
    bounds = np.unique(
        np.searchsorted(offsets, np.arange(num_slices + 1) * offsets[-1] // num_slices)
    )
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's values as raw bytes, which Spark transfers without conversion."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    rows: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode non-null binary or string rows into a flat `dtype` array and its offsets."""
    if len(rows) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, offsets_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
