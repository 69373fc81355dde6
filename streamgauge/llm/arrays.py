"""Flat NumPy arrays with offsets, for vectorized processing of many short sequences in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each position where any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of each duplicated value."""
    sorted_values = np.sort(values)
    duplicates = pa.array(sorted_values[~run_start_mask(sorted_values)])
    return pc.is_in(pa.array(values), value_set=duplicates).to_numpy(
        zero_copy_only=False
    )


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and offsets for a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting :func:`byte_view`. Offsets count elements of ``data``."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_8_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view where element ``i`` packs bytes ``i`` to ``i + 7``, zero-padded at the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def remove_intervals(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint intervals from ``data``. Each must lie within a single sequence."""
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return binary_array(data[keep_mask], offsets - removed_before)


def to_interval_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert intervals to lists of (start, end) structs."""
    intervals = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), intervals)


def flatten_intervals(
    interval_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each sequence's list of (start, end) structs to positions in the flat array."""
    base_offsets = np.repeat(
        offsets[:-1], interval_lists.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = interval_lists.flatten().flatten()
    return starts.to_numpy() + base_offsets, ends.to_numpy() + base_offsets
