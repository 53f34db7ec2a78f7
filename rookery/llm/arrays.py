"""Vectorized building blocks for the work inside a task. Ragged data is a flat array plus a count per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator: its odd increment and the two multipliers of its finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place; different values stay different."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def eight_grams(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """A view of the eight bytes that begin at each position, as one integer."""
    return np.ndarray((max(len(data) - 7, 0),), dtype, data, strides=(1,))


def get_lengths(items: list) -> np.ndarray:
    """The length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each row begins in the flat array, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """The row of each element of the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each row, laid end to end."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sum_per_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each row's integers."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal neighbours."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(values))


def sorted_unique_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and how many there are. ``values`` is reordered."""
    bounds = counts_to_offsets(counts)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][counts > 0]] = True
    return values[new], sum_per_row(new, counts)


def slice_by_weight(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``most``; a heavier row is a slice by itself."""
    bounds, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, end to end and not copied, and the length of each value."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def slice_by_bytes(column: pa.Array, most_bytes: int) -> Iterator[slice]:
    """Slices of a binary column that are small enough to work on at once."""
    return slice_by_weight(flatten_binary_column(column)[1], most_bytes)


def to_binary_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each row's elements as one binary value."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], data]
    )


def to_list_column(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Each row's elements as one list."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts)).cast(pa.int32()), values
    )


def get_list_lengths(column: pa.Array) -> np.ndarray:
    """The length of each list; a null list is empty."""
    return column.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def union(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair of nodes. ``roots`` maps every node to the least of its set, before and after."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above
