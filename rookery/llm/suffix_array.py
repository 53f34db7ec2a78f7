"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from rookery.llm.arrays import eight_grams, concat_ranges, find_runs, slice_by_weight

QGRAM_BYTES = 8

# Refine buckets in batches large enough to vectorize, but small enough that later batches benefit from earlier ones.
_SUFFIXES_AT_ONCE = 2**14


def sort_suffixes(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``. Suffixes that share their first ``depth`` bytes may be in any order.

    Suffixes are first bucketed by their leading q-gram, and each has a pointer to the last position of its
    bucket. A bucket is refined by sorting on the pointers of the suffixes ``offset`` bytes ahead. Its own
    pointers are updated immediately, so later comparisons reuse all the sorting done so far.
    """
    grams = eight_grams(data + bytes(QGRAM_BYTES - 1), ">u8").astype(np.uint64)
    suffixes = np.argsort(grams)
    starts, sizes = find_runs(grams[suffixes])
    # Pointers are 1-based so that an exhausted suffix sorts before any other.
    pointers = np.zeros(len(data) + depth, np.int64)
    pointers[suffixes] = np.repeat(starts + sizes, sizes)

    def refine_buckets(positions: np.ndarray, offset: int) -> np.ndarray:
        bucket_suffixes = suffixes[positions]
        keys = pointers[bucket_suffixes] << 32 | pointers[bucket_suffixes + offset]
        order = np.argsort(keys, kind="stable")
        suffixes[positions] = bucket_suffixes = bucket_suffixes[order]
        run_starts, counts = find_runs(keys[order])
        pointers[bucket_suffixes] = np.repeat(positions[run_starts] + counts, counts)
        return positions[np.repeat(counts > 1, counts)]

    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    for batch in slice_by_weight(sizes, _SUFFIXES_AT_ONCE):
        tied_positions, offset = concat_ranges(starts[batch], sizes[batch]), QGRAM_BYTES
        while len(tied_positions) and offset < depth:
            tied_positions, offset = (
                refine_buckets(tied_positions, offset),
                offset + QGRAM_BYTES,
            )
    return suffixes


def find_min_owners(
    data: bytes, starts: np.ndarray, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """For the ``length``-byte window at each start offset, return the smallest owner id among identical windows.

    Identical windows are adjacent in the suffix array.
    """
    window_index_by_offset = np.full(len(data), -1)
    window_index_by_offset[starts] = np.arange(len(starts))
    order = window_index_by_offset[sort_suffixes(data, length)]
    order = order[order >= 0]

    windows = np.ndarray((len(data) - length + 1,), f"S{length}", data, strides=(1,))
    run_starts, counts = find_runs(windows[starts[order]])
    min_owner_ids = np.empty_like(owner_ids)
    min_owner_ids[order] = np.repeat(
        np.minimum.reduceat(owner_ids[order], run_starts), counts
    )
    return min_owner_ids
