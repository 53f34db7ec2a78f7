"""Split texts into segments that can be partitioned to co-locate identical substrings.

The anchor of a byte window is its minimizer (the smallest hash among its q-grams), so identical windows have
the same anchor. A segment is a run of consecutive windows that share an anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rookery.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    counts_to_offsets,
    eight_grams,
    get_lengths,
    mix64,
    counts_to_row_indices,
    concat_ranges,
)

# Maximum windows per segment, so that a mask with one bit per window fits in half of a 64-bit long.
MAX_WINDOWS = 32

_WINDOWS_PER_CHUNK = 2**15


class Segments(NamedTuple):
    """Segments of the texts concatenated in ``data`` and delimited by ``bounds``; ``counts`` is segments per text."""

    data: np.ndarray
    bounds: np.ndarray
    length: int
    counts: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def at(self, positions: np.ndarray, counts_per_text: np.ndarray) -> np.ndarray:
        """Convert segment positions within each text to global segment indices."""
        return positions + np.repeat(
            counts_to_offsets(self.counts)[:-1], counts_per_text
        )

    def contents(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the segments at ``indices``."""
        sizes = self.windows[indices] + self.length - 1
        return to_binary_column(
            self.data[concat_ranges(self.starts[indices], sizes)], sizes
        )


def split_into_segments(texts: list[bytes], length: int) -> Segments:
    """Assign every ``length``-byte window to exactly one segment. Each text is split independently of the others."""
    data = b"".join(texts)
    bounds = counts_to_offsets(get_lengths(texts))
    num_windows = max(len(data) - length + 1, 0)
    split_points = np.sort(np.concatenate([bounds, bounds - length + 1]))

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, num_windows, _WINDOWS_PER_CHUNK):
        # Overlap by one window to detect whether the previous chunk's run continues.
        first = max(chunk_start - 1, 0)
        stop = min(chunk_start + _WINDOWS_PER_CHUNK, num_windows)
        minimizers = _minimizers(data[first : stop + length - 1], length)
        is_run_start = np.concatenate([[False], minimizers[1:] != minimizers[:-1]])
        is_run_start[
            split_points[slice(*np.searchsorted(split_points, [chunk_start, stop]))]
            - first
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(run_starts + first)
        anchors.append(minimizers[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    ends = np.append(starts[1:], num_windows)[: len(starts)]
    in_one_text = starts + length <= np.repeat(
        bounds[1:], np.diff(np.searchsorted(starts, bounds))
    )
    segments_per_run = np.where(in_one_text, -((starts - ends) // MAX_WINDOWS), 0)
    run_indices = counts_to_row_indices(segments_per_run)
    starts = starts[run_indices] + MAX_WINDOWS * concat_ranges(0, segments_per_run)
    window_counts = np.minimum(ends[run_indices] - starts, MAX_WINDOWS)
    counts = np.diff(np.searchsorted(starts, bounds))
    return Segments(
        np.frombuffer(data, np.uint8),
        bounds,
        length,
        counts,
        mix64(anchors[run_indices]),
        starts,
        window_counts,
    )


def bytes_per_segment(length: int) -> float:
    """Estimate the average number of input bytes per segment for typical text."""
    return (length - _gram_length(length) + 2) / 2


def _gram_length(length: int) -> int:
    """Choose the q-gram length. Longer q-grams match by chance less often; shorter ones produce fewer segments."""
    return 2 ** max((2 * length // 3).bit_length() - 1, 3)


def _minimizers(data: bytes, length: int) -> np.ndarray:
    hashes = eight_grams(data) * GOLDEN_RATIO_64
    gram_bytes = 8
    while gram_bytes < _gram_length(length):
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-gram_bytes] * GOLDEN_RATIO_64 + hashes[gram_bytes:]
        gram_bytes = 2 * gram_bytes
    grams_per_window = length - gram_bytes + 1
    grams_covered = 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        grams_covered = grams_covered + step
    return hashes
