"""A fixed-size frequency sketch that gives an upper bound on each hashed token's count across a DataFrame."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rookery.llm.packed import PackedShuffle

# Tokens map to slots by their low hash bits and may collide. At one byte per slot, the table is 4 MB for any corpus.
NUM_SLOTS = 2**22
LEVEL_BITS = 6

_LEVEL_UPPER_BOUNDS = (
    np.ceil(2 ** (np.arange(2**LEVEL_BITS) * 0.75)).astype(np.int64) - 1
)
_MAX_REDUCERS = 1024


class FrequencyTable(NamedTuple):
    """Per-slot token counts, quantized to logarithmic levels. Level 0 means the slot is empty."""

    levels: np.ndarray

    def level(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log-scale frequency level of each token."""
        return self.levels[_slot_indices(tokens)]

    def at_most(self, tokens: np.ndarray | None = None) -> np.ndarray:
        """Return an upper bound on the count of each token, or of each slot if ``tokens`` is None."""
        return _LEVEL_UPPER_BOUNDS[
            self.levels if tokens is None else self.level(tokens)
        ]


def count_frequencies(
    df: DataFrame, tokenize: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> FrequencyTable:
    """Count the 64-bit tokens in all rows, pre-aggregating within each task before the shuffle."""
    n_reducers = min(df.sparkSession.sparkContext.defaultParallelism, _MAX_REDUCERS)
    shuffle = PackedShuffle({"slot": np.int32, "count": np.int64}, n_reducers)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_SLOTS, np.int64)
        for tokens in (tokens for batch in batches for tokens in tokenize(batch)):
            np.add.at(counts, _slot_indices(tokens), 1)
        slots = np.flatnonzero(counts != 0)
        yield shuffle.pack(
            slots % n_reducers, {"slot": slots // n_reducers, "count": counts[slots]}
        )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(range(key[0].as_py(), NUM_SLOTS, n_reducers)), np.int64)
        for partial_counts in (shuffle.unpack([batch]) for batch in batches):
            np.add.at(counts, partial_counts["slot"], partial_counts["count"])
        levels = np.searchsorted(_LEVEL_UPPER_BOUNDS[:-1], counts).astype(np.uint8)
        yield pa.record_batch(
            {"bucket": [key[0].as_py()], "levels": [levels.tobytes()]}
        )

    grouped_counts = shuffle.groups(df.mapInArrow(count_partition, shuffle.schema()))
    table = np.zeros(NUM_SLOTS, np.uint8)
    for bucket, levels in grouped_counts.applyInArrow(
        merge_counts, "bucket long, levels binary"
    ).collect():
        table[bucket::n_reducers] = np.frombuffer(levels, np.uint8)
    return FrequencyTable(table)


def _slot_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (NUM_SLOTS - 1)
