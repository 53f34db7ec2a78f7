"""Shuffle large numbers of tiny records (e.g. one per word) by packing them into one Spark row per batch and bucket.

A packed record costs only a few bytes. A separate row would take several times that and add sort overhead.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from rookery.llm.arrays import to_binary_column, flatten_binary_column, find_runs

Fields = Mapping[str, type[np.integer]]
Records = dict[str, np.ndarray]

# Maximum packed rows per batch. Beyond this, each row would hold too few records for packing to pay off.
FAN_OUT = 4096


class PackedShuffle:
    """Shuffle records by bucket: ``pack`` them, group the packed rows with ``groups``, then ``unpack`` each group.

    With more than ``FAN_OUT`` buckets, the shuffle runs in steps that each split bucket ranges into narrower ones.
    """

    def __init__(self, fields: Fields, n_buckets: int) -> None:
        self.buckets = n_buckets
        self._fields = fields
        self._widths = [1]
        while self._widths[0] * FAN_OUT < n_buckets:
            self._widths.insert(0, self._widths[0] * FAN_OUT)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket using its upper 32 bits."""
        return (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)

    def schema(self, step: int = 0) -> str:
        """Return the Spark schema of the rows produced by ``pack``."""
        return ", ".join(
            ["bucket long", *(f"{name} binary" for name in self._carried(step))]
        )

    def pack(
        self, bucket_ids: np.ndarray, records: Records, step: int = 0
    ) -> pa.RecordBatch:
        """Pack records into one row per bucket or bucket range, with one binary value per field."""
        width = self._widths[step]
        records = {**records, "target": bucket_ids}
        range_ids = (bucket_ids // width).astype(
            np.min_scalar_type(self.buckets // width)
        )
        order = np.argsort(range_ids, kind="stable")
        starts, counts = find_runs(range_ids[order])
        columns = {"bucket": range_ids[order[starts]].astype(np.int64)}
        for name, dtype in self._carried(step).items():
            columns[name] = to_binary_column(
                records[name].astype(dtype, copy=False)[order], counts
            )
        return pa.record_batch(columns)

    def groups(self, packed: DataFrame, step: int = 0) -> GroupedData:
        """Group packed rows by their final bucket."""
        if self._widths[step] == 1:
            return packed.groupBy("bucket")

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in (self.unpack([batch], step) for batch in batches):
                yield self.pack(records["target"], records, step + 1)

        rebalanced = packed.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        return self.groups(
            rebalanced.mapInArrow(repack, self.schema(step + 1)), step + 1
        )

    def unpack(self, batches: Iterable[pa.RecordBatch], step: int = -1) -> Records:
        """Deserialize batches of packed rows into records."""
        batches = list(batches)
        return {
            name: np.concatenate(
                [flatten_binary_column(batch[name])[0] for batch in batches]
            ).view(dtype)
            for name, dtype in self._carried(step).items()
        }

    def _carried(self, step: int) -> Fields:
        return (
            self._fields
            if self._widths[step] == 1
            else {**self._fields, "target": np.uint32}
        )


def bucket_count(n_records: float, records_per_bucket: int, min_buckets: int) -> int:
    """Return a bucket count that scales with the record count, so each bucket fits in a task's memory."""
    return max(math.ceil(n_records / records_per_bucket), min_buckets)


def take(records: Records, indexer: np.ndarray | slice) -> Records:
    """Select records by index array, boolean mask or slice."""
    return {name: values[indexer] for name, values in records.items()}
