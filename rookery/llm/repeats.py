"""Find each document's keys (e.g. shingles) that occur more than once in the corpus.

Most keys in a corpus are unique and cannot match anything, so the exact methods filter them out first.
Keys are compared by fingerprint: there are no false negatives, and about 1 in 4,000 unique keys is a false positive.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rookery.llm.arrays import (
    to_list_column,
    mix64,
    concat_ranges,
    find_runs,
    slice_by_bytes,
)
from rookery.llm.frames import utf8
from rookery.llm.packed import Fields, PackedShuffle, bucket_count, take

# Maps texts to their uniformly hashed 64-bit keys, concatenated in order, and the key count per text.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

KEYS_PER_BUCKET = 1_000_000
SLAB_BYTES = 2 * 2**20

_COUNT_FIELDS = {"doc_id": np.int64}
_POSITION_FIELDS = {**_COUNT_FIELDS, "position": np.int32}
_KNOWN_REPEAT = 0


def count_repeated_keys(
    docs: DataFrame, keys_of: KeyExtractor, expected_keys: float
) -> DataFrame:
    """Return each ``doc_id`` that has repeated keys, with their count in ``n_repeated``."""
    return _find_repeated_keys(
        docs, keys_of, expected_keys, _COUNT_FIELDS, "doc_id long, n_repeated long"
    )


def locate_repeated_keys(
    docs: DataFrame, keys_of: KeyExtractor, expected_keys: float
) -> DataFrame:
    """Return each ``doc_id`` that has repeated keys, with their sorted positions among its keys in ``repeated``."""
    return _find_repeated_keys(
        docs,
        keys_of,
        expected_keys,
        _POSITION_FIELDS,
        "doc_id long, repeated array<int>",
    )


def _find_repeated_keys(
    docs: DataFrame,
    keys_of: KeyExtractor,
    expected_keys: float,
    fields: Fields,
    schema: str,
) -> DataFrame:
    num_buckets = bucket_count(
        expected_keys,
        KEYS_PER_BUCKET,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    key_shuffle = PackedShuffle({"fingerprint": np.uint32, **fields}, num_buckets)
    doc_shuffle = PackedShuffle(fields, num_buckets)
    # A key's bucket depends on its chunk, so a retried task must produce the same chunks.
    texts = docs.select("doc_id", utf8().alias("text")).sortWithinPartitions("doc_id")
    partitioned_keys = texts.mapInArrow(
        partial(_partition_keys, keys_of=keys_of, shuffle=key_shuffle),
        key_shuffle.schema(),
    )

    def filter_repeated_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = key_shuffle.unpack(batches)
        order, fingerprints = _sort_fingerprints(keys["fingerprint"])
        _, counts = find_runs(fingerprints)
        repeated = take(
            keys,
            np.sort(
                order[np.repeat(counts > 1, counts) | (fingerprints == _KNOWN_REPEAT)]
            ),
        )
        yield doc_shuffle.pack(
            _get_doc_buckets(repeated["doc_id"], doc_shuffle), repeated
        )

    def aggregate_by_doc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = doc_shuffle.unpack(batches)
        keys = take(keys, np.lexsort(list(keys.values())[::-1]))
        starts, counts = find_runs(keys["doc_id"])
        aggregates = (
            {"repeated": to_list_column(keys["position"], counts)}
            if "position" in keys
            else {"n_repeated": counts}
        )
        yield pa.record_batch({"doc_id": keys["doc_id"][starts], **aggregates})

    repeated_keys = key_shuffle.groups(partitioned_keys).applyInArrow(
        filter_repeated_keys, doc_shuffle.schema()
    )
    return doc_shuffle.groups(repeated_keys).applyInArrow(aggregate_by_doc, schema)


def _partition_keys(
    batches: Iterator[pa.RecordBatch], keys_of: KeyExtractor, shuffle: PackedShuffle
) -> Iterator[pa.RecordBatch]:
    """Hash-partition keys, sending each key to its bucket at most twice per chunk of texts.

    Further occurrences are known repeats. They are partitioned by document so that hot keys do not cause skew.
    """
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], SLAB_BYTES):
            keys, counts = keys_of(batch["text"][chunk].to_pylist())
            doc_ids = np.repeat(batch["doc_id"].to_numpy()[chunk], counts)
            bucket_ids = shuffle.bucket_of(keys)
            fingerprints = keys.astype(np.uint32)

            order = np.argsort(keys)
            sorted_keys = keys[order]
            known_repeats = order[2:][sorted_keys[2:] == sorted_keys[:-2]]
            bucket_ids[known_repeats] = _get_doc_buckets(
                doc_ids[known_repeats], shuffle
            )
            fingerprints[known_repeats] = _KNOWN_REPEAT
            yield shuffle.pack(
                bucket_ids,
                {
                    "fingerprint": fingerprints,
                    "doc_id": doc_ids,
                    "position": concat_ranges(0, counts),
                },
            )


def _get_doc_buckets(doc_ids: np.ndarray, shuffle: PackedShuffle) -> np.ndarray:
    return shuffle.bucket_of(mix64(doc_ids.astype(np.uint64)))


def _sort_fingerprints(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values. Sorting packed (value, index) pairs is much faster than argsort."""
    packed = np.sort(
        fingerprints.astype(np.uint64) << np.uint64(32)
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    return packed.astype(np.uint32), packed >> np.uint64(32)
