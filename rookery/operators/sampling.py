"""Random sampling that is reproducible for the same data and seed, regardless of storage or partitioning."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    percentile,
    pmod,
    shiftrightunsigned,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rookery.functions import ColumnOrName
from rookery.operators.significance import select_two_samples
from rookery.runtime import materialize

# Distinct values are hashed into this many salt buckets, each with its own random number stream.
_NUM_SALTS = 2**14
_MAX_DRAWS_PER_BATCH = 2**20


def sample_distinct(df: DataFrame, key: str, size: int, seed: int = 42) -> DataFrame:
    """Sample ``size`` rows with distinct keys, uniformly over the keys. Rows sharing a key must be exact duplicates.

    The keys with the lowest hashes are selected. A first pass estimates the key cardinality, so
    that only candidate rows are shuffled for deduplication.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    num_keys = df.agg(approx_count_distinct(key)).first()[0]
    fraction = 2 * (size + 10) / max(num_keys, 1)
    while True:
        filtered = df if fraction >= 1 else df.filter(key_hash < int(fraction * 2**63))
        candidates = materialize(filtered.dropDuplicates([key]))
        if fraction >= 1 or candidates.count() >= size:
            return candidates.orderBy(key_hash, key).limit(size)
        fraction *= 2


def bootstrap_mean_difference(
    df: DataFrame,
    value: ColumnOrName,
    in_first: ColumnOrName,
    replicates: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return ``n1``, ``n2`` and ``mean_diff``, with its bootstrap percentile interval and standard error."""
    is_original = col("replicate") == 0
    resampled_diff = when(~is_original, col("difference"))
    return _compute_bootstrap_replicates(
        select_two_samples(df, value, in_first), replicates, seed
    ).agg(
        *(
            zeroifnull(F.max(when(is_original, col(n)))).cast("bigint").alias(n)
            for n in ("n1", "n2")
        ),
        F.max(when(is_original, col("difference"))).alias("mean_diff"),
        percentile(resampled_diff, (1 - confidence) / 2).alias("ci_low"),
        percentile(resampled_diff, (1 + confidence) / 2).alias("ci_high"),
        stddev_samp(resampled_diff).alias("boot_se"),
    )


def _compute_bootstrap_replicates(
    samples: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Return both sample sizes and the ``difference`` of means per ``replicate``. Replicate 0 is the original data.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row appears in a resample a
    Poisson(1) number of times. ``c`` identical rows then appear Poisson(``c``) times in total, so the
    draws are made per distinct value, and each task emits one row of partial sums per replicate.
    """

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, replicates + 1))
        rng = None
        current_salt = None
        for batch in batches:
            salts, in_first, values, counts = (
                np.array(column) for column in batch.columns
            )
            weights = np.array(
                [in_first, in_first * values, ~in_first, ~in_first * values]
            )
            chunk_starts = np.arange(
                0, len(salts), _MAX_DRAWS_PER_BATCH // replicates + 1
            )
            boundaries = np.union1d(np.flatnonzero(np.diff(salts)) + 1, chunk_starts)
            for start, stop in zip(boundaries, [*boundaries[1:], len(salts)]):
                if salts[start] != current_salt:
                    current_salt = salts[start]
                    rng = np.random.default_rng([seed, salts[start]])
                expected = counts[start:stop, None]
                draws = rng.poisson(expected, (stop - start, replicates))
                sums += weights[:, start:stop] @ np.hstack([expected, draws])
        yield pa.record_batch(
            [np.arange(replicates + 1), *sums],
            ["replicate", "n1", "sum1", "n2", "sum2"],
        )

    salt = pmod(xxhash64("in_first", "value"), lit(_NUM_SALTS)).alias("lane")
    distinct = samples.groupBy(salt, "in_first", "value").count()
    counts = distinct.repartition("lane").sortWithinPartitions(
        "lane", "in_first", "value"
    )
    partial_sums = counts.mapInArrow(
        resample, "replicate bigint, n1 double, sum1 double, n2 double, sum2 double"
    )
    return partial_sums.groupBy("replicate").agg(
        F.sum("n1").alias("n1"),
        F.sum("n2").alias("n2"),
        (
            try_divide(F.sum("sum1"), F.sum("n1"))
            - try_divide(F.sum("sum2"), F.sum("n2"))
        ).alias("difference"),
    )
