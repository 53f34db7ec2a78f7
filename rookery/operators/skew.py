"""Detection and splitting of hot keys that are too large for one task.

A small random sample determines the partitioning but never the result: a poor sample gives
unbalanced tasks and the same output. The sample can therefore be drawn from a ``profile``: any
DataFrame with a similar key distribution that is cheaper to scan, such as the input before deduplication.
"""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    sort_array,
    when,
)

from rookery.runtime import estimate_size_bytes

MIN_SPLIT_ROWS_SETTING = "spark.rookery.skew.minPieceRows"
DEFAULT_MIN_SPLIT_ROWS = 25_000
SPLITS_PER_PARTITION = 8
SAMPLES_PER_SPLIT = 32

# Maximum number of splits per table, regardless of its size. This bounds the sample size, the
# number of hot keys and the size of every table broadcast to handle them.
MAX_SPLITS = 32_768

NUM_SPLITS_COL = "_pieces"
BLOCK_COL = "_block"
_BOUNDARIES_COL = "_cuts"

_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def find_hot_keys(
    df: DataFrame, by: Sequence[str], order_by: str | None = None
) -> tuple[DataFrame | None, int]:
    """Return the keys that need more than one split (or None), and the largest split count of any key.

    Each key comes with its split count in ``NUM_SPLITS_COL`` and, given an ``order_by`` column, its sorted
    range boundaries on that column. The result is cached for the lifetime of ``df``,
    so a loop that repeatedly joins the same DataFrame samples it only once.
    """
    cache = _hot_key_cache.setdefault(df, {})
    cache_key = (tuple(by), order_by)
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(df, by, order_by)
    return cache[cache_key]


def _sample_hot_keys(
    df: DataFrame, by: Sequence[str], order_by: str | None
) -> tuple[DataFrame | None, int]:
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS)))
    # Skip the count if the input has no more bytes than a split has rows.
    if estimate_size_bytes(df) <= min_rows or (total_rows := df.count()) <= min_rows:
        return None, 1

    num_splits = min(SPLITS_PER_PARTITION * _get_shuffle_partitions(spark), MAX_SPLITS)
    rows_per_split = max(math.ceil(total_rows / num_splits), min_rows)
    stride = min(SAMPLES_PER_SPLIT, rows_per_split)
    sample = df.select(*by, *([order_by] if order_by else [])).sample(
        fraction=stride / rows_per_split, seed=0
    )
    agg_exprs = [(floor(count("*") / stride) + 1).cast("int").alias(NUM_SPLITS_COL)]
    if order_by:
        sorted_values = sort_array(collect_list(order_by))
        agg_exprs.append(
            F.filter(
                sorted_values, lambda _, index: index % stride == stride - 1
            ).alias(_BOUNDARIES_COL)
        )
    hot_keys = sample.groupBy(*by).agg(*agg_exprs).filter(col(NUM_SPLITS_COL) > 1)

    # Collect the result now so that a retried task partitions its rows the same way as its first attempt.
    collected = hot_keys.toArrow()
    if not collected.num_rows:
        return None, 1
    return spark.createDataFrame(collected, hot_keys.schema), max(
        collected[NUM_SPLITS_COL].to_pylist()
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_left_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Broadcast and left join a table with a few rows per split, on the order of ``MAX_SPLITS``. Null keys match."""
    if not on:
        return df.withColumns(
            {name: lookup.select(name).scalar() for name in lookup.columns}
        )
    aliases = {name: f"_twin_{position}" for position, name in enumerate(on)}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(
        broadcast(lookup.withColumnsRenamed(aliases)), conditions, "left"
    ).drop(*aliases.values())


def deduplicate_hot_keys(
    df: DataFrame, by: Sequence[str], profile: DataFrame | None = None
) -> DataFrame:
    """Drop duplicate rows for hot keys only, so that they can't overload a single task."""
    hot_keys, _ = find_hot_keys(df if profile is None else profile, by)
    if hot_keys is None:
        return df
    flagged = broadcast_left_join(df, hot_keys, by)
    is_hot = col(NUM_SPLITS_COL).isNotNull()
    return (
        flagged.filter(is_hot)
        .distinct()
        .union(flagged.filter(~is_hot))
        .drop(NUM_SPLITS_COL)
    )


def with_range_blocks(
    df: DataFrame, by: Sequence[str], order_by: str, profile: DataFrame | None = None
) -> DataFrame:
    """Add ``BLOCK_COL``, which range-partitions each hot key on ``order_by``, and the key's ``NUM_SPLITS_COL``.

    Both are null for other keys. Blocks are numbered in ascending order, nulls first. An odd block holds
    a single boundary value, so a value that spans several splits on its own ends up in an odd block.
    """
    hot_keys, max_key_splits = find_hot_keys(
        df if profile is None else profile, by, order_by
    )
    if hot_keys is None:
        return df.withColumns(
            {NUM_SPLITS_COL: lit(None).cast("int"), BLOCK_COL: lit(None).cast("int")}
        )

    value = col(order_by)
    boundary_index = col(BLOCK_COL)
    indexed = broadcast_left_join(df, hot_keys, by).withColumn(BLOCK_COL, lit(0))
    # Binary search with one projection per step, which Spark fuses into the join's generated code.
    for power in reversed(range(max_key_splits.bit_length())):
        step = 2**power
        increment = when(
            get(_BOUNDARIES_COL, boundary_index + (step - 1)) < value, step
        ).otherwise(0)
        indexed = indexed.withColumn(BLOCK_COL, boundary_index + increment)
    is_boundary = get(_BOUNDARIES_COL, boundary_index).eqNullSafe(value).cast("int")
    block = when(value.isNull(), -1).otherwise(2 * boundary_index + is_boundary)
    return indexed.withColumn(
        BLOCK_COL, when(col(NUM_SPLITS_COL).isNotNull(), block)
    ).drop(_BOUNDARIES_COL)
