"""Jump consistent hashing (Lamping and Veach, 2014) implemented with column expressions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    raise_error,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rookery.llm.frames import let, deduplicate_by_id, unused_column_name

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1

# A key takes about ln(num_shards) jumps; the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128

# Maximum number of blocks used to assign slots, which bounds the size of the broadcast offset table.
MAX_BLOCKS = 2**18
_BLOCKS_PER_PARTITION = 16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key. When a shard is added, a key either stays or moves to it."""
    if not 0 < num_shards < 2**31:
        raise ValueError(f"cannot make {num_shards} shards")

    def jump(state: Column, _: Column) -> Column:
        def advance_state(random_value: Column) -> Column:
            stride = lit(float(2**31)) / (shiftrightunsigned(random_value, 33) + 1)
            return _make_jump_state(
                random_value, state["next"], floor((state["next"] + 1) * stride)
            )

        return when(
            state["next"] < num_shards,
            let(_next_random(state["random"]), advance_state),
        ).otherwise(state)

    def finish(state: Column) -> Column:
        return when(
            state["next"] < num_shards, raise_error("a key did not finish jumping")
        ).otherwise(state["shard"])

    initial_state = _make_jump_state(coalesce(key.cast("long"), lit(0)), lit(0), lit(0))
    return aggregate(
        array_repeat(lit(0), min(num_shards, _MAX_JUMPS)), initial_state, jump, finish
    ).cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type, including null. It depends only on the key and the shard count."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each document's ``shard``, derived from ``key``, and ``slot``, its contiguous zero-based index in the shard.

    Slots are ordered by a hash of ``doc_id``, giving each shard a deterministic pseudorandom order. They are
    assigned in blocks of that hash range, so no task processes a whole shard, even if the key is heavily skewed.
    The text is not used. Rows with a null id are dropped and the rest are deduplicated by id. Empty input
    gives empty output, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    docs = deduplicate_by_id(docs, content=key)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_per_shard = max(
        min(_BLOCKS_PER_PARTITION * num_partitions, MAX_BLOCKS // num_shards), 1
    )
    block_bits = int(math.log2(blocks_per_shard))

    slot_hash = xxhash64(lit("slot"), "doc_id")
    block = (
        shiftright(slot_hash, 64 - block_bits) + 2 ** (block_bits - 1)
        if block_bits
        else lit(0)
    )
    block_id_col = unused_column_name(docs)
    bucketed_df = docs.withColumn(
        block_id_col,
        shiftleft(shard_for_key(key, num_shards).cast("long"), block_bits) + block,
    )
    shard = shiftright(block_id_col, block_bits).cast("int")
    index_in_block = (
        row_number()
        .over(Window.partitionBy(block_id_col).orderBy(slot_hash, "doc_id"))
        .cast("long")
        - 1
    )
    numbered_df = bucketed_df.withColumns({"shard": shard, "slot": index_in_block})
    if not block_bits:
        return numbered_df.drop(block_id_col)

    offset_col = unused_column_name(numbered_df)
    sizes = bucketed_df.groupBy(block_id_col).agg(count("*").alias(offset_col))
    offsets = sizes.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(shard).orderBy(block_id_col))
        - col(offset_col),
    )
    result_df = numbered_df.join(broadcast(offsets), block_id_col, "left").withColumn(
        "slot", col("slot") + col(offset_col)
    )
    return result_df.drop(block_id_col, offset_col)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of ``assign_shards`` to ``path`` as Parquet, partitioned into ``shard=N`` directories.

    Each file is sorted by slot. The texts are shuffled once, and each shard is written by multiple tasks.
    Empty shards have no directory. The write fails if ``path`` already exists.
    """
    assign_shards(docs, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_rows_to_reshard(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when scaling up to ``new_num_shards``, with their ``shard`` and ``grown_shard``.

    About ``1 - num_shards / new_num_shards`` of the rows move, each to a newly added shard. Assignment depends
    only on the key, which may be null, so there is no shuffle and duplicate rows move together. Existing
    ``shard`` or ``grown_shard`` columns are overwritten.
    """
    if new_num_shards < num_shards:
        raise ValueError(f"{num_shards} shards cannot grow to {new_num_shards}")
    sharded_df = docs.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.filter(col("grown_shard") >= num_shards)


def _make_jump_state(random: Column, shard: Column, next_shard: Column) -> Column:
    return struct(
        random.alias("random"),
        shard.cast("long").alias("shard"),
        next_shard.cast("long").alias("next"),
    )


def _next_random(value: Column) -> Column:
    """Compute ``value * _LCG_MULTIPLIER + 1`` modulo 2**64 in 32-bit halves, since overflow raises in ANSI mode."""
    # Treat the multiplier's low half as negative so that every product stays below 2**63.
    mult_high = (_LCG_MULTIPLIER >> 32) + 1
    mult_low = (_LCG_MULTIPLIER & _LOW_32_MASK) - 2**32
    high = shiftrightunsigned(value, 32)
    low = value.bitwiseAND(_LOW_32_MASK)
    low_product = low * mult_low + 1
    high_sum = (
        shiftright(low_product, 32)
        + (high * mult_low).bitwiseAND(_LOW_32_MASK)
        + (low * mult_high).bitwiseAND(_LOW_32_MASK)
    )
    return shiftleft(high_sum, 32).bitwiseOR(low_product.bitwiseAND(_LOW_32_MASK))
