import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from rookery.operators.joins import lookup_join
from rookery.operators.skew import BLOCK_COL, with_range_blocks
from rookery.operators.windows import rank_within, series_stats
from tests.support.compare import assert_rows, get_physical_plan

NUM_ROWS = 60_000


@pytest.fixture
def lopsided(spark, as_if_large, configure):
    """Return skewed data where half the rows have key and score 0. Disable AQE to measure partitions as planned."""
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(NUM_ROWS).select("id", key.alias("key"), key.alias("score"))


def largest_task_share(df, column: str) -> float:
    """Return the fraction of rows in the final stage's largest task. Aggregate ``column`` so it is not pruned."""
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(column)).collect()
    )
    return max(size for _, size, _ in partition_stats) / NUM_ROWS


def test_range_blocks_are_ordered_and_balanced(lopsided):
    hot_key_df = with_range_blocks(lopsided, ["key"], "id").filter("key = 0")
    blocks = (
        hot_key_df.groupBy(BLOCK_COL)
        .agg(F.min("id"), F.max("id"), count("*"))
        .orderBy(BLOCK_COL)
        .collect()
    )
    assert all(
        block[2] < next_block[1] for block, next_block in zip(blocks, blocks[1:])
    )
    assert max(size for *_, size in blocks) < NUM_ROWS / 50


def test_series_stats_distributes_hot_key_across_tasks(lopsided):
    assert (
        largest_task_share(
            series_stats(lopsided, ["key"], ["id"], "score"), "expanding_mean"
        )
        < 0.15
    )


def test_rank_within_distributes_tied_hot_key_rows_across_tasks(lopsided):
    assert largest_task_share(rank_within(lopsided, ["key"], "score"), "rank") < 0.15


def test_lookup_join_distributes_hot_key_across_tasks(spark, lopsided):
    lookup_df = spark.range(5_000).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    assert (
        largest_task_share(
            lookup_join(lopsided, lookup_df, "key", spread_by=["id"]), "name"
        )
        < 0.15
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(frame, at_any_size, how):
    df = frame(
        "id bigint, key string",
        enumerate(["hot"] * 60 + [None] * 30 + ["unknown"] * 30 + ["rare", "Rare"]),
    )
    lookup_df = frame(
        "key string, name string",
        [("hot", "H"), ("rare", None), ("unused", "U"), (None, "N")],
    )
    assert_rows(
        lookup_join(df, lookup_df, "key", how, spread_by=["id"]),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_broadcasts_only_within_threshold(spark, configure):
    df = spark.range(10**4).withColumn("key", col("id"))
    lookup_df = spark.range(1000).toDF("key")

    def is_broadcast(threshold: str) -> bool:
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        return "Broadcast" in get_physical_plan(
            lookup_join(df, lookup_df, "key", spread_by=["id"])
        )

    assert is_broadcast("1MB") and not is_broadcast("1KB")
