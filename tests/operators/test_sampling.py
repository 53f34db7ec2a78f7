import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from rookery.operators.sampling import bootstrap_mean_difference, sample_distinct
from rookery.operators.sketches import approx_quantiles, frequent_items
from tests.support.compare import assert_rows, collect_sorted_rows


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark):
    ids_df = spark.range(5_000)
    duplicated_df = ids_df.union(spark.range(3_000).select(col("id") % 3)).repartition(
        5
    )
    sampled_rows = collect_sorted_rows(sample_distinct(ids_df, "id", 50))
    assert len(sampled_rows) == 50
    assert collect_sorted_rows(sample_distinct(duplicated_df, "id", 50)) == sampled_rows
    assert (
        collect_sorted_rows(sample_distinct(ids_df, "id", 50, seed=1)) != sampled_rows
    )


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, configure):
    df = spark.range(2_000).select(
        (col("id") % 97).alias("x"), (col("id") % 3 == 0).alias("first")
    )
    interval = collect_sorted_rows(bootstrap_mean_difference(df, "x", "first"))
    assert (
        collect_sorted_rows(bootstrap_mean_difference(df, "x", "first", seed=1))[0][3:5]
        != interval[0][3:5]
    )
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert_rows(
        bootstrap_mean_difference(df.repartition(7), "x", "first"),
        interval,
        tolerance=1e-13,
    )


def test_bootstrap_returns_nulls_when_one_sample_is_empty(frame):
    single_sample_df = frame(
        "x bigint, first boolean", [(1, True), (2, True), (None, False)]
    )
    assert_rows(
        bootstrap_mean_difference(single_sample_df, "x", "first"),
        [(2, 0, None, None, None, None)],
    )


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    item = (
        when(bucket < 3_000, "hot")
        .when(bucket < 3_021, "above")
        .when(bucket < 3_030, "below")
    )
    df = spark.range(300_000, numPartitions=40).select(
        coalesce(item, col("id").cast("string")).alias("item")
    )
    item_counts = {
        item: count for item, count, _ in frequent_items(df, "item", 0.002).collect()
    }
    assert item_counts == pytest.approx({"hot": 90_000, "above": 630}, abs=150)


def test_approx_quantiles_stay_within_rank_error_after_sketch_compression(spark):
    df = spark.range(200_000, numPartitions=16).select(
        lit(1).alias("year"), (col("id") * 7 % 200_000).alias("x")
    )
    (row,) = approx_quantiles(df, ["x"], ["year"], "name").collect()
    assert (row.n, row.q1, row.median, row.q3) == pytest.approx(
        (200_000, 50_000, 100_000, 150_000), abs=200
    )
