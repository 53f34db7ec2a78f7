"""Graph operators on edge-list DataFrames."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from rookery.operators.aggregates import stack, value_counts
from rookery.operators.joins import lookup_join
from rookery.runtime import Scratch, configured

# One task holds the vertex values for about this many edges. Fewer cells (edge partitions) mean less replication.
EDGES_PER_CELL = 2_000_000


def with_endpoint_values(
    edges: DataFrame, values_df: DataFrame, value_col: str, key: str = "vertex"
) -> DataFrame:
    """Join values (one row per ``key``) to edge endpoints ``a`` and ``b`` as ``<value_col>_a`` and ``<value_col>_b``."""
    joined_df = edges
    for endpoint in ("a", "b"):
        endpoint_df = values_df.select(
            col(key).alias(endpoint), col(value_col).alias(f"{value_col}_{endpoint}")
        )
        joined_df = lookup_join(
            joined_df,
            endpoint_df,
            endpoint,
            "inner",
            spread_by=["a", "b"],
            profile=edges,
        )
    return joined_df


@contextmanager
def pinned_edges(
    edges: DataFrame, vertices: DataFrame
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a variant of ``with_endpoint_values`` for iterating over materialized edges without reshuffling them.

    Each edge is cached in the partition (``cell``) of its lower-degree endpoint (``home``), which spreads the edges of
    high-degree vertices across all partitions. Each vertex value is sent once to each partition that needs it. There
    is one partition per core, or more for large graphs, regardless of the session's shuffle partition count.
    """
    spark = edges.sparkSession
    endpoints = explode(array("a", "b")).alias("vertex")
    min_partitions = math.ceil(max(edges.count(), vertices.count()) / EDGES_PER_CELL)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)

    def get_partition_id(vertex: Column) -> Column:
        return pmod(xxhash64(vertex), lit(num_partitions)).cast("int").alias("cell")

    def join_endpoint_values(values_df: DataFrame, value_col: str) -> DataFrame:
        joined_df = cached_edges_df
        vertex_values_df = values_df.select("vertex", value_col)
        values_by_side = {
            "home": vertex_values_df.select("*", get_partition_id(col("vertex"))),
            "away": routing_df.join(
                vertex_values_df.repartition(num_partitions, "vertex").hint(
                    "shuffle_hash"
                ),
                "vertex",
            ),
        }
        for side, side_df in values_by_side.items():
            renamed_df = side_df.withColumnsRenamed(
                {"vertex": side, value_col: f"_{side}_value"}
            )
            joined_df = joined_df.join(
                renamed_df.repartitionById(num_partitions, "cell").hint("shuffle_hash"),
                ["cell", side],
            )
        home_value = col("_home_value")
        away_value = col("_away_value")
        endpoint_values = [
            when(col(endpoint) == col("home"), home_value)
            .otherwise(away_value)
            .alias(f"{value_col}_{endpoint}")
            for endpoint in "ab"
        ]
        return joined_df.select(*edges.columns, "home", *endpoint_values)

    # This setting lets a join on cell and vertex reuse the existing partitioning by cell alone.
    with Scratch(spark) as scratch, configured(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        degrees_df = scratch.write(
            value_counts(edges.select(endpoints), "vertex", name="degree")
        )
        a_is_home = (col("degree_a") <= col("degree_b")).alias("_at_a")
        oriented_df = scratch.write(
            with_endpoint_values(edges, degrees_df, "degree").select(
                *edges.columns, a_is_home
            )
        )
        sides = {"home": expr("if(_at_a, a, b)"), "away": expr("if(_at_a, b, a)")}
        partitioned_df = oriented_df.select(
            "*", get_partition_id(sides["home"])
        ).repartitionById(num_partitions, "cell")
        cached_edges_df = partitioned_df.withColumns(sides).persist()
        replicas_df = cached_edges_df.select(
            "cell", col("away").alias("vertex")
        ).distinct()
        routing_df = replicas_df.repartition(num_partitions, "vertex").persist()
        try:
            # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
            for cached_df in (cached_edges_df, routing_df):
                cached_df.count()
            yield join_endpoint_values
        finally:
            for cached_df in (routing_df, cached_edges_df):
                cached_df.unpersist()


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return each ``vertex`` with its ``component`` (identified by its smallest vertex) and the component's ``size``.

    Applies Boruvka-style contraction until no edges remain. The graph shrinks by a constant factor per
    level, so long chains take a logarithmic number of levels and hubs collapse immediately. Each
    level is written to storage, so losing an executor only reruns its in-flight tasks.
    """
    scratch = Scratch(edges.sparkSession)
    current_edges_df = scratch.write(
        _to_undirected(
            edges.dropna(how="all", subset=[source_col, target_col]),
            source_col,
            target_col,
        )
    )
    labels_by_level = []
    for level in count():
        labels_by_level.append(_merge_with_neighbours(current_edges_df, level, scratch))
        cross_edges_df = with_endpoint_values(
            current_edges_df, labels_by_level[-1], "label"
        ).filter(col("label_a") != col("label_b"))
        contracted_df = scratch.write(
            _to_undirected(cross_edges_df, "label_a", "label_b")
        )
        scratch.release(current_edges_df)
        current_edges_df = contracted_df
        if current_edges_df.isEmpty():
            break

    labels_df = labels_by_level.pop()
    for child_labels_df in reversed(labels_by_level):
        parent_labels_df = labels_df.select(
            col("vertex").alias("label"), col("label").alias("onward")
        )
        joined_df = lookup_join(
            child_labels_df, parent_labels_df, "label", spread_by=["vertex"]
        )
        resolved_df = scratch.write(
            joined_df.select("vertex", coalesce("onward", "label").alias("label"))
        )
        scratch.release(labels_df, child_labels_df)
        labels_df = resolved_df

    components_df = labels_df.groupBy("label").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(
        labels_df, components_df, "label", "inner", spread_by=["vertex"]
    ).drop("label")


def _to_undirected(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    return edges.select(
        least(source_col, target_col).alias("a"),
        greatest(source_col, target_col).alias("b"),
    ).distinct()


def _merge_with_neighbours(edges: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Assign each ``vertex`` a ``label``: a nearby representative vertex shared with many of its neighbours.

    Each vertex points to its neighbour with the lowest seeded hash. Pointer chains end in 2-cycles, and
    every vertex within two hops of such a cycle is labelled with the cycle's smaller vertex.
    """
    neighbours_df = edges.select(
        stack({"vertex": "a", "neighbour": "b"}, {"vertex": "b", "neighbour": "a"})
    )
    min_hash_neighbour = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
    pointers_df = scratch.write(
        neighbours_df.groupBy("vertex").agg(min_hash_neighbour.alias("next"))
    )
    next_hop_df = pointers_df.select(
        col("vertex").alias("next"), col("next").alias("after_next")
    )
    two_hop_df = lookup_join(
        pointers_df, next_hop_df, "next", "inner", spread_by=["vertex"]
    )
    labels_df = scratch.write(
        two_hop_df.select("vertex", least("next", "after_next").alias("label"))
    )
    scratch.release(pointers_df)
    return labels_df
