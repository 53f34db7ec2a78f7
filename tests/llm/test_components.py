from itertools import combinations

from pyspark.sql.functions import array, col, inline, spark_partition_id, struct

from rookery.llm import components
from rookery.llm.components import component_ids
from rookery.operators.graph import connected_components
from tests.support.compare import assert_rows, collect_sorted_rows

SCHEMA = "a long, b long"


def test_small_graph_is_reduced_per_partition_then_merged(spark, monkeypatch):
    edges_per_partition = []

    def record_edge_counts(edges_df, *endpoint_cols):
        edges_per_partition.extend(
            collect_sorted_rows(
                edges_df.groupBy(spark_partition_id().alias("task")).count()
            )
        )
        return connected_components(edges_df, *endpoint_cols)

    monkeypatch.setattr(components, "connected_components", record_edge_counts)
    # Each partition holds a five-vertex clique (ten edges) that shares one vertex with the next partition.
    first_vertex = 4 * col("id")
    clique = [
        struct((first_vertex + a).alias("a"), (first_vertex + b).alias("b"))
        for a, b in combinations(range(5), 2)
    ]
    edges_df = spark.range(3, numPartitions=3).select(inline(array(*clique)))
    assert_rows(component_ids(edges_df), [(vertex, 0) for vertex in range(13)])
    assert edges_per_partition == [(0, 4), (1, 4), (2, 4)]


def test_merging_edges_in_chunks_preserves_all_vertices(frame, configure, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 2)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    edges_df = frame(SCHEMA, [(4, 3), (7, 7), (1, 2), (9, 8), (2, 3)]).coalesce(1)
    assert_rows(
        component_ids(edges_df),
        [(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (8, 8), (9, 8)],
    )


def test_empty_graph_returns_no_rows(frame):
    assert component_ids(frame(SCHEMA, [])).isEmpty()
