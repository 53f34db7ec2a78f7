import math

import numpy as np
import pytest

from rookery.llm import embedding_dedup, jobs
from rookery.llm.embedding_dedup import RangeSearch, embedding_components
from rookery.llm.hnsw import build_graph
from tests.support.compare import assert_rows, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(seed: int, count: int) -> np.ndarray:
    """Generate vectors: a third in one dense cluster, the rest in small clusters with cosine similarity around 0.93."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((count // 3, 48))
    dense_cluster = centroids[0] + 0.05 * rng.standard_normal((count // 3, 48))
    small_clusters = rng.choice(
        centroids, count - len(dense_cluster)
    ) + 0.26 * rng.standard_normal((count - len(dense_cluster), 48))
    return rng.permutation(np.vstack([dense_cluster, small_clusters]))


def brute_force(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = np.arange(len(vectors))
    while (
        (min_components := np.where(adjacency, components, len(vectors)).min(axis=1))
        < components
    ).any():
        components = min_components
    return adjacency.sum(axis=1) - 1, components


def test_range_search_has_high_recall_on_held_out_queries_with_narrow_beam():
    indexed, queries = np.split(
        normalize_vectors(generate_clustered_vectors(0, 4500)), [3500]
    )
    index = RangeSearch(build_graph(indexed, 0.93), indexed, 0.93)
    beam_width = index.audited_beam(queries[:100], 0.98)
    expected = queries @ indexed.T >= 0.93
    actual = np.zeros((len(queries), len(indexed)), int)
    for pairs in index.links(queries, beam_width):
        np.add.at(actual, pairs, 1)
    assert beam_width <= 128 and (actual <= expected).all()
    assert (
        np.mean(
            actual.sum(axis=1)[expected.any(axis=1)]
            / expected.sum(axis=1)[expected.any(axis=1)]
        )
        >= 0.95
    )


def test_recall_audit_widens_beam_for_poorly_connected_graph(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "AUDIT_QUERIES", 40)
    vectors = normalize_vectors(generate_clustered_vectors(1, 300))
    graph = build_graph(vectors, 0.93)
    assert (
        RangeSearch(graph, vectors, 0.93).audited_beam(vectors, 0.98)
        == embedding_dedup.INITIAL_BEAM_WIDTH
    )
    graph.layers[0][:, 1:] = -1
    assert RangeSearch(graph, vectors, 0.93).audited_beam(vectors, 0.98) >= len(vectors)


@pytest.mark.parametrize("shard_size", [16_384, 150])
def test_recall_against_brute_force(frame, shard_size):
    vectors = generate_clustered_vectors(2, 1200)
    vectors[1100:] = vectors[1000]
    labels = np.arange(len(vectors)) % 3 // 2
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    ids, edge_counts, components, is_kept = np.array(
        collect_sorted_rows(
            embedding_components(frame(SCHEMA, rows), shard_size=shard_size)
        )
    ).T
    true_edge_counts, true_components = brute_force(vectors, labels)
    assert (edge_counts <= true_edge_counts).all() and (
        true_components[components] == true_components
    ).all()
    assert (
        np.mean(edge_counts == true_edge_counts) >= 0.97
        and np.mean(components == true_components) >= 0.97
    )
    assert edge_counts.sum() % 2 == 0 and (is_kept == (ids == components)).all()


def test_invalid_vectors_are_isolated_and_matches_cluster_transitively(
    frame, as_if_large
):
    def make_vector(degrees: float, scale: float) -> list[float]:
        return [
            scale * math.cos(math.radians(degrees)),
            scale * math.sin(math.radians(degrees)),
        ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (1, make_vector(0, 1e200), 0),
        (2, make_vector(21.5, 1e-200), 0),
        (3, make_vector(43, 1), 0),
        (4, make_vector(64.6, 1), 0),
    ]
    rows += [
        (5, make_vector(0, 1), 1),
        (6, make_vector(0, 1), None),
        (7, make_vector(0, 1), None),
        (8, [1.0], 0),
        (9, [2.0], 0),
    ]
    rows += [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    connected_rows = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    isolated_rows = [(n, 0, n, True) for n in (4, 5, 6, 7, *range(10, 22))]
    assert_rows(
        embedding_components(frame(SCHEMA, rows), shard_size=1),
        connected_rows + isolated_rows,
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    ids, vectors, labels = map(
        np.array,
        zip(
            *collect_sorted_rows(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
        ),
    )
    edge_counts, components = brute_force(vectors, labels)
    assert_rows(
        jobs.embedding_dedup(spark, sample_dir),
        zip(ids, edge_counts, ids[components], ids == ids[components]),
    )
