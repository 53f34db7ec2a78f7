"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's unit vectors.

Inserts and searches are vectorized over batches. A vector very close to an existing node gets no edges and is
attached to that node, its *hub*. Otherwise, a cluster of near-duplicates would saturate every beam that reaches it.
"""

from typing import NamedTuple

import numpy as np

NEW_LINKS = 16
MAX_LINKS = 32
BUILD_BEAM = 48
BUILD_BEAM_WIDTH = 256
NO_NODE = -1


class Graph(NamedTuple):
    """An HNSW index. ``layers[level][node]`` lists a node's neighbours; each layer holds a prefix of the nodes below."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    hubs: np.ndarray


def layer_sizes(n_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, bottom layer first."""
    return [
        n_nodes,
        *(layer_sizes(n_nodes // NEW_LINKS) if n_nodes >= 2 * NEW_LINKS else []),
    ]


def build_graph(vectors: np.ndarray, attach_threshold: float) -> Graph:
    """Index randomly ordered vectors. A vector is attached to a hub if their cosine is at least ``attach_threshold``."""
    sizes = layer_sizes(len(vectors))
    layers = [np.full((size, MAX_LINKS), NO_NODE, np.int32) for size in sizes]
    graph = Graph(
        vectors.astype(np.float32), layers, np.arange(len(vectors), dtype=np.int32)
    )
    batch_bounds = sorted({*range(1, len(vectors), BUILD_BEAM_WIDTH), *sizes})
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        _insert(graph, np.arange(start, stop), attach_threshold)
    return graph


def search(
    graph: Graph, queries: np.ndarray, beam_width: int, hints: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``beam_width`` hubs found per query and their cosines, best first. ``hints`` are extra entry points."""
    queries, entry_points = queries.astype(np.float32), np.zeros(
        (len(queries), 1), np.int32
    )
    if beam_width >= len(graph.vectors):
        hubs = np.unique(graph.hubs)
        return _top_candidates(
            np.tile(hubs, (len(queries), 1)),
            queries @ graph.vectors[hubs].T,
            beam_width,
        )
    for layer in graph.layers[:0:-1]:
        entry_points, _ = _search_layer(graph.vectors, layer, queries, entry_points, 1)
    if hints is not None:
        entry_points = np.column_stack(
            [entry_points, np.where(hints == entry_points[:, 0], NO_NODE, hints)]
        )
    return _search_layer(
        graph.vectors, graph.layers[0], queries, entry_points, beam_width
    )


def _insert(graph: Graph, nodes: np.ndarray, attach_threshold: float) -> None:
    vectors = graph.vectors[nodes]
    nearest = np.zeros((len(nodes), 1), np.int32)
    layer_results = []
    for layer in reversed(graph.layers):
        in_layer = nodes[-1] < len(layer)
        nearest, cosines = _search_layer(
            graph.vectors, layer, vectors, nearest, BUILD_BEAM if in_layer else 1
        )
        layer_results += [(layer, nearest, cosines)] * int(in_layer)

    # Nodes in the same batch are not yet reachable through the graph, so compare them pairwise.
    batch_cosines = np.where(
        np.tri(len(nodes), k=-1, dtype=bool), vectors @ vectors.T, -np.inf
    )
    is_hub = cosines[:, 0] < attach_threshold
    graph.hubs[nodes[~is_hub]] = nearest[~is_hub, 0]
    for row in np.flatnonzero(is_hub & (batch_cosines >= attach_threshold).any(axis=1)):
        if len(
            nearby_hubs := np.flatnonzero(
                is_hub & (batch_cosines[row] >= attach_threshold)
            )
        ):
            is_hub[row], graph.hubs[nodes[row]] = False, nodes[nearby_hubs[0]]

    batch_neighbours = _top_candidates(
        np.tile(nodes, (is_hub.sum(), 1)),
        np.where(is_hub, batch_cosines[is_hub], -np.inf),
        NEW_LINKS,
    )
    for layer, nearest, cosines in layer_results:
        candidates = _top_candidates(
            np.hstack([nearest[is_hub], batch_neighbours[0]]),
            np.hstack([cosines[is_hub], batch_neighbours[1]]),
            BUILD_BEAM,
        )
        neighbours = _select_diverse_neighbours(graph.vectors, *candidates, NEW_LINKS)
        layer[nodes[is_hub], :NEW_LINKS] = neighbours
        sources = np.repeat(nodes[is_hub], NEW_LINKS)[neighbours.ravel() != NO_NODE]
        _add_reverse_links(
            graph.vectors, layer, neighbours[neighbours != NO_NODE], sources
        )


def _add_reverse_links(
    vectors: np.ndarray, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray
) -> None:
    """Link each target back to its source, one link per target per pass. Nodes at capacity reselect their neighbours."""
    while len(targets):
        nodes, first_indices = np.unique(targets, return_index=True)
        degrees = (layer[nodes] != NO_NODE).sum(axis=1)
        is_full = degrees == MAX_LINKS
        layer[nodes[~is_full], degrees[~is_full]] = sources[first_indices[~is_full]]
        if is_full.any():
            candidates = np.column_stack(
                [layer[nodes[is_full]], sources[first_indices[is_full]]]
            )
            cosines = np.einsum(
                "ncd,nd->nc", vectors[candidates], vectors[nodes[is_full]]
            )
            layer[nodes[is_full]] = _select_diverse_neighbours(
                vectors, *_top_candidates(candidates, cosines, MAX_LINKS + 1), MAX_LINKS
            )
        targets = np.delete(targets, first_indices)
        sources = np.delete(sources, first_indices)


def _select_diverse_neighbours(
    vectors: np.ndarray,
    candidates: np.ndarray,
    cosines: np.ndarray,
    max_neighbours: int,
) -> np.ndarray:
    """Select candidates best first, skipping any that is closer to a selected neighbour than to the node itself."""
    candidate_vectors = vectors[candidates]
    occludes = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > cosines[:, None, :]
    )
    is_selected = candidates != NO_NODE
    for column in range(candidates.shape[1] - 1):
        is_selected[:, column + 1 :] &= ~(
            is_selected[:, column, None] & occludes[:, column, column + 1 :]
        )
    return _top_candidates(
        candidates, np.where(is_selected, cosines, -np.inf), max_neighbours
    )[0]


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search on one layer, expanding each query's best unexpanded node until none is left in its beam."""
    active = np.arange(len(queries))
    # The extra last column is for the NO_NODE sentinel, which is always marked as visited and expanded.
    visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
    visited[active[:, None], entry_points] = visited[:, NO_NODE] = expanded[
        :, NO_NODE
    ] = True
    entry_cosines = np.where(
        entry_points != NO_NODE,
        np.einsum("qcd,qd->qc", vectors[entry_points], queries),
        -np.inf,
    )
    nodes, cosines = _top_candidates(entry_points, entry_cosines, beam_width)
    while True:
        unexpanded = ~expanded[active[:, None], nodes[active]]
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        if not len(active):
            return nodes, cosines
        current = nodes[active, unexpanded[has_unexpanded].argmax(axis=1)]
        expanded[active, current] = True

        neighbours = layer[current]
        unvisited = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        scores = np.where(
            unvisited,
            (vectors.take(neighbours, axis=0) @ queries[active, :, None])[..., 0],
            -np.inf,
        )
        merged = np.hstack([nodes[active], neighbours]), np.hstack(
            [cosines[active], scores]
        )
        nodes[active], cosines[active] = _top_candidates(*merged, beam_width)


def _top_candidates(
    nodes: np.ndarray, cosines: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``width`` nodes and cosines in descending order, padded with ``NO_NODE`` and ``-inf``."""
    if (padding := width - nodes.shape[1]) > 0:
        nodes = np.pad(nodes, [(0, 0), (0, padding)])
        cosines = np.pad(cosines, [(0, 0), (0, padding)], constant_values=-np.inf)
    order = (
        np.argsort(-cosines, axis=1, kind="stable")[:, :width]
        + nodes.shape[1] * np.arange(len(nodes))[:, None]
    )
    cosines = cosines.take(order)
    return np.where(cosines > -np.inf, nodes.take(order), NO_NODE), cosines
