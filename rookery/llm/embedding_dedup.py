"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Each label's distinct vectors are hash-partitioned into shards of bounded size. Each shard pair is processed once,
by querying one shard's index with all vectors of the other. Each search checks its own recall, verifies cosine
similarities in double precision, and emits link counts and a spanning forest rather than the matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rookery.llm.arrays import (
    counts_to_offsets,
    to_list_column,
    get_list_lengths,
    concat_ranges,
    slice_by_weight,
    union,
)
from rookery.llm.components import (
    component_ids,
    find_duplicate_groups,
    with_duplicate_group,
)
from rookery.llm.frames import Workspace, deduplicate_by_id
from rookery.llm.hnsw import (
    BUILD_BEAM_WIDTH,
    MAX_LINKS,
    NO_NODE,
    Graph,
    build_graph,
    layer_sizes,
    search,
)
from rookery.operators.joins import lookup_join

Pairs = tuple[np.ndarray, np.ndarray]

INITIAL_BEAM_WIDTH = 16

# Recall is measured against brute force on up to this many real queries, plus this many synthetic borderline ones.
AUDIT_QUERIES = 200

# Angular tolerance in radians, added to the pruning bounds because the graph is searched in single precision.
_SLACK = 0.01
_MAX_BATCH_ELEMENTS = 2**21
_NODE_SCHEMA = "block long, shards long, shard long, vec_id long, copies long, vector array<double>"
_SHARD_PAIR_KEYS = ("block", "searched", "asking")


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.98,
    shard_size: int = 16_384,
) -> DataFrame:
    """Find connected components of same-``label`` ``embedding`` vectors with cosine similarity >= ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    minimum id in its component) and ``kept`` (whether it has that id). Pairs below the threshold are never linked;
    the beam width doubles until the sampled recall reaches ``recall``. Identical vectors are always linked.

    A vector has no links if its label is null, or if it is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces an empty result.
    """
    spark = vectors.sparkSession
    vector = col("embedding").cast("array<double>").alias("vector")
    rows = deduplicate_by_id(
        vectors.select("vec_id", "label", vector), "vec_id", "vector"
    )
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = col("label").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    digest = struct(
        *(
            xxhash64(lit(field), "label", "vector").alias(field)
            for field in ("high", "low")
        )
    )
    rows = rows.withColumn("digest", when(is_valid, digest))

    with Workspace(spark) as workspace:
        digests = workspace.write(rows.select("vec_id", "digest"))
        groups = workspace.write(find_duplicate_groups(digests, "vec_id"))
        distinct_vectors = rows.join(
            groups.select(col("representative").alias("vec_id"), "copies"), "vec_id"
        )
        graphs = workspace.write(
            _build_graphs(
                _shard_vectors(distinct_vectors, shard_size, workspace), threshold
            )
        )
        matches = workspace.write(_search_all_shards(graphs, threshold, recall))

        forest = (
            matches.filter(col("vec_id") != col("root"))
            .select("root", "vec_id")
            .toDF("a", "b")
        )
        degrees = matches.groupBy(col("vec_id").alias("vertex")).agg(
            F.sum("links").alias("links")
        )
        linked = degrees.join(component_ids(forest), "vertex").withColumnRenamed(
            "vertex", "representative"
        )
        members = with_duplicate_group(
            digests,
            workspace.write(groups.join(linked, "representative", "left")),
            "vec_id",
        )
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        component = coalesce("component", "representative", "vec_id")
        is_kept = (component == col("vec_id")).alias("kept")
        result = members.select(
            "vec_id", n_links.alias("n_links"), component.alias("component_id"), is_kept
        )
        return Workspace(spark).write(result)


class RangeSearch:
    """Approximate search for the vectors in one shard whose cosine similarity to a query meets a threshold."""

    def __init__(self, graph: Graph, vectors: np.ndarray, threshold: float) -> None:
        self._graph = graph
        self._vectors = vectors
        self._threshold = threshold
        self._members = np.argsort(graph.hubs, kind="stable")
        self._counts = np.bincount(graph.hubs, minlength=len(vectors))
        self._firsts = counts_to_offsets(self._counts)
        # By the triangle inequality, a hub can be pruned if it is farther than the threshold angle plus its radius.
        radius = np.zeros(len(vectors))
        np.maximum.at(
            radius,
            graph.hubs,
            np.arccos(np.einsum("nd,nd->n", vectors, vectors[graph.hubs]).clip(-1, 1)),
        )
        self._reach = np.cos(np.minimum(np.arccos(threshold) + radius + _SLACK, np.pi))

    def links(
        self, queries: np.ndarray, beam_width: int, hints: np.ndarray | None = None
    ) -> Iterator[Pairs]:
        """Yield verified (query index, node) pairs in batches of bounded size."""
        batch_size = max(min(BUILD_BEAM_WIDTH, _MAX_BATCH_ELEMENTS // beam_width), 1)
        for start in range(0, len(queries), batch_size):
            batch_ids = np.arange(start, min(start + batch_size, len(queries)))
            hubs, cosines = search(
                self._graph,
                queries[batch_ids],
                beam_width,
                None if hints is None else hints[batch_ids],
            )
            # A beam containing only matches may have dropped others, so retry with twice the width.
            is_saturated = (cosines[:, -1] >= self._threshold) & (
                beam_width < len(self._vectors)
            )
            retry_ids = batch_ids[is_saturated]
            for query_ids, nodes in self.links(
                queries[retry_ids],
                2 * beam_width,
                None if hints is None else hints[retry_ids],
            ):
                yield retry_ids[query_ids], nodes
            rows, columns = np.nonzero(
                (hubs != NO_NODE)
                & (cosines >= self._reach[hubs])
                & ~is_saturated[:, None]
            )
            yield from self._verify(queries, batch_ids[rows], hubs[rows, columns])

    def audited_beam(self, queries: np.ndarray, recall: float) -> int:
        """Return the first beam width to reach ``recall`` against brute force. A shard-wide beam is exhaustive."""
        sample = np.vstack(
            [queries[:: -(-len(queries) // AUDIT_QUERIES)], self._borderline_queries()]
        )
        exact_counts = (sample @ self._vectors.T >= self._threshold).sum(axis=1)
        sample, exact_counts, beam_width = (
            sample[exact_counts > 0],
            exact_counts[exact_counts > 0],
            INITIAL_BEAM_WIDTH,
        )
        while beam_width < len(self._vectors):
            match_counts = sum(
                np.bincount(query_ids, minlength=len(sample))
                for query_ids, _ in self.links(sample, beam_width)
            )
            if np.sum(match_counts / exact_counts) >= recall * len(sample):
                break
            beam_width *= 2
        return beam_width

    def _verify(
        self, queries: np.ndarray, query_ids: np.ndarray, hubs: np.ndarray
    ) -> Iterator[Pairs]:
        for chunk in slice_by_weight(
            self._counts[hubs], _MAX_BATCH_ELEMENTS // queries.shape[1]
        ):
            counts = self._counts[hubs[chunk]]
            left = np.repeat(query_ids[chunk], counts)
            right = self._members[concat_ranges(self._firsts[hubs[chunk]], counts)]
            is_match = (
                np.einsum("nd,nd->n", queries[left], self._vectors[right])
                >= self._threshold
            )
            yield left[is_match], right[is_match]

    def _borderline_queries(self) -> np.ndarray:
        """Rotate sampled vectors by just under the threshold angle, to measure recall when real matches are rare."""
        rng = np.random.default_rng(0)
        base_vectors = rng.choice(self._vectors, AUDIT_QUERIES)
        orthogonal = rng.standard_normal(base_vectors.shape)
        orthogonal -= (
            base_vectors * np.einsum("nd,nd->n", base_vectors, orthogonal)[:, None]
        )
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
        )
        angle = 0.99 * np.arccos(self._threshold)
        return np.cos(angle) * base_vectors + np.sin(angle) * orthogonal


def _shard_vectors(rows: DataFrame, shard_size: int, workspace: Workspace) -> DataFrame:
    """Group vectors by label and dimension into a ``block``, keyed by its minimum id, and hash each into ``shards``."""
    keyed = rows.withColumn("kind", struct("label", F.size("vector").alias("length")))
    blocks = keyed.groupBy("kind").agg(
        F.min("vec_id").alias("block"), ceil(count("*") / shard_size).alias("shards")
    )
    blocked = lookup_join(
        keyed, workspace.write(blocks), "kind", "inner", spread_by=["vec_id"]
    )
    shard = pmod(xxhash64("vec_id"), "shards").alias("shard")
    return blocked.select("block", "shards", shard, "vec_id", "copies", "vector")


def _build_graphs(sharded: DataFrame, threshold: float) -> DataFrame:
    """Build an HNSW graph per shard, as one row per vector with its ``node``, ``hub`` and per-layer ``neighbours``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id").take(
            np.random.default_rng(0).permutation(len(shard))
        )
        graph = build_graph(_unit_vectors(shard), threshold)
        nodes = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
        neighbours = np.vstack(graph.layers)[np.argsort(nodes, kind="stable")].ravel()
        graph_columns = [
            np.arange(len(shard)),
            graph.hubs,
            to_list_column(neighbours, MAX_LINKS * np.bincount(nodes)),
        ]
        return pa.table(
            [*shard.columns, *graph_columns],
            [*shard.column_names, "node", "hub", "neighbours"],
        )

    return sharded.groupBy("block", "shard").applyInArrow(
        build_shard_graph, f"{_NODE_SCHEMA}, node long, hub int, neighbours array<int>"
    )


def _search_all_shards(graphs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return each linked ``vec_id`` per shard pair, with its ``links`` count and union-find ``root`` in that pair."""
    query_shards = explode(sequence("shard", col("shards") - 1)).alias("asking")
    index_df = graphs.select("*", col("shard").alias("searched"), query_shards)
    index_shards = explode(sequence(lit(0), col("shard") - 1)).alias("searched")
    query_columns = (
        col(name).alias(name) for name in ("block", "vec_id", "copies", "vector")
    )
    query_df = graphs.filter(col("shard") > 0).select(
        *query_columns, col("shard").alias("asking"), index_shards
    )

    def search_shard_pair(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        index_rows, query_rows = index_rows.sort_by("node"), query_rows.sort_by(
            "vec_id"
        )
        vectors = _unit_vectors(index_rows)
        is_self_join = not len(query_rows)
        graph = _load_graph(index_rows, vectors)
        queries, hints, query_offset = (
            (vectors, graph.hubs, 0)
            if is_self_join
            else (_unit_vectors(query_rows), None, len(index_rows))
        )
        ids, copies = (
            np.concatenate([index_rows[name], query_rows[name]])
            for name in ("vec_id", "copies")
        )

        index = RangeSearch(graph, vectors, threshold)
        link_counts = np.zeros_like(ids)
        roots = np.arange(len(ids))
        for query_ids, nodes in index.links(
            queries, index.audited_beam(queries, recall), hints
        ):
            is_canonical_pair = nodes < query_ids + query_offset
            left = query_ids[is_canonical_pair] + query_offset
            right = nodes[is_canonical_pair]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union(roots, left, right)
        return pa.table(
            {"vec_id": ids, "links": link_counts, "root": ids[roots]}
        ).filter(link_counts > 0)

    # An empty query shard has no query rows either, so check the key to avoid mistaking it for a self-join.
    def search_if_nonempty(
        key: tuple[pa.Scalar, ...], index_rows: pa.Table, query_rows: pa.Table
    ) -> pa.Table:
        if len(index_rows) and (len(query_rows) or key[1] == key[2]):
            return search_shard_pair(index_rows, query_rows)
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("vec_id", "links", "root")}
        )

    shard_pairs = index_df.groupBy(*_SHARD_PAIR_KEYS).cogroup(
        query_df.groupBy(*_SHARD_PAIR_KEYS)
    )
    return shard_pairs.applyInArrow(
        search_if_nonempty, "vec_id long, links long, root long"
    )


def _load_graph(nodes: pa.Table, vectors: np.ndarray) -> Graph:
    neighbours = nodes["neighbours"].combine_chunks()
    rows = neighbours.flatten().to_numpy().reshape(-1, MAX_LINKS)
    offsets = counts_to_offsets(get_list_lengths(neighbours)) // MAX_LINKS
    layers = [
        rows[offsets[:size] + level]
        for level, size in enumerate(layer_sizes(len(nodes)))
    ]
    return Graph(vectors.astype(np.float32), layers, nodes["hub"].to_numpy())


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
