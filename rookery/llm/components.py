"""Group exact duplicates by digest and near-duplicates by connected components."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rookery.llm.arrays import union
from rookery.operators.graph import connected_components
from rookery.operators.joins import lookup_join

# Merging this many edges uses about 100 MB. Tasks with more edges merge them in chunks.
LINKS_PER_TASK = 1_000_000


def find_duplicate_groups(rows: DataFrame, id_column: str) -> DataFrame:
    """Group by non-null ``digest``, returning the minimum id as ``representative`` and the row count as ``copies``."""
    non_null_df = rows.filter(col("digest").isNotNull())
    return non_null_df.groupBy("digest").agg(
        F.min(id_column).alias("representative"), count("*").alias("copies")
    )


def with_duplicate_group(
    rows: DataFrame, groups_df: DataFrame, id_column: str
) -> DataFrame:
    """Join each row to its duplicate group on ``digest``. Large groups are spread across tasks to limit skew."""
    return lookup_join(rows, groups_df, "digest", spread_by=[id_column])


def component_ids(links: DataFrame) -> DataFrame:
    """Label each ``vertex`` of an (``a``, ``b``) edge list with its ``component`` id, the component's minimum vertex.

    Each task first contracts its own edges into star graphs, which are then merged across the cluster.
    """
    star_edges_df = links.select("a", "b").mapInArrow(
        partial(_contract_edges, at_once=LINKS_PER_TASK), "a long, b long"
    )
    return connected_components(star_edges_df, "a", "b").select("vertex", "component")


def _contract_edges(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    endpoints, num_buffered = [], 0
    for batch in batches:
        endpoints.append(np.column_stack([batch["a"], batch["b"]]).ravel())
        num_buffered += len(batch)
        if num_buffered >= at_once:
            yield _to_star_edges(np.concatenate(endpoints))
            endpoints, num_buffered = [], 0
    if num_buffered:
        yield _to_star_edges(np.concatenate(endpoints))


def _to_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    """Return edges from each component's minimum vertex to its other vertices, or a self-loop for a singleton."""
    vertices, vertex_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(vertices))
    union(roots, vertex_indices[::2], vertex_indices[1::2])
    is_leaf = np.bincount(roots, minlength=len(roots)) <= 1
    return pa.record_batch({"a": vertices[roots[is_leaf]], "b": vertices[is_leaf]})
