"""Exact deduplication of substrings that occur in an earlier document, using one suffix array per shard.

1. Exact duplicates of an earlier text are excluded, and the rest are split into segments (see ``segments``).
2. A segment whose anchor is unique in the corpus needs no further work. Only the others are shuffled, and
   identical segments are reduced map-side to the earliest document that contains them.
3. Segments are sharded by anchor, which co-locates identical windows. The shard's suffix array determines
   whether each window is first-seen (``fresh``), meaning that no earlier document contains it.
4. Each document keeps its first-seen windows, and the other windows of its repeated segments are removed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    size,
    substring,
    transform,
    unhex,
)

from rookery.llm.arrays import (
    counts_to_offsets,
    flatten_binary_column,
    to_list_column,
    get_list_lengths,
    counts_to_row_indices,
    concat_ranges,
    sum_per_row,
    slice_by_bytes,
)
from rookery.llm.frames import (
    Workspace,
    left_join_as_struct,
    let,
    deduplicate_by_id,
    hint_shuffle_hash,
    utf8,
)
from rookery.llm.packed import bucket_count
from rookery.llm.repeats import locate_repeated_keys
from rookery.llm.segments import (
    MAX_WINDOWS,
    Segments,
    bytes_per_segment,
    split_into_segments,
)
from rookery.llm.suffix_array import QGRAM_BYTES, find_min_owners
from rookery.operators.joins import lookup_join

SEGMENTS_PER_SHARD = 8192

# An anchor with more distinct segments would overload a shard, so its windows are deduplicated with a groupBy instead.
MAX_SEGMENTS_PER_ANCHOR = 16_384

_CHUNK_BYTES = 2**19
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, whole_characters: bool = False
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Adds ``removed_spans`` (maximal ranges, as ``start`` and ``stop`` UTF-8 byte offsets into ``text``) and
    ``kept_bytes``. Substrings are matched against the original input and never cross document boundaries;
    those that repeat only within one document are kept. With ``whole_characters``, spans are expanded to
    character boundaries so that the remaining bytes are valid UTF-8.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Rows with a null id are
    dropped and the rest are deduplicated by id. Empty input gives empty output, and both output columns are
    overwritten if they already exist.
    """
    if length < QGRAM_BYTES:
        raise ValueError(f"repeats must be at least {QGRAM_BYTES} bytes long")
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", "text")

    def extract_anchors(text_batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        segments = split_into_segments(text_batch, length)
        return segments.anchors, segments.counts

    with Workspace(spark) as workspace:
        canonical_docs = workspace.write(_find_canonical_docs(texts))
        expected_segments = (
            canonical_docs.agg(F.sum("size")).first()[0] or 0
        ) / bytes_per_segment(length)
        distinct_texts = texts.join(
            hint_shuffle_hash(canonical_docs), "doc_id", "left_semi"
        )
        repeated = workspace.write(
            locate_repeated_keys(distinct_texts, extract_anchors, expected_segments)
        )
        segments = workspace.write(
            _distinct_segments(
                texts.join(hint_shuffle_hash(repeated), "doc_id"), length
            )
        )
        first_seen_by_segment = _find_first_seen_windows(segments, length, workspace)
        first_seen_by_doc = first_seen_by_segment.groupBy("doc_id").agg(
            collect_list("fresh").alias("fresh")
        )
        dedup_info_df = Workspace(spark).write(
            canonical_docs.join(repeated, "doc_id", "left").join(
                first_seen_by_doc, "doc_id", "left"
            )
        )

    @arrow_udf(_SPANS_TYPE)
    def find_duplicate_spans(
        text: pa.Array,
        is_duplicate_doc: pa.Array,
        positions: pa.Array,
        first_seen_masks: pa.Array,
    ) -> pa.Array:
        span_arrays = []
        for chunk in slice_by_bytes(text, _CHUNK_BYTES):
            chunk_segments = split_into_segments(text[chunk].to_pylist(), length)
            duplicate_starts = _find_duplicate_windows(
                chunk_segments,
                np.array(is_duplicate_doc[chunk]),
                positions[chunk],
                first_seen_masks[chunk],
            )
            span_arrays.append(
                _merge_into_spans(chunk_segments, duplicate_starts, whole_characters)
            )
        return pa.concat_arrays(span_arrays)

    joined_df, dedup_info_col = left_join_as_struct(docs, dedup_info_df)
    dedup_info = col(dedup_info_col)
    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    spans = find_duplicate_spans.asNondeterministic()(
        utf8(), dedup_info.isNull(), dedup_info["repeated"], dedup_info["fresh"]
    )
    docs_with_spans = joined_df.withColumn("removed_spans", spans).drop(dedup_info_col)
    return docs_with_spans.withColumn(
        "kept_bytes",
        let(utf8(), lambda data: _remove_spans(data, col("removed_spans"))),
    )


def _find_canonical_docs(texts: DataFrame) -> DataFrame:
    digests = texts.select(
        "doc_id",
        unhex(sha2(utf8(), 256)).alias("digest"),
        octet_length(utf8()).alias("size"),
    )
    return (
        digests.groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("digest")
    )


def _distinct_segments(texts: DataFrame, length: int) -> DataFrame:
    """Deduplicate repeated segments by ``content``, keeping the earliest document and the segment's position in it."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], _CHUNK_BYTES)
        ):
            segments = split_into_segments(rows["text"].to_pylist(), length)
            positions = rows["repeated"].flatten().to_numpy()
            counts = get_list_lengths(rows["repeated"])
            indices = segments.at(positions, counts)
            columns = {
                "anchor": segments.anchors[indices].astype(np.int32),
                "content": segments.contents(indices),
            }
            yield pa.record_batch(
                {
                    **columns,
                    "doc_id": np.repeat(rows["doc_id"], counts),
                    "position": positions,
                }
            )

    source_df = texts.select("doc_id", utf8().alias("text"), "repeated")
    occurrences = source_df.mapInArrow(
        extract_segments, "anchor int, content binary, doc_id long, position int"
    )
    first_occurrence_aggs = F.min("doc_id").alias("doc_id"), min_by(
        "position", "doc_id"
    ).alias("position")
    return occurrences.groupBy("anchor", "content").agg(*first_occurrence_aggs)


def _find_first_seen_windows(
    segments: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id`` and ``fresh``: the segment position (high 32 bits) and first-seen window mask (low 32 bits)."""
    anchor_counts = segments.groupBy("anchor").count()
    hot_anchors = workspace.write(
        anchor_counts.filter(col("count") > MAX_SEGMENTS_PER_ANCHOR).select("anchor")
    )
    hot_segments = lookup_join(
        segments, hot_anchors, "anchor", "left_semi", spread_by=["doc_id"]
    )
    regular_segments = lookup_join(
        segments, hot_anchors, "anchor", "left_anti", spread_by=["doc_id"]
    )

    def find_first_seen_in_shard(shard: pa.Table) -> pa.Table:
        masks = _first_seen_bitmasks(shard, length)
        packed = shard["position"].to_numpy().astype(np.int64) << MAX_WINDOWS | masks
        return pa.table({"doc_id": shard["doc_id"], "fresh": packed}).filter(masks != 0)

    num_shards = bucket_count(segments.count(), SEGMENTS_PER_SHARD, 1)
    sharded = regular_segments.withColumn(
        "shard", pmod("anchor", lit(num_shards))
    ).groupBy("shard")
    first_seen = sharded.applyInArrow(
        find_first_seen_in_shard, "doc_id long, fresh long"
    )
    return (
        first_seen
        if hot_anchors.isEmpty()
        else first_seen.union(
            _find_first_seen_in_hot_groups(hot_segments, length, workspace)
        )
    )


def _first_seen_bitmasks(shard: pa.Table, length: int) -> np.ndarray:
    """Return a bitmask per segment, with a bit set for each window that no earlier document contains."""
    contents = shard["content"].combine_chunks()
    masks = (1 << flatten_binary_column(contents)[1] - length + 1) - 1
    _, anchor_indices, anchor_counts = np.unique(
        shard["anchor"], return_inverse=True, return_counts=True
    )
    # A segment with a unique anchor cannot share a window with another segment.
    if (shares_anchor := anchor_counts[anchor_indices] > 1).any():
        data, lengths = flatten_binary_column(contents.filter(shares_anchor))
        window_counts = lengths - length + 1
        doc_ids = np.repeat(shard["doc_id"].to_numpy()[shares_anchor], window_counts)
        min_doc_ids = find_min_owners(
            data.tobytes(),
            concat_ranges(counts_to_offsets(lengths)[:-1], window_counts),
            doc_ids,
            length,
        )
        masks[shares_anchor] = sum_per_row(
            (min_doc_ids == doc_ids) << concat_ranges(0, window_counts), window_counts
        )
    return masks


def _find_first_seen_in_hot_groups(
    segments: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    exploded_df = segments.withColumn(
        "shift", explode(sequence(lit(0), octet_length("content") - length))
    )
    window = substring("content", col("shift") + 1, length)
    packed = shiftleft(col("position").cast("long"), MAX_WINDOWS) + expr(
        "shiftleft(1L, shift)"
    )
    windows = exploded_df.select(
        "doc_id", packed.alias("fresh"), window.alias("window")
    )
    min_doc_ids = workspace.write(
        windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    )
    joined_df = lookup_join(
        windows, min_doc_ids, "window", "inner", spread_by=["doc_id"]
    )
    return joined_df.filter(col("doc_id") == col("first")).select("doc_id", "fresh")


def _find_duplicate_windows(
    segments: Segments,
    is_duplicate_doc: np.ndarray,
    repeated: pa.Array,
    fresh: pa.Array,
) -> np.ndarray:
    """Return the sorted start offsets of the windows that occur in an earlier document."""
    repeated_indices = segments.at(
        repeated.flatten().to_numpy(), get_list_lengths(repeated)
    )
    # A segment can occur several times in a text, but ``fresh`` refers to only one occurrence.
    content_ids = (
        segments.contents(repeated_indices).dictionary_encode().indices.to_numpy()
    )
    groups, group_ids = np.unique(
        counts_to_row_indices(get_list_lengths(repeated)) << 32 | content_ids,
        return_inverse=True,
    )
    packed = fresh.flatten().to_numpy()
    first_seen_indices = np.searchsorted(
        repeated_indices, segments.at(packed >> MAX_WINDOWS, get_list_lengths(fresh))
    )
    first_seen_masks = np.zeros(len(groups), np.int64)
    np.bitwise_or.at(first_seen_masks, group_ids[first_seen_indices], packed)

    duplicate_masks = -np.repeat(is_duplicate_doc, segments.counts).astype(np.int64)
    duplicate_masks[repeated_indices] = ~first_seen_masks[group_ids]
    candidates = np.flatnonzero(duplicate_masks)
    segment_indices = np.repeat(candidates, segments.windows[candidates])
    offsets = concat_ranges(0, segments.windows[candidates])
    return (segments.starts[segment_indices] + offsets)[
        duplicate_masks[segment_indices] >> offsets & 1 == 1
    ]


def _merge_into_spans(
    segments: Segments, starts: np.ndarray, whole_characters: bool
) -> pa.Array:
    """Merge the windows at ``starts`` into maximal byte ranges for each text."""
    text_indices = counts_to_row_indices(
        np.diff(np.searchsorted(starts, segments.bounds))
    )
    stops = starts + segments.length
    if whole_characters:
        is_continuation_byte = np.append(segments.data & 0xC0 == 0x80, False)
        is_continuation_byte[segments.bounds] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            stops = stops + is_continuation_byte[stops]
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > stops[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_offsets = segments.bounds[text_indices[is_span_start]]
    span_bounds = [
        starts[is_span_start] - text_offsets,
        stops[np.roll(is_span_start, -1)] - text_offsets,
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "stop"])
    return to_list_column(
        spans, np.bincount(text_indices[is_span_start], minlength=len(segments.counts))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, which must be in ascending order."""

    def extract_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["stop"], lit(0)).cast("int")
        stop = coalesce(get(spans, index)["start"], octet_length(data)).cast("int")
        return substring(data, start + 1, stop - start).cast("string")

    return array_join(transform(sequence(lit(0), size(spans)), extract_gap), "").cast(
        "binary"
    )
