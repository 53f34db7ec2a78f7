"""Near-duplicate line removal using an exact set-similarity join.

A single earlier match is enough to remove a line, so the join runs in two passes. The first verifies only each
line's best candidate, which resolves large groups of similar lines in linear time. The second verifies all
candidates of the few lines that remain unresolved. Candidates are generated by ``line_filters``.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    min_by,
    size,
    split,
    struct,
    transform,
    when,
)

from rookery.llm.arrays import slice_by_bytes
from rookery.llm.frames import (
    WORD,
    Workspace,
    left_join_as_struct,
    exact_ratio,
    let,
    deduplicate_by_id,
    array_indices,
    text_or_empty,
    utf8,
    with_struct_fields,
    remove_lines_at,
)
from rookery.llm.frequency_table import FrequencyTable, count_frequencies
from rookery.llm.line_filters import (
    CANDIDATE_SCHEMA,
    INDEXED,
    LINE_SCHEMA,
    POSTING_FIELDS,
    PROBING,
    compute_line_features,
    find_candidates,
    make_postings,
    prefix_tokens,
)
from rookery.llm.packed import PackedShuffle, bucket_count
from rookery.llm.words import hashed_words, word_set
from rookery.operators.graph import with_endpoint_values

LINES_PER_CELL = 16_384
POSTINGS_PER_BUCKET = 400_000

# Neighbours examined per posting in the first pass. Affects the second pass's workload but not the result.
FIRST_PASS_WINDOW = 256

# Each candidate references two lines, so this caps the broadcast at 100 MB.
MAX_BROADCAST_CANDIDATES = 1_000_000

_CHUNK_BYTES = 2**20


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines from ``text`` whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on ``\\n`` and tokenized by ``words.word_set``. "Earlier" is by document id, then line
    number, and includes lines that are themselves removed. Adds ``removed_lines``, the zero-based numbers
    of the removed lines, replacing any existing column of that name.

    Lines with no words are kept, null text stays null, and text with all its lines removed becomes empty.
    Rows with a null id are dropped, the rest are deduplicated by id, and empty input gives empty output.
    """
    spark = docs.sparkSession
    ratio = exact_ratio(threshold)
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", "text")
    with Workspace(spark) as workspace:
        lines = workspace.write(_distinct_lines(texts, ratio))
        matched = _find_matched_lines(lines, texts, ratio, workspace).withColumnRenamed(
            "number", "matched"
        )
        by_doc = (
            lines.select("doc_id", "number")
            .unionByName(matched, allowMissingColumns=True)
            .groupBy("doc_id")
        )
        kept_numbers = array_except(collect_list("number"), collect_list("matched"))
        kept_lines = Workspace(spark).write(by_doc.agg(kept_numbers.alias("kept")))

    joined, struct_name = left_join_as_struct(docs, kept_lines)

    def deduplicate_lines(all_lines: Column) -> Column:
        def build_result(removed: Column) -> Column:
            text = when(
                size(removed) > 0, remove_lines_at(all_lines, removed)
            ).otherwise(col("text"))
            return struct(text.alias("text"), removed.alias("removed_lines"))

        removal_candidates = array_except(
            array_indices(all_lines), coalesce(col(struct_name)["kept"], array())
        )
        return let(
            F.filter(removal_candidates, lambda number: all_lines[number].rlike(WORD)),
            build_result,
        )

    return with_struct_fields(
        joined, let(split(text_or_empty(), "\n"), deduplicate_lines)
    ).drop(struct_name)


def _distinct_lines(texts: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the first occurrence of each distinct line, with the features used for candidate filtering."""
    encoded = texts.withColumn("text", utf8())

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (batch[chunk] for chunk in slice_by_bytes(batch["text"], _CHUNK_BYTES))

    word_freqs = count_frequencies(
        encoded,
        lambda batch: (
            hashed_words(c["text"].to_pylist())[0] for c in iter_chunks(batch)
        ),
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in iter_chunks(batch)):
            yield compute_line_features(
                rows["doc_id"].to_numpy(), rows["text"].to_pylist(), word_freqs, ratio
            )

    grouped = encoded.mapInArrow(extract_features, LINE_SCHEMA).groupBy(
        "digest", "size", "bits_0", "bits_1", "prefix"
    )
    return grouped.agg(
        F.min("doc_id").alias("doc_id"), min_by("number", "doc_id").alias("number")
    ).drop("digest")


def _find_matched_lines(
    lines: DataFrame, texts: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the ``doc_id`` and ``number`` of each distinct line that matches an earlier line."""
    index_freqs = _prefix_frequencies(lines)
    neighbours = _find_candidate_pairs(
        _with_role(lines, INDEXED | PROBING), ratio, index_freqs
    )
    may_have_more = bool_or("unsettled") | ~F.min("a").eqNullSafe(F.max("a"))
    best_candidates = neighbours.groupBy("b").agg(
        min_by("a", "distance").alias("a"), may_have_more.alias("in_doubt")
    )
    nearest = workspace.write(best_candidates)
    matched = workspace.write(
        _verify_candidates(nearest.dropna(subset="a"), texts, ratio, workspace)
    )

    unresolved = (
        nearest.filter("in_doubt")
        .select("b.*")
        .join(matched, ["doc_id", "number"], "left_anti")
    )
    pending = workspace.write(
        lines.join(
            _broadcast_if_small(unresolved, nearest.count()),
            unresolved.columns,
            "left_semi",
        )
    )
    if pending.isEmpty():
        return matched
    second_pass_lines = _with_role(lines, INDEXED).unionByName(
        _with_role(pending, PROBING)
    )
    all_candidates = _find_candidate_pairs(
        second_pass_lines, ratio, index_freqs, _prefix_frequencies(pending)
    )
    pairs = workspace.write(all_candidates.select("a", "b").distinct())
    return (
        matched
        if pairs.isEmpty()
        else matched.union(_verify_candidates(pairs, texts, ratio, workspace))
    )


def _broadcast_if_small(rows: DataFrame, n_candidates: int) -> DataFrame:
    """Broadcast ``rows`` if there are few candidates (the usual case), to avoid shuffling all lines or texts."""
    return broadcast(rows) if n_candidates <= MAX_BROADCAST_CANDIDATES else rows


def _with_role(lines: DataFrame, role: int) -> DataFrame:
    return lines.withColumn("role", lit(role))


def _prefix_frequencies(lines: DataFrame) -> FrequencyTable:
    return count_frequencies(
        lines.select("prefix"), lambda batch: [prefix_tokens(batch)[0]]
    )


def _find_candidate_pairs(
    lines: DataFrame,
    ratio: Fraction,
    index_freqs: FrequencyTable,
    probe_freqs: FrequencyTable | None = None,
) -> DataFrame:
    """Pair lines ``b`` with earlier candidates ``a``: all of them if given ``probe_freqs``, else only the nearest."""
    n_postings = index_freqs.at_most().astype(float)
    window = None if probe_freqs else FIRST_PASS_WINDOW
    # In a very large corpus, many rare tokens collide in every table slot. Don't mistake them for a hot token.
    cell_size = max(LINES_PER_CELL, 3 * int(np.median(n_postings)))
    if probe_freqs:
        n_probes = probe_freqs.at_most()
        n_postings = n_postings * np.ceil(n_probes / cell_size) + n_probes * np.ceil(
            n_postings / cell_size
        )
    n_buckets = bucket_count(
        n_postings.sum(),
        POSTINGS_PER_BUCKET,
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    shuffle = PackedShuffle(POSTING_FIELDS, n_buckets)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for postings in make_postings(batch, index_freqs, probe_freqs, cell_size):
                yield shuffle.pack(shuffle.bucket_of(postings["cell"]), postings)

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from find_candidates(shuffle.unpack(batches), ratio, window)

    pairs = shuffle.groups(
        lines.mapInArrow(partition_postings, shuffle.schema())
    ).applyInArrow(search_bucket, CANDIDATE_SCHEMA)
    earlier_line = struct(
        col("other_doc_id").alias("doc_id"), col("other_number").alias("number")
    )
    endpoints = when(~col("unsettled"), earlier_line).alias("a"), struct(
        "doc_id", "number"
    ).alias("b")
    return pairs.select(*endpoints, "distance", "unsettled")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the lines ``b`` whose exact Jaccard similarity to a candidate ``a`` is at least ``ratio``."""
    line_ids = candidates.select(inline(array("a", "b")))
    numbers_by_doc = line_ids.groupBy("doc_id").agg(
        collect_set("number").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        def to_line_struct(number: Column) -> Column:
            return struct(
                struct("doc_id", number.alias("number")).alias("line"),
                lines[number].alias("words"),
            )

        return transform("numbers", to_line_struct)

    @arrow_udf("boolean")
    def is_similar(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        pairs = zip(
            map(word_set, left_lines.to_pylist()),
            map(word_set, right_lines.to_pylist()),
        )
        return pa.array(
            [
                len(a & b) * ratio.denominator >= len(a | b) * ratio.numerator
                for a, b in pairs
            ],
            pa.bool_(),
        )

    candidate_docs = texts.join(
        _broadcast_if_small(numbers_by_doc, candidates.count()), "doc_id"
    )
    line_texts = workspace.write(
        candidate_docs.select(inline(let(split("text", "\n"), select_lines)))
    )
    pairs_with_text = with_endpoint_values(
        candidates.select("a", "b"), line_texts, "words", key="line"
    )
    return pairs_with_text.filter(is_similar(utf8("words_a"), utf8("words_b"))).select(
        "b.*"
    )
