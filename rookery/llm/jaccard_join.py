"""Near-duplicate detection using an exact Jaccard join with adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are ordered by ascending frequency. If a match requires ``min_overlap`` shared shingles, the first ``m``
of them must precede the document's last ``min_overlap - m`` shingles. A longer prefix therefore adds postings, but
lets the join require more prefix matches before verifying a pair. ``m`` is chosen per document.

When only components are needed, documents that are already connected are never compared. An initial pass compares
each document with one leader per shingle, which merges a large cluster of near-duplicates in linear time. The
final pass checks every remaining cross-component pair, so no link that affects the components is missed.
When the links themselves are needed, only the final pass runs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rookery.llm.arrays import (
    counts_to_offsets,
    to_list_column,
    counts_to_row_indices,
    concat_ranges,
    find_runs,
    sum_per_row,
    slice_by_bytes,
)
from rookery.llm.components import (
    component_ids,
    find_duplicate_groups,
    with_duplicate_group,
)
from rookery.llm.frames import (
    Workspace,
    exact_ratio,
    deduplicate_by_id,
    hint_shuffle_hash,
    utf8,
)
from rookery.llm.packed import PackedShuffle, bucket_count, take
from rookery.llm.repeats import KEYS_PER_BUCKET, SLAB_BYTES, count_repeated_keys
from rookery.llm.words import shingle_sets
from rookery.operators.aggregates import stack, union_all
from rookery.operators.graph import with_endpoint_values
from rookery.operators.joins import lookup_join
from rookery.runtime import materialize

MAX_MATCHES = 8

# Cost of verifying one shingle of a candidate pair, relative to scanning one posting.
VERIFY_COST = 0.1

# Leader passes are repeated while the final pass would check more than this many pairs per posting.
PAIRS_PER_POSTING = 64

POSTINGS_PER_SALT = 512
_BYTES_PER_WORD = 6
_POSTING_COLUMNS = ("doc_id", "size", "remaining", "component")
_RAREST_SHINGLES_SCHEMA = (
    "doc_id long, size long, omitted long, shingle long, frequency long"
)


class Links(NamedTuple):
    """The result of a Jaccard join. Documents with identical shingle sets are represented by their minimum id.

    ``pairs`` holds representatives ``a`` < ``b`` and their ``similarity``. ``members`` holds each ``doc_id`` with
    its ``n_shingles``, ``representative`` and ``n_links`` (the number of other linked documents, including duplicates).
    """

    pairs: DataFrame
    members: DataFrame


def jaccard_components(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``, using exact arithmetic. Shingles come from ``words.shingle_sets`` and are compared by 64-bit hash.
    Text that is null or has no words has no shingles or links. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    ratio = exact_ratio(threshold)
    with Workspace(spark) as workspace:
        sets, groups, distinct_sets = _collapse_duplicate_sets(
            docs, ratio, width, workspace
        )
        labels = _find_components(distinct_sets, ratio, workspace).withColumnRenamed(
            "vertex", "representative"
        )

        labelled_groups = workspace.write(groups.join(labels, "representative", "left"))
        members = with_duplicate_group(sets.drop("shingles"), labelled_groups, "doc_id")
        component = coalesce("component", "representative", "doc_id").alias(
            "component_id"
        )
        return Workspace(spark).write(
            members.select("doc_id", col("size").alias("n_shingles"), component)
        )


def jaccard_links(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> Links:
    """Return all links underlying ``jaccard_components``, for tuning a threshold or choosing which document to keep.

    The number of pairs can be quadratic in the size of a near-duplicate cluster, so they come from a salted join.
    A document with null text or no words is its own representative and has no links. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input produces two empty DataFrames.
    """
    spark = docs.sparkSession
    ratio = exact_ratio(threshold)
    with Workspace(spark) as workspace:
        sets, groups, distinct_sets = _collapse_duplicate_sets(
            docs, ratio, width, workspace
        )
        prefixes = _build_prefixes(distinct_sets, ratio, workspace)
        postings = prefixes.withColumn("component", col("doc_id"))
        cross_group_shingles = workspace.write(
            _find_cross_group_shingles(postings, col("doc_id"))
        )
        active_postings = lookup_join(
            postings,
            cross_group_shingles,
            "shingle",
            "inner",
            spread_by=["doc_id"],
            profile=prefixes,
        )
        candidates = workspace.write(
            _find_cross_group_candidates(active_postings, prefixes, ratio, workspace)
        )
        pairs = Workspace(spark).write(
            _verify_candidates(candidates, distinct_sets, ratio)
        )

        endpoints = stack(
            {"representative": "a", "partners": "copies_b"},
            {"representative": "b", "partners": "copies_a"},
        )
        weighted_endpoints = with_endpoint_values(
            pairs, groups, "copies", key="representative"
        ).select(endpoints)
        degrees = weighted_endpoints.groupBy("representative").agg(
            F.sum("partners").alias("partners")
        )
        groups_with_degrees = workspace.write(
            groups.join(degrees, "representative", "left")
        )
        members = with_duplicate_group(
            sets.drop("shingles"), groups_with_degrees, "doc_id"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("representative", "doc_id").alias("representative"),
            (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links"),
        )
        return Links(pairs, Workspace(spark).write(members))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_components`` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    components = jaccard_components(docs, threshold, width)
    # Materializing gives Spark size statistics, so it can avoid shuffling the text when there are few duplicates.
    duplicate_ids = materialize(
        components.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def adaptive_prefixes(
    shared: DataFrame, ratio: Fraction, omitted: Column | int = 0
) -> DataFrame:
    """Select each document's prefix, given one row per shared shingle of the document with its ``frequency``.

    ``remaining`` counts a shingle and those after it. ``matches`` is the document's ``m``, chosen to minimize
    the postings scanned by its prefix plus the cost of verifying candidates, each of which needs ``m`` postings.
    ``omitted`` is the number of the document's most frequent shingles already dropped as beyond any possible prefix.
    """
    doc_window = Window.partitionBy("doc_id")
    min_overlap = _ceil_fraction(col("size"), ratio)
    frequency_window = doc_window.orderBy(desc("frequency"), desc("shingle"))
    ranked = shared.withColumn(
        "remaining", row_number().over(frequency_window) + omitted
    )
    longest_prefixes = ranked.withColumn(
        "reach", min_overlap - col("remaining") + 1
    ).filter(col("reach") <= MAX_MATCHES)

    postings_scanned = F.sum(col("frequency") - 1).over(doc_window.orderBy("reach"))
    cost = when(
        col("reach") >= 1,
        postings_scanned * (1 + VERIFY_COST * col("size") / col("reach")),
    )
    doc_stats = {
        "matches": min_by("reach", "cost").over(doc_window),
        "shared": F.max("remaining").over(doc_window),
        "centrality": F.sum(log("frequency")).over(doc_window)
        / (col("size") - min_overlap + MAX_MATCHES),
    }
    scored = longest_prefixes.withColumn("cost", cost).withColumns(doc_stats)
    prefixes = scored.filter(
        (col("shared") >= min_overlap) & (col("reach") <= col("matches"))
    )
    return prefixes.select(
        "shingle", "doc_id", "size", "remaining", "matches", "centrality"
    )


def _collapse_duplicate_sets(
    docs: DataFrame, ratio: Fraction, width: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return every document's shingle set, the groups of identical sets, and the sets of the group representatives."""
    sets = workspace.write(
        _build_shingle_sets(
            deduplicate_by_id(docs.select("doc_id", "text")), ratio, width, workspace
        )
    )
    groups = workspace.write(find_duplicate_groups(sets, "doc_id"))
    representatives = groups.select(col("representative").alias("doc_id"))
    distinct_sets = (
        sets.filter(col("digest").isNotNull())
        .drop("digest")
        .join(representatives, "doc_id", "left_semi")
    )
    return sets, groups, workspace.write(distinct_sets)


def _build_shingle_sets(
    texts: DataFrame, ratio: Fraction, width: int, workspace: Workspace
) -> DataFrame:
    """Compute each document's set ``size``, plus its ``shingles`` and their ``digest`` if it could have a match.

    A document cannot match if its shortest prefix contains only shingles unique to it, which sort first as the rarest.
    """
    estimated_shingles = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    repeat_counts = workspace.write(
        count_repeated_keys(
            texts, partial(shingle_sets, width=width), estimated_shingles
        )
    )

    def compute_sets(batches):
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], SLAB_BYTES)
        ):
            shingles, sizes = shingle_sets(rows["text"].to_pylist(), width)
            can_match = (sizes > 0) & (
                rows["n_repeated"].to_numpy() * ratio.denominator
                >= sizes * ratio.numerator
            )
            candidate_shingles = shingles[np.repeat(can_match, sizes)].view(np.int64)
            counts = sizes * can_match
            doc_sets = np.split(candidate_shingles, counts_to_offsets(counts)[1:-1])
            digests = [
                xxhash.xxh3_128_digest(doc_set) if len(doc_set) else None
                for doc_set in doc_sets
            ]
            set_columns = {
                "digest": pa.array(digests, pa.binary()),
                "shingles": to_list_column(candidate_shingles, counts),
            }
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "size": sizes, **set_columns}
            )

    texts_with_counts = texts.join(
        hint_shuffle_hash(repeat_counts), "doc_id", "left"
    ).fillna({"n_repeated": 0})
    encoded_texts = texts_with_counts.withColumn("text", utf8())
    return encoded_texts.mapInArrow(
        compute_sets, "doc_id long, size long, digest binary, shingles array<long>"
    )


def _build_prefixes(
    sets: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Compute ``adaptive_prefixes`` for distinct sets, using each shingle's document frequency among them.

    Sets are hashed into buckets, and each bucket requests a shingle's frequency only once, so hot keys cause no skew.
    """
    total = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = bucket_count(
        total, KEYS_PER_BUCKET // 2, sets.sparkSession.sparkContext.defaultParallelism
    )
    dtypes = {"shingle": np.int64, "frequency": np.int64}
    request_shuffle = PackedShuffle({**dtypes, "asker": np.uint32}, n_buckets)
    response_shuffle = PackedShuffle(dtypes, n_buckets)

    def request_frequencies(docs: pa.Table) -> pa.Table:
        shingles, local_counts = np.unique(
            pc.list_flatten(docs["shingles"]).to_numpy(), return_counts=True
        )
        records = {
            "shingle": shingles,
            "frequency": local_counts,
            "asker": np.full(len(local_counts), docs["bucket"][0].as_py()),
        }
        return pa.table(
            request_shuffle.pack(
                request_shuffle.bucket_of(shingles.view(np.uint64)), records
            )
        )

    def aggregate_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        requests = request_shuffle.unpack(batches)
        requests = take(requests, np.argsort(requests["shingle"], kind="stable"))
        _, request_counts = find_runs(requests["shingle"])
        requests["frequency"] = np.repeat(
            sum_per_row(requests["frequency"], request_counts), request_counts
        )
        shared = take(requests, requests["frequency"] > 1)
        yield response_shuffle.pack(shared["asker"], shared)

    def select_rarest(docs: pa.Table, responses: pa.Table) -> pa.Table:
        shared_frequencies = (
            response_shuffle.unpack(responses.to_batches())
            if len(responses)
            else dict.fromkeys(dtypes, np.zeros(0, np.int64))
        )
        return _select_rarest_shared_shingles(docs, pa.table(shared_frequencies), ratio)

    bucketed_sets = sets.withColumn(
        "bucket", pmod(xxhash64("doc_id"), lit(n_buckets))
    ).groupBy("bucket")
    response_df = request_shuffle.groups(
        bucketed_sets.applyInArrow(request_frequencies, request_shuffle.schema())
    ).applyInArrow(aggregate_frequencies, response_shuffle.schema())
    rarest_shingles = bucketed_sets.cogroup(
        response_shuffle.groups(response_df)
    ).applyInArrow(select_rarest, _RAREST_SHINGLES_SCHEMA)
    return workspace.write(adaptive_prefixes(rarest_shingles, ratio, col("omitted")))


def _select_rarest_shared_shingles(
    docs: pa.Table, shared_frequencies: pa.Table, ratio: Fraction
) -> pa.Table:
    """Return the shared shingles in each set's longest prefix, skipping sets that share too few to match."""
    shingles = pc.list_flatten(docs["shingles"])
    sizes = docs["size"].to_numpy()
    frequencies = (
        shared_frequencies["frequency"]
        .take(pc.index_in(shingles, shared_frequencies["shingle"]))
        .fill_null(1)
        .to_numpy()
    )
    min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
    n_shared = sum_per_row(frequencies > 1, sizes)
    omitted = np.maximum(min_overlap - MAX_MATCHES, 0)
    lengths = np.where(n_shared >= min_overlap, n_shared - omitted, 0)
    # Each set is already sorted as unsigned integers, so sorting on the sign is enough to match Spark's tie-breaking.
    order = np.lexsort(
        (shingles.to_numpy() >= 0, frequencies, counts_to_row_indices(sizes))
    )
    prefix_indices = order[
        concat_ranges(counts_to_offsets(sizes)[1:] - n_shared, lengths)
    ]
    rows = (
        docs.select(["doc_id", "size"])
        .append_column("omitted", [omitted])
        .take(counts_to_row_indices(lengths))
    )
    return rows.append_column("shingle", shingles.take(prefix_indices)).append_column(
        "frequency", [frequencies[prefix_indices]]
    )


def _find_components(
    sets: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Return each linked ``vertex`` among the distinct sets with its connected ``component``."""
    prefixes = _build_prefixes(sets, ratio, workspace)
    pair_budget = PAIRS_PER_POSTING * prefixes.count()

    postings = prefixes.withColumn("component", col("doc_id"))
    links = []
    prev_n_pairs = 0
    for iteration in count():
        # Start with the most central document as leader. If too few groups merge, pick later leaders pseudo-randomly.
        rank = xxhash64(lit(iteration), "doc_id") if iteration else -col("centrality")
        cross_group_shingles = workspace.write(
            _find_cross_group_shingles(postings, rank)
        )
        n_pairs = cross_group_shingles.agg(F.sum("pairs")).first()[0] or 0
        if iteration and not n_pairs:
            return labels
        is_final_pass = iteration > 0 and (
            n_pairs <= pair_budget or 2 * n_pairs > prev_n_pairs
        )

        active_postings = lookup_join(
            postings,
            cross_group_shingles,
            "shingle",
            "inner",
            spread_by=["doc_id"],
            profile=prefixes,
        )
        candidates = workspace.write(
            _find_cross_group_candidates(active_postings, prefixes, ratio, workspace)
            if is_final_pass
            else _find_leader_candidates(active_postings)
        )
        links.append(
            workspace.write(
                _verify_candidates(candidates, sets, ratio).select("a", "b")
            )
        )
        labels = workspace.write(component_ids(union_all(links)))
        if is_final_pass:
            return labels
        labelled_prefixes = prefixes.join(
            labels.withColumnRenamed("vertex", "doc_id"), "doc_id", "left"
        )
        postings = labelled_prefixes.withColumn(
            "component", coalesce("component", "doc_id")
        )
        prev_n_pairs = n_pairs


def _find_cross_group_shingles(postings: DataFrame, rank: Column) -> DataFrame:
    """Find shingles in the prefixes of multiple groups, with their leader (``other``) and cross-group ``pairs`` count."""
    leader = F.min(
        struct(
            rank.alias("rank"),
            struct("doc_id", "matches", "component").alias("posting"),
        )
    )
    per_group = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        leader.alias("leader"),
    )
    per_shingle = per_group.groupBy("shingle").agg(
        F.sum("members").alias("postings"),
        F.min("smallest").alias("smallest"),
        max_by("component", "members").alias("largest"),
        F.min("leader")["posting"].alias("other"),
        ((F.pow(F.sum("members"), 2) - F.sum(F.pow("members", 2))) / 2).alias("pairs"),
    )
    return per_shingle.filter(col("pairs") > 0)


def _find_leader_candidates(active_postings: DataFrame) -> DataFrame:
    """Pair each document ``b`` with the leaders ``a`` of other groups that it matches on enough prefix shingles."""
    cross_group_postings = active_postings.filter(
        col("component") != col("other.component")
    )
    pairs = cross_group_postings.groupBy(
        col("other.doc_id").alias("a"), col("doc_id").alias("b")
    )
    has_enough_matches = F.count("*") >= F.max(least("matches", "other.matches"))
    return (
        pairs.agg(has_enough_matches.alias("enough")).filter("enough").select("a", "b")
    )


def _find_cross_group_candidates(
    active_postings: DataFrame,
    prefixes: DataFrame,
    ratio: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Find all cross-group pairs whose prefix overlap is at least the smaller of their ``matches`` values.

    A positional filter generates a pair only from a shingle that leaves both documents enough shingles to reach the
    threshold, as their first common shingle must. Later prefix shingles count towards the overlap but add no pairs.
    """

    def passes_positional_filter(remaining: Column, other_size: Column) -> Column:
        return remaining >= _ceil_fraction(
            col("size") + other_size, ratio / (1 + ratio)
        )

    eligible_postings = active_postings.filter(
        passes_positional_filter(col("remaining"), col("smallest"))
    )
    n_salts = ceil(col("postings") / POSTINGS_PER_SALT)
    # Every cross-group pair has an endpoint outside the shingle's largest group, so that group is never self-joined.
    probe_postings = eligible_postings.filter(col("component") != col("largest"))
    probes = probe_postings.select(
        "shingle",
        "largest",
        *_POSTING_COLUMNS,
        explode(sequence(lit(0), n_salts - 1)).alias("salt")
    )
    salt = pmod(xxhash64("doc_id"), n_salts).alias("salt")
    index = eligible_postings.select(
        "shingle", salt, struct(*_POSTING_COLUMNS).alias("other")
    )
    is_canonical_pair = (col("other.component") == col("largest")) | (
        col("other.component") < col("component")
    )
    both_eligible = passes_positional_filter(
        least("remaining", "other.remaining"), col("other.size")
    )
    joined = probes.join(index, ["shingle", "salt"]).filter(
        is_canonical_pair & both_eligible
    )
    id_columns = ("doc_id", "other.doc_id")
    pairs = workspace.write(
        joined.select(
            least(*id_columns).alias("a"), greatest(*id_columns).alias("b")
        ).distinct()
    )

    prefix = struct(
        first("matches").alias("matches"), collect_list("shingle").alias("shingles")
    )
    pairs_with_prefixes = with_endpoint_values(
        pairs,
        prefixes.groupBy("doc_id").agg(prefix.alias("prefix")),
        "prefix",
        key="doc_id",
    )
    overlap = size(array_intersect("prefix_a.shingles", "prefix_b.shingles"))
    return pairs_with_prefixes.filter(
        overlap >= least("prefix_a.matches", "prefix_b.matches")
    ).select("a", "b")


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    pairs_with_sets = with_endpoint_values(candidates, sets, "shingles", key="doc_id")
    total = size("shingles_a").cast("long") + size("shingles_b")
    overlap = size(array_intersect("shingles_a", "shingles_b"))
    similar_pairs = pairs_with_sets.filter(
        overlap >= _ceil_fraction(total, ratio / (1 + ratio))
    )
    return similar_pairs.select(
        "a", "b", (overlap / (total - overlap)).alias("similarity")
    )


def _ceil_fraction(total: Column, fraction: Fraction) -> Column:
    """Return ``ceil(total * fraction)`` using integer arithmetic."""
    return call_function(
        "div",
        total * fraction.numerator + (fraction.denominator - 1),
        lit(fraction.denominator),
    )
