"""Best-fit packing of documents into training sequences that mix sources and keep duplicates apart."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import cycle

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rookery.llm.frames import Workspace, deduplicate_by_id, hint_shuffle_hash
from rookery.llm.jaccard_join import jaccard_components
from rookery.llm.packed import bucket_count
from rookery.llm.token_counts import count_tokens
from rookery.runtime import materialize

SEQUENCE_TOKENS = 2048

# Best fit wastes about one bin per pool, so larger pools slow the search for negligible gain.
PIECES_PER_POOL = 2048

# (length, source conflict bit, cluster conflict bit)
Item = tuple[int, int, int]

_PLACEMENT_SCHEMA = (
    "doc_id long, token_start long, n_tokens long, bin_id long, bin_offset long"
)


def pack_documents(
    docs: DataFrame,
    capacity: int,
    source: str | None = "source",
    cluster: str | None = "cluster",
    per_source: int = 1,
) -> DataFrame:
    """Pack documents by ``n_tokens`` into bins, each with at most one per cluster and ``per_source`` per source.

    Only documents longer than ``capacity`` are split, into full bins and a remainder. Returns one row per piece:
    ``doc_id``, its ``token_start`` in the document, ``n_tokens``, ``bin_id`` and its ``bin_offset``.
    Pieces are hash-partitioned into pools of bounded size, which spreads a hot source or cluster evenly.
    Each pool is packed in decreasing order of difficulty, with ties broken by id. Bin ids are unique but
    not consecutive.

    A null source or cluster never conflicts, and passing None for a column disables its constraint. A document
    with a zero, null or negative token count gets one row with 0 tokens and no bin. Rows with a null id are
    dropped, the rest are deduplicated by id, and empty input gives empty output.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError(
            "a bin must take at least one token, and one document of a source"
        )
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    metadata = docs.select(
        "doc_id",
        length,
        _hash_tag(source).alias("source"),
        _hash_tag(cluster).alias("cluster"),
    )
    deduped = deduplicate_by_id(materialize(metadata), content="length")

    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    exploded = deduped.withColumn("token_start", explode(starts))
    pieces = exploded.withColumn(
        "n_tokens", least(col("length") - col("token_start"), lit(capacity))
    )
    n_pools = bucket_count(pieces.count(), PIECES_PER_POOL, 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        source_bits = _assign_conflict_bits(pool["source"].to_pylist(), per_source)
        cluster_bits = _assign_conflict_bits(pool["cluster"].to_pylist(), 1)
        items = list(zip(pool["n_tokens"].to_pylist(), source_bits, cluster_bits))
        order = _order_by_difficulty(items, capacity)
        bins, offsets = zip(*best_fit([items[i] for i in order], capacity))
        bin_ids = pc.add(
            pc.multiply(pa.array(bins, pa.int64()), n_pools), pool["pool"][0]
        )
        placements = pool.select(["doc_id", "token_start", "n_tokens"]).take(order)
        return placements.append_column("bin_id", bin_ids).append_column(
            "bin_offset", pa.array(offsets, pa.int64())
        )

    pooled = pieces.withColumn(
        "pool", pmod(xxhash64("doc_id", "token_start"), lit(n_pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    per_source: int = 2,
) -> DataFrame:
    """Count the tokens in ``text`` and run ``pack_documents``, treating identical texts as a cluster.

    Intended for a deduplicated corpus. ``per_source`` defaults to 2 because, at 1, a source with a third of
    the documents would force more bins than the token count requires.
    """
    return pack_documents(
        count_tokens(docs, tokenizer_path),
        capacity,
        cluster="text",
        per_source=per_source,
    )


def pack_raw_texts(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    per_source: int = 2,
) -> DataFrame:
    """Pack a corpus that still has near-duplicates, like ``pack_texts`` but clustering by ``jaccard_components``.

    Texts with no words never match in that join but may have tokens, so identical ones also form a cluster.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    counts = count_tokens(docs, tokenizer_path).select(
        "doc_id", "n_tokens", "source", _hash_tag("text").alias("content")
    )
    cluster = when(col("n_shingles") > 0, col("component_id")).otherwise(col("content"))
    with Workspace(docs.sparkSession) as workspace:
        # Materialize the token counts first so the tokenizer's memory usage does not add to the join's.
        materialized_counts = workspace.write(counts)
        clustered = materialized_counts.join(
            hint_shuffle_hash(jaccard_components(docs)), "doc_id"
        )
        return pack_documents(
            clustered.withColumn("cluster", cluster), capacity, per_source=per_source
        )


def fill_bins(plan: DataFrame, encoded: DataFrame) -> DataFrame:
    """Assemble the ``token_ids`` of each ``bin_id`` from a packing plan and the ``token_ids`` of each ``doc_id``.

    All pieces of a document are sliced in one pass, so its tokens are shuffled twice regardless of its length.
    """
    placement = struct("token_start", "n_tokens", "bin_id", "bin_offset")
    per_doc = (
        plan.dropna(subset="bin_id")
        .groupBy("doc_id")
        .agg(collect_list(placement).alias("places"))
    )

    def slice_piece(piece: Column) -> Column:
        tokens = F.slice(
            "token_ids",
            (piece["token_start"] + 1).cast("int"),
            piece["n_tokens"].cast("int"),
        )
        return struct(
            piece["bin_id"].alias("bin_id"),
            piece["bin_offset"].alias("at"),
            tokens.alias("tokens"),
        )

    doc_tokens = deduplicate_by_id(
        encoded.select("doc_id", "token_ids"), content="token_ids"
    )
    pieces = doc_tokens.join(per_doc, "doc_id").select(
        inline(transform("places", slice_piece))
    )
    ordered_tokens = sort_array(collect_list(struct("at", "tokens")))["tokens"]
    return pieces.groupBy("bin_id").agg(flatten(ordered_tokens).alias("token_ids"))


def best_fit(
    items: Iterable[Item], capacity: int
) -> Iterator[tuple[int, int] | tuple[None, None]]:
    """Yield the bin and offset of each item, in input order.

    Open bins are sorted by free space. The search starts at the tightest bin that fits and takes the first
    one with neither of the item's conflict bits set. If there is none, a new bin is opened.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins = 0
    for length, source, cluster in items:
        if not length:
            yield None, None
            continue
        for i in range(bisect_left(open_bins, (length,)), len(open_bins)):
            free_space, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source or cluster_mask & cluster):
                del open_bins[i]
                break
        else:
            free_space = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        if free_space > length:
            insort(
                open_bins,
                (
                    free_space - length,
                    bin_id,
                    source_mask | source,
                    cluster_mask | cluster,
                ),
            )
        yield bin_id, capacity - free_space


def _order_by_difficulty(items: list[Item], capacity: int) -> list[int]:
    """Return item indices by decreasing difficulty: fraction of a bin filled plus fraction of the pool in conflict.

    If sorted by length alone, short items from a hot source would come last, when every bin already has that source.
    """
    source_counts, cluster_counts = (
        Counter(item[field] for item in items if item[field]) for field in (1, 2)
    )
    difficulty = [
        length / capacity + (source_counts[s] + cluster_counts[c]) / len(items)
        for length, s, c in items
    ]
    return sorted(range(len(items)), key=lambda i: -difficulty[i])


def _assign_conflict_bits(tags: list[int | None], per_bin: int) -> list[int]:
    """Assign each tag's ``per_bin`` bits to its items round-robin. Null tags and tags too rare to conflict get 0."""
    frequent_tags = [
        tag
        for tag, count in Counter(tags).items()
        if count > per_bin and tag is not None
    ]
    bit_cycles = {
        tag: cycle([1 << (per_bin * i + j) for j in range(per_bin)])
        for i, tag in enumerate(frequent_tags)
    }
    return [next(bit_cycles[tag]) if tag in bit_cycles else 0 for tag in tags]


def _hash_tag(column: str | None) -> Column:
    return (
        when(col(column).isNotNull(), xxhash64(column))
        if column
        else lit(None).cast("long")
    )
