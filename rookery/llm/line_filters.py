"""Prefix, length and positional filters for a set-similarity join (Xiao et al., 2008) on lines as word sets.

A line's tokens are its distinct words, rarest first. Two similar lines share a token in their prefixes, so
each prefix token emits a *posting*, and postings are grouped by token into *cells*. No filter drops a true match.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike

from rookery.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    flatten_binary_column,
    get_lengths,
    mix64,
    counts_to_row_indices,
    concat_ranges,
    find_runs,
    slice_by_weight,
    sorted_unique_per_row,
)
from rookery.llm.frequency_table import LEVEL_BITS, FrequencyTable
from rookery.llm.packed import Records, take
from rookery.llm.words import hashed_words

LINE_SCHEMA = "doc_id long, number int, digest binary, size int, bits_0 long, bits_1 long, prefix binary"
CANDIDATE_SCHEMA = "doc_id long, number int, other_doc_id long, other_number int, distance double, unsettled boolean"
POSTING_FIELDS = {
    "cell": np.uint32,
    "role": np.uint8,
    "doc_id": np.int64,
    "number": np.int32,
    "size": np.int32,
    "remaining": np.int32,
    "bits_0": np.uint64,
    "bits_1": np.uint64,
}

# Role flags: index side (INDEXED), probe side (PROBING), and salted, so it may miss postings of its token (SPLIT).
INDEXED, PROBING, SPLIT = 1, 2, 4

# A token is the word's frequency level followed by this many bits of its hash.
_HASH_BITS = 64 - LEVEL_BITS
_PAIRS_PER_BATCH = 2**18


def compute_line_features(
    doc_ids: np.ndarray, texts: list[bytes], word_freqs: FrequencyTable, ratio: Fraction
) -> pa.RecordBatch:
    """Return a ``LINE_SCHEMA`` row for each line's first occurrence in its text, skipping lines with no words.

    ``bits_0`` and ``bits_1`` form a bitmap of token count parity in 128 hash buckets. The Hamming distance
    between two bitmaps is a lower bound on the number of tokens in which the sets differ.
    """
    line_numbers = [
        {line: number for number, line in reversed(list(enumerate(text.split(b"\n"))))}
        for text in texts
    ]
    lines = [line for doc_lines in line_numbers for line in doc_lines]
    words, counts = hashed_words(lines)
    ranked = word_freqs.level(words).astype(np.uint64) << np.uint64(
        _HASH_BITS
    ) | words & np.uint64(2**_HASH_BITS - 1)
    tokens, sizes = sorted_unique_per_row(ranked, counts)

    offsets = counts_to_offsets(sizes)
    buckets = tokens >> np.uint64(32)
    bit = np.uint64(1) << (buckets & np.uint64(63))
    half = buckets >> np.uint64(6) & np.uint64(1)
    running_xor = [
        np.bitwise_xor.accumulate(np.append(np.uint64(0), bit * (half == side)))[
            offsets
        ]
        for side in (0, 1)
    ]
    prefix_sizes = np.minimum(sizes - _ceil_fraction(sizes, ratio) + 1, sizes)
    features = {
        "doc_id": np.repeat(doc_ids, get_lengths(line_numbers)),
        "number": np.array(
            [number for doc_lines in line_numbers for number in doc_lines.values()],
            np.int32,
        ),
        "digest": pa.array(map(xxhash.xxh3_128_digest, lines), pa.binary()),
        "size": sizes.astype(np.int32),
        **{
            f"bits_{side}": (bits[1:] ^ bits[:-1]).view(np.int64)
            for side, bits in enumerate(running_xor)
        },
        "prefix": to_binary_column(
            tokens[concat_ranges(offsets[:-1], prefix_sizes)], prefix_sizes
        ),
    }
    return pa.record_batch(features).filter(sizes > 0)


def prefix_tokens(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened prefix tokens of all lines and the token count per line."""
    data, sizes = flatten_binary_column(lines["prefix"])
    return data.copy().view(np.uint64), sizes // 8


def make_postings(
    lines: pa.RecordBatch,
    index_freqs: FrequencyTable,
    probe_freqs: FrequencyTable | None,
    cell_size: int,
) -> Iterator[Records]:
    """Yield the lines' postings with their ``cell`` hash, salting tokens with more than ``cell_size`` postings.

    With ``probe_freqs``, postings are replicated to cover every pair of index and probe salts, and tokens
    that are never probed are dropped. Without it, postings are only compared within the same salt.
    """
    tokens, counts = prefix_tokens(lines)
    line_idx = counts_to_row_indices(counts)
    columns = {
        name: lines[name].to_numpy()
        for name in POSTING_FIELDS
        if name in lines.schema.names
    }
    remaining = columns["size"][line_idx] - concat_ranges(0, counts)
    line_hashes = mix64(
        mix64(columns["doc_id"].astype(np.uint64)) + columns["number"].astype(np.uint64)
    ).view(np.int64)

    index_salts = -(-index_freqs.at_most(tokens) // cell_size)
    probe_salts = (
        -(-probe_freqs.at_most(tokens) // cell_size)
        if probe_freqs
        else np.ones_like(index_salts)
    )
    is_probe_only = columns["role"][line_idx] == PROBING
    n_salts, n_replicas = np.where(
        is_probe_only, [probe_salts, index_salts], [index_salts, probe_salts]
    )
    for chunk in slice_by_weight(n_replicas, 4 * _PAIRS_PER_BATCH):
        token_idx = chunk.start + counts_to_row_indices(n_replicas[chunk])
        salt = line_hashes[line_idx[token_idx]] % n_salts[token_idx]
        replica = concat_ranges(0, n_replicas[chunk])
        salts = np.where(
            is_probe_only[token_idx], replica << 32 | salt, salt << 32 | replica
        )
        cells = mix64(tokens[token_idx] ^ mix64(salts.view(np.uint64)))
        postings = {
            **take(columns, line_idx[token_idx]),
            "cell": cells,
            "remaining": remaining[token_idx],
        }
        postings["role"] = postings["role"] | np.where(n_salts[token_idx] > 1, SPLIT, 0)
        yield postings


def find_candidates(
    postings: Records, ratio: Fraction, window: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield ``CANDIDATE_SCHEMA`` rows pairing each probe with the earlier lines in its cell that pass all filters.

    If ``window`` is set, only that many neighbouring postings are examined and only the nearest is reported.
    A probe that may have further candidates then gets an ``unsettled`` row, even if none was found so far.
    """
    keys = postings["cell"].astype(np.int64) << 31 | postings["size"]
    order = np.lexsort((postings["doc_id"], keys))
    index, probes = (
        order[postings["role"][order] & role != 0] for role in (INDEXED, PROBING)
    )

    # The length filter gives a lower bound on a candidate's size, and the probe's position gives an upper bound.
    size = postings["size"][probes].astype(np.int64)
    remaining = postings["remaining"][probes].astype(np.int64)
    cell = keys[probes] - size
    overlap_ratio = ratio / (1 + ratio)
    max_size = remaining * overlap_ratio.denominator // overlap_ratio.numerator - size
    starts = np.searchsorted(keys[index], cell + _ceil_fraction(size, ratio))
    stops = np.maximum(np.searchsorted(keys[index], cell + max_size, "right"), starts)
    unresolved = np.zeros(len(probes), bool)
    if window:
        unresolved = (stops - starts > window) | (postings["role"][probes] & SPLIT != 0)
        stops = np.minimum(np.maximum(np.arange(len(probes)), starts + window), stops)
        starts = np.maximum(starts, stops - window)

    index_side = take(postings, index)
    probe_side = take(postings, probes)
    max_hamming = np.minimum(
        size * ratio.denominator // ratio.numerator - size, 64
    ).astype(np.uint8)
    for chunk in slice_by_weight(stops - starts, _PAIRS_PER_BATCH):
        counts = stops[chunk] - starts[chunk]
        index_pos = concat_ranges(starts[chunk], counts)
        # Checking half the bitmap against the loosest bound prunes nearly all pairs at a quarter of the cost.
        hamming = np.bitwise_count(
            np.repeat(probe_side["bits_0"][chunk], counts)
            ^ index_side["bits_0"][index_pos]
        )
        near = np.flatnonzero(hamming <= np.repeat(max_hamming[chunk], counts))
        probe_pos = chunk.start + np.searchsorted(np.cumsum(counts), near, "right")
        probe_pos, index_pos, distance = _filter_pairs(
            probe_side, index_side, probe_pos, index_pos[near], ratio
        )
        if window:
            run_starts, n_candidates = find_runs(probe_pos)
            nearest = np.lexsort((distance, probe_pos))[run_starts]
            probe_pos = probe_pos[nearest]
            index_pos = index_pos[nearest]
            distance = distance[nearest]
            unresolved[probe_pos] |= n_candidates > 1
        yield _rows(
            take(probe_side, probe_pos),
            index_side["doc_id"][index_pos],
            index_side["number"][index_pos],
            distance,
            False,
        )
    null_columns = [
        pa.nulls(unresolved.sum(), dtype)
        for dtype in (pa.int64(), pa.int32(), pa.float64())
    ]
    yield _rows(take(probe_side, unresolved), *null_columns, True)


def _filter_pairs(
    probe_side: Records,
    index_side: Records,
    probe_pos: np.ndarray,
    index_pos: np.ndarray,
    ratio: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that pass the bitmap, line order and index-side positional filters, with their distances."""
    overlap_ratio = ratio / (1 + ratio)
    total_size = (
        probe_side["size"][probe_pos].astype(np.int64) + index_side["size"][index_pos]
    )
    hamming = sum(
        np.bitwise_count(probe_side[bits][probe_pos] ^ index_side[bits][index_pos])
        for bits in ("bits_0", "bits_1")
    )
    near = np.flatnonzero(
        (total_size - hamming) * overlap_ratio.denominator
        >= 2 * overlap_ratio.numerator * total_size
    )
    probe_pos, index_pos, total_size, hamming = (
        probe_pos[near],
        index_pos[near],
        total_size[near],
        hamming[near],
    )

    doc = probe_side["doc_id"][probe_pos]
    other_doc = index_side["doc_id"][index_pos]
    in_order = (other_doc < doc) | (
        (other_doc == doc)
        & (index_side["number"][index_pos] < probe_side["number"][probe_pos])
    )
    passed = in_order & (
        index_side["remaining"][index_pos] >= _ceil_fraction(total_size, overlap_ratio)
    )
    return probe_pos[passed], index_pos[passed], hamming[passed] / total_size[passed]


def _rows(
    lines: Records,
    other_doc_id: ArrayLike,
    other_number: ArrayLike,
    distance: ArrayLike,
    unresolved: bool,
) -> pa.RecordBatch:
    candidate = {
        "other_doc_id": other_doc_id,
        "other_number": other_number,
        "distance": distance,
    }
    flags = np.full(len(lines["doc_id"]), unresolved)
    return pa.record_batch(
        {
            "doc_id": lines["doc_id"],
            "number": lines["number"],
            **candidate,
            "unsettled": flags,
        }
    )


def _ceil_fraction(total: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-total * fraction.numerator // fraction.denominator)
