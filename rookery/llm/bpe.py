"""Byte-level BPE encoding and decoding as SQL, run by an in-memory DuckDB in each task."""

import base64
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import cache, cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from rookery.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    flatten_binary_column,
    get_lengths,
    to_list_column,
    get_list_lengths,
    counts_to_row_indices,
    concat_ranges,
    find_runs,
    sum_per_row,
    slice_by_bytes,
)
from rookery.llm.frames import utf8, with_struct_fields
from rookery.llm.pieces import SLAB_BYTES, SPLIT_PATTERN, split_into_pieces

# A row is a token of a word, beside the token after it. Each step contracts, in every word, the leftmost pair
# of the lowest rank: its left row goes, its right row becomes the merged token, and the row before learns of it.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, pos, token, pos + 1 AS next_pos, next_token, false AS done FROM seeds
    UNION ALL
    SELECT word,
           if(pos = right_pos, left_pos, pos),
           if(pos = right_pos, merged, token),
           next_pos,
           if(next_pos = left_pos, merged, next_token),
           merged IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (best >> 32)::INT AS merged,
               (best >> 16 & 65535)::INT AS left_pos, (best & 65535)::INT AS right_pos
        FROM (
            SELECT word, min(rank::BIGINT << 32 | (pos << 16 | next_pos)) AS best
            FROM tokens JOIN merges USING (token, next_token)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND pos IS DISTINCT FROM left_pos
)
SELECT word, token FROM tokens WHERE done ORDER BY word, pos
"""

DECODE_SQL = """
SELECT list(bytes ORDER BY pos) AS parts FROM ids JOIN vocabulary USING (token) GROUP BY run ORDER BY run
"""

# One step contracts one pair, so a word costs the square of its length. A longer one is cut where no token
# can span the cut, and only a part that is still longer goes to tiktoken's own loop.
MAX_SQL_WORD_BYTES = 256

_ROWS_PER_QUERY = 400_000
_TOKENS_PER_RUN = 4096
_NO_TOKEN = -1
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_DUCKDB_CONFIG = {"threads": 1, "memory_limit": "256MB", "temp_directory": ""}


class Vocabulary(NamedTuple):
    """``tokens`` has each token's bytes, ``merges`` every pair that makes one, and ``pattern`` splits a text."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str


def load_vocabulary(ranks_path: str) -> Vocabulary:
    """Read a ``.tiktoken`` file, which has a token in base64 and its rank on each line."""
    lines = Path(ranks_path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_path} lacks a token for some byte")
    halves = (
        (token[:cut], token[cut:], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
    )
    merges = [
        (ranks[left], ranks[right], rank)
        for left, right, rank in halves
        if left in ranks and right in ranks
    ]
    return Vocabulary(
        pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}),
        pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "rank"],
        ),
        _explicit_split_pattern(),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, as tiktoken encodes ``text`` when special strings are ordinary text.

    A null or empty text has no ids. Each row is encoded by itself, whatever its id, and nothing is
    shuffled; a column named ``token_ids`` is replaced.
    """
    return docs.withColumn(
        "token_ids", _apply_codec(vocabulary, Codec.encode, "array<int>", utf8())
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for. Null gives none; an unknown id is an error."""
    token_ids = col("token_ids").cast("array<int>")
    decoded = _apply_codec(
        vocabulary, lambda codec, ids: [codec.decode(ids)], "binary", token_ids
    )
    return rows.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encode`` and ``decode`` in one pass, to check tokens as they are made.

    Adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers, and ``decoded``.
    """

    def both(codec: Codec, texts: pa.Array) -> Iterator[pa.Array]:
        for ids in codec.encode(texts):
            packed = to_binary_column(
                ids.flatten().to_numpy().astype("<u4"), get_list_lengths(ids)
            )
            yield pa.StructArray.from_arrays(
                [packed, codec.decode(ids)], ["packed_ids", "decoded"]
            )

    return with_struct_fields(
        docs,
        _apply_codec(vocabulary, both, "packed_ids binary, decoded binary", utf8()),
    )


class Codec:
    """The database of one task, holding the vocabulary and the merge table."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokens = vocabulary.tokens
        self._split = re.compile(vocabulary.pattern).findall
        self._byte_tokens = self._look_up(
            pa.array(bytes([byte]) for byte in range(256))
        )
        self._database = duckdb.connect(config=_DUCKDB_CONFIG)
        self._database.from_arrow(vocabulary.tokens).create("vocabulary")
        self._database.from_arrow(vocabulary.merges).create("merges")

    def close(self) -> None:
        """Free the database."""
        self._database.close()

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of each UTF-8 text, for a few texts at a time. Each distinct piece of a slab is merged once."""
        for slab in slice_by_bytes(texts, SLAB_BYTES):
            distinct, codes, counts = split_into_pieces(texts[slab])
            parts = [
                self._encode_pieces(distinct[some])
                for some in slice_by_bytes(distinct, _ROWS_PER_QUERY)
            ]
            known = pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()
            bounds = counts_to_offsets(counts)
            for some in slice_by_bytes(texts[slab], 2 * _ROWS_PER_QUERY):
                ids = known.take(codes[bounds[some.start] : bounds[some.stop]])
                yield to_list_column(
                    ids.flatten(), sum_per_row(get_list_lengths(ids), counts[some])
                )

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids. Long lists are aggregated in runs, so no group outgrows the database."""
        tokens = ids.flatten()
        counts = get_list_lengths(ids)
        positions = (concat_ranges(0, counts) % _TOKENS_PER_RUN).astype(np.int16)
        rows = pa.table(
            {
                "run": np.cumsum(positions == 0, dtype=np.int32),
                "pos": positions,
                "token": tokens,
            }
        )
        queried = (
            rows[at : at + _ROWS_PER_QUERY]
            for at in range(0, len(rows), _ROWS_PER_QUERY)
        )
        found = [
            self._query(DECODE_SQL, "ids", some)["parts"].combine_chunks().flatten()
            for some in queried
        ]
        data, sizes = flatten_binary_column(
            pa.chunked_array(found, pa.binary()).combine_chunks()
        )
        if len(sizes) != len(tokens):
            raise ValueError("some token ids are not in the vocabulary")
        return to_binary_column(data, sum_per_row(sizes, counts))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        split = [
            self._split(piece.decode(errors="replace"))
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        tokens, counts = self._merge(
            pa.array(list(chain.from_iterable(split)), pa.binary())
        )
        return to_list_column(tokens, sum_per_row(counts, get_lengths(split)))

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words and how many each has. As in tiktoken, a word in the vocabulary is one token."""
        data, word_sizes = flatten_binary_column(words)
        known = self._look_up(words)
        sizes, word_of = self._parts(
            data, word_sizes, (known == _NO_TOKEN) & (word_sizes > MAX_SQL_WORD_BYTES)
        )
        parts = to_binary_column(data, sizes)
        whole = known[word_of]
        in_sql = (whole == _NO_TOKEN) & (sizes <= MAX_SQL_WORD_BYTES)

        rows = np.where(in_sql, sizes, 0)
        tokens = self._byte_tokens[data[np.repeat(in_sql, sizes)]]
        following = np.roll(tokens, -1)
        following[np.cumsum(sizes[in_sql]) - 1] = _NO_TOKEN
        places = {
            "word": counts_to_row_indices(rows).astype(np.int32),
            "pos": concat_ranges(0, rows).astype(np.int32),
        }
        merged = self._query(
            BPE_MERGE_SQL,
            "seeds",
            pa.table({**places, "token": tokens, "next_token": following}),
        )

        found = [
            (merged["word"], merged["token"]),
            (np.flatnonzero(whole != _NO_TOKEN), whole[whole != _NO_TOKEN]),
        ]
        for part in np.flatnonzero(~in_sql & (whole == _NO_TOKEN)):
            ids = self._long_word_encoder.encode_ordinary(parts[part].as_py().decode())
            found.append((np.full(len(ids), part), np.array(ids, np.int32)))
        owners, tokens = map(np.concatenate, zip(*found))
        return tokens[np.argsort(owners, kind="stable")], np.bincount(
            word_of[owners], minlength=len(words)
        )

    def _parts(
        self, data: np.ndarray, sizes: np.ndarray, divided: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The size and the word of each part, once the ``divided`` words are cut wherever no merge can reach across."""
        bounds = counts_to_offsets(sizes)
        inner = concat_ranges(bounds[:-1][divided] + 1, sizes[divided] - 1)
        cuts = inner[~self._joinable[data[inner - 1], data[inner]]]
        edges = np.insert(bounds, np.searchsorted(bounds, cuts), cuts)
        return np.diff(edges), np.searchsorted(bounds, edges[:-1], "right") - 1

    def _look_up(self, words: pa.Array) -> np.ndarray:
        return (
            self._tokens["token"]
            .take(pc.index_in(words, self._tokens["bytes"]))
            .fill_null(_NO_TOKEN)
            .to_numpy()
        )

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        return self._database.register(name, rows).sql(sql).to_arrow_table()

    @cached_property
    def _joinable(self) -> np.ndarray:
        """For any two bytes, whether they can follow each other inside a token or a character."""
        data, sizes = flatten_binary_column(self._tokens["bytes"].combine_chunks())
        inner = concat_ranges(counts_to_offsets(sizes)[:-1] + 1, sizes - 1)
        joinable = np.zeros((256, 256), bool)
        joinable[data[inner - 1], data[inner]] = True
        joinable[:, _CONTINUATION_BYTES] = True
        return joinable

    @cached_property
    def _long_word_encoder(self) -> tiktoken.Encoding:
        ranks = dict(
            zip(self._tokens["bytes"].to_pylist(), self._tokens["token"].to_pylist())
        )
        return tiktoken.Encoding(
            "one word", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )


def _apply_codec(
    vocabulary: Vocabulary,
    work: Callable[[Codec, pa.Array], Iterable[pa.Array]],
    result_type: str,
    values: Column,
) -> Column:
    """A column computed by ``work``, with one database for each task that has rows."""

    @arrow_udf(result_type)
    def in_database(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if (first := next(batches, None)) is not None:
            with closing(Codec(vocabulary)) as codec:
                for batch in chain([first], batches):
                    yield from work(codec, batch)

    # Marked like this, the function is not run a second time for a filter on its result.
    return in_database.asNondeterministic()(values)


@cache
def _explicit_split_pattern() -> str:
    """``SPLIT_PATTERN`` with its classes spelled out as tiktoken's engine sees them.

    Regex engines follow different Unicode versions, and would split at newly assigned letters differently.
    """
    characters = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    single_bytes = {bytes([byte]): byte for byte in range(256)}

    def members(name: str) -> str:
        matcher = tiktoken.Encoding(
            name, pat_str=name, mergeable_ranks=single_bytes, special_tokens={}
        )
        codes = np.frombuffer(
            bytes(matcher.encode_ordinary(characters)).decode().encode("utf-32-le"),
            "<u4",
        )
        starts, counts = find_runs(codes - np.arange(len(codes)))
        runs = zip(codes[starts], codes[starts + counts - 1])
        return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in runs)

    letters, numbers, spaces = map(members, (r"\p{L}", r"\p{N}", r"\s"))
    classes = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    return re.sub(
        "|".join(map(re.escape, classes)), lambda name: classes[name[0]], SPLIT_PATTERN
    )
