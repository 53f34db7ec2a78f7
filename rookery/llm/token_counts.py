"""Exact token counts that run merges only for pre-tokens not proven to be one token."""

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from rookery.llm.arrays import (
    counts_to_offsets,
    flatten_binary_column,
    get_lengths,
    get_list_lengths,
    sum_per_row,
    slice_by_bytes,
)
from rookery.llm.frames import utf8
from rookery.llm.pieces import SLAB_BYTES, Pieces, split_into_pieces

# Texts are cut, and distinct pieces counted, in portions of these sizes: both take many times their size in memory.
_TEXT_CHUNK_BYTES = 2 * 2**20
_PIECE_CHUNK_BYTES = 2**17

# How a byte-level vocabulary writes each byte: a visible one as itself, the others in turn from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

# Text of ASCII and of Latin or Cyrillic letters splits alike by any version of Unicode, so its bytes suffice.
_PLAIN_LETTER = (
    r"[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc9\xd0\xd1][\x80-\xbf]"
)
_PLAIN_WORD = rf"^ ?(?:{_PLAIN_LETTER})+$"
_PLAIN_TEXT = rf"^(?:[\x00-\x7f]|{_PLAIN_LETTER})+$"
_PLAIN_SPLIT = re.compile(
    rb"'(?:[stmd]|re|ve|ll)| ?[A-Za-z\x80-\xff]+| ?\d+| ?[^\s\dA-Za-z\x80-\xff]+|\s+(?!\S)|\s+"
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``: as many as the ``tokenizers`` library makes of ``text`` with a byte-level BPE file.

    Nothing is added, padded or truncated, and a special string inside a text counts as its one token.
    A null or empty text has 0. Each row is counted by itself, whatever its id, and nothing is shuffled;
    a column named ``n_tokens`` is replaced. The file is read where the job starts and sent with the tasks.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    _require_byte_level(json.loads(definition))
    whole = find_single_token_strings(Tokenizer.from_str(definition))

    @arrow_udf("long")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = iter(batches)
        if (first := next(batches, None)) is not None:
            yield from map(
                pa.array,
                TokenCounter(definition, whole).count_batches(chain([first], batches)),
            )

    # Marked like this, the function is not run a second time for a filter on its result.
    return docs.withColumn("n_tokens", token_counts.asNondeterministic()(utf8()))


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that the merges turn into one token when they stand alone.

    Being in the vocabulary is not enough: an earlier merge can take a string down another path.
    """
    model = tokenizer.model
    return frozenset(
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(model.tokenize(entry)) == 1
    )


class TokenCounter:
    """Counts for the texts of one task."""

    def __init__(self, definition: str, whole: frozenset[str]) -> None:
        tokenizer = Tokenizer.from_str(definition)
        added = sorted(
            (
                token.content.encode()
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
            key=len,
        )
        self._added = "|".join(
            "".join(f"\\x{byte:02x}" for byte in token) for token in reversed(added)
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = whole

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each UTF-8 text."""
        return np.concatenate([np.zeros(0, np.int64), *self.count_batches([texts])])

    def count_batches(self, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """``count`` for a stream of texts, a slab at a time. Of a slab, only the codes of its pieces are held."""
        portions, held = [], 0
        for texts in (
            batch[portion]
            for batch in batches
            for portion in slice_by_bytes(batch, _TEXT_CHUNK_BYTES)
        ):
            portions.append(self._cut(texts))
            held += texts.nbytes
            if held >= SLAB_BYTES:
                yield from self._count_portions(portions)
                portions, held = [], 0
        if portions:
            yield from self._count_portions(portions)
        # The worker outlives the task, and would keep what Arrow has freed while other workers need it.
        portions.clear()
        pa.default_memory_pool().release_unused()

    def _cut(self, texts: pa.Array) -> tuple[Pieces, np.ndarray]:
        """The pieces of the parts that special strings divide the texts into, and how many parts each text has."""
        if not self._added:
            return split_into_pieces(texts), np.ones(len(texts), np.int64)
        parts = pc.split_pattern_regex(texts, self._added)
        return split_into_pieces(parts.flatten()), get_list_lengths(parts)

    def _count_portions(
        self, portions: list[tuple[Pieces, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        listed = [pieces.distinct for pieces, _ in portions]
        merged = pa.concat_arrays(listed).dictionary_encode()
        counted = [
            self._count_pieces(merged.dictionary[some])
            for some in slice_by_bytes(merged.dictionary, _PIECE_CHUNK_BYTES)
        ]
        per_piece = np.concatenate([np.zeros(0, np.int32), *counted])[
            merged.indices.to_numpy()
        ]
        for start, (pieces, parts) in zip(
            counts_to_offsets(get_lengths(listed)), portions
        ):
            yield sum_per_row(
                sum_per_row(per_piece[start:][pieces.codes], pieces.counts) + 1, parts
            ) - 1

    def _count_pieces(self, pieces: pa.Array) -> np.ndarray:
        is_word, is_plain = (
            np.array(pc.match_substring_regex(pieces, form))
            for form in (_PLAIN_WORD, _PLAIN_TEXT)
        )
        counts = np.empty(len(pieces), np.int32)
        is_phrase = is_plain & ~is_word
        counts[is_word] = self._count_pre_tokens(
            _to_byte_level_strings(pieces.filter(is_word))
        )

        split = [
            _PLAIN_SPLIT.findall(piece) for piece in np.array(pieces.filter(is_phrase))
        ]
        pre_tokens = _to_byte_level_strings(
            pa.array(list(chain.from_iterable(split)), pa.binary())
        )
        counts[is_phrase] = sum_per_row(
            self._count_pre_tokens(pre_tokens), get_lengths(split)
        )

        split = [
            self._pre_tokenize(piece.decode(errors="replace"))
            for piece in np.array(pieces.filter(~is_plain))
        ]
        pre_tokens = (pre_token for pre_token, _ in chain.from_iterable(split))
        counts[~is_plain] = sum_per_row(
            self._count_pre_tokens(pre_tokens), get_lengths(split)
        )
        return counts

    def _count_pre_tokens(self, pre_tokens: Iterable[str]) -> np.ndarray:
        whole, merge = self._whole, self._merge
        return np.array(
            [
                1 if pre_token in whole else len(merge(pre_token))
                for pre_token in pre_tokens
            ],
            np.int32,
        )


def _to_byte_level_strings(pre_tokens: pa.Array) -> list[str]:
    data, lengths = flatten_binary_column(pre_tokens)
    marks, _ = codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)
    return [
        marks[start:stop]
        for start, stop in pairwise(counts_to_offsets(lengths).tolist())
    ]


def _require_byte_level(definition: dict) -> None:
    """Refuse a tokenizer under which the pieces of a text would not tokenize independently."""
    splitter = definition["pre_tokenizer"] or {}
    plain_split = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    strips = any(
        token[flag]
        for token in definition["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not plain_split
        or splitter["add_prefix_space"]
        or definition["normalizer"]
        or strips
    ):
        raise ValueError(
            "only byte-level tokenizers that neither normalize, prefix nor strip text can be counted"
        )
