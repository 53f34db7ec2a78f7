"""Split texts into word-sized pieces that tokenize independently, so each distinct piece is processed only once."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rookery.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    flatten_binary_column,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex. Byte-level BPE encodes each match (pre-token) independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text split per batch. Larger batches deduplicate better, but a task needs about five times this in memory.
SLAB_BYTES = 32 * 2**20
_CHUNK_BYTES = 2**18

_IS_NON_SPACE_END_BYTE = np.ones(256, bool)
_IS_NON_SPACE_END_BYTE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = False


class Pieces(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index the ``distinct`` pieces, and ``counts`` holds the codes per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise FileNotFoundError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return str(Path(tokenizer_dir, name))


def split_into_pieces(texts: pa.Array) -> Pieces:
    """Split UTF-8 texts at boundaries that no ``SPLIT_PATTERN`` match or lookahead can cross.

    Boundaries fall between an ASCII letter and a following ASCII non-letter, and before a space that follows
    non-whitespace. A piece may still contain several pre-tokens.
    """
    data, lengths = flatten_binary_column(texts)
    text_offsets = counts_to_offsets(lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + 1]
        is_letter = (chunk | np.uint8(0x20)) - np.uint8(ord("a")) < 26
        split_after = is_letter[:-1] & ~is_letter[1:] & (chunk[1:] < 0x80)
        before_space = np.flatnonzero(~split_after & (chunk[1:] == ord(" ")))
        split_after[before_space] = _IS_NON_SPACE_END_BYTE[chunk[before_space]]
        is_boundary[start + 1 : start + len(chunk)] = split_after
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_column(data, np.diff(piece_offsets)).dictionary_encode()
    return Pieces(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(piece_offsets, text_offsets)),
    )
