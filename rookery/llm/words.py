"""Vectorized 64-bit hashing of words and word shingles over batches of texts.

Texts are tokenized on ASCII whitespace, and only ASCII letters are lowercased.
"""

import numpy as np
import xxhash

from rookery.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    eight_grams,
    get_lengths,
    mix64,
    concat_ranges,
    sorted_unique_per_row,
)

_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)

# Words up to this length are hashed in vectorized 8-byte passes; the rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 64


def word_set(text: bytes) -> set[bytes]:
    """Return the distinct lowercased words in a text."""
    return set(text.lower().split())


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in input order and the word count of each text."""
    data = b" ".join([b"", *texts, b" " * 7]).translate(_NORMALIZATION_TABLE)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != ord(" "))) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    grams = eight_grams(data)

    hashes = mix64(
        (lengths.view(np.uint64) * GOLDEN_RATIO_64)
        ^ (grams[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                grams[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
        )
        pending = pending[bytes_left > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes, np.diff(
        np.searchsorted(starts, counts_to_offsets(get_lengths(texts) + 1))
    )


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes and their count per text.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    word_hashes, word_counts = hashed_words(texts)
    padded_lengths = np.maximum(word_counts, width)
    starts = counts_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum() + width - 1, np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes

    shingles = np.zeros(padded_lengths.sum(), np.uint64)
    for shift in range(width):
        shingles *= GOLDEN_RATIO_64
        shingles += padded[shift : shift + len(shingles)]
    shingle_counts = np.where(word_counts > 0, padded_lengths - width + 1, 0)
    return sorted_unique_per_row(
        mix64(shingles[concat_ranges(starts, shingle_counts)]), shingle_counts
    )
