"""Vectorized word tokenization and shingling. Words are separated by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from steadyfit.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_words,
    flatten_strings,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)


class Words(NamedTuple):
    """The start offset and size of each word in `data`, and the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def find_words(texts: pa.Array) -> Words:
    """Split texts into words. The texts must not be null."""
    data, offsets = flatten_strings(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(in_word & is_boundary[1:])
    return Words(
        data,
        starts,
        inclusive_ends - starts + 1,
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each word."""
    n_limbs = (words.sizes + 7) // 8
    limb_offsets = 8 * concat_ranges(0, n_limbs)
    limbs = sliding_uint64_words(words.data)[
        np.repeat(words.starts, n_limbs) + limb_offsets
    ]
    remaining = np.repeat(words.sizes, n_limbs) - limb_offsets
    limbs &= LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    limb_hashes = mix64(mix64(limbs) + remaining.view(np.uint64) * GOLDEN_RATIO_64)
    return np.add.reduceat(limb_hashes, sizes_to_offsets(n_limbs)[:-1])


def shingle_columns(
    values: np.ndarray, word_counts: np.ndarray, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the `size`-word shingles as one column per position, and the shingle count per text.

    A text with fewer words yields one zero-padded shingle. A text with no words yields none.
    """
    offsets = sizes_to_offsets(word_counts + size)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[concat_ranges(offsets[:-1], word_counts)] = values
    n_shingles = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    shingle_starts = concat_ranges(offsets[:-1], n_shingles)
    return [padded[pos:][shingle_starts] for pos in range(size)], n_shingles


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle from `shingle_columns`, and the count per text."""
    columns, n_shingles = shingle_columns(word_hashes, word_counts, size)
    combined = np.uint64(size)
    for column in columns:
        combined = mix64(column + combined)
    return combined, n_shingles
