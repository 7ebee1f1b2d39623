"""Similarity sketches of `size`-word shingle sets, and exact Jaccard comparison within a tile."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from steadyfit.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_lengths,
    run_starts,
)
from steadyfit.llm.kernels.graphs import find_component_labels
from steadyfit.llm.kernels.words import (
    find_words,
    hash_shingles,
    hash_words,
    shingle_columns,
)

SUMMARY_SCHEMA = "n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>"
EDGES_SCHEMA = "a BIGINT, b BIGINT"
POSTINGS_SCHEMA = "block BIGINT, entries ARRAY<BIGINT>"
OWN_COUNTS_SCHEMA = "member BIGINT, n_own BIGINT"

_ROUND_SHIFT = 52
_EMPTY_BIN = np.iinfo(np.uint64).max
_MATRIX_CELLS = 1 << 22
_MAX_POSTINGS_PER_SHINGLE = 4

MAX_BINS = 1 << (63 - _ROUND_SHIFT)


def summarise(texts: pa.Array, size: int, n_bands: int, band_rows: int) -> dict:
    """Return the size, 128-bit digest and LSH band keys of each text's shingle set."""
    shingles, sizes = _hash_shingle_sets(texts, size)
    digests = np.zeros((len(sizes), 2), np.uint64)
    hash_pairs = np.column_stack([shingles, mix64(shingles)])
    digests[sizes > 0] = np.add.reduceat(
        hash_pairs, sizes_to_offsets(sizes)[:-1][sizes > 0]
    )
    sketches = fill_sketches(shingles, sizes, n_bands * band_rows)
    bands = mix64(sketches).reshape(-1, band_rows).sum(axis=1).view(np.int64)
    return {
        "n_shingles": sizes,
        "digest": [digest.tobytes() for digest in digests],
        "bands": pa.ListArray.from_arrays(n_bands * np.arange(len(sizes) + 1), bands),
    }


def fill_sketches(elements: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the similarity sketch of Dahlgaard, Knudsen and Thorup (2017) for each set of hashes.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from
    the earliest round. Round `n_bins + j` maps all elements to bin j, so no bin stays empty. Two
    sketches match in a bin with probability equal to the Jaccard similarity, and the match count
    obeys Chernoff bounds. Later rounds cannot change a full sketch, so they are skipped.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN, np.uint64)
    offsets = sizes_to_offsets(sizes)
    unfilled = np.flatnonzero(sizes)
    next_round = 0
    while len(unfilled):
        rounds = np.arange(
            next_round,
            min(next_round + next_round // 4 + 1, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        hashed = mix64(
            elements[concat_ranges(offsets[unfilled], sizes[unfilled])]
            + (rounds + 1) * GOLDEN_RATIO_64
        )
        bins = np.where(
            rounds < n_bins, (hashed & 0xFFFFFFFF) * n_bins >> 32, rounds - n_bins
        )
        flat_indices = bins.view(np.int64) + np.repeat(
            unfilled * n_bins, sizes[unfilled]
        )
        values = rounds << _ROUND_SHIFT | hashed >> (64 - _ROUND_SHIFT)
        np.minimum.at(
            sketches.reshape(-1), flat_indices.reshape(-1), values.reshape(-1)
        )
        unfilled = unfilled[(sketches[unfilled] == _EMPTY_BIN).any(axis=1)]
        next_round += len(rounds)
    return sketches


def link_tile(tile: pa.RecordBatch, size: int, percent: int) -> dict:
    """Match texts by exact Jaccard similarity, and link each label to its component's minimum.

    Side 0 is compared with side 1, or with itself if the tile has no side 1.
    """
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == sides.max())
    rows, shingles = _assign_shingle_ids(tile["text"], size)
    sizes = np.bincount(rows, minlength=len(tile))
    n_shared = _count_shared_shingles(rows, shingles, len(tile), left, right)
    is_similar = 100 * n_shared >= percent * (
        sizes[left, None] + sizes[right] - n_shared
    )
    left_idx, right_idx = np.nonzero(is_similar & (n_shared > 0))
    labels = tile["label"].to_numpy()
    nodes, components = find_component_labels(
        labels[left[left_idx]], labels[right[right_idx]]
    )
    return {"a": nodes[components != nodes], "b": components[components != nodes]}


def list_holders(docs: pa.RecordBatch, size: int, n_blocks: int) -> dict:
    """Build (shingle, label, member) postings, partitioned into blocks by shingle hash.

    A frequent shingle keeps only a few postings, including its minimum and maximum label. That
    still shows whether labels share it, and can only lead to undercounting exclusive shingles.
    """
    shingles, sizes = _hash_shingle_sets(docs["text"], size)
    doc_columns = (
        np.repeat(docs[name].to_numpy(), sizes) for name in ("label", "member")
    )
    postings, n_postings = _group_by_shingle(
        np.column_stack([shingles.view(np.int64), *doc_columns])
    )
    ranks = concat_ranges(1, n_postings)
    postings = postings[
        (ranks < _MAX_POSTINGS_PER_SHINGLE)
        | (ranks == np.repeat(n_postings, n_postings))
    ]
    postings = postings[np.argsort(postings[:, 0] % n_blocks)]
    starts = run_starts(postings[:, 0] % n_blocks)
    packed = pa.ListArray.from_arrays(
        3 * np.append(starts, len(postings)), postings.ravel()
    )
    return {"block": postings[starts, 0] % n_blocks, "entries": packed}


def count_own(block: pa.RecordBatch) -> dict:
    """For each document in a `list_holders` block, count the shingles exclusive to its label."""
    postings, n_postings = _group_by_shingle(
        block["entries"].flatten().to_numpy().reshape(-1, 3)
    )
    offsets = sizes_to_offsets(n_postings)
    is_exclusive = np.repeat(
        postings[offsets[:-1], 1] == postings[offsets[1:] - 1, 1], n_postings
    )
    return dict(
        zip(
            ("member", "n_own"),
            np.unique(postings[is_exclusive, 2], return_counts=True),
        )
    )


def _group_by_shingle(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings sorted by shingle and label, and the posting count per shingle."""
    postings = postings[np.lexsort([postings[:, 1], postings[:, 0]])]
    return postings, run_lengths(postings[:, 0])


def _hash_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    words = find_words(pc.ascii_lower(texts))
    hashes, counts = hash_shingles(hash_words(words), words.counts, size)
    shingle_sets = [
        pd.unique(part) for part in np.split(hashes, sizes_to_offsets(counts)[1:-1])
    ]
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def _assign_shingle_ids(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text row, shingle id) pairs, sorted by shingle. Ids are collision-free."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    word_ids = tokens.flatten().filter(
        is_word
    ).dictionary_encode().indices.to_numpy() + np.int64(1)
    counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
    )
    columns, n_shingles = shingle_columns(word_ids, counts, size)
    shingles = columns[0]
    for column in columns[1:]:
        shingles = pd.factorize(shingles << 32 | column)[0]
    pairs = np.sort(shingles << 32 | sizes_to_parent_indices(n_shingles))
    pairs = pairs[run_starts(pairs)]
    return pairs & 0xFFFFFFFF, pairs >> 32


def _count_shared_shingles(
    rows: np.ndarray,
    shingles: np.ndarray,
    n_rows: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each (left, right) pair by multiplying incidence matrices."""
    doc_freqs = run_lengths(shingles)
    rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
    columns = sizes_to_parent_indices(doc_freqs[doc_freqs > 1])
    n_shared = np.zeros((len(left), len(right)), np.int64)
    width = _MATRIX_CELLS // n_rows + 1
    for batch in np.split(np.arange(len(rows)), run_starts(columns // width))[1:]:
        incidence = np.zeros((n_rows, columns[batch[-1]] % width + 1), np.float32)
        incidence[rows[batch], columns[batch] % width] = 1
        n_shared += (incidence[left] @ incidence[right].T).astype(np.int64)
    return n_shared
