"""Per-task kernels for the three stages of duplicate byte window detection.

A window is identified by its start offset, and a run of windows by the range `[first, stop)`.
"""

from collections import Counter

import numpy as np
import pyarrow as pa

from steadyfit.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_words,
    flatten_strings,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    run_starts,
)
from steadyfit.llm.kernels.suffix_array import permuted_lcp, suffix_array

RUNS_SCHEMA = "piece BIGINT, first INT, stop INT, anchor BIGINT, sightings BIGINT"
REGIONS_SCHEMA = (
    "doc_id BIGINT, content BIGINT, first BIGINT, block BIGINT, is_split BOOLEAN, data BINARY,"
    " copies BIGINT"
)
MATCHES_SCHEMA = "doc_id BIGINT, content BIGINT, first BIGINT, stop BIGINT, data BINARY"


def anchor_runs(
    pieces: pa.RecordBatch, window: int, anchor_bytes: int, seed: int
) -> dict:
    """Group the windows of each piece into runs that share an anchor.

    A window's anchor is its minimizer: the substring of `anchor_bytes` with the lowest hash. Equal
    windows therefore have equal anchors. `sightings` counts the distinct anchor positions in a run.
    """
    data, offsets = flatten_strings(pieces["data"])
    if len(data) < window:
        return dict.fromkeys(("piece", "first", "stop", "anchor", "sightings"), [])
    hashes = _hash_substrings(data, anchor_bytes, seed)
    minimizers = hashes & ~LOW_BYTE_MASKS[4] | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    stops = offsets[1:] - window + 1
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[np.concatenate([offsets, stops]).clip(0, len(minimizers))] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    sizes = np.diff(boundaries)[in_bounds]
    anchors = hashes[minimizers[starts] & LOW_BYTE_MASKS[4]]

    runs = run_starts(rows, anchors)
    first = starts[runs] - offsets[rows[runs]]
    return {
        "piece": pieces["piece"].take(rows[runs]),
        "first": first,
        "stop": first + np.add.reduceat(sizes, runs),
        "anchor": anchors[runs].view(np.int64),
        "sightings": np.diff(runs, append=len(rows)),
    }


def cut_regions(pieces: pa.RecordBatch, window: int) -> dict:
    """Extract the bytes of each piece's sorted `runs`, merging adjacent runs in the same block."""
    runs = pieces["runs"].flatten()
    first, stop, block, is_split = (
        f.to_numpy(zero_copy_only=False) for f in runs.flatten()
    )
    rows = sizes_to_parent_indices(pieces["runs"].value_lengths().to_numpy())
    group_starts = run_starts(
        rows, block, is_split, first - sizes_to_offsets(stop - first)[:-1]
    )
    n_bytes = np.add.reduceat(stop - first, group_starts) + window - 1
    rows, first = rows[group_starts], first[group_starts]
    data, offsets = flatten_strings(pieces["data"])
    columns = {
        "doc_id": pieces["doc_id"].take(rows).to_pylist(),
        "content": pieces["content"].take(rows).to_pylist(),
        "first": (pieces["first"].to_numpy()[rows] + first).tolist(),
        "block": block[group_starts].tolist(),
        "is_split": is_split[group_starts].tolist(),
        "data": [
            data[pos : pos + n].tobytes()
            for pos, n in zip(offsets[rows] + first, n_bytes)
        ],
    }
    region_counts = Counter(zip(*columns.values()))
    deduplicated = {
        name: [region[i] for region in region_counts] for i, name in enumerate(columns)
    }
    return deduplicated | {"copies": list(region_counts.values())}


def find_repeats(regions: pa.RecordBatch, window: int) -> dict:
    """Use a suffix array to find the runs of windows that occur more than once in a shard.

    A window in a split block may have a duplicate in another shard, so additional rows with `data`
    set pass one occurrence of each distinct such window downstream.
    """
    texts = regions["data"].dictionary_encode()
    text_ids = texts.indices.to_numpy()
    n_texts = len(texts.dictionary)
    data, offsets = flatten_strings(texts.dictionary)
    n_windows = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], n_windows)

    order = suffix_array(data)
    window_ids = np.empty(len(data), np.int32)
    window_ids[order] = np.cumsum(
        permuted_lcp(data, order)[order] < window, dtype=np.int32
    )
    window_ids = window_ids[starts]

    copies = np.bincount(text_ids, regions["copies"].to_numpy(), n_texts)
    is_repeated = np.bincount(window_ids, np.repeat(copies, n_windows))[window_ids] > 1
    all_rows = np.arange(len(regions))
    repeats = _runs_by_row(starts[is_repeated], offsets, all_rows, text_ids)

    split_rows = np.flatnonzero(regions["is_split"].to_numpy(zero_copy_only=False))
    split_texts, first_indices = np.unique(text_ids[split_rows], return_index=True)
    split_windows = concat_ranges(
        sizes_to_offsets(n_windows)[split_texts], n_windows[split_texts]
    )
    distinct_windows = np.sort(
        split_windows[np.unique(window_ids[split_windows], return_index=True)[1]]
    )
    forwarded = _runs_by_row(
        starts[distinct_windows], offsets, split_rows[first_indices], text_ids
    )

    forwarded_bytes = [
        data[offsets[text_ids[row]] :][first : stop + window - 1].tobytes()
        for row, first, stop in zip(*forwarded)
    ]
    rows, first, stop = (np.concatenate(parts) for parts in zip(repeats, forwarded))
    region_first = regions["first"].to_numpy()[rows]
    return {
        "doc_id": regions["doc_id"].take(rows),
        "content": regions["content"].take(rows),
        "first": region_first + first,
        "stop": region_first + stop,
        "data": [None] * len(repeats[0]) + forwarded_bytes,
    }


def _runs_by_row(
    starts: np.ndarray, offsets: np.ndarray, rows: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group sorted starts into runs, returning (row, first, stop) for each row with a run's text."""
    run_offsets = run_starts(
        starts - np.arange(len(starts)), offsets.searchsorted(starts, "right")
    )
    sizes = np.diff(run_offsets, append=len(starts))
    bounds = np.searchsorted(starts[run_offsets], offsets)
    n_runs = np.diff(bounds)[text_ids[rows]]
    runs = concat_ranges(bounds[text_ids[rows]], n_runs)
    rows = np.repeat(rows, n_runs)
    first = starts[run_offsets[runs]] - offsets[text_ids[rows]]
    return rows, first, first + sizes[runs]


def _hash_substrings(data: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hash every substring of `size` bytes by combining the hashes of its two halves."""
    width = min(size, 8)
    hashes = sliding_uint64_words(data)[: len(data) - width + 1] & LOW_BYTE_MASKS[width]
    hashes += np.uint64(seed)
    for step in _doubling_steps(width, size):
        left = hashes[:-step] * GOLDEN_RATIO_64
        left ^= left >> 29
        hashes = left * GOLDEN_RATIO_64 + hashes[step:]
    return mix64(hashes)


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the increments that grow `width` to `target_width`, at most doubling it each time."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
