"""Top-k inner product search within a tile of integer vectors, with coarse-to-fine pruning.

Split two vectors into segments of n components. Their squared distance is at least the sum over the
segments of `n * ((mean - mean') ** 2 + (std - std') ** 2)`. Since the norms are known, this bounds
the inner product from above by the sum of `n * (mean * mean' + std * std')`.
Finer segments cost more but give tighter bounds. The finest are single components, which equal
their means and have zero std, so that bound differs from the integer score only by rounding error.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from steadyfit.llm.kernels.arrays import (
    sizes_to_parent_indices,
    concat_ranges,
    run_lengths,
    run_starts,
)

HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"

_INT64_INFO = np.iinfo(np.int64)
# Relative to the product of the two norms; well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 256
_MAX_CANDIDATE_BATCH_SIZE = 2048
_COMPONENTS_PER_BATCH = 1 << 20


class _VectorTile(NamedTuple):
    """A tile's vectors with their ids, norms and segment statistics, from coarse to fine."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    levels: list[np.ndarray]


def search_tile(tile: pa.RecordBatch, k: int) -> dict:
    """Return the top `k` candidates for each query, excluding those with the query's id."""
    is_query = np.array(tile["is_query"])
    ids = tile["vec_id"].to_numpy()
    vectors = _as_matrix(tile["vector"])
    levels = [*segment_statistics(vectors), vectors]
    rows = _VectorTile(ids, vectors, np.linalg.norm(vectors, axis=1), levels)
    queries = np.flatnonzero(is_query)
    candidates = _prune_duplicate_candidates(rows, np.flatnonzero(~is_query), k)
    warmup_splits = k << np.arange((_MAX_CANDIDATE_BATCH_SIZE // k).bit_length())
    candidate_batches = np.split(
        candidates,
        [
            *warmup_splits,
            *range(
                _MAX_CANDIDATE_BATCH_SIZE, len(candidates), _MAX_CANDIDATE_BATCH_SIZE
            ),
        ],
    )
    query_batches = np.array_split(queries, len(queries) // _QUERY_BATCH_SIZE + 1)
    query_rows, hit_ids, scores = np.hstack(
        [_search_top_k(rows, batch, candidate_batches, k) for batch in query_batches]
    )
    return {"query_id": ids[query_rows], "vec_id": hit_ids, "score": scores}


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return scaled means and stds for 2, 8, 32, ... segments; their dot products are upper bounds."""
    levels, n_segments = [], 2
    while 2 * n_segments <= vectors.shape[1]:
        size = -(-vectors.shape[1] // n_segments)
        padded = np.pad(vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % size)])
        segments = padded.reshape(len(vectors), -1, size)
        levels.append(
            np.sqrt(size) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
        n_segments *= 4
    return levels


def _prune_duplicate_candidates(
    rows: _VectorTile, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Keep the `k + 1` lowest ids per distinct vector, since the rest always lose the tie-break."""
    vector_bytes = pa.array(
        [vector.tobytes() for vector in rows.vectors[candidates]], pa.binary()
    )
    codes = vector_bytes.dictionary_encode().indices.to_numpy()
    ids = rows.ids[candidates]
    order = np.lexsort((ids, codes))
    codes, ids = codes[order], ids[order]
    id_ranks = concat_ranges(0, run_lengths(codes[run_starts(codes, ids)]))
    return candidates[order[np.repeat(id_ranks <= k, run_lengths(codes, ids))]]


def _search_top_k(
    rows: _VectorTile, queries: np.ndarray, candidate_batches: list[np.ndarray], k: int
) -> np.ndarray:
    """Return the top hits as (query row, candidate id, score), raising thresholds per batch."""
    hits = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(rows.ids), -np.inf)
    for batch in candidate_batches:
        query_rows, candidate_rows = _prune_by_bounds(
            rows, queries, batch, thresholds[queries]
        )
        hits = np.hstack(
            [
                hits,
                [
                    query_rows,
                    rows.ids[candidate_rows],
                    _exact(rows, query_rows, candidate_rows),
                ],
            ]
        )
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        ranks = concat_ranges(1, run_lengths(hits[0]))
        kth_hits = hits[:, (ranks == k) & (hits[2] > _INT64_INFO.min)]
        thresholds[kth_hits[0]], hits = kth_hits[2], hits[:, ranks <= k]
    return hits


def _prune_by_bounds(
    rows: _VectorTile, queries: np.ndarray, candidates: np.ndarray, to_beat: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) pairs whose upper bound reaches `to_beat` at every level."""
    is_viable = rows.ids[queries, None] != rows.ids[candidates]
    thresholds = to_beat - _BOUND_TOLERANCE * rows.lengths[queries] * rows.lengths[
        candidates
    ].max(initial=0)
    for statistics in rows.levels:
        is_viable &= (
            _compute_upper_bounds(statistics, queries, candidates)
            >= thresholds[:, None]
        )
        query_mask = is_viable.any(axis=1)
        candidate_mask = is_viable.any(axis=0)
        queries = queries[query_mask]
        thresholds = thresholds[query_mask]
        candidates = candidates[candidate_mask]
        is_viable = is_viable[query_mask].compress(candidate_mask, axis=1)
    query_idx, candidate_idx = np.nonzero(is_viable)
    return queries[query_idx], candidates[candidate_idx]


def _compute_upper_bounds(
    statistics: np.ndarray, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute one level's bound per query and candidate, in float64 to avoid integer overflow."""
    return np.matmul(statistics[queries], statistics[candidates].T, dtype=float)


def _exact(rows: _VectorTile, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of each pair of rows, clamped to the int64 range."""
    vectors = rows.vectors
    scores = np.empty(len(left), np.int64)
    batch_size = _COMPONENTS_PER_BATCH // max(vectors.shape[1], 1) + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    for pair in np.flatnonzero(
        rows.lengths[left] * rows.lengths[right] > _INT64_INFO.max / 2
    ):
        score = vectors[left[pair]].astype(object) @ vectors[right[pair]].astype(object)
        scores[pair] = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
    return scores


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[sizes_to_parent_indices(sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
