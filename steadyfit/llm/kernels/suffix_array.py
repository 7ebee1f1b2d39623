"""Suffix arrays by induced sorting (SA-IS), and permuted longest common prefix (PLCP) arrays.

SA-IS follows Nong, Zhang and Chan (2009); PLCP follows Karkkainen, Manzini and Puglisi (2009).
A suffix is *S-type* if it is smaller than the one starting a symbol later, and *L-type* if larger.
An S-type suffix after an L-type one is *leftmost S-type* (LMS). LMS order induces the full order.
"""

import numpy as np

from steadyfit.llm.kernels.arrays import (
    sliding_uint64_words,
    sizes_to_offsets,
    concat_ranges,
)

_CHUNK_BITS = 14
_CHUNK_SIZE = 1 << _CHUNK_BITS
_MIN_CHUNK_SIZE = 32
_SINGLE_STEPS = 256
_WORDS_PER_BATCH = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of non-negative integers."""
    if len(symbols) == 0:
        return np.zeros(0, np.int32)
    terminated = np.append(symbols.astype(np.int32) + 1, np.int32(0))
    return _sort_suffixes(terminated)[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in the suffix array.

    Bytes are compared only for irreducible values, which do not follow from the previous position.
    """
    n = len(data)
    predecessor = np.empty(n, np.int32)
    predecessor[order] = np.append(n, order[:-1])
    terminated = np.append(data.astype(np.int16), np.int16(-1))
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == terminated[predecessor[:-1]]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(n, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    is_increasing = text[changes] < text[changes + 1]
    is_s_type = np.append(np.repeat(is_increasing, np.diff(changes, prepend=-1)), True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)

    by_first_symbol = np.sort(
        text[lms_starts].astype(np.int64) << 32 | lms_starts
    ).astype(np.int32)
    initial_order = _induced_sort(text, is_s_type, by_first_symbol)
    order = np.cumsum(is_lms, dtype=np.int32)[initial_order[is_lms[initial_order]]] - 1
    ranks = _rank_lms_substrings(text, lms_starts, order)
    if ranks[order[-1]] + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return _induced_sort(text, is_s_type, lms_starts[order])


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the sorted LMS substrings; equal substrings share a rank."""
    starts = lms_starts[order]
    sizes = np.diff(lms_starts, append=len(text) - 1)[order] + 1
    differs = sizes[1:] != sizes[:-1]
    same_size = np.flatnonzero(~differs)
    left_idx = concat_ranges(starts[same_size], sizes[same_size])
    right_idx = left_idx + np.repeat(
        starts[same_size + 1] - starts[same_size], sizes[same_size]
    )
    mismatch = text[left_idx] != text[right_idx]
    differs[same_size] = np.logical_or.reduceat(
        mismatch, sizes_to_offsets(sizes[same_size])[:-1]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = sizes_to_offsets(differs)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the ordered LMS suffixes in `seeds`.

    Suffixes are bucketed by first symbol. An ascending scan fills the bucket heads with L-type
    suffixes, and a descending scan then fills the bucket tails with S-type suffixes.
    """
    n = len(text)
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    seed_buckets = text[seeds]
    seed_offsets = ends - np.cumsum(np.bincount(seed_buckets, minlength=len(sizes)))
    ascending = np.zeros(n, np.int32)
    ascending[
        concat_ranges(ends - sizes, np.bincount(text[~is_s_type], minlength=len(sizes)))
    ] = -1
    ascending[np.arange(len(seeds)) + seed_offsets[seed_buckets]] = seeds

    no_bucket = np.int32(-1)
    _scan(
        ascending,
        ends - sizes,
        np.append(no_bucket, np.where(is_s_type, no_bucket, text)[:-1]),
    )
    descending = ascending[::-1].copy()
    descending[
        concat_ranges(n - ends, np.bincount(text[is_s_type], minlength=len(sizes)))
    ] = -1
    descending[-1] = n - 1
    _scan(
        descending,
        n - ends,
        np.append(no_bucket, np.where(is_s_type, text, no_bucket)[:-1]),
    )
    return descending[::-1]


def _scan(slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray) -> None:
    """Scan the slots in order, and insert each suffix's predecessor at the head of its bucket.

    Unfilled slots hold -1. All slots before the first -1 are final, so that chunk is vectorized.
    In a run of one repeated symbol each slot fills the next, so a scalar loop is faster.
    """
    chunk_indices = np.arange(_CHUNK_SIZE)
    slots_view = memoryview(slots)
    heads_view = memoryview(heads)
    buckets_view = memoryview(prev_buckets)
    cursor = 0
    while cursor < len(slots):
        chunk = slots[cursor : cursor + _CHUNK_SIZE]
        min_idx = chunk.argmin()
        if chunk[min_idx] < 0:
            chunk = chunk[:min_idx]
        if len(chunk) < _MIN_CHUNK_SIZE:
            for start in slots_view[cursor : cursor + _SINGLE_STEPS]:
                if (bucket := buckets_view[start]) >= 0:
                    slots_view[heads_view[bucket]] = start - 1
                    heads_view[bucket] += 1
            cursor += _SINGLE_STEPS
            continue
        cursor += len(chunk)
        sort_keys = prev_buckets.take(chunk).astype(np.int64) << _CHUNK_BITS
        sort_keys |= chunk_indices[: len(chunk)]
        sort_keys = np.sort(sort_keys[sort_keys >= 0])
        buckets = sort_keys >> _CHUNK_BITS
        indices = chunk_indices[: len(sort_keys)]
        bucket_starts = indices.copy()
        bucket_starts[1:] *= buckets[1:] != buckets[:-1]
        targets = heads.take(buckets) + indices - np.maximum.accumulate(bucket_starts)
        slots[targets] = chunk.take(sort_keys & (_CHUNK_SIZE - 1)) - 1
        np.add.at(heads, buckets, 1)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's LCP length in bytes, comparing 64-bit words in doubling strides."""
    words, n = sliding_uint64_words(data), len(data)
    limit = n - np.maximum(left, right)
    lcp = np.zeros(len(left), np.int64)
    pending, stride = np.arange(len(left)), 1
    while len(pending):
        offsets = lcp[pending, None] + 8 * np.arange(stride)
        left_words, right_words = (
            words[np.minimum(side[pending, None] + offsets, n)]
            for side in (left, right)
        )
        mismatch_idx = (left_words != right_words).argmax(axis=1)
        diff_bits = (left_words ^ right_words)[np.arange(len(pending)), mismatch_idx]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[pending] += np.where(
            diff_bits == 0, 8 * stride, 8 * mismatch_idx + equal_bits // 8
        )
        pending = pending[(diff_bits == 0) & (lcp[pending] < limit[pending])]
        stride = min(2 * stride, _WORDS_PER_BATCH // max(len(pending), 1) + 1)
    return np.minimum(lcp, limit)
