"""Byte-pair encoding (BPE) merges, vectorized across words with one segment tree per word."""

from bisect import bisect_left
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from steadyfit.llm.kernels.arrays import sizes_to_offsets, concat_ranges

TOMBSTONE = -1

_NO_MERGE_RANK = (1 << 30) - 1
_POSITION_MASK = 0xFFFFFFFF
# At or below this many words, a vectorized step costs more than a scalar step per word.
_SMALL_BATCH_WORDS = 4


class Merges(NamedTuple):
    """BPE merge table: sorted pair keys (`left << 32 | right`), their ranks, and tokens by rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def in_order(cls, merges: list[tuple[int, int, int]]) -> "Merges":
        """Build from (left, right, merged) ids in rank order. Duplicates keep their last rank."""
        left, right, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = dict(zip((left << 32 | right).tolist(), range(len(merges))))
        pairs, ranks = np.array(
            [*sorted(ranks.items()), (np.iinfo(np.int64).max, _NO_MERGE_RANK)]
        ).T
        return cls(pairs.copy(), ranks.copy(), merged_ids.copy())

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `_NO_MERGE_RANK` if it has no merge rule."""
        pairs = left << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(
            self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE_RANK
        )


def merge_words(symbols: np.ndarray, sizes: np.ndarray, merges: Merges) -> np.ndarray:
    """Apply all merges to concatenated words, replacing consumed symbols with `TOMBSTONE`."""
    merged = symbols.copy()
    offsets = sizes_to_offsets(sizes)
    depths = np.frexp(sizes)[1]
    for depth in np.unique(depths[sizes > 1]).tolist():
        words = np.flatnonzero(depths == depth)
        positions = concat_ranges(offsets[words], sizes[words])
        leaves = concat_ranges(np.arange(len(words)) << depth, sizes[words])
        padded = np.full(len(words) << depth, TOMBSTONE)
        padded[leaves] = symbols[positions]
        merged[positions] = _TournamentForest(padded, depth, merges).merge_all()[leaves]
    return merged


class _TournamentForest:
    """One tournament tree per word, with `2 ** depth` leaves of which at least the last is padding.

    Each leaf packs the rank of the pair starting there with its position. Each internal node holds
    the minimum of its children, so the root identifies the word's leftmost lowest-ranked pair. A
    merge changes three leaves, and only their paths to the root are updated.
    """

    def __init__(self, symbols: np.ndarray, depth: int, merges: Merges):
        positions = np.arange(len(symbols))
        self.symbols, self.merges = symbols, merges
        self.before = np.roll(positions, 1)
        self.after = np.roll(positions, -1)
        self.levels = [self._leaves(positions)]
        for _ in range(depth):
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))

    def merge_all(self) -> np.ndarray:
        """Merge until no word has a mergeable pair, and return the symbols."""
        roots = self.levels[-1]
        words = np.arange(len(roots))
        while (
            len(words := words[roots[words] < _NO_MERGE_RANK << 32])
            > _SMALL_BATCH_WORDS
        ):
            self._merge_once_in_each(roots[words])
        for word in words.tolist():
            self._finish(word)
        return self.symbols

    def _leaves(self, pos: np.ndarray) -> np.ndarray:
        return (
            self.merges.rank_of(self.symbols[pos], self.symbols[self.after[pos]]) << 32
            | pos
        )

    def _merge_once_in_each(self, roots: np.ndarray) -> None:
        nodes = np.concatenate(
            _merge_pairs(
                roots, self.merges.products, self.symbols, self.before, self.after
            )
        )
        self.levels[0][nodes] = self._leaves(nodes)
        for children, parents in pairwise(self.levels):
            min_keys = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
            parents[nodes] = min_keys

    def _finish(self, word: int) -> None:
        pairs, ranks, merged_ids = map(memoryview, self.merges)
        symbols, prev_pos, next_pos = map(
            memoryview, (self.symbols, self.before, self.after)
        )
        levels = [memoryview(level) for level in self.levels]
        while (root := levels[-1][word]) < _NO_MERGE_RANK << 32:
            for node in _merge_pairs(root, merged_ids, symbols, prev_pos, next_pos):
                pair = symbols[node] << 32 | symbols[next_pos[node]]
                idx = bisect_left(pairs, pair)
                levels[0][node] = (
                    ranks[idx] if pairs[idx] == pair else _NO_MERGE_RANK
                ) << 32 | node
                for children, parents in pairwise(levels):
                    min_key = min(children[node], children[node ^ 1])
                    node >>= 1
                    if parents[node] == min_key:
                        break
                    parents[node] = min_key


def _merge_pairs(roots, merged_ids, symbols, prev_pos, next_pos) -> tuple:
    """Merge the pair encoded in each root (scalar or array) and return the changed positions."""
    left = roots & _POSITION_MASK
    right = next_pos[left]
    symbols[left], symbols[right] = merged_ids[roots >> 32], TOMBSTONE
    next_pos[left] = next_pos[right]
    prev_pos[next_pos[left]] = left
    return prev_pos[left], right, left
