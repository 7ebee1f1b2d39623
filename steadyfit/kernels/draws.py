"""Independent, uniform sampling of non-degenerate minimal samples.

Sampling generates positions. Each previously unseen position is mapped to the next row in order
of `ticket`, the random sort key. Only a prefix of that order is needed, so a pool holding the
first rows of a large group produces exactly the same samples as the full group.

Most samples are usually valid, so rejection sampling is enough. It stalls when nearly all rows
share one x, in which case the rows are stratified into levels. Level 0 is the most frequent site
(see `Shape.site`), the top level holds the rows that form a valid sample with the most frequent
sites, and for triples level 1 holds the rest. Sorted by level, a valid sample has its j-th point
on level j or above. Only such samples are proposed, which keeps the acceptance rate high.

Each sample is a column of row indices, which index the columns of `coords`.
"""

from itertools import pairwise
from math import factorial, prod

import numpy as np
import pandas as pd

from steadyfit.kernels.shapes import Shape

PROPOSAL_BATCH_SIZE = 1 << 17

# Proposal budget for a pool, as a multiple of the number that is usually enough.
_RETRY_FACTOR = 4


class PoolTooSmallError(Exception):
    """Raised when sampling needs more of the group's rows than the pool contains."""


class SamplesTooRareError(Exception):
    """Raised when valid samples are so rare that a large group needs a distributed search."""


class Population:
    """Rows to sample from. `rows[j]` is a prefix, by ticket, of the `sizes[j]` rows on level j."""

    def __init__(self, rows: list[np.ndarray], sizes: list[int] | None = None):
        self.rows = rows
        self.sizes = sizes or [len(level_rows) for level_rows in rows]
        self.starts = np.cumsum([0, *self.sizes])
        self._taken = [np.empty(0, dtype=int) for _ in rows]

    def by_ticket(self, sort_keys: np.ndarray) -> "Population":
        """Return a copy with the rows of each level ordered by `sort_keys`."""
        return Population(
            [rows[np.argsort(sort_keys[rows])] for rows in self.rows], self.sizes
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions to row indices. The mapping is stable across calls."""
        row_indices = np.empty_like(positions)
        for level, (start, end) in enumerate(pairwise(self.starts)):
            level_mask = (positions >= start) & (positions < end)
            seen = self._taken[level]
            codes, self._taken[level] = pd.factorize(
                np.append(seen, positions[level_mask])
            )
            if len(self._taken[level]) > len(self.rows[level]):
                raise PoolTooSmallError
            row_indices[level_mask] = self.rows[level].take(codes[len(seen) :])
        return row_indices


def pool_size(shape: Shape, count: int) -> int:
    """Return the maximum number of rows that `draw_plainly` needs for `count` samples."""
    return shape.sample_size * _max_uniform_attempts(count)


def _max_uniform_attempts(count: int) -> int:
    return count * 5 // 4 + 32


def get_sample_points(samples: np.ndarray, coords: np.ndarray) -> list[np.ndarray]:
    """Return the coordinates of the samples' first points, second points and so on."""
    return [coords.take(rows, axis=1) for rows in samples]


def filter_valid_samples(
    shape: Shape, coords: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    """Return the non-degenerate samples, i.e. those that determine a model."""
    site_coords = coords[: len(shape.site)]
    return samples.compress(
        shape.is_spread(*get_sample_points(samples, site_coords)), axis=1
    )


def draw_plainly(
    shape: Shape,
    coords: np.ndarray,
    population: Population,
    count: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw `count` valid samples by rejection sampling, or none if too many are rejected."""
    proposal_shape = shape.sample_size, _max_uniform_attempts(count)
    positions = rng.integers(sum(population.sizes), size=proposal_shape)
    samples = filter_valid_samples(shape, coords, population.rows_at(positions))
    return samples[:, : count if samples.shape[1] >= count else 0]


def build_level_population(
    shape: Shape, coords: np.ndarray, tie_breakers: np.ndarray
) -> Population:
    """Stratify a complete group into levels. Its rows must be sorted by their coordinates.

    Among equally frequent sites, the one with the lowest tie-breaker ranks first.
    """
    site_starts = np.flatnonzero(
        np.append(True, shape.is_spread(coords[:, 1:], coords[:, :-1]))
    )
    frequency_order = np.lexsort(
        [
            np.minimum.reduceat(tie_breakers, site_starts),
            -np.diff(site_starts, append=len(tie_breakers)),
        ]
    )
    anchors = [
        coords[:, [row]]
        for row in site_starts[frequency_order[: shape.sample_size - 1]]
    ]
    level = sum(
        shape.is_spread(*anchors[: j + 1], coords).astype(int)
        for j in range(len(anchors))
    )
    return Population([np.flatnonzero(level == j) for j in range(shape.sample_size)])


def draw_by_level(
    shape: Shape,
    coords: np.ndarray,
    population: Population,
    count: int,
    rng: np.random.Generator,
    sweep_seed: int | None = 0,
) -> np.ndarray:
    """Draw `count` valid samples, however rare they are, or none if none exist.

    Switches to enumerating all proposals once random proposals have cost as much as that would.
    If that takes more than a fixed multiple of `count`, restarts with a sweep over all rows.
    A sampled pool cannot be swept, so it passes `sweep_seed=None` and gets a
    `SamplesTooRareError` instead.
    """
    sample_size = shape.sample_size
    if not all(population.sizes):
        return np.empty((sample_size, 0), dtype=int)
    choice_counts = _count_choices(population.sizes)
    min_attempts = (count * 9 // 8 + 16) * factorial(sample_size)

    def get_valid_samples(offsets: np.ndarray) -> np.ndarray:
        return filter_valid_samples(
            shape,
            coords,
            population.rows_at(_increasing_positions(offsets, choice_counts)),
        )

    samples = np.empty((sample_size, 0), dtype=int)
    n_proposed = 0
    while samples.shape[1] < count and n_proposed < prod(choice_counts):
        if n_proposed >= _RETRY_FACTOR * min_attempts:
            if sweep_seed is None:
                raise SamplesTooRareError
            return _sweep(shape, coords, population, count, sweep_seed)
        n_attempts = max(min_attempts, min(n_proposed, PROPOSAL_BATCH_SIZE))
        proposals = np.array([rng.integers(n, size=n_attempts) for n in choice_counts])
        samples = np.hstack([samples, get_valid_samples(proposals)])
        n_proposed = n_proposed + n_attempts
    if samples.shape[1] < count:
        runs = range(count_enumeration_runs(population.sizes))
        enumerated = np.hstack(
            [
                get_valid_samples(_enumerate_proposals(choice_counts, run))
                for run in runs
            ]
        )
        samples = rng.choice(enumerated, count if enumerated.size else 0, axis=1)
    return rng.permuted(samples[:, :count], axis=0)


def _count_choices(sizes: list[int]) -> list[int]:
    return np.cumsum(sizes[::-1])[::-1].tolist()


def _increasing_positions(offsets: np.ndarray, choice_counts: list[int]) -> np.ndarray:
    positions = choice_counts[0] - np.array(choice_counts)[:, None] + offsets
    # Each set of rows has exactly one proposal in strictly increasing order.
    return positions.compress((positions[1:] > positions[:-1]).all(axis=0), axis=1)


def _enumerate_proposals(choice_counts: list[int], run: int) -> np.ndarray:
    start = run * PROPOSAL_BATCH_SIZE
    flat_indices = np.arange(
        start, min(start + PROPOSAL_BATCH_SIZE, prod(choice_counts))
    )
    return np.array(np.unravel_index(flat_indices, choice_counts))


def count_enumeration_runs(sizes: list[int]) -> int:
    """Return the number of runs needed to enumerate all proposals for the given level sizes."""
    return -(-prod(_count_choices(sizes)) // PROPOSAL_BATCH_SIZE)


def generate_sweep_proposals(sizes: list[int], seed: int, run: int) -> np.ndarray:
    """Generate the proposed positions for one run of a sweep.

    The first `count_enumeration_runs(sizes)` runs are random; the rest enumerate all proposals.
    """
    choice_counts = _count_choices(sizes)
    n_random = count_enumeration_runs(sizes)
    if run >= n_random:
        return _increasing_positions(
            _enumerate_proposals(choice_counts, run - n_random), choice_counts
        )
    rng = np.random.default_rng([seed, run + 1])
    return _increasing_positions(
        np.array([rng.integers(n, size=PROPOSAL_BATCH_SIZE) for n in choice_counts]),
        choice_counts,
    )


def finalize_sweep(
    valid_samples: np.ndarray, n_random: int, count: int, seed: int
) -> np.ndarray:
    """Select a sweep's random samples if there are enough, else draw from the enumerated ones."""
    rng = np.random.default_rng(seed).spawn(1)[0]
    if n_random < count:
        enumerated = valid_samples[:, n_random:]
        valid_samples = rng.choice(enumerated, count if enumerated.size else 0, axis=1)
    return rng.permuted(valid_samples[:, :count], axis=0)


def _sweep(
    shape: Shape, coords: np.ndarray, population: Population, count: int, seed: int
) -> np.ndarray:
    """Run a sweep locally. Positions are ranks by level and ticket, so runs are independent."""
    rows = np.concatenate(population.rows)
    n_runs = count_enumeration_runs(population.sizes)
    valid_batches, n_random = [], 0
    for run in range(2 * n_runs):
        valid_batches.append(
            filter_valid_samples(
                shape,
                coords,
                rows[generate_sweep_proposals(population.sizes, seed, run)],
            )
        )
        n_random += valid_batches[-1].shape[1] * (run < n_runs)
        if n_random >= count:
            break
    return finalize_sweep(np.hstack(valid_batches), n_random, count, seed)
