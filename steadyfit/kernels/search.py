"""Candidate model search over one pool: all points of a small group, or a sample of a large one.

A group of a hundred points produces thousands of candidates, so they are generated and pruned in
the task that holds the points. Pruning never drops the best model under Spark's final ranking.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, pairwise
from math import comb

import numpy as np

from steadyfit.kernels.batches import (
    Fields,
    stack_fields,
    select_rows,
    sort_valid_points,
)
from steadyfit.kernels.bounds import (
    MIN_DISTANCES_FOR_BOUNDS,
    loss_bounds,
    may_beat_or_tie,
)
from steadyfit.kernels.draws import (
    PoolTooSmallError,
    Population,
    SamplesTooRareError,
    draw_by_level,
    draw_plainly,
    finalize_sweep,
    build_level_population,
    get_sample_points,
    count_enumeration_runs,
    generate_sweep_proposals,
    filter_valid_samples,
)
from steadyfit.kernels.losses import compute_distances, compute_model_metrics
from steadyfit.kernels.shapes import Shape

NEEDS_LARGER_POOL, NEEDS_SWEEP = 0, -1

# Scores are quantised to this many steps per unit so that floating-point noise does not break ties.
SCORE_SCALE = 1e9


@dataclass(frozen=True)
class SequentialFitConfig:
    """Maximum models to fit sequentially per group, and the support each needs to continue."""

    n_models: int
    min_inliers: int = 0
    min_share: float = 0.0

    def accepts(self, n_inliers, n_points):
        """Check inlier thresholds on scalars or columns. `n_points` is the initial group size."""
        return (n_inliers >= self.min_inliers) & (
            n_inliers / n_points >= self.min_share
        )


def enumerate_samples(shape: Shape, n_draws: int) -> np.ndarray:
    """Enumerate all samples for the largest group size that has at most `n_draws` of them.

    The samples for any smaller group form a prefix of the result.
    """
    sample_size = shape.sample_size
    n_points = next(n for n in count(sample_size) if comb(n + 1, sample_size) > n_draws)
    return np.array(sorted(combinations(range(n_points), sample_size), key=max)).T


class _PointPool:
    """The valid points of a packed row, together with the row's random seed."""

    def __init__(self, row: dict, shape: Shape):
        self.shape = shape
        self.n_rows = len(row["points"]["x"])
        self.seed = row["seed"]
        self.points = sort_valid_points(row["points"], shape.coordinates)
        self.coords = stack_fields(self.points, shape.coordinates)
        self.size = self.coords.shape[1]

    def draw(self, n_draws: int) -> np.ndarray:
        """Draw valid samples. A sampled pool without levels returns none if too many are invalid."""
        shape = self.shape
        coords = self.coords
        rng = np.random.default_rng(self.seed)
        if self.size < shape.sample_size:
            return np.empty((shape.sample_size, 0), dtype=int)
        if "population" in self.points:
            level_sampler = partial(draw_by_level, sweep_seed=None)
            sampler = level_sampler if "level" in self.points else draw_plainly
            return sampler(shape, coords, self._sampled_population(), n_draws, rng)
        tie_breakers = self.points["lot"]
        sort_keys = self.points["ticket"]
        samples = draw_plainly(
            shape, coords, Population([np.argsort(sort_keys)]), n_draws, rng
        )
        if samples.size:
            return samples
        # Reseed the generator to match the behaviour of a large group's second pool.
        rng = np.random.default_rng(self.seed)
        population = build_level_population(shape, coords, tie_breakers).by_ticket(
            sort_keys
        )
        return draw_by_level(shape, coords, population, n_draws, rng, self.seed)

    def _sampled_population(self) -> Population:
        rows = [np.argsort(self.points["slot"], kind="stable")]
        if "level" in self.points:
            level = self.points["level"][rows[0]]
            rows = [rows[0][level == j] for j in range(self.shape.sample_size)]
        return Population(
            rows,
            [self.points["population"][level_rows[:1]].sum() for level_rows in rows],
        )

    def try_all_or_draw(self, n_draws: int, subsets: np.ndarray) -> np.ndarray:
        """Return all valid samples if there are at most `n_draws` subsets, else draw `n_draws`.

        Within each pair, the lower `point_id` comes first.
        """
        n_subsets = comb(self.size, self.shape.sample_size)
        if n_subsets > n_draws:
            samples = self.draw(n_draws)
        else:
            samples = filter_valid_samples(
                self.shape, self.coords, subsets[:, :n_subsets]
            )
        if "point_id" in self.points and self.shape.sample_size == 2:
            first_ids, second_ids = self.points["point_id"][samples]
            samples = np.where(first_ids > second_ids, samples[::-1], samples)
        return samples

    def solve(self, samples: np.ndarray) -> np.ndarray:
        return (
            np.array(self.shape.solve(*get_sample_points(samples, self.coords))) + 0.0
        )

    def describe(
        self, samples: np.ndarray, models: np.ndarray, indices: np.ndarray
    ) -> Fields:
        """Return `slot`, the parameters, `point_id_1` and so on for the candidates at `indices`."""
        fields = {
            "slot": indices + 1,
            **dict(zip(self.shape.parameters, models[:, indices])),
        }
        if "point_id" in self.points:
            point_ids = self.points["point_id"][samples[:, indices]]
            fields |= {
                f"point_id_{j}": column for j, column in enumerate(point_ids, start=1)
            }
        return fields

    def losses(
        self, models: np.ndarray, cutoff: float, threshold_fn: Callable = np.min
    ) -> np.ndarray:
        """Compute each model's loss, or infinity if the model is pruned.

        `threshold_fn` maps the upper bounds on the losses to the loss a model must be able to reach.
        """
        selected = slice(None)
        if models.shape[1] * self.size > MIN_DISTANCES_FOR_BOUNDS:
            lower, upper = loss_bounds(self.shape, models, self.coords, cutoff)
            selected = may_beat_or_tie(lower, threshold_fn(upper))
        metrics = compute_model_metrics(
            self.shape, models[:, selected], self.coords, cutoff
        )
        losses = np.full(models.shape[1], np.inf)
        losses[selected] = metrics["loss"] + metrics["loss_rest"]
        return losses

    def inliers(self, candidates: Fields, cutoff: float) -> np.ndarray:
        """Return the inlier mask, with one row per candidate and one column per point."""
        return (
            compute_distances(
                self.shape, stack_fields(candidates, self.shape.parameters), self.coords
            )
            < cutoff
        )

    def with_counts(self, candidates: Fields, cutoff: float) -> dict:
        n_inliers = self.inliers(candidates, cutoff).sum(axis=1)
        return {
            **candidates,
            "n_inliers": n_inliers,
            "n_rows": self.n_rows,
            "n_usable": self.size,
        }

    def best(self, n_draws: int, cutoff: float, subsets: np.ndarray) -> Fields | None:
        """Return the candidates that could rank first by ascending loss, then parameters."""
        samples = self.try_all_or_draw(n_draws, subsets)
        if not samples.size:
            return None
        models = self.solve(samples)
        loss = self.losses(models, cutoff)
        (tied_indices,) = np.nonzero(may_beat_or_tie(loss, loss.min()))
        if len(tied_indices) > 1:
            tied_indices = tied_indices[np.lexsort(models[::-1, tied_indices])]
            tied_indices = tied_indices[_running_min_indices(loss[tied_indices])]
        return {
            **self.describe(samples, models, tied_indices),
            "loss": loss[tied_indices],
        }


def _running_min_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that are strictly less than all preceding values."""
    return np.flatnonzero(
        np.append(True, values[1:] < np.minimum.accumulate(values)[:-1])
    )


def best_in_group(
    row: dict, shape: Shape, cutoff: float, n_draws: int, subsets: np.ndarray
) -> Iterator[dict]:
    """Yield the candidates for the best model of a complete group."""
    if len(row["points"]["x"]) >= shape.sample_size:
        pool = _PointPool(row, shape)
        if candidates := pool.best(n_draws, cutoff, subsets):
            yield pool.with_counts(candidates, cutoff)


def peel_group(
    row: dict,
    shape: Shape,
    cutoff: float,
    n_draws: int,
    subsets: np.ndarray,
    peeling: SequentialFitConfig,
) -> Iterator[dict]:
    """Run sequential RANSAC on a complete group: fit the best model, remove its inliers, repeat."""
    pool = _PointPool(row, shape)
    n_points = pool.size
    for model_no in range(1, peeling.n_models + 1):
        if not (candidates := pool.best(n_draws, cutoff, subsets)):
            return
        quantised_losses = np.rint(candidates["loss"] / min(cutoff, 1.0) * SCORE_SCALE)
        best_model = pool.with_counts(
            select_rows(candidates, [quantised_losses.argmin()]), cutoff
        )
        accepted = peeling.accepts(best_model["n_inliers"][0], n_points)
        yield {**best_model, "model_no": model_no, "accepted": accepted}
        if not accepted:
            return
        (is_inlier,) = pool.inliers(best_model, cutoff)
        pool = _PointPool(
            {"points": select_rows(pool.points, ~is_inlier), "seed": row["seed"]}, shape
        )


def best_of_runs_in_group(
    row: dict, shape: Shape, cutoff: float, n_draws: int, n_runs: int
) -> Iterator[dict]:
    """Yield the best candidates for each run of `n_draws` from a complete group.

    Ties go to the earliest draw.
    """
    pool = _PointPool(row, shape)
    samples = pool.draw(n_runs * n_draws)
    if not samples.size:
        return

    def compute_run_minima(values: np.ndarray) -> np.ndarray:
        return values.reshape(n_runs, n_draws).min(axis=1).repeat(n_draws)

    models = pool.solve(samples)
    loss = pool.losses(models, cutoff, compute_run_minima)
    previous_min = np.full((n_runs, n_draws), np.inf)
    np.minimum.accumulate(
        loss.reshape(n_runs, n_draws)[:, :-1], axis=1, out=previous_min[:, 1:]
    )
    (best_indices,) = np.nonzero(
        (loss < previous_min.ravel()) & may_beat_or_tie(loss, compute_run_minima(loss))
    )
    yield pool.with_counts(
        {**pool.describe(samples, models, best_indices), "loss": loss[best_indices]},
        cutoff,
    )


def improvements_in_group(
    row: dict, shape: Shape, cutoff: float, stage_ends: Sequence[int], risk: float
) -> Iterator[dict]:
    """For each stage of a complete group's draws, yield those that lower the stage's minimum loss.

    Stops early once the probability of having drawn no all-inlier sample is safely below `risk`.
    """
    pool = _PointPool(row, shape)
    all_samples = pool.draw(stage_ends[-1])
    if not all_samples.size:
        return
    losses, inlier_counts = np.empty(0), np.empty(0)
    for start, end in pairwise([0, *stage_ends]):
        samples = all_samples[:, start:end]
        models = pool.solve(samples)
        loss = pool.losses(models, cutoff, np.minimum.accumulate)
        improved_indices = _running_min_indices(loss)
        candidates = pool.with_counts(
            pool.describe(samples, models, improved_indices), cutoff
        )
        yield {
            **candidates,
            "loss": loss[improved_indices],
            "slot": candidates["slot"] + start,
        }
        losses = np.append(losses, loss[improved_indices])
        inlier_counts = np.append(inlier_counts, candidates["n_inliers"])
        inlier_fraction = (
            inlier_counts[may_beat_or_tie(losses, losses.min())].min() / pool.size
        )
        if (1 - inlier_fraction**shape.sample_size) ** end < risk * (1 - 1e-9):
            return


def draw_from_pool(
    row: dict, shape: Shape, n_draws: int, subsets: np.ndarray | None = None
) -> Iterator[dict]:
    """Yield all candidates, unscored, with their sample points as `x1`, `y1`, `x2` and so on.

    If `subsets` is given and the pool has at most `n_draws` subsets, every valid sample is used.
    If the pool is too small, yields one sentinel row with `slot` set to `NEEDS_LARGER_POOL` or
    `NEEDS_SWEEP` instead.
    """
    pool, overrides = _PointPool(row, shape), {}
    try:
        samples = (
            pool.draw(n_draws)
            if subsets is None
            else pool.try_all_or_draw(n_draws, subsets)
        )
    except (PoolTooSmallError, SamplesTooRareError) as exc:
        slot = NEEDS_LARGER_POOL if isinstance(exc, PoolTooSmallError) else NEEDS_SWEEP
        samples, overrides = np.zeros((shape.sample_size, 1), int), {"slot": [slot]}
    fields = (
        pool.describe(samples, pool.solve(samples), np.arange(samples.shape[1]))
        | overrides
    )
    for j, point in enumerate(get_sample_points(samples, pool.coords), start=1):
        fields |= {
            f"{axis}{j}": values for axis, values in zip(shape.coordinates, point)
        }
    yield fields


def propose_run(row: dict) -> Iterator[dict]:
    """Yield the proposals for one sweep `run` as `position1`, `position2` etc., indexed by `turn`."""
    run = row["run"]
    sizes = row["sizes"]["n"].tolist()
    n_random = count_enumeration_runs(sizes)
    if run < 2 * n_random:
        positions = generate_sweep_proposals(sizes, row["seed"], run)
        fields = {f"position{j}": column for j, column in enumerate(positions, start=1)}
        proposal_indices = np.arange(positions.shape[1])
        yield {
            **fields,
            "run": run,
            "turn": proposal_indices,
            "is_random": run < n_random,
        }


def draw_from_sweep(row: dict, shape: Shape, n_draws: int) -> Iterator[dict]:
    """Like `draw_from_pool`, for a sweep's valid samples. `corner` indexes each sample's points."""
    points = row["points"]
    order = np.lexsort([points["corner"], points["turn"], points["run"]])
    valid_samples = order.reshape(-1, shape.sample_size).T
    coords = stack_fields(points, shape.coordinates)
    samples = finalize_sweep(
        valid_samples, points["is_random"][valid_samples[0]].sum(), n_draws, row["seed"]
    )
    fields = dict(
        zip(
            shape.parameters,
            np.array(shape.solve(*get_sample_points(samples, coords))) + 0.0,
        )
    )
    for j, rows in enumerate(samples, start=1):
        fields |= {f"{axis}{j}": points[axis][rows] for axis in shape.coordinates}
        if "point_id" in points:
            fields[f"point_id_{j}"] = points["point_id"][rows]
    yield {**fields, "slot": np.arange(samples.shape[1]) + 1}


def median_line_in_group(
    row: dict, shape: Shape, n_draws: int, subsets: np.ndarray
) -> Iterator[dict]:
    """Fit a Theil-Sen line to a complete group: median pairwise slope, then median intercept."""
    pool = _PointPool(row, shape)
    slopes, _ = pool.solve(pool.try_all_or_draw(n_draws, subsets))
    if len(slopes):
        a, (x, y) = np.median(slopes), pool.coords
        yield {"n_usable": pool.size, "a": a, "b": np.median(y - a * x)}
