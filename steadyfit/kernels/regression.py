"""Iterative estimators for groups that fit in a single task, and bootstrap resampling."""

from collections.abc import Iterator
from itertools import count
from math import sqrt, tau

import numpy as np

from steadyfit.kernels.batches import sort_valid_points
from steadyfit.kernels.losses import chunk_models

# Bounds on the mixture model's inlier fraction and inlier standard deviation.
MIN_SHARE, MAX_SHARE, MIN_SIGMA = 0.01, 0.99, 0.1

# Minimum total inlier weight needed to estimate the noise.
MIN_WEIGHT = 1e-9

# Allowed optimality gap, relative to the minimum absolute error plus the number of points.
GAP_TOLERANCE = 0.0005

# The bootstrap splits a group's sorted rows into strata of this size.
STRATUM_ROWS = 8192
MOMENTS = ("n", "x_mean", "y_mean", "sxx", "sxy", "x_min", "x_max")

# Relative tolerance within which two sums are treated as equal.
_ROUNDING_TOLERANCE = 1e-11


def refit_group(row: dict, bound: float, max_refits: int) -> Iterator[dict]:
    """Refit the row's line by least squares on inliers within `bound` until that set is stable."""
    points = sort_valid_points(row["points"], ("x", "y"))
    x = points["x"]
    y = points["y"]
    a = row["a"]
    b = row["b"]
    is_inlier = np.abs(y - (a * x + b)) < bound
    status, n_refits = "limit", 0
    while n_refits < max_refits:
        x_in, y_in = x[is_inlier], y[is_inlier]
        if not len(x_in) or x_in[0] == x_in[-1]:
            status = "stuck"
            break
        x_mean = x_in.sum() / len(x_in)
        y_mean = y_in.sum() / len(y_in)
        dx = x_in - x_mean
        a = dx @ (y_in - y_mean) / (dx @ dx)
        b = y_mean - a * x_mean
        n_refits += 1
        was_inlier = is_inlier
        is_inlier = np.abs(y - (a * x + b)) < bound
        if (was_inlier == is_inlier).all():
            status = "stable"
            break
    yield {
        "status": status,
        "n_refits": n_refits,
        "a": a,
        "b": b,
        "n_inliers": is_inlier.sum(),
    }


def mixture_of_group(
    row: dict, n_steps: int, share: float, sigma: float, min_width: float
) -> Iterator[dict]:
    """Fit a Gaussian-uniform mixture to the residuals `r` by expectation-maximisation."""
    r = np.sort(row["points"]["r"])
    squared_residuals = r * r
    width = max(r[-1] - r[0], min_width)
    for _ in range(n_steps):
        density = np.exp(squared_residuals / (-2 * sigma * sigma)) * (
            share / (sigma * sqrt(tau))
        )
        weights = density / (density + (1 - share) / width)
        total_weight = weights.sum()
        share = min(max(total_weight / len(r), MIN_SHARE), MAX_SHARE)
        if total_weight >= MIN_WEIGHT:
            sigma = max(sqrt(weights * r @ r / total_weight), MIN_SIGMA)
    yield {"n_usable": len(r), "inlier_share": share, "sigma": sigma}


def cells_per_unit(pass_no: int) -> int:
    """Return the grid resolution for a pass. It keeps increasing, which guarantees termination."""
    return 8 << pass_no // 3


def least_absolute_in_group(row: dict) -> Iterator[dict]:
    """Run all passes of `steadyfit.operators.regression.fit_least_absolute` on a complete group."""
    points = sort_valid_points(row["points"], ("x", "y"))
    x, y = points["x"], points["y"]
    if not len(x) or x[0] == x[-1]:
        return
    dx, y_scale = x - x.mean(), y.std()
    a = dx @ (y - y.mean()) / (dx @ dx)
    b = y.mean() - a * x.mean()
    x_scaled = np.arcsinh(dx / x.std())
    for resolution in map(cells_per_unit, count()):
        r = y - (a * x + b)
        cell_keys = np.rint(
            resolution * (x_scaled + 1j * np.arcsinh(r / (y_scale / 16 + 1e-4)))
        )
        _, first_indices, cell_ids, cell_counts = np.unique(cell_keys, True, True, True)
        centroids = {
            axis: values[first_indices]
            + np.bincount(cell_ids, values - values[first_indices][cell_ids])
            / cell_counts
            for axis, values in (("x", x), ("y", y))
        }
        centroid_fit = next(
            least_absolute_in_block({"points": centroids | {"copies": cell_counts}}),
            None,
        )
        error = np.abs(r).sum()
        lower_bound = centroid_fit["abs_error"] if centroid_fit else np.nan
        if not error - lower_bound > GAP_TOLERANCE * (lower_bound + len(x)):
            yield {"n_usable": len(x), "a": a, "b": b, "abs_error": error}
            return
        a = centroid_fit["a"]
        b = centroid_fit["b"]
        y_scale = lower_bound / len(x)


def least_absolute_in_block(row: dict) -> Iterator[dict]:
    """Fit a least absolute deviations line, weighting each point by `copies`.

    An optimal line passes through two points, so the line is repeatedly pivoted about one of its
    points to the best slope, a weighted median, until the error stops decreasing (Wesolowsky's
    descent).
    """
    points = sort_valid_points(row["points"], ("x", "y"))
    x, y = points["x"], points["y"]
    if not len(x) or x[0] == x[-1]:
        return
    weights = points.get("copies", np.ones(len(x)))
    pivot, best_fit = len(x) // 2, None
    while True:
        dx, dy = x - x[pivot], y - y[pivot]
        a = _weighted_median((dy / dx)[dx != 0], (weights * np.abs(dx))[dx != 0])
        residuals = dy - a * dx
        error = (weights * np.abs(residuals)).sum()
        if best_fit is not None and not error < best_fit[0] * (1 - _ROUNDING_TOLERANCE):
            break
        best_fit = error, a, y[pivot] - a * x[pivot]
        on_line = np.abs(residuals) <= 1e-12 * (np.abs(y) + np.abs(a * x) + np.abs(dy))
        pivot = _steepest_pivot(dx, weights, np.sign(residuals), on_line)
    _, a, b = best_fit
    error = (weights * np.abs(y - (a * x + b))).sum()
    yield {"n_usable": weights.sum(), "a": a, "b": b, "abs_error": error}


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cum_weights = np.cumsum(weights[order])
    return values[
        order[
            np.searchsorted(
                cum_weights, cum_weights[-1] / 2 * (1 - _ROUNDING_TOLERANCE)
            )
        ]
    ]


def _steepest_pivot(
    x: np.ndarray, weights: np.ndarray, signs: np.ndarray, on_line: np.ndarray
):
    """Return the index of the steepest-descent pivot on the line. `x` must be sorted ascending."""
    signed_weights = np.where(on_line, 0.0, weights * signs)
    gain = np.abs((signed_weights * x).sum() - signed_weights.sum() * x)
    cum_weights = np.cumsum(weights * on_line)
    cum_moments = np.cumsum(weights * on_line * x)
    cost = x * (2 * cum_weights - cum_weights[-1]) + cum_moments[-1] - 2 * cum_moments
    return np.where(on_line, gain - cost, -np.inf).argmax()


def slope_interval_in_group(
    row: dict, n_resamples: int, shares: tuple
) -> Iterator[dict]:
    """Compute a complete group's least-squares slope and its bootstrap percentile interval."""
    points = sort_valid_points(row["points"], ("x", "y"))
    n = len(points["x"])
    if not n or points["x"][0] == points["x"][-1]:
        return
    x, y = (points[axis] - points[axis].mean() for axis in ("x", "y"))
    strata = [
        _resample(x[rows], y[rows], stratum, n, row["seed"], n_resamples)
        for stratum, rows in enumerate(
            np.split(np.arange(n), range(STRATUM_ROWS, n, STRATUM_ROWS))
        )
    ]
    moments = {
        name: np.concatenate([stratum[name] for stratum in strata])
        for name in strata[0]
    }
    resample_ids = moments["resample"]
    sizes = moments["n"]
    dx, dy = (
        means - (np.bincount(resample_ids, sizes / n * means))[resample_ids]
        for means in (moments["x_mean"], moments["y_mean"])
    )
    x_min = np.full(n_resamples, np.inf)
    x_max = np.full(n_resamples, -np.inf)
    np.minimum.at(x_min, resample_ids, moments["x_min"])
    np.maximum.at(x_max, resample_ids, moments["x_max"])
    sxy = np.bincount(resample_ids, moments["sxy"] + sizes * dx * dy)
    slopes = sxy / np.bincount(resample_ids, moments["sxx"] + sizes * dx * dx)
    low, high = np.quantile(slopes[x_min < x_max], shares, method="inverted_cdf")
    yield {
        "n_points": n,
        "slope": x @ y / (x @ x),
        "slope_low": low,
        "slope_high": high,
    }


def resampled_moments(row: dict, n_resamples: int) -> Iterator[dict]:
    """Compute per-resample moments for one `stratum` of a group with `n_points` rows."""
    points = sort_valid_points(row["points"], ("x", "y"))
    stratum_args = row["stratum"], row["n_points"], row["seed"]
    yield _resample(points["x"], points["y"], *stratum_args, n_resamples)


def _resample(
    x: np.ndarray,
    y: np.ndarray,
    stratum: int,
    n_points: int,
    seed: int,
    n_resamples: int,
) -> dict:
    """Return a stratum's count, means, centred sums and x range per resample that draws from it."""
    draw_counts = _allocate_stratum_draws(stratum, n_points, seed, n_resamples)
    resample_ids = np.flatnonzero(draw_counts)
    rng = np.random.default_rng([seed, stratum])
    moments = []
    for chunk in chunk_models(len(resample_ids), len(x)):
        sizes = draw_counts[resample_ids[chunk]]
        starts, sampled_indices = sizes.cumsum() - sizes, rng.integers(
            len(x), size=sizes.sum()
        )
        dx, dy = x.take(sampled_indices), y.take(sampled_indices)
        x_range = [ufunc.reduceat(dx, starts) for ufunc in (np.minimum, np.maximum)]
        means = [np.add.reduceat(values, starts) / sizes for values in (dx, dy)]
        dx -= means[0].repeat(sizes)
        dy -= means[1].repeat(sizes)
        centred_sums = [np.add.reduceat(dx * values, starts) for values in (dx, dy)]
        moments.append([sizes, *means, *centred_sums, *x_range])
    return {"resample": resample_ids, **dict(zip(MOMENTS, np.hstack(moments)))}


def _allocate_stratum_draws(
    stratum: int, n_points: int, seed: int, n_resamples: int
) -> np.ndarray:
    """Return how many of each resample's `n_points` draws fall in the given stratum.

    The strata are bisected recursively, with a binomial split of the draws at each step. Every
    split has its own seed, so all strata compute a consistent allocation without coordination.
    """
    start = 0
    stop = -(-n_points // STRATUM_ROWS)
    draw_counts = np.full(n_resamples, n_points)
    while stop - start > 1:
        middle = (start + stop) // 2
        left_fraction = (middle - start) / (min(stop, n_points / STRATUM_ROWS) - start)
        left_counts = np.random.default_rng([seed, start, stop]).binomial(
            draw_counts, left_fraction
        )
        if stratum < middle:
            stop, draw_counts = middle, left_counts
        else:
            start = middle
            draw_counts = draw_counts - left_counts
    return draw_counts
