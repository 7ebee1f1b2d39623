"""Cheap bounds on a model's loss. They rule most models out before any is scored exactly."""

from collections.abc import Iterator, Sequence

import numpy as np

from steadyfit.kernels.batches import row_count, stack_fields, select_rows, usable
from steadyfit.kernels.losses import score_tile, chunk_models
from steadyfit.kernels.shapes import Shape

# Scores this close, in absolute or relative terms, may count as tied once they are rounded.
_TIE_MARGIN, _TIE_SHARE = 2e-6, 1e-11

# With fewer distances than this, bounding them takes longer than computing them.
MIN_DISTANCES_FOR_BOUNDS = 30_000

_SINGLE_EPS = np.finfo(np.float32).eps
_SINGLE_TINY = np.finfo(np.float32).tiny
_DOUBLE_EPS = np.finfo(np.float64).eps

# Allows for the rounding in a cell's means, relative to the size of the numbers involved.
_CELL_ROUNDING = 1e-9


def may_beat_or_tie(score, to_beat):
    """Whether a score is lower than another or may tie with it, for arrays and columns alike."""
    return score <= to_beat * (1 + _TIE_SHARE) + _TIE_MARGIN


def loss_bounds(
    shape: Shape,
    models: np.ndarray,
    coords: np.ndarray,
    cutoff: float,
    copies: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Each model's lowest and highest possible loss, from a product in single precision."""
    n_models = models.shape[1]
    n_points = coords.shape[1]
    if shape.linear_form is None or not n_points:
        return np.zeros(n_models), np.full(n_models, np.inf if n_points else 0.0)
    factors, values, constant = map(np.asarray, shape.linear_form(*models, *coords))
    counts = (
        np.ones(n_points, np.float32) if copies is None else copies.astype(np.float32)
    )
    # Values are taken relative to one of the points, so that a far origin costs no digits.
    origin = values[:, n_points // 2]
    weights = np.concatenate([factors, [constant + origin @ factors]], dtype=np.float32)
    terms = np.concatenate(
        [values - origin[:, None], np.ones((1, n_points))], dtype=np.float32
    )

    loss, caps = np.empty(n_models), np.empty(0)
    for run in chunk_models(n_models, n_points, terms.itemsize):
        offsets = weights[:, run].T @ terms
        # NumPy compares with a whole array much faster than with one number.
        if caps.shape != offsets.shape:
            caps = np.full_like(offsets, cutoff)
        loss[run] = np.fmin(np.abs(offsets, out=offsets), caps, out=offsets) @ counts

    magnitude = (
        (np.abs(terms) + _SINGLE_TINY) @ counts @ (np.abs(weights) + _SINGLE_TINY)
    )
    error = _SINGLE_EPS * (8 * magnitude + (n_points + 2) * loss)
    error += 16 * _DOUBLE_EPS * counts.sum() * (np.abs(origin) @ np.abs(factors))
    return np.fmax(loss - error, 0.0), np.fmin(loss + error, np.inf)


def bound_tile(tile: dict, shape: Shape, cutoff: float) -> Iterator[dict]:
    """The tile's models with the `lower` and `upper` bound of their score on its points."""
    models = tile["models"]
    points = usable(tile["points"], shape.coordinates)
    parameters = stack_fields(models, shape.parameters)
    coords = stack_fields(points, shape.coordinates)
    lower, upper = loss_bounds(shape, parameters, coords, cutoff, points.get("copies"))
    unusable = cutoff * (row_count(tile["points"]) - row_count(points))
    yield {**models, "lower": lower + unusable, "upper": upper + unusable}


def score_contenders(
    tile: dict, shape: Shape, cutoff: float, measures: Sequence[str], charge: str | None
) -> Iterator[dict]:
    """`score_tile` for a whole group, leaving out the models that cannot score lowest."""
    models, points = tile["models"], tile["points"]
    if len(models[shape.parameters[0]]) * len(points["x"]) > MIN_DISTANCES_FOR_BOUNDS:
        (bounds,) = bound_tile(tile, shape, cutoff)
        lower, upper = (
            bounds[end] * models.get(charge, 1) for end in ("lower", "upper")
        )
        models = select_rows(models, may_beat_or_tie(lower, upper.min()))
    (scored,) = score_tile(
        {"models": models, "points": points}, shape, cutoff, measures
    )
    counts = {name: scored.pop(name) for name in ("n_rows", "n_usable")}
    unusable = cutoff * (counts["n_rows"] - counts["n_usable"])
    totals = (scored["loss"] + scored["loss_rest"] + unusable) * models.get(charge, 1)
    yield {**select_rows(scored, may_beat_or_tie(totals, totals.min())), **counts}


def bound_lines_on_grid(tile: dict, cutoff: float) -> Iterator[dict]:
    """The lines with the `lower` and `upper` bound of their score, from cells in place of points.

    A cell gives the mean and the range of its points' `x`, and of their residual `r` from a pilot
    line. The loss is linear in the residual except at zero and at the cutoff. So a cell that
    reaches neither costs exactly as if its points lay at their mean, and any other cell is off by
    at most half its range.
    """
    lines = tile["models"]
    cells = usable(tile["points"], ["x_min"])
    n_lines = len(lines["a"])
    counts = cells["copies"].astype(float)
    caps = np.broadcast_to(lines.get("cutoff", cutoff), n_lines)
    pilot_a = tile["points"]["pilot_a"][:1]
    pilot_b = tile["points"]["pilot_b"][:1]
    x_mid = (cells["x_max"] + cells["x_min"]) / 2
    x_half = (cells["x_max"] - cells["x_min"]) / 2
    r_mid = (cells["r_max"] + cells["r_min"]) / 2
    r_half = (cells["r_max"] - cells["r_min"]) / 2
    x_size = np.abs(x_mid) + x_half
    y_size = np.abs(r_mid) + r_half + np.abs(pilot_a) * x_size + np.abs(pilot_b)

    lower = np.empty(n_lines)
    upper = np.empty(n_lines)
    for run in chunk_models(n_lines, 2 * len(counts)):
        tilt = lines["a"][run, None] - pilot_a
        lift = lines["b"][run, None] - pilot_b
        cap = caps[run, None]
        slack = _CELL_ROUNDING * (y_size + np.abs(tilt) * x_size + np.abs(lift))
        at_mean = np.abs(cells["r"] - (tilt * cells["x"] + lift))
        at_middle = np.abs(r_mid - (tilt * x_mid + lift))
        reach = r_half + np.abs(tilt) * x_half + slack
        loss = np.minimum(at_mean, cap)
        lower[run] = (
            np.fmax(loss - slack - reach * (np.abs(at_middle - cap) < reach), 0)
            @ counts
        )
        upper[run] = np.fmin(loss + slack + reach * (at_middle < reach), cap) @ counts
    unusable = caps * (row_count(tile["points"]) - row_count(cells))
    yield {**lines, "lower": lower + unusable, "upper": upper + unusable}
