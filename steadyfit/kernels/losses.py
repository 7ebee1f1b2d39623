"""Score a tile's models against its points, aggregating locally to avoid emitting every pair."""

from collections.abc import Iterator, Sequence

import numpy as np

from steadyfit.kernels.batches import (
    Fields,
    row_count,
    stack_fields,
    select_rows,
    usable,
)
from steadyfit.kernels.shapes import LINE, Shape

# Size of one chunk of the distance matrix, small enough to fit in a CPU core's cache.
_CHUNK_BYTES = 256 * 1024

# Above this many distances, it is worth deduplicating a tile's models before scoring them.
_MIN_DISTANCES_FOR_SORT = 1_000_000

# Adding and subtracting this rounds a loss to 26 fractional bits.
_SPLIT_FACTOR = 2.0**26


def chunk_models(n_models: int, n_points: int, item_bytes: int = 8) -> list[slice]:
    """Split the models into chunks whose distances to all points are computed together."""
    chunk_size = max(1, _CHUNK_BYTES // item_bytes // max(1, n_points))
    return [
        slice(start, min(start + chunk_size, n_models))
        for start in range(0, n_models, chunk_size)
    ]


def compute_distances(
    shape: Shape, models: np.ndarray, coords: np.ndarray
) -> np.ndarray:
    """Return the distance matrix, with one row per model and one column per point."""
    # Make the longer axis contiguous in memory, where NumPy is fastest.
    if coords.shape[1] >= models.shape[1]:
        residuals = shape.offset(*models[:, :, None], *coords)
    else:
        residuals = shape.offset(*models, *coords[:, :, None]).T
    return np.abs(residuals, out=residuals)


def compute_model_metrics(
    shape: Shape,
    models: np.ndarray,
    coords: np.ndarray,
    cutoff: float | np.ndarray,
    measures: Sequence[str] = (),
    point_counts: np.ndarray | None = None,
) -> Fields:
    """Compute each model's truncated loss and, optionally, `n_inliers`, `square_loss` and `median`.

    The high-order parts of the capped distances are summed into `loss` and their remainders into
    `loss_rest`. Both sums are exact, so the total does not depend on point order or partitioning.
    `cutoff` is a scalar or one value per model. `point_counts` weights each point in the sums.
    """
    metrics = {
        name: np.zeros(models.shape[1]) for name in ("loss", "loss_rest", *measures)
    }
    weights = (
        np.ones(coords.shape[1]) if point_counts is None else point_counts.astype(float)
    )
    for chunk in chunk_models(models.shape[1], coords.shape[1]):
        losses = compute_distances(shape, models[:, chunk], coords)
        chunk_cutoff = cutoff[chunk, None] if isinstance(cutoff, np.ndarray) else cutoff
        if "median" in metrics and losses.size:
            median_index = (coords.shape[1] - 1) // 2
            metrics["median"][chunk] = np.partition(losses, median_index, axis=1)[
                :, median_index
            ]
        if "n_inliers" in metrics:
            metrics["n_inliers"][chunk] = (losses < chunk_cutoff).astype(
                float
            ) @ weights
        np.fmin(losses, chunk_cutoff, out=losses)
        if "square_loss" in metrics:
            metrics["square_loss"][chunk] = (losses * losses * weights).sum(axis=1)
        high_part = losses + _SPLIT_FACTOR
        high_part -= _SPLIT_FACTOR
        losses -= high_part
        metrics["loss"][chunk], metrics["loss_rest"][chunk] = (
            high_part @ weights,
            losses @ weights,
        )
    return metrics


def score_tile(
    tile: dict, shape: Shape, cutoff: float, measures: Sequence[str]
) -> Iterator[dict]:
    """Yield the tile's models with their metrics and the tile's row counts."""
    models = tile["models"]
    points = usable(tile["points"], shape.coordinates)
    coords = stack_fields(points, shape.coordinates)
    models_to_score = models
    inverse_indices = slice(None)
    if len(models[shape.parameters[0]]) * coords.shape[1] > _MIN_DISTANCES_FOR_SORT:
        dedup_keys = [name for name in (*shape.parameters, "cutoff") if name in models]
        unique_values, inverse_indices = np.unique(
            stack_fields(models, dedup_keys), axis=1, return_inverse=True
        )
        models_to_score = dict(zip(dedup_keys, unique_values))
        inverse_indices = inverse_indices.ravel()
    parameters = stack_fields(models_to_score, shape.parameters)
    cutoffs = models_to_score.get("cutoff", cutoff)
    metrics = compute_model_metrics(
        shape, parameters, coords, cutoffs, measures, points.get("copies")
    )
    counts = {"n_rows": row_count(tile["points"]), "n_usable": row_count(points)}
    yield {**models, **select_rows(metrics, inverse_indices), **counts}


def nearest_lines(tile: dict, cutoff: float) -> Iterator[dict]:
    """For each point, count the lines within the cutoff and find the nearest of them, if any."""
    points = tile["points"]
    n_near = np.zeros(len(points["x"]))
    nearest = _RunningMinimum(len(n_near))
    for lines, residuals in _iter_line_chunks(tile["models"], points):
        n_near += lines["copies"].astype(float) @ (residuals < cutoff)
        nearest.update(np.fmin(residuals, cutoff, out=residuals), lines["model_id"])
    yield {
        **points,
        "n_near": n_near,
        "residual": nearest.value,
        "model_id": nearest.model_id,
    }


def best_lines_around(tile: dict, cutoff: float) -> Iterator[dict]:
    """For each position, find the lines with the fewest outliers before it and from it onward.

    The tile covers a contiguous range of positions. Each line's `before` and `after` fields hold
    its outlier counts on either side of that range.
    """
    points = select_rows(tile["points"], np.argsort(tile["points"]["position"]))
    best_before = _RunningMinimum(len(points["x"]))
    best_after = _RunningMinimum(len(points["x"]))
    for lines, residuals in _iter_line_chunks(tile["models"], points):
        is_outlier = ~(residuals < cutoff)
        cumulative_outliers = np.cumsum(is_outlier, axis=1)
        preceding_outliers = cumulative_outliers - is_outlier
        best_before.update(
            lines["before"][:, None] + preceding_outliers, lines["model_id"]
        )
        best_after.update(
            lines["after"][:, None] + cumulative_outliers[:, -1:] - preceding_outliers,
            lines["model_id"],
        )
    yield {
        **points,
        "outliers_before": best_before.value,
        "model_before": best_before.model_id,
        "outliers_after": best_after.value,
        "model_after": best_after.model_id,
    }


def _iter_line_chunks(
    lines: Fields, points: Fields
) -> Iterator[tuple[Fields, np.ndarray]]:
    """Yield chunks of lines in ascending `model_id` order, with their distances to the points."""
    order = np.argsort(lines["model_id"])
    coords = stack_fields(points, LINE.coordinates)
    for chunk in chunk_models(len(order), coords.shape[1]):
        chunk_lines = select_rows(lines, order[chunk])
        yield chunk_lines, compute_distances(
            LINE, stack_fields(chunk_lines, LINE.parameters), coords
        )


class _RunningMinimum:
    """Tracks each point's minimum value across models and the first model to attain it."""

    def __init__(self, n_points: int):
        self.value = np.full(n_points, np.inf)
        self.model_id = np.zeros(n_points, dtype=np.int64)

    def update(self, values: np.ndarray, model_ids: np.ndarray) -> None:
        min_values = values.min(axis=0)
        (improved,) = np.nonzero(min_values < self.value)
        self.value[improved] = min_values[improved]
        self.model_id[improved] = model_ids[values[:, improved].argmin(axis=0)]
