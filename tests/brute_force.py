"""Brute-force reference implementations for validating randomised fit results."""

from itertools import product

import numpy as np
import pandas as pd
from pytest import approx

# Groups with more possible ordered samples than this are checked against this many random ones.
_MAX_SAMPLES = 12_000


def close(expected):
    return approx(expected, rel=1e-9, abs=1.01e-6)


def usable(df: pd.DataFrame, axes: str = "xy") -> np.ndarray:
    """Return the points whose coordinates are all finite, one per row."""
    values = df[list(axes)].to_numpy(dtype=float)
    return values[np.isfinite(values).all(axis=1)]


def get_fittable_groups(points: pd.DataFrame, keys, n_sites: int = 2) -> dict:
    groups = points.groupby(keys)
    return {
        key: group for key, group in groups if len({*usable(group)[:, 0]}) >= n_sites
    }


def generate_ordered_samples(points: np.ndarray, size: int) -> np.ndarray:
    """Ordered samples with replacement, indexed by place in the sample, sample and coordinate."""
    if len(points) ** size <= _MAX_SAMPLES:
        return points[
            np.array([*product(range(len(points)), repeat=size)], dtype=int).T
        ]
    return points[
        np.random.default_rng(0).integers(len(points), size=(size, _MAX_SAMPLES))
    ]


def line_through(p, q):
    dx = np.where(p[..., 0] == q[..., 0], 1e-4, p[..., 0] - q[..., 0])
    a = (p[..., 1] - q[..., 1]) / dx
    return a, p[..., 1] - p[..., 0] * a


def line_distances(points: np.ndarray, a, b) -> np.ndarray:
    return np.abs(
        points[:, 1] - (np.multiply.outer(a, points[:, 0]) + np.asarray(b)[..., None])
    )


def line_scores(df: pd.DataFrame, a, b, cutoff: float = 20.0):
    points = usable(df)
    if np.size(a) > 500:
        chunks = (slice(start, start + 500) for start in range(0, len(a), 500))
        return np.concatenate(
            [line_scores(df, a[chunk], b[chunk], cutoff) for chunk in chunks]
        )
    capped_losses = np.minimum(line_distances(points, a, b), cutoff)
    return capped_losses.sum(axis=-1) + cutoff * (len(df) - len(points))


def share_below(scores: np.ndarray, score: float) -> float:
    return np.mean(scores < score - 1e-6 - 1e-9 * score)


def assert_good_line(df, a, b, score, max_quantile, cutoff=20.0, same_x=False) -> None:
    """Assert the line joins two points, has the given score and ranks within `max_quantile`."""
    points = usable(df)
    assert score == close(line_scores(df, a, b, cutoff))
    points_on_line = points[
        line_distances(points, a, b) <= 1e-9 * (1 + abs(b) + np.abs(points[:, 1]))
    ]
    assert len({*points_on_line[:, 0]}) >= (1 if same_x else 2)
    if max_quantile < 1:
        p, q = generate_ordered_samples(points, 2)
        is_valid_pair = same_x | (p[:, 0] != q[:, 0])
        candidate_scores = line_scores(
            df, *line_through(p[is_valid_pair], q[is_valid_pair]), cutoff
        )
        assert share_below(candidate_scores, score) <= max_quantile


def assert_count_plausible(count: int, probabilities) -> None:
    """Assert a count of independent events is within about six standard deviations of its mean."""
    expected = np.sum(probabilities)
    assert abs(count - expected) <= 6 * np.sqrt(expected) + 6


def assert_standard_normal(z1, z2) -> None:
    moments = [
        z1.mean(),
        z2.mean(),
        z1.std() - 1,
        z2.std() - 1,
        np.corrcoef(z1, z2)[0, 1],
    ]
    assert np.abs(moments).max() <= 7 / np.sqrt(len(z1))
