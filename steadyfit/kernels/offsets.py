"""Offset estimation for a sensor whose residuals fit in a single task."""

from collections.abc import Iterator

import numpy as np


def judge_offset(row: dict, reach: int) -> Iterator[dict]:
    """Update `offset_steps` to the minimum-cost offset if the cost drops by more than 1 per point.

    An offset's cost is its absolute value minus the sum of `max(0, reach - abs(step - offset))`
    over all points.
    """
    steps = np.sort(row["points"]["step"])
    candidates = np.concatenate([[row["offset_steps"], 0], steps])
    prefix_sums = np.concatenate([[0], np.cumsum(steps)])

    def sum_distances_below(bounds: np.ndarray) -> np.ndarray:
        n_below = np.searchsorted(steps, bounds)
        return bounds * n_below - prefix_sums[n_below]

    # The sums may overflow and wrap around, but their second difference is small and stays exact.
    upper_sums, centre_sums, lower_sums = (
        sum_distances_below(candidates + shift) for shift in (reach, 0, -reach)
    )
    costs = np.abs(candidates) - (upper_sums - 2 * centre_sums + lower_sums)
    min_cost_offsets = np.sort(candidates[costs == costs.min()])
    has_moved = costs[0] - costs.min() > len(steps)
    best_offset = min_cost_offsets[np.abs(min_cost_offsets).argmin()]
    yield {
        "offset_steps": best_offset if has_moved else candidates[0],
        "has_moved": has_moved,
    }
