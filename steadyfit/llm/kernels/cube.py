"""The cube method of balanced sampling (Deville and Tillé, 2004), balanced on words and rows.

Each unit has an inclusion probability and two balancing variables: its word count and its row
count. A unit is *undecided* until its probability is 0 or 1.
"""

import numpy as np

LANDING_UNITS = 12

_PROBABILITY_TOLERANCE = 1e-9
# In the landing phase, an error of one row costs as much as this fraction of an average row's words.
_ROW_WEIGHT = 0.02


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most `LANDING_UNITS` inclusion probabilities to 0 or 1.

    Preserves the expectation of each probability and both expected totals. Any three undecided
    units have a direction in which neither total changes. They take a zero-mean random step along
    it, forward or backward, far enough to decide one unit. Many triples are updated at once.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > LANDING_UNITS:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(-1, 3)
        current = probs[triples]
        direction = _null_directions(balancing_vars[triples])
        max_forward = _max_step_size(current, direction)
        max_backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(n_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the few remaining probabilities to 0 or 1, minimising the error in the totals.

    Ties are broken at random, weighted by the probability of each outcome.
    """
    probs = probs.copy()
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    if len(undecided):
        outcomes = (
            np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        )
        word_errors, row_errors = (
            (outcomes - probs[undecided]) @ balancing_vars[undecided]
        ).T
        n_words, n_rows = balancing_vars[undecided].sum(axis=0)
        costs = np.hypot(
            word_errors, row_errors * _ROW_WEIGHT * max(n_words / n_rows, 1)
        )
        best_outcomes = outcomes[
            costs <= costs.min() * (1 + _PROBABILITY_TOLERANCE) + _PROBABILITY_TOLERANCE
        ]
        weights = np.where(best_outcomes, probs[undecided], 1 - probs[undecided]).prod(
            axis=1
        )
        probs[undecided] = rng.choice(best_outcomes, p=weights / weights.sum())
    return probs


def _null_directions(balancing_vars: np.ndarray) -> np.ndarray:
    """Return a direction for each triple that is orthogonal to its word counts and row counts."""
    word_counts = balancing_vars[..., 0]
    row_counts = balancing_vars[..., 1]
    direction = np.cross(word_counts, row_counts)
    # If all three units have the same words per row, the two constraints reduce to one.
    is_collinear = ~direction.any(axis=1)
    direction[is_collinear] = np.cross(row_counts[is_collinear], [0, 0, 1])
    return direction / abs(direction).max(axis=1, keepdims=True)


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step for each triple that keeps its probabilities within [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(axis=1)
