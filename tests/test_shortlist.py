"""Tests for pruning: score bounds must contain every exact score and never change the best fit."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from steadyfit import FREE_LINE, LINE, PARABOLA, PLANE, FitRules, fit_line
from steadyfit.kernels.bounds import loss_bounds
from steadyfit.kernels.losses import compute_model_metrics
from steadyfit.operators.groups import apply_by_group_size
from steadyfit.operators.line_fit import draw_pairs
from steadyfit.operators.scoring import score_models
from steadyfit.operators.shortlist import SelectionCriteria, with_score_bounds
from steadyfit.settings import GROUP_ROWS_KEY
from tests import brute_force as brute
from tests.support import create_df, session_settings

N_POINTS, N_LINES = 3000, 1500
BASELINE_SET_ID = 0


def make_edge_case_sets() -> list[pd.DataFrame]:
    rng = np.random.default_rng(11)
    x = rng.normal(size=N_POINTS)
    noise = rng.normal(0, 10, N_POINTS)
    outlier_noise = (rng.random(N_POINTS) < 0.3) * rng.normal(0, 500, N_POINTS)
    y = 25 * x + 5 + noise + outlier_noise
    is_odd = np.arange(N_POINTS) % 2 == 1
    cases = {
        "ordinary": (x, y),
        "two lines": (x, np.where(is_odd, 80 * x, 300 - 80 * x) + noise),
        "far origin": (x + 1e9, y),
        "heavy tails": (np.sinh(5 * x), 3 * np.sinh(5 * x) + noise),
        "residuals on the cutoff": (x.round(), 20 * (y / 20).round()),
        "half unusable": (np.where(is_odd, np.nan, x), np.where(x > 2, np.inf, y)),
        "nearly one x": (np.where(x > 2, x, 0.0), y),
    }
    return [
        pd.DataFrame({"set_id": i, "x": x, "y": y})
        for i, (x, y) in enumerate(cases.values())
    ]


def drawn_lines(rows: pd.DataFrame) -> pd.DataFrame:
    p, q = brute.generate_ordered_samples(brute.usable(rows), 2)[:, :N_LINES]
    a, b = brute.line_through(p, q)
    line_columns = {"slot": range(N_LINES), "a": a, "b": b, "x1": p[:, 0]}
    return pd.DataFrame({"set_id": rows.set_id[0], **line_columns})


@pytest.fixture(scope="module")
def sets() -> list[pd.DataFrame]:
    return make_edge_case_sets()


@pytest.fixture
def points(spark, sets):
    with session_settings(spark, {GROUP_ROWS_KEY: "2000"}):
        yield create_df(
            spark, **{name: pd.concat(sets)[name].to_numpy() for name in sets[0]}
        )


def with_exact_scores(lines: pd.DataFrame, sets) -> pd.DataFrame:
    cutoffs = lines.get("cutoff", pd.Series(20.0, lines.index))
    return pd.concat(
        group.assign(
            exact=brute.line_scores(
                sets[set_id], group.a.values, group.b.values, cutoff
            )
        )
        for (set_id, cutoff), group in lines.groupby(["set_id", cutoffs])
    )


@pytest.mark.parametrize(
    "cutoffs", [[20.0], [0.5, 20.0, 1e6]], ids=["one cutoff", "many lines"]
)
def test_grid_bounds_contain_exact_scores(spark, sets, points, cutoffs):
    lines = pd.concat(
        drawn_lines(rows).assign(cutoff=c) for rows in sets for c in cutoffs
    )
    lines = create_df(spark, **lines)
    bounds_fn = partial(with_score_bounds, models=lines, shape=LINE, cutoff=20.0)
    result = with_exact_scores(
        apply_by_group_size(points, ["set_id"], bounds_fn, partners=lines).toPandas(),
        sets,
    )
    assert len(result) == len(sets) * len(cutoffs) * N_LINES
    assert result.exact.between(
        result.lower * (1 - 1e-12), result.upper * (1 + 1e-12)
    ).all()


def test_pruning_skips_most_lines_but_keeps_every_running_best(spark, sets, points):
    lines = with_exact_scores(
        pd.concat(map(drawn_lines, sets), ignore_index=True), sets
    )
    models = create_df(spark, **lines.drop(columns="exact"))
    criteria = SelectionCriteria(so_far=True)
    score_fn = partial(score_models, models=models, contest=criteria)
    scored = (
        apply_by_group_size(points, ["set_id"], score_fn, partners=models)
        .toPandas()
        .merge(lines)
    )
    improvements = lines[lines.exact <= lines.groupby("set_id").exact.cummin()]
    assert len(improvements.merge(scored)) == len(improvements)
    assert list(scored.total_score) == brute.close(list(scored.exact))
    assert (scored.set_id == BASELINE_SET_ID).sum() < N_LINES / 20


@pytest.mark.parametrize("charge_repeats", [False, True])
@pytest.mark.parametrize("group_rows", ["2000", "9000"], ids=["large", "small"])
def test_fit_selects_best_sampled_line(spark, sets, points, group_rows, charge_repeats):
    with session_settings(spark, {GROUP_ROWS_KEY: group_rows}):
        fits = fit_line(
            points, N_LINES, keys=["set_id"], rules=FitRules(charge_repeats)
        ).collect()
        pairs = draw_pairs(points, ["set_id"], N_LINES).toPandas().groupby("set_id")
    assert len(fits) == len(sets)
    for fit in fits:
        sampled = pairs.get_group(fit.set_id)
        lines = brute.line_through(
            sampled[["x1", "y1"]].to_numpy(), sampled[["x2", "y2"]].to_numpy()
        )
        (a, b), n_draws = np.unique(np.array(lines) + 0.0, axis=1, return_counts=True)
        scores = brute.line_scores(sets[fit.set_id], a, b) * (
            n_draws if charge_repeats else 1
        )
        assert (fit.n_drawn, fit.n_distinct) == (len(sampled), len(a))
        assert fit.total_score == brute.close(scores.min())


FINITE_FLOATS = st.floats(-100, 100) | st.floats(allow_nan=False, allow_infinity=False)


@pytest.mark.parametrize(
    "shape",
    [LINE, PARABOLA, FREE_LINE, PLANE],
    ids=["line", "parabola", "free line", "plane"],
)
@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(data=st.data(), cutoff=st.sampled_from([1e-60, 1e-12, 0.05, 20.0, 1e12, 1e300]))
def test_single_precision_bounds_hold_at_any_magnitude(shape, data, cutoff):
    models = data.draw(
        arrays(float, (len(shape.parameters), 4), elements=FINITE_FLOATS)
    )
    coords = data.draw(
        arrays(float, (len(shape.coordinates), 5), elements=FINITE_FLOATS)
    )
    with np.errstate(all="ignore"):
        lower, upper = loss_bounds(shape, models, coords, cutoff)
        metrics = compute_model_metrics(shape, models, coords, cutoff)
    exact = metrics["loss"] + metrics["loss_rest"]
    assert (lower <= exact).all() and (exact <= upper).all()
