"""Test jobs on small synthetic datasets against hand-calculated results."""

from math import nan

import pytest

from steadyfit.plans import candidates, diagnostics, estimators, logged_draws
from tests.awkward_tables import timestamp_at, write_table


@pytest.fixture
def run(spark, tmp_path, either_size):
    """Run a job on points given as `(set_id, sensor_id, x, y)`, observed a minute apart."""

    def run_job(job, points, lines=(), **tables):
        tables["sample_points"] = [
            (i, *point, timestamp_at(i), timestamp_at(i))
            for i, point in enumerate(points)
        ]
        tables["point_sets"] = [
            (set_id, None, a, b, timestamp_at(0), None) for set_id, a, b in lines
        ]
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet", name, rows)
        return sorted(map(tuple, job(spark, str(tmp_path)).collect()))

    return run_job


def make_points_from_ys(*ys, set_id=1):
    return [(set_id, None, x, y) for x, y in enumerate(ys)]


def levels(*intercepts):
    return [(model_id, 1, 0, b, None) for model_id, b in enumerate(intercepts, 1)]


def test_detects_change_point_despite_outlier(run):
    points = make_points_from_ys(0, 100, 0, 0, 100, 100, 100)
    actual = run(
        candidates.locate_line_change, points, candidate_lines=levels(100, 0, 5)
    )
    assert actual == [(1, 4, timestamp_at(4), 2, 1, 1, 3)]


def test_scores_each_point_against_latest_line_as_of_observation(run):
    candidate_lines = [
        (1, 1, 0, 7, timestamp_at(1)),
        (2, 1, 0, 4, timestamp_at(1)),
        (3, 1, 0, 99, timestamp_at(3)),
        (4, 1, 0, 0, None),
    ]
    actual = run(
        candidates.score_lines_as_of,
        make_points_from_ys(0, 1, nan, 90),
        candidate_lines=candidate_lines,
    )
    assert actual == [(0, 1, None, None), (1, 1, 2, 3), (2, 1, 2, 20), (3, 1, 3, 9)]


def test_sensor_bias_is_relative_to_set_baseline(run):
    # Set 1 has inlier residuals of 6, 0 and 0, so its baseline is 2. The baseline of set 2 is 9.
    points = [(1, 7, 0, 6), (1, 8, 0, 0), (1, None, 0, 0), (1, 9, 0, 50)]
    points += [(2, 7, 0, 10), (2, 8, 0, 8), (2, 8, 0, -20), (2, 8, 0, 70)]
    actual = run(diagnostics.sensor_bias_report, points, [(1, 0, 0), (2, 0, 0)])
    assert actual == [(7, 2, 2, 0, 2.5), (8, 4, 2, 0.5, -1.5), (9, 1, 1, 1, None)]


def test_mixture_model_separates_noise_from_extreme_outlier(run):
    points = (
        make_points_from_ys(3, -3, 3, -3, 1e12)
        + make_points_from_ys(0, 0, set_id=2)
        + make_points_from_ys(1e6, set_id=3)
    )
    actual = run(
        estimators.learn_inlier_mixture, points, [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    )
    expected = [(1, 5, 0.8, 3), (2, 2, 0.99, 0.1), (3, 1, 0.01, 10)]
    assert actual == [pytest.approx(row) for row in expected]


def test_refit_adds_inliers_until_convergence(run):
    # The horizontal line has inliers at 0 and 10. The first refit has four inliers, as does the next.
    points = make_points_from_ys(0, 10, 20, 30, 500) + make_points_from_ys(
        0, 50, set_id=2
    )
    actual = run(estimators.refit_until_stable, points, [(1, 0, 0), (2, 0, 0)])
    assert actual == [
        pytest.approx((1, "stable", 2, 10, 0, 4)),
        (2, "stuck", 0, 0, 0, 1),
    ]


def test_score_gap_shrinks_as_draw_budget_grows(run):
    # On two points at y = 0, the horizontal lines at 50, 4 and 1 score 40, 8 and 2.
    pairs = [(1, slot, 0, b, 1, b) for slot, b in enumerate([50, 4, 1, 50, 50])]
    points = make_points_from_ys(0, 0) + make_points_from_ys(0, set_id=2)
    actual = run(
        logged_draws.draw_budget_curve,
        points,
        logged_pairs=[*pairs, (2, 0, 0, 9, 1, 9)],
    )
    assert actual[:4] == [(1, 2, 1, 9.5), (2, 1, 0, 3), (5, 1, 1, 0), (10, 0, 0, None)]


def test_loss_functions_select_different_lines(run):
    points = make_points_from_ys(0, 0, 0, 18, 18, 36)
    actual = run(
        candidates.compare_loss_rules, points, candidate_lines=levels(0, 7, 18)
    )
    assert actual == [
        (1, "capped_absolute", 1, 18 + 18 + 20),
        (1, "capped_square", 2, 3 * 49 + 2 * 121 + 400),
        (1, "median_residual", 1, 0),
        (1, "outlier_count", 3, 0),
    ]
