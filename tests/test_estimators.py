"""Test approximate and learned estimators against exact results or held-out data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from steadyfit.kernels.regression import least_absolute_in_block
from steadyfit.operators.groups import apply_by_group_size
from steadyfit.operators.regression import fit_least_absolute
from steadyfit.plans import candidates, diagnostics, estimators, learning
from tests import brute_force as brute
from tests.awkward_tables import START_TIME, write_table
from tests.brute_force import close, get_fittable_groups, usable
from tests.support import create_points_df

RESIDUALS_SQL = """
    SELECT *, abs(y - (a * x + b)) AS residual FROM sample_points JOIN point_sets USING (set_id)
    WHERE isfinite(x) AND isfinite(y) AND isfinite(a) AND isfinite(b)
"""


def least_absolute_error(points: np.ndarray) -> float:
    """Find the minimum total absolute error by ternary search, as it is convex in the slope."""
    x, y = points[:, 0] - points[0, 0], points[:, 1]

    def compute_error(slope):
        return np.abs(y - slope * x - np.median(y - slope * x)).sum()

    high = np.ptp(y) / np.diff(np.unique(x)).min() + 1
    low = -high
    for _ in range(150):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (low, right) if compute_error(left) < compute_error(right) else (left, high)
        )
    return compute_error(low)


def test_least_absolute_lines(tables):
    point_sets = get_fittable_groups(tables.points(), "set_id")
    fits = tables.run(estimators.least_absolute_line)
    assert sorted(fits.set_id) == sorted(point_sets)
    for fit in fits.itertuples():
        points = usable(point_sets[fit.set_id])
        assert fit.n_usable == len(points)
        assert fit.abs_error == close(brute.line_distances(points, fit.a, fit.b).sum())
        assert fit.abs_error <= 1.001 * least_absolute_error(points) + 0.001 * len(
            points
        )


def test_slowly_converging_fit_reaches_optimum(spark, either_size):
    # Two intersecting lines have almost equal influence, so the fit takes 17 iterations to converge.
    rng = np.random.default_rng(110)
    x = rng.lognormal(0, 3, 300)
    y = 1000 * x * rng.choice([1, 1, -1], 300) + rng.normal(size=300)
    points = np.column_stack([x, y])
    fit = apply_by_group_size(
        create_points_df(spark, points), ["set_id"], fit_least_absolute
    ).first()
    assert fit.abs_error == close(brute.line_distances(points, fit.a, fit.b).sum())
    assert fit.abs_error <= 1.001 * least_absolute_error(points)


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(-4, 4)), min_size=2, max_size=30)
)
def test_descent_is_exact_with_many_collinear_points(grid_points):
    points = np.array(grid_points) * (0.1, 0.7) + (1000, 0)
    with np.errstate(all="ignore"):
        fits = list(
            least_absolute_in_block({"points": {"x": points[:, 0], "y": points[:, 1]}})
        )
    assert len(fits) == (np.ptp(points[:, 0]) > 0)
    for fit in fits:
        assert fit["abs_error"] == close(least_absolute_error(points))


def test_median_slope_lines(tables):
    point_sets = get_fittable_groups(tables.points(), "set_id")
    fits = tables.run(estimators.median_slope_line)
    assert sorted(fits.set_id) == sorted(point_sets)
    for fit in fits.itertuples():
        points = usable(point_sets[fit.set_id])
        p, q = brute.generate_ordered_samples(points, 2)
        slope_diffs = brute.line_through(p, q)[0][p[:, 0] != q[:, 0]] - fit.a
        assert fit.n_usable == len(points)
        assert max(np.mean(slope_diffs < -1e-9), np.mean(slope_diffs > 1e-9)) <= 0.55
        assert fit.b == close(np.median(points[:, 1] - fit.a * points[:, 0]))


def test_bootstrap_intervals(tables):
    inlier_sets = get_fittable_groups(
        tables.sql(RESIDUALS_SQL).query("residual < 20"), "set_id"
    )
    intervals = tables.run(estimators.bootstrap_slope_interval)
    assert sorted(intervals.set_id) == sorted(inlier_sets)
    for interval in intervals.itertuples():
        points = usable(inlier_sets[interval.set_id])
        x, y = points[
            np.random.default_rng(0).integers(len(points), size=(4000, len(points)))
        ].T
        x, y = x[:, np.ptp(x, axis=0) > 0], y[:, np.ptp(x, axis=0) > 0]
        x, y = x - x.mean(axis=0), y - y.mean(axis=0)
        bounds = np.quantile(
            (x * y).sum(axis=0) / (x * x).sum(axis=0), [0.005, 0.07, 0.93, 0.995]
        )
        assert interval.n_inliers == len(points)
        assert interval.slope == close(np.polyfit(*(points - points[0]).T, 1)[0])
        assert bounds[0] - 1e-6 <= interval.slope_low <= bounds[1] + 1e-6
        assert bounds[2] - 1e-6 <= interval.slope_high <= bounds[3] + 1e-6


@pytest.mark.parametrize(("sample_size", "allowed_share"), [(6000, 0.05), (150, 0.3)])
def test_estimated_scores(tables, sample_size, allowed_share):
    row_counts = tables.points().groupby("set_id").size().rename("n_rows").reset_index()
    exact = tables.expected(candidates.candidate_scores).merge(row_counts)
    estimates = tables.run(
        candidates.estimate_candidate_scores, sample_size=sample_size
    )
    merged = estimates.merge(exact).merge(tables.sql("FROM candidate_lines"))
    assert len(merged) == len(exact) == len(estimates)
    assert merged.estimated_score.between(0, 20 * merged.n_rows).all()
    assert (
        abs(merged.estimated_score - merged.total_score)
        <= allowed_share * 20 * merged.n_rows
    ).all()
    assert (merged.groupby(["set_id", "a", "b"]).estimated_score.nunique() == 1).all()
    best_candidates = (
        merged.sort_values(["estimated_score", "model_id"]).groupby("set_id").head(1)
    )
    assert sorted(merged.model_id[merged.is_pick]) == sorted(best_candidates.model_id)


def test_residual_quantiles(tables):
    rows = tables.sql(RESIDUALS_SQL)
    rigs = rows.groupby(
        rows.rig.fillna("").str.strip(" ").str.lower().replace("", "unknown")
    )
    summaries = tables.run(diagnostics.approximate_residual_quantiles)
    assert summaries.set_index("rig").n_rows.to_dict() == rigs.size().to_dict()
    for summary in summaries.itertuples():
        residuals = rigs.get_group(summary.rig).residual
        assert (
            residuals.min()
            <= summary.p50
            <= summary.p90
            <= summary.p99
            <= residuals.max()
        )
        for quantile, estimate in [
            (0.5, summary.p50),
            (0.9, summary.p90),
            (0.99, summary.p99),
        ]:
            assert (residuals < estimate).sum() <= (quantile + 0.002) * len(
                residuals
            ) + 1
            assert (residuals <= estimate).sum() >= (quantile - 0.002) * len(
                residuals
            ) - 1


def test_residual_quantiles_when_rig_exceeds_sketch_capacity(spark, tmp_path):
    n_rows = 500_000
    points = spark.range(n_rows).selectExpr(
        "1L AS set_id", "0d AS x", "double(id) AS y"
    )
    points.write.parquet(str(tmp_path / "sample_points.parquet"))
    write_table(
        tmp_path / "point_sets.parquet",
        "point_sets",
        [(1, None, 0, 0, START_TIME, None)],
    )
    (summary,) = diagnostics.approximate_residual_quantiles(
        spark, str(tmp_path)
    ).collect()
    ranks = np.array([summary.p50, summary.p90, summary.p99]) / n_rows
    assert summary.n_rows == n_rows and ranks == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.002
    )


def run_classifier(tables):
    """Return the classifier's predictions joined with each point's residual and label."""
    labels = tables.sql(
        "SELECT point_id, arg_max(is_outlier, (reviewed_at, review_id))::DOUBLE AS label"
        " FROM point_reviews WHERE is_outlier IS NOT NULL GROUP BY point_id"
    )
    points = (
        tables.sql(RESIDUALS_SQL).drop_duplicates("point_id").merge(labels, how="left")
    )
    predictions = tables.run(learning.learn_outlier_classifier)
    assert sorted(predictions.point_id) == sorted(points.point_id)
    assert predictions.outlier_probability.between(0, 1).all()
    return predictions.merge(points)


def test_classifier_scores_every_point(awkward):
    points = run_classifier(awkward)
    conditions = [points.label.isna(), points.point_id % 5 == 0]
    assert list(points.split) == list(
        np.select(conditions, ["unlabelled", "test"], "train")
    )


def test_classifier_handles_residual_overflow(spark, tmp_path):
    points = [
        (i, 1, None, 1.7e308 if i == 1 else i, 5 * i, START_TIME, START_TIME)
        for i in range(30)
    ]
    labels = [(i, i, i == 1, START_TIME) for i in range(30)]
    write_table(tmp_path / "sample_points.parquet", "sample_points", points)
    write_table(tmp_path / "point_reviews.parquet", "point_reviews", labels)
    write_table(
        tmp_path / "point_sets.parquet",
        "point_sets",
        [(1, None, 5, 0, START_TIME, None)],
    )
    predictions = learning.learn_outlier_classifier(spark, str(tmp_path)).toPandas()
    assert predictions.outlier_probability.between(0, 1).sum() == 30


def test_classifier_beats_both_baselines_on_held_out_points(sample_tables):
    points = run_classifier(sample_tables("sf0.01"))
    test_set, train_set = (points[points.split == split] for split in ("test", "train"))

    def brier_score(probability):
        return ((probability - test_set.label) ** 2).mean()

    baseline = min(
        brier_score(test_set.residual >= 20), brier_score(train_set.label.mean())
    )
    assert (
        len(test_set) >= 250
        and brier_score(test_set.outlier_probability) <= 0.9 * baseline
    )
