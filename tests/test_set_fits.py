"""The fits that draw with replacement, against all pairs of each set."""

import numpy as np
import pandas as pd
import pytest

from steadyfit.plans import cleaning, set_fits, table_fits
from tests import brute_force as brute
from tests.brute_force import assert_good_line, close, get_fittable_groups, usable


def assert_line_through_sampled_points(rows: pd.DataFrame, model) -> None:
    """Assert that the model is exactly the line through its two sampled points."""
    p, q = (
        usable(rows[rows.point_id == i])[0]
        for i in (model.point_id_1, model.point_id_2)
    )
    assert p[0] != q[0]
    assert (model.a, model.b) == brute.line_through(p, q)


def count_inliers(rows: pd.DataFrame, fit) -> int:
    return (brute.line_distances(usable(rows), fit.a, fit.b) < 20).sum()


def test_fit_with_replacement(tables):
    sets = get_fittable_groups(tables.points(), "set_id")
    fits = tables.run(set_fits.fit_line_with_replacement)
    assert sorted(fits.set_id) == sorted(sets)
    for fit in fits.itertuples():
        rows = sets[fit.set_id]
        assert fit.n_rows == len(rows) and 1 <= fit.slot <= 5000
        assert_line_through_sampled_points(rows, fit)
        assert_good_line(rows, fit.a, fit.b, fit.total_score, 0.005)


def test_whole_table_fit_with_replacement(tables):
    (fit,) = tables.run(table_fits.fit_whole_table_with_replacement).itertuples()
    assert_line_through_sampled_points(tables.points(), fit)
    assert_good_line(tables.points(), fit.a, fit.b, fit.total_score, 0.005)


def test_trace_score_decreases_until_final_fit(tables):
    sets = get_fittable_groups(tables.points(), "set_id")
    traces = tables.run(set_fits.fit_line_trace).sort_values("slot")
    fits = tables.run(set_fits.fit_line_with_replacement).set_index("set_id")
    assert set(traces.set_id) == set(sets)
    for set_id, trace in traces.groupby("set_id"):
        assert trace.slot.iloc[0] == 1 and trace.slot.iloc[-1] == fits.slot[set_id]
        assert (np.diff(trace.total_score) < 0).all()
        assert list(trace.is_final) == [False] * (len(trace) - 1) + [True]
        for model in trace.itertuples():
            assert_line_through_sampled_points(sets[set_id], model)
            assert model.total_score == close(
                brute.line_scores(sets[set_id], model.a, model.b)
            )


def test_small_sets_use_exhaustive_search(tables):
    sets = get_fittable_groups(
        tables.points(once=True).sort_values("point_id"), "set_id"
    )
    fits = tables.run(set_fits.fit_exhaustive_or_sampled)
    assert sorted(fits.set_id) == sorted(sets)
    for fit in fits.itertuples():
        rows = sets[fit.set_id]
        points = usable(rows)
        assert fit.n_usable == len(points)
        assert fit.method == ("exhaustive" if len(points) <= 100 else "sampled")
        assert_good_line(rows, fit.a, fit.b, fit.total_score, 0.005)
        if fit.method == "exhaustive":
            p, q = points[np.array(np.triu_indices(len(points), 1))]
            a, b = (values[p[:, 0] != q[:, 0]] for values in brute.line_through(p, q))
            assert (fit.a, fit.b) == min(
                zip(brute.line_scores(rows, a, b).round(6), a, b)
            )[1:]


def test_sampling_stops_once_confidence_is_reached(tables):
    stage_ends = [10, 20, 40, 80, 160, 320, 640, 1280, 2560, 5000]
    sets = get_fittable_groups(tables.points(), "set_id")
    stages = tables.run(set_fits.fit_until_confident).sort_values("n_drawn")
    assert set(stages.set_id) == set(sets)
    for set_id, run in stages.groupby("set_id"):
        rows = sets[set_id]
        failure_probability = (
            1 - (run.n_inliers / len(usable(rows))) ** 2
        ) ** run.n_drawn
        assert list(run.n_drawn) == stage_ends[: len(run)]
        assert list(run.is_final) == list(
            (failure_probability <= 0.01) | (run.n_drawn == 5000)
        )
        assert list(run.is_final) == [False] * (len(run) - 1) + [True]
        assert (np.diff(run.total_score) <= 0).all()
        for stage in run.itertuples():
            assert stage.n_inliers == count_inliers(rows, stage)
            assert_good_line(
                rows, stage.a, stage.b, stage.total_score, 25 / stage.n_drawn
            )


def test_low_inlier_ratio_requires_more_iterations(awkward, either_size):
    stages = awkward.run(set_fits.fit_until_confident, cutoff=0.001).query(
        "set_id == 10"
    )
    rows = awkward.points().query("set_id == 10")
    (final,) = stages[stages.is_final].itertuples()
    assert final.n_drawn == stages.n_drawn.max() >= 1280
    assert_good_line(
        rows, final.a, final.b, final.total_score, 25 / final.n_drawn, cutoff=0.001
    )


def test_fit_stability_across_seeds(tables):
    sets = get_fittable_groups(tables.points(), "set_id")
    fits = tables.run(set_fits.fit_stability_over_seeds)
    assert set(fits.set_id) == set(sets) and fits.a_spread.max() > 0
    for set_id, runs in fits.groupby("set_id"):
        assert sorted(runs.run_no) == list(range(1, 11))
        assert set(runs.a_spread) == {np.ptp(runs.a)}
        assert set(runs.score_spread) == {np.ptp(runs.total_score)}
        best, *_, worst = runs.sort_values("total_score").itertuples()
        assert_good_line(sets[set_id], best.a, best.b, best.total_score, 0.03)
        assert_good_line(sets[set_id], worst.a, worst.b, worst.total_score, 0.25)


def test_cross_validation_uses_disjoint_folds(tables):
    points = tables.points(once=True)
    points = points[np.isfinite(points.x) & np.isfinite(points.y)]
    folds = {}
    for (set_id, fold), held_out in points.groupby(["set_id", points.point_id % 5]):
        training = points[(points.set_id == set_id) & (points.point_id % 5 != fold)]
        if training.x.nunique() > 1:
            folds[set_id, fold] = training, held_out
    fits = tables.run(set_fits.cross_validate_fit)
    assert sorted(zip(fits.set_id, fits.fold)) == sorted(folds)
    for fit in fits.itertuples():
        training, held_out = folds[fit.set_id, fit.fold]
        assert (fit.n_train, fit.n_test) == (len(training), len(held_out))
        assert fit.test_loss == close(
            brute.line_scores(held_out, fit.a, fit.b) / fit.n_test
        )
        assert_good_line(training, fit.a, fit.b, fit.train_loss * fit.n_train, 0.05)


def test_daily_fits(tables):
    points = tables.points().dropna(subset="observed_at")
    days = get_fittable_groups(points, ["set_id", points.observed_at.dt.date])
    fits = tables.run(set_fits.fit_per_day).sort_values(["set_id", "day"])
    assert list(zip(fits.set_id, fits.day)) == sorted(days)
    previous_fits = fits.groupby("set_id")[["day", "a"]].shift()
    assert fits.previous_day.dropna().equals(previous_fits.day.dropna())
    np.testing.assert_array_equal(fits.slope_change, fits.a - previous_fits.a)
    for fit in fits.itertuples():
        assert fit.n_rows == len(days[fit.set_id, fit.day])
        assert_good_line(days[fit.set_id, fit.day], fit.a, fit.b, fit.total_score, 0.02)


def test_rig_fits(tables):
    points = tables.sql(
        "SELECT set_id, x, y, lower(trim(rig, ' ')) AS rig FROM sample_points JOIN point_sets"
        " USING (set_id) WHERE isfinite(x) AND isfinite(y) AND trim(rig, ' ') <> ''"
    )
    rigs = get_fittable_groups(points, "rig")
    result = tables.run(set_fits.fit_rig_and_flag_sets)
    assert sorted(result.set_id) == sorted(set(points[points.rig.isin(rigs)].set_id))
    lines = result.drop_duplicates(["rig", "a", "b", "rig_score"])
    assert len(lines) == len(rigs)
    for fit in lines.itertuples():
        assert_good_line(rigs[fit.rig], fit.a, fit.b, fit.rig_score, 0.02)
    for fit in result.itertuples():
        rows = points[points.set_id == fit.set_id]
        assert (fit.n_rows, fit.n_inliers) == (len(rows), count_inliers(rows, fit))
        assert fit.disagrees == (fit.n_inliers < fit.n_rows / 2)


def test_extracts_multiple_lines_sequentially(tables):
    sets = get_fittable_groups(tables.points(), "set_id")
    extracted_lines = tables.run(set_fits.extract_multiple_lines).sort_values("line_no")
    assert set(extracted_lines.set_id) == set(sets)
    for set_id, lines in extracted_lines.groupby("set_id"):
        remaining = pd.DataFrame(usable(sets[set_id]), columns=["x", "y"])
        n_points = len(remaining)
        assert (
            list(lines.line_no) == [1, 2, 3][: len(lines)] and lines.accepted[:-1].all()
        )
        for line in lines.itertuples():
            assert (line.n_remaining, line.n_inliers) == (
                len(remaining),
                count_inliers(remaining, line),
            )
            assert line.accepted == (line.n_inliers >= max(10, n_points / 5))
            assert_good_line(remaining, line.a, line.b, line.total_score, 0.01)
            remaining = remaining[
                brute.line_distances(usable(remaining), line.a, line.b) >= 20
            ]
        assert line.line_no == 3 or not line.accepted or remaining.x.nunique() < 2


def test_parabola_fits(tables):
    sets = get_fittable_groups(tables.points(), "set_id", n_sites=3)
    fits = tables.run(set_fits.fit_parabola)
    assert sorted(fits.set_id) == sorted(sets)
    for fit in fits.itertuples():
        points = usable(sets[fit.set_id]) - (fit.x0, 0)
        t, y = points.T
        distances = np.abs(y - (fit.c2 * t * t + fit.c1 * t + fit.c0))
        loss = np.minimum(distances, 20).sum()
        assert (t.min(), fit.n_rows) == (0, len(sets[fit.set_id]))
        assert fit.total_score == close(loss + 20 * (fit.n_rows - len(points)))
        assert (
            fit.n_inliers == (distances < 20).sum() and len({*t[distances < 1e-5]}) >= 3
        )
        triples = brute.generate_ordered_samples(points, 3).swapaxes(0, 1)
        triples = triples[(np.diff(np.sort(triples[..., 0])) > 0).all(axis=1)]
        curves = np.linalg.solve(triples[..., :1] ** [2, 1, 0], triples[..., 1:])[
            ..., 0
        ]
        candidate_losses = np.minimum(np.abs(y - curves @ np.vander(t, 3).T), 20).sum(
            axis=1
        )
        assert brute.share_below(candidate_losses, loss) <= 0.02


def test_splits_inliers_and_outliers_using_per_set_fit(tables, tmp_path):
    points = tables.points(once=True)
    sets = get_fittable_groups(points, "set_id")
    labelled = tables.run(cleaning.fit_and_split_outliers, out_dir=str(tmp_path))
    joined = labelled.merge(points, on=["point_id", "set_id"], validate="one_to_one")
    is_finite = np.isfinite(joined.x) & np.isfinite(joined.y)
    cases = [
        ~is_finite,
        joined.a.isna(),
        abs(joined.y - (joined.a * joined.x + joined.b)) < 20,
    ]
    assert len(joined) == len(points)
    assert list(joined.label) == list(
        np.select(cases, ["unusable", "no_fit", "inlier"], "outlier")
    )
    fits = tables.sql(f"FROM '{tmp_path}/fits/*/*.parquet'")
    assert sorted(fits.set_id) == sorted(sets)
    assert len(labelled.merge(fits, on=["set_id", "a", "b"])) == labelled.a.count()
    for fit in fits.itertuples():
        rows = pd.DataFrame(usable(sets[fit.set_id]), columns=["x", "y"])
        assert_good_line(rows, fit.a, fit.b, fit.total_score, 0.02)
    assert set(tables.sql(f"FROM '{tmp_path}/clean/*/*.parquet'").label) == {"inlier"}
    assert "inlier" not in set(
        tables.sql(f"FROM '{tmp_path}/quarantine/*/*.parquet'").label
    )


def test_imputes_missing_y_from_saved_lines(tables, tmp_path):
    points = tables.points(once=True)
    sets = get_fittable_groups(points, "set_id")
    imputed = tables.run(
        cleaning.learn_and_impute_y, out_dir=str(tmp_path)
    ).sort_values("point_id")
    saved_lines = tables.sql(f"FROM '{tmp_path}/lines/*/*.parquet'")
    missing = points[np.isfinite(points.x) & ~np.isfinite(points.y)].sort_values(
        "point_id"
    )
    expected = missing.merge(saved_lines, on="set_id", how="left").eval(
        "y_filled = a * x + b"
    )
    np.testing.assert_array_equal(imputed, expected[imputed.columns])
    assert sorted(saved_lines.set_id) == sorted(sets)
    for line in saved_lines.itertuples():
        rows = sets[line.set_id]
        assert_good_line(
            rows, line.a, line.b, brute.line_scores(rows, line.a, line.b), 0.02
        )


@pytest.mark.parametrize(
    "settings", [{"iterations": 0}, {"cutoff": 0.0}, {"cutoff": np.nan}]
)
def test_rejects_invalid_settings(awkward, settings):
    with pytest.raises(ValueError):
        awkward.frame(set_fits.fit_line_with_replacement, **settings)
