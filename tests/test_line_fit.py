"""Test the core line fit on hand-calculated cases, and the jobs that use it."""

from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from steadyfit import FitRules, Search, best_models, first_best_draw, fit_line
from steadyfit.operators.line_fit import draw_pairs, fit_pairs
from steadyfit.plans import point_files, requests, set_fits, table_fits
from steadyfit.sources.tables import read_set_points
from tests import brute_force as brute
from tests.awkward_tables import FOUR_WAY_TIE, LINE_WITH_OUTLIERS, UNUSABLE_POINTS
from tests.brute_force import assert_good_line, close, get_fittable_groups, usable
from tests.support import create_df, create_points_df


def fit_all_pairs(spark, points, extra_points=(), **rules):
    x1, y1, x2, y2 = np.array(
        [(*p, *q) for p, q in combinations(points, 2)], dtype=float
    ).T
    slots = np.arange(len(x1))
    pairs_df = create_df(
        spark, set_id=0 * slots, slot=slots, x1=x1, y1=y1, x2=x2, y2=y2
    )
    points_df = create_points_df(spark, [*points, *extra_points])
    return fit_pairs(
        points_df, pairs_df, ["set_id"], rules=FitRules(drop_same_x=True, **rules)
    ).first()


def assert_valid_zipped_fit(rows, fit, iterations=5000, cutoff=20.0):
    assert fit.n_drawn == min(iterations, len(usable(rows)))
    assert_good_line(
        rows, fit.a, fit.b, fit.total_score, 25 / fit.n_drawn, cutoff, same_x=True
    )


def test_every_point_is_scored(spark, either_size):
    fit = fit_all_pairs(spark, LINE_WITH_OUTLIERS, count_inliers=True)
    assert (fit.a, fit.b, fit.total_score, fit.n_inliers) == (2, 1, 40, 5)
    assert (fit.n_drawn, fit.n_distinct, fit.n_draws) == (20, 11, 10)


def test_loss_for_unusable_points_equals_cutoff(spark, either_size):
    fit = fit_all_pairs(spark, LINE_WITH_OUTLIERS, UNUSABLE_POINTS)
    assert (fit.a, fit.b, fit.total_score, fit.n_rows, fit.n_usable) == (
        2,
        1,
        140,
        12,
        7,
    )


def test_penalizing_duplicate_draws_changes_best_line(spark):
    fit = fit_all_pairs(spark, LINE_WITH_OUTLIERS, charge_repeats=True)
    assert (fit.a, fit.b, fit.total_score) == (-10.75, 13.75, 85.5)


@pytest.mark.parametrize(("to_first", "line"), [(False, (-100, 100)), (True, (0, 0))])
def test_tie_breaking(spark, either_size, to_first, line):
    fit = fit_all_pairs(spark, FOUR_WAY_TIE, ties_to_first=to_first)
    assert (fit.a, fit.b, fit.total_score) == (*line, 40)


def test_no_self_pairs_when_iterations_exceed_point_count(spark, either_size):
    fit = fit_line(
        create_points_df(spark, [(x, 2 * x + 1) for x in range(100)])
    ).first()
    assert (fit.a, fit.b, fit.total_score, fit.n_drawn) == (2, 1, 0, 100)


def test_single_point_yields_horizontal_line(spark):
    fit = fit_line(create_points_df(spark, [(3, 4)])).first()
    assert (fit.a, fit.b, fit.total_score) == (0, 4, 0)


@pytest.mark.parametrize("points", [[], UNUSABLE_POINTS, [(1, y) for y in range(9)]])
def test_returns_no_rows_when_no_line_can_be_fitted(spark, either_size, points):
    points = create_points_df(spark, points)
    assert fit_line(points, rules=FitRules(drop_same_x=True)).collect() == []
    assert first_best_draw(points, ["set_id"], Search()).collect() == []


def test_supports_arbitrary_group_key_names_and_types(spark, either_size):
    keys = {
        "test stand": ["north"] * 40,
        "seed": [date(2025, 3, 1 + i % 2) for i in range(40)],
    }
    points = create_df(
        spark, **keys, x=range(40), y=[i * (1 + i % 2) for i in range(40)]
    )
    for fits in (
        fit_line(points, keys=list(keys)),
        best_models(points, list(keys), Search(50)),
    ):
        actual = [(fit["test stand"], fit.seed.day, fit.a) for fit in fits.collect()]
        assert sorted(actual) == [("north", 1, 1), ("north", 2, 2)]


def test_casts_string_columns_to_numeric(spark):
    x = [*map(str, range(30)), "abc"]
    points = create_df(spark, point_id=x, x=x, y=x)
    for fit in (
        fit_line(points).first(),
        first_best_draw(points, [], Search()).first(),
    ):
        assert (fit.a, fit.b, fit.total_score) == (1, 0, 20)


@pytest.mark.parametrize("unit", [1e-12, 1e12])
def test_fit_handles_extreme_scales(spark, either_size, unit):
    rng = np.random.default_rng(1)
    x = rng.normal(size=200)
    y = 25 * x + rng.normal(size=200) + 300 * (np.arange(200) < 40)
    points = create_points_df(spark, zip(x, y * unit))
    assert fit_line(points, cutoff=3 * unit).first().a / unit == pytest.approx(
        25, abs=0.5
    )
    best_model = best_models(points, ["set_id"], Search(200, 3 * unit)).first()
    assert best_model.a / unit == pytest.approx(25, abs=0.5)


@pytest.mark.parametrize(
    ("iterations", "cutoff"), [(0, 20), (5, 0), (5, -1), (5, np.inf)]
)
def test_rejects_invalid_iterations_or_cutoff(spark, iterations, cutoff):
    with pytest.raises(ValueError):
        fit_line(create_points_df(spark, LINE_WITH_OUTLIERS), iterations, cutoff)


@pytest.mark.parametrize(
    "operator",
    [
        lambda points, seed: fit_line(points, 50, keys=["set_id"], seed=seed),
        lambda points, seed: first_best_draw(points, ["set_id"], Search(50, seed=seed)),
        lambda points, seed: best_models(points, ["set_id"], Search(50, seed=seed)),
    ],
    ids=["zipped", "with replacement", "best model"],
)
def test_result_depends_on_seed_but_not_row_order(awkward, either_size, operator):
    points = read_set_points(awkward.spark, awkward.folder, "point_id")
    reordered = points.repartition(5).sortWithinPartitions(F.desc("y"))
    result = sorted(operator(points, 1).collect())
    assert result == sorted(operator(reordered, 1).collect())
    assert result != sorted(operator(points, 7).collect())


def test_smaller_pair_sample_is_prefix_of_larger_sample(awkward, either_size):
    points = read_set_points(awkward.spark, awkward.folder)
    small_sample, large_sample = (
        draw_pairs(points, ["set_id"], iterations) for iterations in (20, 300)
    )
    assert sorted(small_sample.collect()) == sorted(
        large_sample.filter("slot <= 20").collect()
    )


def test_fit_each_set(tables):
    point_sets = get_fittable_groups(tables.points(), "set_id", n_sites=1)
    fits = tables.run(set_fits.fit_each_set)
    assert sorted(fits.set_id) == sorted(point_sets)
    for fit in fits.itertuples():
        assert_valid_zipped_fit(point_sets[fit.set_id], fit)


def test_fit_and_plot_whole_table(tables):
    rows = tables.points()
    (fit,) = tables.run(table_fits.fit_and_plot_whole_table).itertuples()
    assert_valid_zipped_fit(rows, fit)
    p, q = (
        usable(rows[rows.point_id == i])[0] for i in (fit.point_id_1, fit.point_id_2)
    )
    x = rows.x[np.isfinite(rows.x)]
    assert (fit.a, fit.b) == brute.line_through(p, q)
    assert (fit.n_rows, fit.x_min, fit.x_max) == (len(rows), x.min(), x.max())
    assert (fit.y_at_min, fit.y_at_max) == (
        fit.a * x.min() + fit.b,
        fit.a * x.max() + fit.b,
    )


def test_fit_document_length(tables):
    rows = tables.expected(table_fits.document_points)
    (fit,) = tables.run(table_fits.fit_document_length).itertuples()
    assert_valid_zipped_fit(rows, fit)
    assert fit.n_rows == len(rows)
    assert (
        fit.n_inliers == (brute.line_distances(usable(rows), fit.a, fit.b) < 20).sum()
    )


def test_fit_each_csv_path(tables, tmp_path):
    points_by_path = get_fittable_groups(
        tables.expected(point_files.scan_point_files), "csv_path", n_sites=1
    )
    fits = tables.run(point_files.fit_line_from_csv, out_dir=str(tmp_path))
    previews = (
        tables.sql(f"FROM '{tmp_path}/first_pairs/*/*.parquet'")
        .groupby("csv_path")
        .slot
    )
    assert sorted(fits.csv_path) == sorted(points_by_path)
    for fit in fits.itertuples():
        assert (
            fit.n_rows == len(points_by_path[fit.csv_path])
            and 1 <= fit.n_distinct <= fit.n_drawn
        )
        assert sorted(previews.get_group(fit.csv_path)) == [
            *range(1, min(20, fit.n_drawn) + 1)
        ]
        assert_valid_zipped_fit(points_by_path[fit.csv_path], fit)


def test_accumulating_fit_selects_best_of_saved_pairs(tables, tmp_path):
    points_by_path = get_fittable_groups(
        tables.expected(point_files.scan_point_files), "csv_path", n_sites=1
    )
    fits = tables.run(point_files.fit_line_accumulate, out_dir=str(tmp_path))
    pairs_by_path = tables.sql(f"FROM '{tmp_path}/pairs/*/*.parquet'").groupby(
        "csv_path"
    )
    segments = tables.sql(f"FROM '{tmp_path}/segments/*/*.parquet'").set_index(
        "csv_path"
    )
    assert sorted(fits.csv_path) == sorted(points_by_path)
    for fit in fits.itertuples():
        rows = points_by_path[fit.csv_path]
        pairs = pairs_by_path.get_group(fit.csv_path)
        lines = brute.line_through(
            pairs[["x1", "y1"]].to_numpy(), pairs[["x2", "y2"]].to_numpy()
        )
        (a, b), n_draws = np.unique(np.array(lines) + 0.0, axis=1, return_counts=True)
        scores = n_draws * brute.line_scores(rows, a, b)
        best_idx = np.flatnonzero(scores <= scores.min() + 1e-9)[0]
        assert (fit.a, fit.b, fit.n_draws) == (
            a[best_idx],
            b[best_idx],
            n_draws[best_idx],
        )
        assert fit.total_score == close(scores[best_idx])
        assert fit.n_drawn == len(pairs) == min(5000, len(usable(rows)))
        assert segments.y_at_max[fit.csv_path] == fit.a * rows.x.max() + fit.b


def test_fit_request_batch(tables):
    point_sets = get_fittable_groups(tables.points(), "set_id", n_sites=1)
    latest_requests = tables.sql(
        "SELECT DISTINCT ON (request_id) request_id, revision, set_id, iterations,"
        " coalesce(cutoff_dist, 20) AS cutoff FROM fit_requests ORDER BY revision DESC"
    )
    results = tables.run(requests.fit_request_batch)
    merged = results.merge(latest_requests, validate="one_to_one")
    assert len(merged) == len(results) == len(latest_requests)
    for fit in merged.itertuples():
        is_valid = fit.iterations >= 1 and 0 < fit.cutoff < np.inf
        if is_valid and fit.set_id in point_sets:
            assert fit.status == "fitted"
            assert_valid_zipped_fit(
                point_sets[fit.set_id], fit, fit.iterations, fit.cutoff
            )
        else:
            assert fit.status == ("no_points" if is_valid else "invalid")
            assert np.isnan([fit.n_drawn, fit.a, fit.b, fit.total_score]).all()
