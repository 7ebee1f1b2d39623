"""Tests that each sampler follows its expected distribution."""

from collections import Counter
from functools import partial
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from steadyfit import CIRCLE, LINE, PARABOLA, Search
from steadyfit.kernels.draws import (
    PoolTooSmallError,
    Population,
    draw_by_level,
    build_level_population,
)
from steadyfit.operators import draws, sampling
from steadyfit.operators.consensus import pairs_with_replacement
from steadyfit.operators.groups import apply_by_group_size
from steadyfit.operators.sampling import shuffled_samples
from steadyfit.plans import samples, steps
from steadyfit.settings import GROUP_ROWS_KEY
from tests.brute_force import assert_count_plausible
from tests.support import create_df, create_points_df, session_settings


def get_finite_points(tables, once=False) -> pd.DataFrame:
    points = tables.points(once)
    return points[np.isfinite(points.x) & np.isfinite(points.y)].sort_values("point_id")


def get_side_points(
    pairs: pd.DataFrame, side: int, points: pd.DataFrame
) -> pd.DataFrame:
    """Return one side of each pair, asserting that its ID and coordinates match a source point."""
    column_mapping = {f"point_id_{side}": "point_id", f"x{side}": "x", f"y{side}": "y"}
    sampled = pairs.rename(columns=column_mapping).merge(
        points.drop_duplicates("point_id")
    )
    assert len(sampled) == len(pairs)
    return sampled


def assert_contiguous_slots(sampled: pd.DataFrame, n_slots: pd.Series) -> None:
    slots = sampled.groupby("set_id").slot.apply(sorted)
    assert slots.to_dict() == {
        set_id: [*range(1, n + 1)] for set_id, n in n_slots.items()
    }


def assert_without_replacement(sampled: pd.DataFrame, points: pd.DataFrame) -> None:
    assert Counter(sampled.point_id) <= Counter(points.point_id)


@pytest.mark.parametrize("iterations", [40, 5000])
def test_zipped_pairs(tables, iterations):
    points = get_finite_points(tables)
    pairs = tables.run(samples.sample_pairs_zipped, iterations=iterations)
    assert_contiguous_slots(
        pairs, points.groupby("set_id").size().clip(upper=iterations)
    )
    n = points.groupby("set_id").x.transform("size")
    probability = n.clip(upper=iterations) / n
    id_counts = points.groupby("point_id").x.transform("size")
    assert_count_plausible(
        (pairs.point_id_1 == pairs.point_id_2).sum(), probability * id_counts / n
    )
    in_first_half = points.point_id <= points.groupby("set_id").point_id.transform(
        "median"
    )
    for side in (1, 2):
        sampled = get_side_points(pairs, side, points)
        assert_without_replacement(sampled, points)
        n_first_half = sampled.point_id.isin(points.point_id[in_first_half]).sum()
        assert_count_plausible(n_first_half, probability[in_first_half])


def test_zipped_sampler_steps_are_consistent(tables):
    points = get_finite_points(tables)
    pairs = tables.run(samples.sample_pairs_zipped)
    preview = tables.run(steps.first_pairs)
    first_side = tables.run(steps.shuffled_points)
    assert len(preview.merge(pairs)) == len(preview) == (pairs.slot <= 20).sum()
    assert (
        len(first_side.merge(get_side_points(pairs, 1, points)))
        == len(first_side)
        == len(pairs)
    )
    table_pairs = tables.run(steps.whole_table_pairs)
    assert sorted(table_pairs.slot) == [*range(1, min(5000, len(points)) + 1)]
    assert_without_replacement(get_side_points(table_pairs, 2, points), points)


def test_duplicate_rows_are_sampled_uniformly(spark, either_size):
    n_sets = 400
    x = np.array([0.0] * 30 + [*range(1, 11)])
    df = create_df(spark, set_id=np.repeat(range(n_sets), len(x)), x=np.tile(x, n_sets))
    sampled = apply_by_group_size(
        df, ["set_id"], partial(shuffled_samples, size=3, seeds=[5])
    ).toPandas()
    fractions = (sampled.x == 0).groupby(sampled.slot).mean()
    assert len(sampled) == 3 * n_sets and list(fractions) == pytest.approx(
        [0.75] * 3, abs=0.08
    )
    assert not sampled[sampled.x > 0].duplicated(["set_id", "x"]).any()


def test_duplicate_probe_does_not_change_samples(spark, monkeypatch):
    rng = np.random.default_rng(9)
    x = np.repeat(np.arange(5000.0), rng.zipf(1.6, 5000).clip(max=2000))
    df = create_df(spark, set_id=np.repeat([1, 2], len(x)), x=np.tile(x, 2))

    def collect_sample(probe_threshold: float) -> list:
        monkeypatch.setattr(sampling, "WORTHWHILE_REACH", probe_threshold)
        sample_fn = partial(shuffled_samples, size=100, seeds=[5, 6])
        return sorted(apply_by_group_size(df, ["set_id"], sample_fn).collect())

    with_probe = collect_sample(1.0)
    assert len(with_probe) == 400 and with_probe == collect_sample(0.0)


def test_whole_table_pairs_with_replacement(tables):
    points = get_finite_points(tables)
    pairs = tables.run(samples.sample_pairs_with_replacement)
    assert sorted(pairs.slot) == [*range(1, 10_001)] and (pairs.x1 != pairs.x2).all()
    valid_pair_counts = len(points) - points.groupby("x").x.transform("size")
    points = points.assign(
        expected=10_000 * valid_pair_counts / valid_pair_counts.sum(),
        tenth=points.point_id.rank(method="min", pct=True) // 0.1,
    )
    for side in (1, 2):
        sampled = get_side_points(pairs, side, points)
        for group_col in ("set_id", "tenth"):
            for value, rows in points.groupby(group_col):
                assert_count_plausible(
                    (sampled[group_col] == value).sum(), rows.expected
                )


def test_pairs_are_uniform_with_heavily_skewed_x(spark, either_size):
    points = create_points_df(
        spark, [(0, y) for y in range(30_000)] + [(1, 0), (2, 0), (2, 1)]
    )
    pairs = pairs_with_replacement(points, ["set_id"], Search(3000)).toPandas()
    counts = Counter(zip(pairs.x1, pairs.x2))
    assert len(pairs) == 3000
    for x_pair, expected in {
        (0, 1): 500,
        (1, 0): 500,
        (0, 2): 1000,
        (2, 0): 1000,
    }.items():
        assert_count_plausible(counts[x_pair], expected)
    y_at_dominant_x = pd.concat([pairs.y1[pairs.x1 == 0], pairs.y2[pairs.x2 == 0]])
    assert_count_plausible(y_at_dominant_x.duplicated().sum(), 3000**2 / 2 / 30_000)


def test_pairs_with_replacement_per_set(tables):
    points = get_finite_points(tables)
    n_distinct_x = points.groupby("set_id").x.nunique()
    unrestricted = tables.run(steps.unrestricted_pairs)
    distinct_x = tables.run(steps.pairs_with_different_x)
    assert_contiguous_slots(unrestricted, n_distinct_x * 0 + 128)
    assert_contiguous_slots(distinct_x, n_distinct_x[n_distinct_x > 1] * 0 + 128)
    assert (
        get_side_points(distinct_x, 1, points).x
        != get_side_points(distinct_x, 2, points).x
    ).all()
    x_frequencies = points.groupby("set_id").x.value_counts(normalize=True)
    assert_count_plausible(
        (unrestricted.x1 == unrestricted.x2).sum(), 128 * x_frequencies**2
    )
    assert {*zip(unrestricted.set_id, unrestricted.x2, unrestricted.y2)} <= {
        *zip(points.set_id, points.x, points.y)
    }


@pytest.mark.parametrize(
    "shape", [LINE, PARABOLA, CIRCLE], ids=["line", "parabola", "circle"]
)
def test_every_valid_sample_is_equally_likely(shape):
    coords = np.array(
        [(0, 0), (0, 0), (0, 0), (0, 5), (1, 1), (1, 1), (2, 2), (3, 0)], float
    ).T
    valid_samples = [
        rows
        for rows in permutations(range(8), shape.sample_size)
        if shape.is_spread(*(coords[:, [row]] for row in rows))[0]
    ]
    sampling_keys = np.array([1, 1, 1, 2, 3, 3, 4, 5])
    rng = np.random.default_rng(3)
    population = build_level_population(shape, coords, sampling_keys)
    counts = Counter(
        zip(*draw_by_level(shape, coords, population, 2000 * len(valid_samples), rng))
    )
    assert set(counts) == set(valid_samples)
    for count in counts.values():
        assert_count_plausible(count, 2000)


def test_finds_single_valid_triangle_among_collinear_points():
    tiny_triangle = [(0, 0), (5e-7, 1e-12), (1e-6, 0)]
    coords = np.array([*tiny_triangle, *((x, 0) for x in range(1, 300))]).T
    sampling_keys = np.array([0, 2, 1, *range(3, 302)])
    population = build_level_population(CIRCLE, coords, sampling_keys)
    sampled = draw_by_level(CIRCLE, coords, population, 600, np.random.default_rng(0))
    counts = Counter(zip(*sampled))
    assert set(counts) == set(permutations(range(3))) and counts.total() == 600


@pytest.mark.parametrize("n_near", [2, 20], ids=["listed", "random"])
def test_samples_rare_triangles_without_packing_large_group(spark, monkeypatch, n_near):
    near_origin = [(5e-7, 1e-12), *((x, 0) for x in np.linspace(0, 1e-6, n_near))]
    points = create_points_df(
        spark, [*near_origin, (0, 0), (1e-6, 0), *((x, 0) for x in range(1, 900))]
    )
    packed_row_counts, original_pack = [], draws.pack

    def pack_spy(df, keys):
        packed_row_counts.append(df.count())
        return original_pack(df, keys)

    sample_fn = partial(draws.draw_models, search=Search(12, shape=CIRCLE))
    single_task_rows = sorted(
        apply_by_group_size(points, ["set_id"], sample_fn).collect()
    )
    monkeypatch.setattr(draws, "pack", pack_spy)
    with session_settings(spark, {GROUP_ROWS_KEY: "800"}):
        assert (
            sorted(apply_by_group_size(points, ["set_id"], sample_fn).collect())
            == single_task_rows
        )
    assert len(single_task_rows) == 12 and max(packed_row_counts) <= 800


def test_packed_point_sort_keys_match_shuffled_sample_order(spark):
    points = create_points_df(
        spark, [(x % 7, 0) for x in range(30)] + [(x, 1) for x in range(9)]
    )
    packed = apply_by_group_size(
        points, ["set_id"], partial(draws.pack_for_draws, seed=5)
    ).first()["points"]
    sample = apply_by_group_size(
        points, ["set_id"], partial(shuffled_samples, size=39, seeds=[5])
    )
    sorted_points = [
        (point.x, point.y) for point in sorted(packed, key=lambda point: point.ticket)
    ]
    assert sorted_points == [(row.x, row.y) for row in sample.orderBy("slot").collect()]


def test_pool_maps_distinct_positions_to_distinct_rows():
    pool = Population([np.array([7, 8])], [1000])
    assert pool.rows_at(np.array([500, 3, 500])).tolist() == [7, 8, 7]
    with pytest.raises(PoolTooSmallError):
        pool.rows_at(np.array([3, 4]))


def test_pool_duplicate_rate_matches_full_population_sampling(spark):
    n_rows, n_draws = 40_000, 2000
    points = create_df(
        spark, set_id=[0] * n_rows, x=np.arange(1.0, n_rows + 1), y=[0.0] * n_rows
    )
    pairs = pairs_with_replacement(points, ["set_id"], Search(n_draws)).toPandas()
    expected_distinct = n_rows * (1 - (1 - 1 / n_rows) ** (2 * n_draws))
    n_duplicates = pd.concat([pairs.x1, pairs.x2]).duplicated().sum()
    assert_count_plausible(n_duplicates, 2 * n_draws - expected_distinct)


@pytest.mark.parametrize("iterations", [200, 5000])
def test_bernoulli_samples(tables, iterations):
    points = get_finite_points(tables, once=True)
    sampled = tables.run(samples.bernoulli_sample, iterations=iterations)
    fraction = min(round(100 * iterations / len(points)) / 100 + 0.05, 1)
    assert set(sampled.fraction) == {fraction}
    assert len(sampled.merge(points)) == len(sampled.drop_duplicates()) == len(sampled)
    assert fraction < 1 or len(sampled) == 2 * len(points)
    first, second = (
        points.point_id.isin(sampled.point_id[sampled.side == side]) for side in (1, 2)
    )
    for mask, probability in [
        (first, fraction),
        (second, fraction),
        (first & second, fraction**2),
    ]:
        for chunk in (mask, *np.array_split(mask.to_numpy(), 10)):
            assert_count_plausible(chunk.sum(), probability * len(chunk))
