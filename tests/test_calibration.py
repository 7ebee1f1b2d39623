"""Test sensor calibration against a brute-force search over offsets and corrected point pairs."""

import numpy as np
import pytest

from steadyfit import read_output
from steadyfit.plans import calibration
from steadyfit.plans.calibration import calibrate_sensors_and_fit
from tests import brute_force as brute
from tests.awkward_tables import timestamp_at, write_table


def test_lines_and_offsets_are_near_optimal(tables):
    points = tables.points(once=True).dropna(subset="sensor_id")
    points = points[np.isfinite(points.x) & np.isfinite(points.y)]
    points = points[points.groupby("set_id").x.transform("nunique") > 1]
    result = tables.run(calibrate_sensors_and_fit)
    rows = points.merge(result, on=["set_id", "sensor_id"])
    rows = rows.assign(
        r=rows.y - rows.a * rows.x - rows.b, y=rows.y - rows.sensor_offset
    )
    rows["loss"] = (rows.r - rows.sensor_offset).abs().clip(upper=20)
    grouped_losses = rows.groupby(["set_id", "sensor_id"]).loss
    assert len(rows) == len(points) == result.n_points.sum()
    np.testing.assert_allclose(
        grouped_losses.transform("sum"), rows.total_score, atol=1e-4
    )

    for _, group in rows.groupby("sensor_id"):
        (offset,) = group.sensor_offset.unique()
        candidate_offsets = np.array([offset, 0, *group.r])
        costs = np.abs(group.r.values - candidate_offsets[:, None]).clip(max=20).sum(
            axis=1
        ) + np.abs(candidate_offsets)
        assert costs[0] - costs.min() <= 0.05 * len(group)
    for _, group in rows.groupby("set_id"):
        corrected = group[["x", "y"]].to_numpy()
        p, q = brute.generate_ordered_samples(corrected, 2)
        a, b = (values[p[:, 0] != q[:, 0], None] for values in brute.line_through(p, q))
        losses = (
            np.abs(group.y.values - a * group.x.values - b).clip(max=20).mean(axis=1)
        )
        assert np.mean(losses < group.loss.mean() - 0.05) <= 0.02


def test_detects_and_corrects_injected_offset(spark, tmp_path, either_size):
    # Synthetic readings on three lines. Every fifth comes from sensor 2, which has a +35 offset.
    rows = [
        (
            i,
            i % 3,
            2 if i % 5 == 0 else 1,
            i,
            (i % 3) * i + 35 * (i % 5 == 0),
            timestamp_at(0),
            timestamp_at(0),
        )
        for i in range(90)
    ]
    write_table(tmp_path / "sample_points.parquet", "sample_points", rows)
    result = calibrate_sensors_and_fit(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).toPandas()
    assert set(zip(result.sensor_id, result.sensor_offset)) == {(1, 0), (2, 35)}
    corrected = read_output(spark, f"{tmp_path}/out/corrected_points").toPandas()
    assert len(corrected) == 90
    assert list(corrected.corrected_y) == pytest.approx(
        list(corrected.set_id * corrected.x)
    )


def test_sensors_with_unchanged_lines_are_evaluated_once(spark, tmp_path, monkeypatch):
    # Synthetic readings. Sensor 2 has a +35 offset and is the only sensor in set 1, so that set is refitted.
    feeds = [(0, 1, 60), (0, 2, 30), (1, 2, 10), (2, 3, 50)]
    rows = [
        (
            100 * feed_index + x,
            set_id,
            sensor_id,
            x,
            x + 35 * (sensor_id == 2),
            timestamp_at(0),
            timestamp_at(0),
        )
        for feed_index, (set_id, sensor_id, n_points) in enumerate(feeds)
        for x in range(n_points)
    ]
    write_table(tmp_path / "sample_points.parquet", "sample_points", rows)
    evaluated_sensors = []
    original_better_offsets = calibration._better_offsets

    def record_sensors(points, *args):
        evaluated_sensors.append({point.sensor_id for point in points.collect()})
        return original_better_offsets(points, *args)

    monkeypatch.setattr(calibration, "_better_offsets", record_sensors)
    result = calibrate_sensors_and_fit(spark, str(tmp_path)).toPandas()
    assert set(zip(result.sensor_id, result.sensor_offset)) == {(1, 0), (2, 35), (3, 0)}
    assert not result.total_score.any()
    assert evaluated_sensors == [{1, 2, 3}, {2}]


def test_loss_reduction_is_exact_across_bucket_boundaries(spark):
    boundary_steps = np.arange(-13_000, 13_001, 1000)[:, None] + np.array(
        [-1, 0, 1, 400]
    )
    steps = np.array([*boundary_steps.flat, -(10**17), 10**17 - 1, 10**17])
    counts = np.arange(len(steps)) % 7
    rows = [(1, int(step), int(n)) for step, n in zip(steps, counts)]
    histogram = spark.createDataFrame(rows, "sensor_id BIGINT, step BIGINT, n BIGINT")
    actual = (
        calibration._with_loss_reduction(histogram).select("step", "saving").collect()
    )
    expected_reductions = (1000 - np.abs(steps - steps[:, None])).clip(min=0) @ counts
    assert sorted(actual) == sorted(zip(steps, expected_reductions))


def test_offset_search_handles_ties_and_extreme_residuals(spark, either_size):
    # Synthetic residuals. A cutoff of 1000 gives a step size of 1, so residuals equal step counts.
    residuals = {
        1: [-3000, 3000] * 9,
        2: [1e300] * 200 + [700] * 9,
        3: [51] * 9,
        4: [5e9] * 9,
    }
    rows = [
        (sensor_id, float(y)) for sensor_id, values in residuals.items() for y in values
    ]
    points = spark.createDataFrame(rows, "sensor_id BIGINT, y DOUBLE")
    points = points.selectExpr("*", "0d AS x", "0d AS a", "0d AS b")
    current_offsets = spark.range(1, 5).selectExpr(
        "id AS sensor_id", "50L AS offset_steps"
    )
    actual = calibration._better_offsets(points, current_offsets, cutoff=1000).collect()
    assert sorted(actual) == [
        (1, -3000, True),
        (2, 700, True),
        (3, 50, False),
        (4, 0, True),
    ]
