"""Streaming tests for out-of-order files, duplicates across batches and failures between writes."""

from contextlib import suppress
from shutil import copy

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from steadyfit.plans import point_files
from steadyfit.settings import BATCH_BYTES_KEY
from steadyfit.sources.commits import read_output
from steadyfit.streaming import feeds, fitting, monitoring
from tests.awkward_tables import timestamp_at, write_table
from tests.brute_force import assert_good_line, get_fittable_groups
from tests.support import assert_same_rows, session_settings, stop_before_write


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (monitoring.stream_outlier_alerts, None),
        (monitoring.stream_hourly_fit_quality, "hours"),
        (monitoring.stream_outlier_bursts, "bursts"),
        (fitting.stream_best_candidate, "leaders"),
        (fitting.stream_window_fits, "fits"),
    ],
)
def test_batches_and_restarts_do_not_change_the_result(
    awkward, tmp_path, job, last_table
):
    spark = awkward.spark
    input_dir = tmp_path / "sample_points.parquet"
    input_dir.mkdir()
    for name in ("point_sets", "candidate_lines"):
        copy(awkward.folder / f"{name}.parquet", tmp_path)
    points = pq.read_table(awkward.folder / "sample_points.parquet")

    def write_parts_and_run(*parts):
        for part in parts:
            pq.write_table(
                points.take(np.arange(part, len(points), 4)),
                input_dir / f"{part}.parquet",
            )
        return job(spark, str(tmp_path), f"{tmp_path}/out")

    write_parts_and_run(0)
    expectation = (
        pytest.raises(StreamingQueryException, match="Stopped")
        if last_table
        else suppress()
    )
    with stop_before_write(last_table), expectation:
        write_parts_and_run(1)
    with session_settings(spark, {BATCH_BYTES_KEY: "1"}):
        result_df = write_parts_and_run(2, 3)
    assert_same_rows(result_df.toArrow(), awkward.frame(job).toArrow())


def write_outlier_batch(data_dir, batch_id: int, minutes: list[int]) -> None:
    """Write outliers of a horizontal line, using each minute as the event time and point ID."""
    rows = [
        (minute, 1, None, 0, 99, timestamp_at(minute), timestamp_at(minute))
        for minute in minutes
    ]
    write_table(
        data_dir / "sample_points.parquet" / f"{batch_id}.parquet",
        "sample_points",
        rows,
    )
    write_table(
        data_dir / "point_sets.parquet",
        "point_sets",
        [(1, None, 0, 0, timestamp_at(0), None)],
    )


def test_out_of_order_outlier_merges_two_bursts(spark, tmp_path):
    burst_sizes = []
    for batch_id, minutes in enumerate([[20, 25, 30, 50, 55, 60, 99], [40], [10, 22]]):
        write_outlier_batch(tmp_path, batch_id, minutes)
        bursts_df = monitoring.stream_outlier_bursts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        burst_sizes.append([burst.n_outliers for burst in bursts_df.collect()])
    assert burst_sizes == [[3, 3], [7], [9]]


def test_deduplicates_late_records_and_prunes_day_partitions(spark, tmp_path):
    def run_batch(batch_id: int, minutes: list[int]) -> list[int]:
        write_outlier_batch(tmp_path, batch_id, minutes)
        alerts_df = monitoring.stream_outlier_alerts(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return sorted(alert.point_id for alert in alerts_df.collect())

    for batch_id, minutes in enumerate([[9, 9], [2000], [4000]]):
        run_batch(batch_id, minutes)
    _, *later_partitions = sorted((tmp_path / "out/seen").glob("day=*"))
    for partition in later_partitions:
        (partition / "part-broken.parquet").write_text(
            "made-up damage, which only a read would notice"
        )
    assert len(later_partitions) == 2 and run_batch(3, [9, 1]) == [1, 9, 2000, 4000]
    assert not (tmp_path / "out/progress/state").exists()


def test_quarantines_late_and_null_timestamp_points(awkward, tmp_path):
    awkward.frame(monitoring.stream_hourly_fit_quality, out_dir=str(tmp_path))
    points = awkward.points(once=True)
    is_on_time = points.received_at - points.observed_at <= pd.Timedelta(hours=1)
    quarantined = awkward.sql(f"FROM '{tmp_path}/set_aside/*/*.parquet'")
    assert sorted(quarantined.point_id) == sorted(points.point_id[~is_on_time])


def test_finds_hours_to_update_without_rescanning_points(spark, tmp_path, monkeypatch):
    original_time_span = feeds.time_span
    rows_read = []

    def spy_time_span(df, *args):
        rows_read.append(df.count())
        return original_time_span(df, *args)

    monkeypatch.setattr(feeds, "time_span", spy_time_span)
    for batch_id, minutes in enumerate([[0, 1, 119, 500], [57, 58, 59, 60, 61]]):
        write_outlier_batch(tmp_path, batch_id, minutes)
        hourly_df = monitoring.stream_hourly_fit_quality(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert [row.n_points for row in hourly_df.orderBy("hour_start").collect()] == [
        5,
        3,
        1,
    ]
    assert rows_read == [2]


def test_handles_nulls_late_points_duplicates_and_empty_batches(spark, tmp_path):
    def make_point(point_id, set_id=1, y=5, observed=0, received=0):
        return (
            point_id,
            set_id,
            None,
            0,
            y,
            timestamp_at(observed),
            timestamp_at(received),
        )

    initial_rows = [
        make_point(1),
        make_point(1),
        make_point(None),
        make_point(2, set_id=None),
        make_point(3, y=None),
    ]
    rows_to_quarantine = [make_point(4, observed=None), make_point(5, received=61)]
    write_table(
        tmp_path / "point_sets.parquet",
        "point_sets",
        [(1, None, 0, 0, timestamp_at(0), None)],
    )
    for batch_id, rows in enumerate(
        [[], initial_rows, [make_point(1)], rows_to_quarantine]
    ):
        write_table(
            tmp_path / f"sample_points.parquet/{batch_id}.parquet",
            "sample_points",
            rows,
        )
        hourly_df = monitoring.stream_hourly_fit_quality(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert hourly_df.collect() == [(1, timestamp_at(0), 3, 2, 10, False)]
    quarantined_df = read_output(spark, f"{tmp_path}/out/set_aside")
    assert sorted(row.point_id for row in quarantined_df.collect()) == [4, 5]
    assert len(list((tmp_path / "out/hours").iterdir())) == 2


def test_window_fits(tables):
    points = tables.sql("""
        SELECT DISTINCT point_id, set_id, x, y,
            time_bucket(INTERVAL 3 HOUR, observed_at) - to_hours(unnest([0, 3])) AS window_start
        FROM sample_points
        WHERE isfinite(x) AND isfinite(y) AND received_at <= observed_at + INTERVAL 1 HOUR
        """)
    windows = get_fittable_groups(points, ["set_id", "window_start"])
    fits = tables.run(fitting.stream_window_fits)
    assert sorted(zip(fits.set_id, fits.window_start)) == sorted(windows)
    for fit in fits.itertuples():
        rows = windows[fit.set_id, fit.window_start]
        assert fit.n_points == len(rows)
        assert_good_line(rows, fit.a, fit.b, fit.total_score, 0.02)


def test_archived_files_are_fitted_as_they_arrive(tables):
    rows = tables.expected(point_files.scan_point_files)
    file_keys = ["csv_path", "file_no"]
    fittable_groups = get_fittable_groups(rows, file_keys)
    fits = tables.run(fitting.stream_fit_arriving_files).set_index(
        file_keys, verify_integrity=True
    )
    assert fits.n_rows.to_dict() == rows.groupby(file_keys).size().to_dict()
    for fit in fits.itertuples():
        if fit.Index in fittable_groups:
            assert_good_line(
                fittable_groups[fit.Index], fit.a, fit.b, fit.total_score, 0.02
            )
        else:
            assert np.isnan([fit.a, fit.b, fit.total_score]).all()


def test_records_each_file_exactly_once_and_tolerates_corrupt_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream():
        return fitting.fit_arriving_files(spark, str(input_dir), f"{tmp_path}/out")

    (input_dir / "first.csv").write_text("x,y\n0,0\n1,2\n")
    run_stream()
    # Simulate a corrupt CSV file with bytes that are not valid text.
    (input_dir / "noise.csv").write_bytes(bytes(range(256)) * 3)
    with stop_before_write("fits"), pytest.raises(StreamingQueryException):
        run_stream()
    (input_dir / "third.csv").write_text("y,x\n0,0\n1,2\n")
    slopes = [(fit.file.rpartition("/")[2], fit.a) for fit in run_stream().collect()]
    assert sorted(slopes) == [("first.csv", 2), ("noise.csv", None), ("third.csv", 0.5)]
