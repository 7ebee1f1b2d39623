"""Test that the per-group row limit changes the query plan but never the results."""

import inspect

import numpy as np
import pytest
from pyspark.sql import functions as F

from steadyfit.catalog import get_all_jobs
from steadyfit.operators.groups import apply_by_group_size
from steadyfit.operators.line_fit import draw_pairs
from steadyfit.operators.lookup import Lookup
from steadyfit.plans import candidates, requests, steps
from steadyfit.settings import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.awkward_tables import timestamp_at, write_table
from tests.support import assert_same_rows, session_settings

SEEDED_JOBS = [
    job
    for job in get_all_jobs().values()
    if "seed" in inspect.signature(job).parameters
]


@pytest.mark.parametrize(
    "job", [*SEEDED_JOBS, steps.first_pairs, steps.whole_table_pairs]
)
def test_seeded_job_results_are_independent_of_group_limit(case_named, job):
    results = []
    for case in ("awkward", "awkward:60", "awkward:4"):
        with case_named(case, run_ahead=SEEDED_JOBS) as tables:
            results.append(tables.rows(job).flatten())
    assert_same_rows(results[1], results[0])
    assert_same_rows(results[2], results[0])


def make_noisy_points(n_points: int) -> list[tuple]:
    x, noise = np.random.default_rng(0).normal(size=(2, n_points))
    return [
        (i, 1, None, x[i], 30 * x[i] + 10 * noise[i], timestamp_at(0), timestamp_at(0))
        for i in range(n_points)
    ]


def test_request_result_is_independent_of_other_queued_requests(spark, tmp_path):
    write_table(
        tmp_path / "sample_points.parquet", "sample_points", make_noisy_points(300)
    )
    queue = [
        (i, 1, 1, n_draws, 20 + i, timestamp_at(0))
        for i, n_draws in enumerate([90, 250, 2**31 - 1])
    ]
    results = []
    for n_queued in (1, 3):
        write_table(tmp_path / "fit_requests.parquet", "fit_requests", queue[:n_queued])
        with session_settings(spark, {GROUP_ROWS_KEY: "400"}):
            results.append(
                sorted(requests.fit_request_batch(spark, str(tmp_path)).collect())
            )
    assert results[0][0] == results[1][0] and results[1][2].n_drawn == 300


def test_draw_ranking_for_large_set_is_distributed_across_tasks(spark):
    points = spark.range(4000).selectExpr("0 AS set_id", "double(id) AS x", "0d AS y")
    with session_settings(spark, {GROUP_ROWS_KEY: "500"}):
        pairs = draw_pairs(points, ["set_id"], iterations=10**6)
    rows_by_task = (
        spark.read.parquet(*pairs.inputFiles()).groupBy(F.input_file_name()).count()
    )
    assert (
        pairs.count() == 4000
        and max(n_rows for _, n_rows in rows_by_task.collect()) < 2000
    )


def test_large_groups_do_not_rescan_source_table(spark, tmp_path):
    spark.range(900).selectExpr("if(id < 300, 0, id) AS key").write.parquet(
        f"{tmp_path}/table"
    )
    scans_source = {}

    def record_source_scan(groups):
        scans_source[groups.is_large] = any(
            "/table/" in path for path in groups.rows.inputFiles()
        )
        return groups.rows

    with session_settings(spark, {GROUP_ROWS_KEY: "60"}):
        assert (
            apply_by_group_size(
                spark.read.parquet(f"{tmp_path}/table"), ["key"], record_source_scan
            ).count()
            == 900
        )
    assert scans_source == {False: True, True: False}


def test_estimates_handle_many_duplicates_in_any_file_layout(spark, tmp_path):
    base_rows = [
        (min(i, 60), 1, None, 0, 0 if i < 60 else 99, timestamp_at(0), timestamp_at(0))
        for i in range(100)
    ]
    write_table(
        tmp_path / "whole/sample_points.parquet", "sample_points", base_rows * 200
    )
    for i in range(20):
        path = tmp_path / f"parts/sample_points.parquet/hour={i}/part-0.parquet"
        write_table(path, "sample_points", base_rows * 10)
    estimates = []
    for data_dir in (tmp_path / "whole", tmp_path / "parts"):
        write_table(
            data_dir / "candidate_lines.parquet",
            "candidate_lines",
            [(1, 1, 0, 0, None)],
        )
        estimates += candidates.estimate_candidate_scores(
            spark, str(data_dir)
        ).collect()
    assert estimates[0] == estimates[1] and estimates[0].n_rows == 20_000
    assert estimates[0].estimated_score == pytest.approx(8000 * 20, abs=20_000)


@pytest.mark.parametrize(
    "wide",
    [
        "sequence(1, 500)",
        "struct(array(struct(repeat('x', 2000))))",
        "map(1, array(binary(repeat('x', 2000))))",
    ],
)
def test_broadcast_size_estimate_includes_nested_columns(spark, wide):
    with session_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        assert Lookup(
            spark.range(1).selectExpr("id", "array(1)"), ["id"]
        ).fits_broadcast
        assert not Lookup(
            spark.range(1).selectExpr("id", f"{wide} AS wide"), ["id"]
        ).fits_broadcast
