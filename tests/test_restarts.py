"""Tests for idempotency and failure recovery of batch jobs that write output."""

from datetime import datetime
from pathlib import Path
from shutil import copy

import pytest
from pyspark.sql import functions as F

from steadyfit import load_points, scratch_scope
from steadyfit.plans import corrections, logged_draws, point_files, requests
from steadyfit.settings import BATCH_BYTES_KEY
from steadyfit.sources.commits import CommitTable, UpsertTable, read_output
from steadyfit.sources.tables import read_table, read_set_points
from steadyfit.sources.workspace import get_checkpoint_dir, store
from steadyfit.streaming import fitting
from tests.awkward_tables import write_table
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    session_settings,
    stop_before_write,
)


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().collect() == []
    table.replace(spark.range(3))
    failing_df = spark.range(99).selectExpr(
        "if(id < 90, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    table.commit(spark.range(5).write.options(**no_marker_options).parquet, full=True)
    assert table.read().count() == 3
    table.append(spark.range(1))
    assert table.read().count() == read_output(spark, str(tmp_path)).count() == 4


def test_upserts_survive_compaction_and_replay(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key BIGINT, value BIGINT", ["key"])
    for batch_id in [*range(17), 16, 17]:
        table.append(create_df(spark, key=[batch_id % 5], value=[batch_id]), batch_id)
    assert dict(table.read().collect()) == {0: 15, 1: 16, 2: 17, 3: 13, 4: 14}
    assert len(table.current_folders()) == 3


def test_upsert_ignores_stale_versions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key BIGINT, v BIGINT", ["key"], version="v"
    )
    table.append(create_df(spark, key=[1, 2], v=[5, 5]))
    table.append(create_df(spark, key=[1, 2], v=[4, 6]))
    assert dict(table.read().collect()) == {1: 5, 2: 6}
    assert dict(read_output(spark, str(tmp_path)).collect()) == {1: 5, 2: 6}


def test_ingest_is_idempotent(awkward, tmp_path):
    for _ in range(2):
        awkward.assert_matches_sql(point_files.csv_points_ingest, out_dir=str(tmp_path))
    quarantine = awkward.sql(f"FROM '{tmp_path}/quarantine/*/*.parquet'")
    assert list(quarantine.line_text).count(",x,y") == 2 and "ok" not in set(
        quarantine.status
    )


def test_export_overwrites_previous_output(awkward, tmp_path, either_size):
    for _ in range(2):
        awkward.assert_matches_sql(point_files.csv_points_export, out_dir=str(tmp_path))
    assert all(
        part.read_text().startswith(",x,y\n") for part in tmp_path.glob("*/*.csv")
    )
    assert load_points(awkward.spark, str(tmp_path)).count() == len(awkward.points())


def test_replay_resumes_after_interruption(awkward, tmp_path):
    options = {"out_dir": str(tmp_path), "sets_per_commit": 5}
    with stop_before_write("fits", after=1), pytest.raises(Stopped):
        awkward.frame(logged_draws.replay_logged_fit, **options)
    n_committed = len(awkward.sql(f"FROM '{tmp_path}/fits/*/*.parquet'"))
    assert 0 < n_committed < len(awkward.expected(logged_draws.replay_logged_fit))
    awkward.assert_matches_sql(logged_draws.replay_logged_fit, **options)


def test_processes_only_new_requests_and_revisions(awkward, tmp_path):
    copy(awkward.folder / "sample_points.parquet", tmp_path)
    batches = [
        [(1, 1, 1), (2, 1, 2), (3, 5, 3)],
        [(2, 2, 10), (3, 4, 10), (4, 1, 404)],
        [],
    ]
    for i, batch in enumerate(batches):
        rows = [(*request, 50, None, datetime(2025, 3, 1)) for request in batch]
        write_table(
            tmp_path / "fit_requests.parquet" / f"{i}.parquet", "fit_requests", rows
        )
        results = requests.fit_request_batch(
            awkward.spark, str(tmp_path), f"{tmp_path}/out"
        )
    current_rows = results.select("request_id", "revision", "set_id").collect()
    written_rows = awkward.sql(f"FROM '{tmp_path}/out/results/*/*.parquet'")
    assert sorted(current_rows) == [(1, 1, 1), (2, 2, 10), (3, 5, 3), (4, 1, 404)]
    assert sorted(written_rows.request_id) == [1, 2, 2, 3, 4]


def test_fix_merge_is_order_independent_and_atomic(awkward, tmp_path):
    spark = awkward.spark
    fixes = read_table(spark, awkward.folder, "point_fixes")
    point_store = corrections.PointStore(spark, str(tmp_path))
    points = read_set_points(spark, awkward.folder, "point_id")
    point_store.merge(points, fixes.limit(0))
    with stop_before_write("points"), pytest.raises(Stopped):
        point_store.merge(points, fixes)
    assert point_store.read().filter("origin <> 'original'").count() == 0
    for remainder in (1, 0, 1):
        point_store.merge(points, fixes.filter(F.col("fix_id") % 2 == remainder))
    single_batch_df = awkward.frame(corrections.merge_point_fixes)
    assert set(point_store.read().collect()) == set(single_batch_df.collect())
    assert sorted(point_store.quarantine.read().toPandas().fix_id) == [6, 7]


def test_rescores_only_affected_sets(awkward, tmp_path):
    awkward.assert_matches_sql(
        corrections.refresh_best_after_fixes, out_dir=str(tmp_path)
    )
    assert set(awkward.sql(f"FROM '{tmp_path}/scores/*1-part-*/*.parquet'").set_id) == {
        1,
        3,
        13,
    }
    awkward.assert_matches_sql(
        corrections.refresh_best_after_fixes, out_dir=str(tmp_path)
    )
    assert len(list(tmp_path.glob("scores/*"))) == 2


INITIAL_LOAD_FILTERS = {
    "sample_points": "point_id % 2 = 0 AND set_id <> 3",
    "candidate_lines": "model_id % 3 = 0",
    "point_fixes": "fix_id % 4 <> 0",
    "csv_lines": "hash(csv_path, file_no) % 2 = 0",
}


@pytest.mark.parametrize(
    "job",
    [
        corrections.merge_point_fixes,
        corrections.refresh_best_after_fixes,
        fitting.stream_fit_arriving_files,
        point_files.csv_points_ingest,
        point_files.csv_points_export,
    ],
)
def test_rerun_with_new_data_matches_full_load(awkward, tmp_path, job):
    for table, predicate in INITIAL_LOAD_FILTERS.items():
        rows = awkward.database.sql(f"FROM {table} WHERE {predicate}")
        rows.to_parquet(f"{tmp_path}/{table}.parquet")
    initial_rows = job(awkward.spark, str(tmp_path), f"{tmp_path}/out").collect()
    with session_settings(awkward.spark, {BATCH_BYTES_KEY: "4000"}):
        rerun_df = awkward.frame(job, out_dir=f"{tmp_path}/out")
    assert_same_rows(rerun_df.toArrow(), awkward.frame(job).toArrow())
    assert set(initial_rows) != set(rerun_df.collect())


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    def list_checkpoints() -> set[Path]:
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).glob("stored-*")
        )

    get_checkpoint_dir(spark)
    unscoped_df = store(spark.range(3))
    paths_before = list_checkpoints()
    with scratch_scope(spark):
        assert (
            store(spark.range(5)).count() == 5
            and len(list_checkpoints() - paths_before) == 1
        )
    assert list_checkpoints() == paths_before and unscoped_df.count() == 3
