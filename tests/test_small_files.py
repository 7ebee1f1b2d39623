"""Tests for handling many small files: written contents and read task counts."""

from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest

from steadyfit.kernels.files import write_parts
from steadyfit.sources.csv_points import read_written_points, write_points
from tests.support import DEFAULT_FILE_LISTING_CONF, session_settings, stage_widths


def test_task_count_scales_with_data_size_not_file_count(spark, tmp_path):
    points = spark.range(600).selectExpr(
        "id AS key", "0L AS row_index", "id / 7 AS x", "1d AS y"
    )
    write_points(points, f"{tmp_path}/files", by=["key"])
    with session_settings(spark, DEFAULT_FILE_LISTING_CONF), stage_widths(
        spark
    ) as task_counts:
        conf_before = spark.conf.getAll
        loaded_df = read_written_points(spark, f"{tmp_path}/files", by=["key BIGINT"])
        assert sorted(loaded_df.select(points.columns).collect()) == points.collect()
        assert loaded_df.sparkSession is spark and spark.conf.getAll == conf_before
    assert max(task_counts) <= 2 * max(8, spark.sparkContext.defaultParallelism)


def test_output_matches_on_mounted_and_remote_storage(spark, tmp_path):
    keys = ["plain", "a/b=c%41 +\N{LATIN SMALL LETTER E WITH ACUTE}", None]
    values = [0.1, -0.0, 1e-320, 1.7e308, None]
    rows = [(keys[i % 3], i, values[i % 5], i / 3) for i in range(60)]
    points = spark.createDataFrame(
        rows, "key STRING, row_index BIGINT, x DOUBLE, y DOUBLE"
    )
    outputs = []
    for is_mounted in (True, False):
        out_dir = tmp_path / f"mounted {is_mounted}"
        with (
            patch("steadyfit.sources.csv_points.is_mounted", return_value=is_mounted),
            session_settings(
                spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
            ),
        ):
            write_points(points.coalesce(2), str(out_dir), by=["key"])
        assert (out_dir / "_SUCCESS").exists()
        outputs.append(
            sorted((part.parent.name, part.read_text()) for part in out_dir.glob("*/*"))
        )
        loaded_df = read_written_points(spark, str(out_dir), by=["key STRING"]).sort(
            "row_index"
        )
        assert loaded_df.select(points.columns).collect() == rows
    assert outputs[0] == outputs[1]


def test_task_retry_does_not_duplicate_rows(tmp_path):
    batch = pa.record_batch({"key": ["a", "b"], "text": ["1\n", "2\n"]})

    def yield_then_fail():
        yield batch
        raise ConnectionError

    def run_attempt(attempt_id, batches):
        task_context = SimpleNamespace(
            partitionId=lambda: 3, taskAttemptId=lambda: attempt_id
        )
        with patch("pyspark.TaskContext.get", return_value=task_context):
            list(write_parts(batches, str(tmp_path), "csv", "x\n"))

    with pytest.raises(ConnectionError):
        run_attempt(1, yield_then_fail())
    assert [part.parent.name for part in tmp_path.glob("*/part-*")] == ["key=a"]
    run_attempt(2, [batch])
    assert sorted(part.read_text() for part in tmp_path.glob("*/part-*")) == [
        "x\n1\n",
        "x\n2\n",
    ]
