"""Helpers for running jobs and comparing their results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from steadyfit.plain_sql import load_plain_sql
from steadyfit.sources.commits import CommitFolder

# Use Spark's default file listing, and size scan tasks to fit two files at the default file open cost.
DEFAULT_FILE_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000",
    "spark.sql.files.maxPartitionBytes": "8m",
}


class Tables:
    """A directory of Parquet tables that both Spark jobs and DuckDB can query."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self.run_ahead: dict[Callable, Future] = {}
        self.database = duckdb.connect()
        for path in folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self.database.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")

    def frame(self, job: Callable, **options) -> DataFrame:
        return job(self.spark, str(self.folder), **options)

    def rows(self, job: Callable, **options) -> pa.Table:
        if job in self.run_ahead and not options:
            return self.run_ahead[job].result()
        return self.frame(job, **options).toArrow()

    def run_side_by_side(self, jobs: Iterable[Callable]) -> None:
        """Eagerly run the jobs in parallel with default options and cache each result or exception."""
        with ThreadPoolExecutor(max_workers=6) as pool:
            futures = {job: pool.submit(self.rows, job) for job in jobs}
        self.run_ahead = futures

    def run(self, job: Callable, **options) -> pd.DataFrame:
        return self.rows(job, **options).to_pandas()

    def sql(self, query: str) -> pd.DataFrame:
        return self.database.sql(query).to_arrow_table().to_pandas()

    def expected_rows(self, job: Callable) -> pa.Table:
        return self.database.sql(load_plain_sql(job)).to_arrow_table()

    def expected(self, job: Callable) -> pd.DataFrame:
        return self.expected_rows(job).to_pandas()

    def points(self, once: bool = False) -> pd.DataFrame:
        points = self.sql("FROM sample_points")
        return points.drop_duplicates("point_id") if once else points

    def assert_matches_sql(self, job: Callable, **options) -> None:
        assert_same_rows(self.rows(job, **options), self.expected_rows(job))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_before_write(table: str | None, after: int = 0) -> Iterator[None]:
    """Allow `after` writes to `table` to commit, then raise `Stopped` on the next one."""
    original_commit = CommitFolder.commit
    write_counter = count()

    def crash_or_commit(folder, *args, **options):
        if folder.path.endswith(f"/{table}") and next(write_counter) >= after:
            raise Stopped
        return original_commit(folder, *args, **options)

    with patch.object(CommitFolder, "commit", crash_or_commit):
        yield


def create_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from the given columns, keeping NaN distinct from null."""
    return spark.createDataFrame(pa.table(columns))


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts += (
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        )


def create_points_df(spark: SparkSession, points: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of points from (x, y) pairs, all with `set_id` 0."""
    schema = pa.schema({"set_id": pa.int64(), "x": pa.float64(), "y": pa.float64()})
    rows = [{"set_id": 0, "x": x, "y": y} for x, y in points]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats may differ by about 1e-6."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual[field.name]
        right = expected[field.name]
        assert pc.is_null(left).equals(
            pc.is_null(right)
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1.01e-6, err_msg=field.name
            )
        else:
            np.testing.assert_array_equal(
                left.drop_null(), right.drop_null(), err_msg=field.name
            )
