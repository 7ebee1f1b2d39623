"""Manage checkpoints and scratch data in the shared folder set by `spark.checkpoint.dir`.

Intermediate results are written there whenever lineage is truncated, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="steadyfit-")
    if current_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return `out_dir` if given, otherwise a unique path under the checkpoint folder."""
    return (
        out_dir
        or f"{get_checkpoint_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows. Has less startup overhead than `store`, so suits summaries."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet. Faster to read than a checkpoint, so suits point data."""
    return _write_and_read_back(rows, _new_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the scope.

    Write or collect a job's result inside the scope, as it may read from those folders.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            fs, path = hadoop_path(spark, folder)
            fs.delete(path, True)


def store_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of `build_fn` as Parquet, then clean up its scratch and shuffle files."""
    folder = _new_scratch_folder(spark)
    with scratch_scope(spark):
        result = _write_and_read_back(build_fn(), folder)
    # Spark removes unused shuffle files on garbage collection, by default every 30 minutes.
    spark._jvm.System.gc()
    return result


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return a location's Hadoop `FileSystem` and `Path`, as PySpark has no file system API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize_and_measure(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute the named SQL aggregates over them in the same pass."""
    observation = Observation()
    metrics = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    materialized = materialize_fn(rows.observe(observation, *metrics))
    return materialized, observation.get


def _new_scratch_folder(spark: SparkSession) -> str:
    folder = resolve_output_dir(spark, "stored")
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
