"""Default fit settings and limits configurable through the Spark session."""

import math

from pyspark.sql import SparkSession

CUTOFF = 20.0
ITERATIONS = 5000
SEED = 42
SCORE_DECIMALS = 6
PREVIEW_PAIRS = 20

# By default, the file stream source skips files over a week older than the latest file.
UNLIMITED_FILE_AGE = "36500d"

GROUP_ROWS_KEY = "spark.steadyfit.maxGroupRows"
BROADCAST_BYTES_KEY = "spark.steadyfit.maxBroadcastBytes"
WHOLE_FILE_BYTES_KEY = "spark.steadyfit.maxWholeFileBytes"
BATCH_BYTES_KEY = "spark.steadyfit.maxBatchBytes"

_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 10_000_000


def validate_fit_settings(iterations: int, cutoff: float) -> None:
    """Raise ValueError unless `iterations` is at least 1 and `cutoff` is finite and positive."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    if not 0 < cutoff < math.inf:
        raise ValueError(f"cutoff must be a finite positive number, got {cutoff}")


def max_group_rows(spark: SparkSession) -> int:
    """Return the row limit for processing a group in one task. Larger groups are distributed."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "32768"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured size. Larger tables are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the size limit for reading a point file whole. Larger files are read in splits."""
    return int(spark.conf.get(WHOLE_FILE_BYTES_KEY, str(8 << 20)))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of new files to read per streaming micro-batch."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(256 << 30)))


def task_count(spark: SparkSession, n_rows: int | None = None) -> int:
    """Return the number of tasks for a compute-heavy stage.

    Uses at least one task per core and scales with the row count up to the shuffle partition count,
    exceeding it only if tasks would otherwise be too large. Adaptive query execution sizes stages
    by bytes, which would leave most cores idle here.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_rows is not None:
        n_partitions = max(
            min(n_partitions, n_rows // _MIN_ROWS_PER_TASK),
            n_rows // _MAX_ROWS_PER_TASK,
        )
    return max(n_partitions, spark.sparkContext.defaultParallelism)
