"""Write and scan large numbers of small text files, where per-file overhead dominates."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from steadyfit import settings
from steadyfit.kernels.files import HIVE_DEFAULT_PARTITION, write_parts
from steadyfit.sources.workspace import hadoop_path

_LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# Opening a file takes about as long as parsing this much text.
_OPEN_COST_BYTES = 16 << 10


def is_mounted(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder is on a local or mounted file system, unlike e.g. HDFS or S3."""
    return hadoop_path(spark, folder)[0].getUri().getScheme() == "file"


def write_to_mount(
    df: DataFrame,
    folder: str,
    by: Sequence[str],
    line: Column,
    extension: str,
    header: str = "",
) -> None:
    """Write each row's `line` to a new folder in `partitionBy` layout, with a `_SUCCESS` marker.

    The rows must be sorted on `by` within partitions. On a mount, Spark's built-in writers may fork
    a `chmod` process for every file and subfolder, which is far slower than writing a small file.
    """
    fs, path = hadoop_path(df.sparkSession, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    root = fs.makeQualified(path).toUri().getPath()
    partition_cols = (F.col(key).cast("string") for key in by)
    text_df = df.select(*partition_cols, F.concat(line, F.lit("\n")).alias("text"))
    write_fn = partial(write_parts, root=root, extension=extension, header=header)
    text_df.mapInArrow(write_fn, text_df.schema).collect()
    fs.create(path.suffix("/_SUCCESS")).close()


def scan_files(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Call `read_fn` with a reader whose task count scales with data size, not file count.

    By default, Spark lists each subfolder in a separate task and adds a 4 MB open cost per file.
    Both settings are session-level, so the scan is set up in a copy of the caller's session.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(_LISTING_TASKS_KEY, settings.task_count(spark))
    scan_session.conf.set(
        _OPEN_COST_KEY, spark.conf.get(_OPEN_COST_KEY, str(_OPEN_COST_BYTES))
    )
    df = read_fn(scan_session.read)
    # A union inherits the session of its left side, so later steps run in the caller's session.
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def partition_value(key: str) -> Column:
    """Extract the unescaped value of the partition column `key` from a row's file path.

    Spark's partition discovery does this too, but on the driver and for all folders at once.
    """

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    raw = F.substring_index(
        F.substring_index("_metadata.file_path", f"/{key}=", -1), "/", 1
    )
    # Special characters are escaped twice: once in the folder name and again in its URL.
    value = F.when(raw.contains("%"), percent_decode(percent_decode(raw))).otherwise(
        raw
    )
    return F.nullif(value, F.lit(HIVE_DEFAULT_PARTITION))
