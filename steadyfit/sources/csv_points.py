"""Read and write point files: CSV with `x` and `y` columns, often after an unnamed row index.

Spark's CSV reader applies one header to all files by position, which silently swaps the columns of
a file headed `,y,x`. Files are therefore read as text, and each is parsed using its own header: its
first non-blank line. Every later non-blank line is a data row, even one that repeats the header.

Parsed rows contain the file keys, `row_index`, `x`, `y`, `has_columns` and `line_text`. A value
that is missing or not a finite decimal number becomes null; no row is dropped or raises an error.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steadyfit import settings
from steadyfit.functions import csv_text
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import finite_or_null
from steadyfit.operators.groups import repeat_rows
from steadyfit.operators.lookup import lookup_join
from steadyfit.sources.small_files import (
    partition_value,
    is_mounted,
    scan_files,
    write_to_mount,
)

FILE = ["file"]

# Stop Hadoop from writing a checksum file next to every small file on a local file system.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_TEXT_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS split",
    "value",
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Parse a point file, or all files under a folder, with each row's source path in `file`.

    Small files are read whole and parsed without a shuffle. Large files are read in splits.
    """
    is_small = F.col("file_size") <= settings.max_whole_file_bytes(spark)

    def read_text(reader: DataFrameReader, wholetext: bool) -> DataFrame:
        text_df = reader.options(**_TEXT_OPTIONS).text(path, wholetext=wholetext)
        return text_df.selectExpr(*_TEXT_COLUMNS, "_metadata.file_size")

    whole_files = scan_files(spark, partial(read_text, wholetext=True))
    parsed = _parse_whole_files(whole_files.filter(is_small))
    # The filter is pushed down to the file listing, so this check reads no files.
    if not whole_files.filter(~is_small).rdd.getNumPartitions():
        return parsed
    large_files = scan_files(spark, partial(read_text, wholetext=False)).filter(
        ~is_small
    )
    return parsed.union(_parse_splits(large_files))


def stream_text(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving under a folder, in batches suitable for `number_lines`."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFileAge=settings.UNLIMITED_FILE_AGE
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.text(folder).selectExpr(*_TEXT_COLUMNS)


def number_lines(text_df: DataFrame) -> DataFrame:
    """Return `file`, `line_no` and `line_text` for each line.

    The input must come directly from a scan, which preserves line order within splits. Line
    numbers increase within a file but are not stable across scans.
    """
    position = F.struct("split", F.monotonically_increasing_id().alias("serial"))
    return text_df.select(
        "file", position.alias("line_no"), F.col("value").alias("line_text")
    )


def parse_lines(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Parse a materialized table of `line_no` and `line_text` into point rows."""
    return _parse_rows(
        _with_header(lines, file_keys).filter("line_no <> header_no"), file_keys
    )


def _parse_whole_files(files: DataFrame) -> DataFrame:
    lines = F.split(F.ltrim("value", F.lit(_BYTE_ORDER_MARK)), "\n")
    files = files.withColumn("lines", F.filter(lines, csv_text.has_text))
    files = _with_layout(files.withColumn("header", F.get("lines", 0)))
    # With an inner explode, Spark would split each file twice more to check that it has lines.
    numbered = files.selectExpr("*", "posexplode_outer(lines) AS (line_no, line_text)")
    return _parse_rows(numbered.filter("line_no > 0"), FILE)


def _parse_splits(text_df: DataFrame) -> DataFrame:
    """Parse files read in splits, dropping exactly one header line per file.

    Line numbers are not stable across scans, so they cannot identify the header. Instead, lines
    equal to the header are counted and removed, and all but one are added back.
    """
    lines = _with_header(number_lines(text_df), FILE).drop("line_no", "header_no")
    header_counts = lines.filter("line_text = header").groupBy(lines.columns).count()
    repeated_headers = repeat_rows(header_counts, "(count - 1)", "copy_no").select(
        lines.columns
    )
    return _parse_rows(
        lines.filter("line_text <> header").union(repeated_headers), FILE
    )


def _with_header(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Join each non-blank line to its file's `header`, `header_no` and column positions."""
    lines = lines.filter(csv_text.has_text(F.col("line_text")))
    header_aggs = {"header": "min_by(line_text, line_no)", "header_no": "min(line_no)"}
    headers = lines.groupBy(*file_keys).agg(*alias_columns(header_aggs))
    return lookup_join(lines, _with_layout(headers), file_keys)


def _with_layout(files: DataFrame) -> DataFrame:
    """Add each column's position in `header`, or -1 if the column is missing."""
    column_names = csv_text.parse_header(F.col("header"))
    positions = {
        "row_index_at": "if(names[0] = '', 0, -1)",
        "x_at": "int(array_position(names, 'x')) - 1",
        "y_at": "int(array_position(names, 'y')) - 1",
    }
    return files.withColumn("names", column_names).select(
        *files.columns, *alias_columns(positions)
    )


def _parse_rows(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Parse each `line_text` using the column positions in the same row."""
    parsers = {
        "row_index": csv_text.whole_number,
        "x": csv_text.decimal_number,
        "y": csv_text.decimal_number,
    }
    raw_values = {
        name: csv_text.unquote(F.expr(f"get(fields, {name}_at)")) for name in parsers
    }
    has_columns = F.expr("least(x_at, y_at) >= 0 AS has_columns")
    return (
        lines.withColumn("fields", csv_text.split_fields(F.col("line_text")))
        .select(*file_keys, *alias_columns(raw_values), has_columns, "line_text")
        .withColumns({name: parse(F.col(name)) for name, parse in parsers.items()})
        .withColumns({axis: finite_or_null(axis) for axis in ("x", "y")})
    )


def write_points(points: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write `row_index`, `x` and `y` as CSV with the header `,x,y`, partitioned on `by`.

    The folder must not exist yet. Doubles round-trip exactly, and nulls become empty fields.
    """
    sorted_df = points.sortWithinPartitions(*by, "row_index")
    if by and is_mounted(points.sparkSession, folder):
        fields = (
            F.expr(f"nvl(string({name}), '')") for name in ("row_index", "x", "y")
        )
        write_to_mount(
            sorted_df, folder, by, F.concat_ws(",", *fields), "csv", header=",x,y\n"
        )
        return
    output_df = sorted_df.select(*by, F.col("row_index").alias(""), "x", "y")
    writer = output_df.write.options(**WITHOUT_CHECKSUM_FILES).partitionBy(*by)
    writer.csv(folder, header=True, emptyValue="")


def read_written_points(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = (),
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Read the output of `write_points` using its fixed schema.

    `by` lists the partition columns in DDL form. `extra_exprs` are SQL expressions for additional
    columns and may reference the source file's `_metadata`.
    """
    schema = "row_index BIGINT, x DOUBLE, y DOUBLE"
    fields = StructType.fromDDL(", ".join(by)) if by else []
    keys = {
        field.name: partition_value(field.name).cast(field.dataType) for field in fields
    }

    def read_csv(reader: DataFrameReader) -> DataFrame:
        reader = reader.options(
            header=True, mode="FAILFAST", recursiveFileLookup=bool(by)
        )
        return reader.csv(folder, schema=schema).select(
            "*", *alias_columns(keys), *map(F.expr, extra_exprs)
        )

    return scan_files(spark, read_csv) if by else read_csv(spark.read)
