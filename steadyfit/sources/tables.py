"""Schemas and readers for the input Parquet tables, and the views of them shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit import settings
from steadyfit.functions.lines import line_through_pair
from steadyfit.functions.numeric import all_finite
from steadyfit.operators.lookup import lookup_join

SCHEMAS = {
    "sample_points": (
        "point_id BIGINT, set_id BIGINT, sensor_id BIGINT, x DOUBLE, y DOUBLE,"
        " observed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "point_sets": (
        "set_id BIGINT, rig STRING, a DOUBLE, b DOUBLE, opened_at TIMESTAMP_NTZ, remark STRING"
    ),
    "csv_lines": "csv_path STRING, file_no INT, line_no BIGINT, line_text STRING",
    "logged_pairs": "set_id BIGINT, slot BIGINT, x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE",
    "candidate_lines": (
        "model_id BIGINT, set_id BIGINT, a DOUBLE, b DOUBLE, proposed_at TIMESTAMP_NTZ"
    ),
    "fit_requests": (
        "request_id BIGINT, revision INT, set_id BIGINT, iterations INT, cutoff_dist DOUBLE,"
        " submitted_at TIMESTAMP_NTZ"
    ),
    "sample_specs": "spec_id BIGINT, n_samples BIGINT, n_outliers BIGINT, b DOUBLE",
    "point_fixes": (
        "fix_id BIGINT, point_id BIGINT, set_id BIGINT, fix_kind STRING, x DOUBLE, y DOUBLE,"
        " fixed_at TIMESTAMP_NTZ"
    ),
    "point_reviews": (
        "review_id BIGINT, point_id BIGINT, is_outlier BOOLEAN, reviewed_at TIMESTAMP_NTZ"
    ),
    "edge_frames": (
        "frame_id BIGINT, camera_id BIGINT, scene STRING, captured_at TIMESTAMP_NTZ,"
        " samples ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>"
    ),
    "cloud_points": "scan_id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE",
    "documents": "doc_id BIGINT, text STRING, n_chars BIGINT",
}

SET_KEYS = ["set_id"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_point_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `sample_points` as a file stream, with no limit on file age."""
    reader = spark.readStream.schema(SCHEMAS["sample_points"]).options(
        maxBytesPerTrigger=settings.max_batch_bytes(spark),
        maxFileAge=settings.UNLIMITED_FILE_AGE,
    )
    # Use a glob so that the path can be either a folder of files or a single file.
    return reader.parquet(f"{data_dir}/sample_points.{{parquet}}")


def read_set_points(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """Read `set_id`, `x`, `y` and any extra columns of the raw points, including duplicates."""
    return read_table(spark, data_dir, "sample_points").select(
        "set_id", "x", "y", *extra_cols
    )


def read_usable_points(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """Return the rows of `read_set_points` with finite `x` and `y`."""
    return read_set_points(spark, data_dir, *extra_cols).filter(all_finite("x", "y"))


def read_active_lines(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """Read `set_id`, `a` and `b` of the registered sets with finite line coefficients."""
    point_sets = read_table(spark, data_dir, "point_sets")
    return point_sets.filter(all_finite("a", "b")).select(
        "set_id", "a", "b", *extra_cols
    )


def read_points_with_lines(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """Read the usable points, inner joined to the `a` and `b` of their set's active line."""
    return lookup_join(
        read_usable_points(spark, data_dir, *extra_cols),
        read_active_lines(spark, data_dir),
        SET_KEYS,
    )


def read_candidate_lines(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """Read `set_id`, `model_id`, `a` and `b` of the candidate lines with finite coefficients."""
    candidates = read_table(spark, data_dir, "candidate_lines")
    return candidates.filter(all_finite("a", "b")).select(
        "set_id", "model_id", "a", "b", *extra_cols
    )


def read_usable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged pairs whose four coordinates are all finite."""
    return read_table(spark, data_dir, "logged_pairs").filter(
        all_finite("x1", "y1", "x2", "y2")
    )


def read_logged_lines(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """Return `set_id`, `slot`, `a` and `b` of the line through each usable logged pair."""
    lines = read_usable_pairs(spark, data_dir).withColumns(line_through_pair())
    return lines.select("set_id", "slot", "a", "b", *extra_cols)


def normalised_rig_name(missing: str | None = "unknown") -> Column:
    """Trim and lowercase `rig`, defaulting to `missing` when it is null or blank."""
    return F.coalesce(F.expr("nullif(lower(trim(rig)), '')"), F.lit(missing)).alias(
        "rig"
    )
