"""Jobs that fit, ingest and export CSV point files, and validate their names.

Files are archived line by line in `csv_lines`. A path refers to a single file or a directory of
files. See `steadyfit.sources.csv_points` for the parsing rules.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.csv_text import parse_line_from_file_name
from steadyfit.functions.numeric import finite_or_null
from steadyfit.operators.groups import (
    GLOBAL_GROUP_KEYS,
    with_global_group_key,
    apply_by_group_size,
)
from steadyfit.operators.line_fit import FitRules, fit_line_with_pairs, with_segment
from steadyfit.operators.lookup import Lookup
from steadyfit.operators.ordered import with_position
from steadyfit.operators.scoring import score_line_per_group
from steadyfit.settings import (
    CUTOFF,
    ITERATIONS,
    PREVIEW_PAIRS,
    SEED,
    validate_fit_settings,
)
from steadyfit.sources.commits import CommitFolder, CommitTable, publish
from steadyfit.sources.csv_points import parse_lines, read_written_points, write_points
from steadyfit.sources.line_archive import SOURCE_FILE_KEYS, LineArchive
from steadyfit.sources.tables import read_table
from steadyfit.sources.workspace import resolve_output_dir, store

_PATH_KEYS = ["csv_path"]


def fit_line_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Read the point files and fit an outlier-robust line for each path.

    Returns one row per path with a usable row. `n_drawn` and `n_distinct` count candidate lines
    before and after deduplication. Each path's first pairs are written to the `first_pairs` table.
    For files that are not archived, pass a path directly to `steadyfit.fit_file` or
    `steadyfit fit`.
    """
    validate_fit_settings(iterations, cutoff)
    out_dir = resolve_output_dir(spark, "file-fits", out_dir)
    points = store(
        scan_point_files(spark, data_dir, out_dir).select(*_PATH_KEYS, "x", "y")
    )
    fits, pairs = fit_line_with_pairs(points, _PATH_KEYS, iterations, cutoff, seed)
    publish(pairs.filter(f"slot <= {PREVIEW_PAIRS}"), f"{out_dir}/first_pairs")
    return fits.select(
        *_PATH_KEYS, "n_rows", "n_drawn", "n_distinct", "a", "b", "total_score"
    )


def fit_line_accumulate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit each path without deduplicating lines, so each score is multiplied by its draw count.

    Writes the sampled pairs to `pairs` and the best lines' endpoints to `segments` for plotting.
    """
    validate_fit_settings(iterations, cutoff)
    out_dir = resolve_output_dir(spark, "accumulating-fits", out_dir)
    points = store(
        scan_point_files(spark, data_dir, out_dir).select(*_PATH_KEYS, "x", "y")
    )
    rules = FitRules(charge_repeats=True)
    fits, pairs = fit_line_with_pairs(
        points, _PATH_KEYS, iterations, cutoff, seed, rules
    )
    publish(pairs, f"{out_dir}/pairs")
    fits = publish(with_segment(fits, points, _PATH_KEYS), f"{out_dir}/segments")
    return fits.select(
        *_PATH_KEYS, "n_rows", "n_drawn", "a", "b", "n_draws", "total_score"
    )


def score_file_name_lines(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Score the line encoded in each path's name against its points to detect mislabelled files.

    Returns one row per path. If the name does not encode a line, only `n_rows` is populated.
    """
    archive = read_table(spark, data_dir, "csv_lines")
    expected_lines = (
        archive.select("csv_path")
        .distinct()
        .withColumns(parse_line_from_file_name("csv_path"))
    )
    points = parse_lines(archive, SOURCE_FILE_KEYS).select("csv_path", "x", "y")
    scores = score_line_per_group(points, expected_lines, ["csv_path"], cutoff)
    return scores.select("csv_path", "n_rows", "a", "b", "total_score", "n_inliers")


def scan_point_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each point file using its own header, returning typed columns and the raw line."""
    folder = f"{resolve_output_dir(spark, 'scan', out_dir)}/files"
    return LineArchive(read_table(spark, data_dir, "csv_lines")).read_points(folder)


def csv_points_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest point files into the `points` table, routing invalid rows to `quarantine`.

    Returns one row per non-header line. `status` is `ok`, `bad_value` or `no_columns` (the header
    lacks x or y). Quarantined rows keep their raw text. Each table skips files that have already
    been loaded into it.
    """
    out_dir = resolve_output_dir(spark, "ingest", out_dir)
    status = (
        F.when(~F.col("has_columns"), "no_columns")
        .when(F.expr("x IS NULL OR y IS NULL"), "bad_value")
        .otherwise("ok")
    )
    df = scan_point_files(spark, data_dir, out_dir).withColumn("status", status)
    df = store(df.withColumn("line_text", F.expr("if(status = 'ok', NULL, line_text)")))
    columns = [*SOURCE_FILE_KEYS, "row_index", "x", "y", "status"]
    points = _add_new_files(
        df.filter("status = 'ok'").select(columns), f"{out_dir}/points"
    )
    rejected = df.filter("status <> 'ok'").select(*columns, "line_text")
    return points.union(
        _add_new_files(rejected, f"{out_dir}/quarantine").select(columns)
    )


def _add_new_files(df: DataFrame, path: str) -> DataFrame:
    table = CommitTable(df.sparkSession, path, df.schema)
    if table.exists():
        loaded_files = Lookup(
            table.read().select(SOURCE_FILE_KEYS).distinct(), SOURCE_FILE_KEYS
        )
        df = loaded_files.join(df, "left_anti")
    table.append(df)
    return table.read()


def csv_points_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all points to CSV, indexed in `point_id` order, and read them back.

    A rerun replaces the entire export only after all new files have been written.
    """
    points = read_table(spark, data_dir, "sample_points")
    points = with_global_group_key(
        points.select("point_id", finite_or_null("x"), finite_or_null("y"))
    )
    add_row_index = partial(with_position, order=["point_id"], position="row_index")
    return _export_and_read_back(
        apply_by_group_size(points, GLOBAL_GROUP_KEYS, add_row_index),
        resolve_output_dir(spark, "export", out_dir),
    )


def export_points_by_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all points to CSV, using `point_id` as the index to avoid a shuffle."""
    points = read_table(spark, data_dir, "sample_points")
    index = F.col("point_id").alias("row_index")
    points = points.select(index, finite_or_null("x"), finite_or_null("y"))
    exported = _export_and_read_back(
        points, resolve_output_dir(spark, "export", out_dir)
    )
    return exported.withColumnRenamed("row_index", "point_id")


def _export_and_read_back(points: DataFrame, out_dir: str) -> DataFrame:
    spark = points.sparkSession
    folder = CommitFolder(spark, out_dir).commit(
        partial(write_points, points), full=True
    )
    return read_written_points(spark, folder)
