"""Jobs that generate synthetic data with known ground truth for testing fits."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.csv_text import parse_line_from_file_name, written_name
from steadyfit.functions.numeric import finite_or_null
from steadyfit.operators.consensus import best_models
from steadyfit.operators.draws import Search, count_required_draws
from steadyfit.operators.groups import apply_by_group_size
from steadyfit.operators.ordered import with_position
from steadyfit.operators.scoring import score_line_per_group
from steadyfit.operators.synthetic import (
    validate_specs,
    generate_points,
    replace_with_outliers,
)
from steadyfit.settings import SEED
from steadyfit.sources.commits import CommitFolder, publish
from steadyfit.sources.csv_points import read_written_points, write_points
from steadyfit.sources.tables import SET_KEYS, read_table
from steadyfit.sources.workspace import (
    resolve_output_dir,
    materialize,
    materialize_and_measure,
    store,
)

_log = logging.getLogger(__name__)

_POINTS_PER_OUTLIER = 20


def write_sample_files(
    specs: DataFrame, out_dir: str, seed: int = SEED, min_samples: int = 1
) -> tuple[DataFrame, str]:
    """Generate and write points for valid specs, returning the points and their output directory.

    Each spec is written to the partition `spec_id=<id>/file_name=<name>`. Invalid specs are written
    to the `rejected_specs` table, with the validation error in `problem`.
    """
    validated_specs = validate_specs(specs, min_samples)
    publish_rejected = partial(publish, path=f"{out_dir}/rejected_specs")
    rejected_specs = validated_specs.filter("problem IS NOT NULL")
    _, metrics = materialize_and_measure(
        rejected_specs, publish_rejected, n_specs="count(*)"
    )
    _log.info("Rejected %d specs; see %s/rejected_specs", metrics["n_specs"], out_dir)
    points = generate_points(validated_specs.filter("problem IS NULL"), seed)
    write_fn = partial(write_points, points, by=["spec_id", "file_name"])
    return points, CommitFolder(specs.sparkSession, f"{out_dir}/files").commit(
        write_fn, full=True
    )


def generate_sample_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate sample files of points around a random line, encoding the line in each file name.

    Returns one row per valid spec and `row_index`. The first `n_outliers` rows of each spec are
    outliers.
    """
    specs = read_table(spark, data_dir, "sample_specs")
    return write_sample_files(
        specs, resolve_output_dir(spark, "samples", out_dir), seed
    )[0]


def generate_line_points(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate noisy points for each valid spec without injecting outliers."""
    specs = validate_specs(read_table(spark, data_dir, "sample_specs")).filter(
        "problem IS NULL"
    )
    points = generate_points(specs.withColumn("n_outliers", F.lit(0)), seed)
    return points.select("spec_id", "row_index", "x", "y", "a", "b")


def _write_and_read_back(
    spark: SparkSession, data_dir: str, out_dir: str | None, seed: int, min_samples: int
) -> tuple[DataFrame, DataFrame]:
    """Round-trip sample files, returning the points and the scored lines parsed from file names."""
    specs = read_table(spark, data_dir, "sample_specs")
    _, files_dir = write_sample_files(
        specs, resolve_output_dir(spark, "samples", out_dir), seed, min_samples
    )
    points = read_written_points(
        spark, files_dir, ["spec_id BIGINT"], ["_metadata.file_path"]
    )
    points = store(points.select("spec_id", "x", "y", "file_path"))
    # Extracting the name from a path costs more than parsing a point, so do it once per file.
    file_paths = materialize(points.select("spec_id", "file_path").distinct())
    file_names = file_paths.select(
        "spec_id", written_name("file_path").alias("file_name")
    ).distinct()
    points = points.drop("file_path")
    # Dropping the file name lets more than twice as many lines fit under the broadcast threshold.
    lines = file_names.withColumns(parse_line_from_file_name("file_name")).drop(
        "file_name"
    )
    return points, file_names.join(
        score_line_per_group(points, lines, ["spec_id"]), "spec_id"
    )


def lines_in_sample_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write sample files and return the ground-truth line parsed from each file name."""
    _, ground_truth = _write_and_read_back(
        spark, data_dir, out_dir, seed, min_samples=1
    )
    return ground_truth.selectExpr(
        "spec_id", "file_name", "a", "b", "n_rows AS n_points"
    )


def generate_and_recover_line(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Validate the fit end to end: write sample files, fit them and compare with the ground truth.

    Returns one row per valid spec with at least two points. Each row has the true line from the
    file name, the fitted line, and both scores on the points read back from the file.
    """
    points, ground_truth = _write_and_read_back(
        spark, data_dir, out_dir, seed, min_samples=2
    )
    ground_truth = ground_truth.selectExpr(
        "spec_id",
        "n_rows AS n_points",
        "a AS true_a",
        "b AS true_b",
        "total_score AS true_score",
    )
    fits = best_models(
        points, ["spec_id"], Search(count_required_draws(0.02), seed=seed)
    )
    fits = fits.selectExpr(
        "spec_id", "a AS fit_a", "b AS fit_b", "total_score AS fit_score"
    )
    return ground_truth.join(fits, "spec_id")


def inject_outliers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Replace the first 5% of each set with outliers to test the robustness of a fit.

    Returns one row per `point_id`. The points with the lowest IDs are replaced. The rest are
    unchanged, except that non-finite values become null.
    """
    points = read_table(spark, data_dir, "sample_points")
    points = points.select(
        "point_id", "set_id", finite_or_null("x"), finite_or_null("y")
    )
    add_row_index = partial(with_position, order=["point_id"], size="n_points")
    indexed_points = apply_by_group_size(
        points, SET_KEYS, add_row_index, unique="point_id"
    )
    is_outlier = F.expr(f"position < n_points div {_POINTS_PER_OUTLIER}")
    points_with_outliers = replace_with_outliers(
        indexed_points, is_outlier, "point_id", seed=seed
    )
    return points_with_outliers.select(*points.columns, "is_outlier")
