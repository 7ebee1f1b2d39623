"""Generate synthetic points around a known line, for testing fits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit.functions.csv_text import sample_file_name
from steadyfit.functions.numeric import all_finite
from steadyfit.functions.seeded import standard_normal, uniform
from steadyfit.operators.groups import repeat_rows
from steadyfit.settings import SEED

# Defaults for null spec fields.
SPEC_DEFAULTS = {"n_samples": 1000, "n_outliers": 50, "b": 1.0}

# The upper bound of the random slope, and the standard deviations of noise and outliers.
MAX_SLOPE = 100.0
NOISE = 10.0
OUTLIER_X_SPREAD = 2.0
OUTLIER_Y_SPREAD = 10.0


def validate_specs(specs: DataFrame, min_samples: int = 1) -> DataFrame:
    """Fill in defaults and add the validation error as `problem`, which is null for valid specs."""
    filled_columns = {
        name: F.coalesce(name, F.lit(value)) for name, value in SPEC_DEFAULTS.items()
    }
    validation_error = (
        F.when(F.col("n_samples") < min_samples, "too few samples")
        .when(F.expr("n_outliers > n_samples"), "more outliers than samples")
        .when(~all_finite("b"), "intercept is not finite")
    )
    return specs.withColumns(filled_columns).withColumn("problem", validation_error)


def with_slope(specs: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a random slope `a` to each spec, and a `file_name` that encodes its line."""
    lines = specs.withColumn("a", MAX_SLOPE * uniform(seed, "slope", "spec_id"))
    return lines.withColumn("file_name", sample_file_name())


def generate_points(specs: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate `n_samples` noisy points per valid spec, around a line with a random slope `a`.

    The first `n_outliers` points are replaced with outliers.
    """
    id_columns = ("spec_id", "row_index")
    points = (
        repeat_rows(with_slope(specs, seed), "n_samples", "row_index")
        .withColumn("x", standard_normal(seed, "x", *id_columns))
        .withColumn(
            "y",
            F.expr("a * x + b") + NOISE * standard_normal(seed, "noise", *id_columns),
        )
    )
    with_outliers = replace_with_outliers(
        points, F.expr("row_index < n_outliers"), *id_columns, seed=seed
    )
    return with_outliers.select(
        *id_columns, "x", "y", "is_outlier", "a", "b", "file_name"
    )


def replace_with_outliers(
    points: DataFrame, is_outlier: Column, *id_columns: str, seed: int = SEED
) -> DataFrame:
    """Add `is_outlier` and redraw the flagged points from a zero-mean normal distribution."""
    coordinates = {
        name: F.when(
            is_outlier, stddev * standard_normal(seed, f"outlier {name}", *id_columns)
        ).otherwise(F.col(name))
        for name, stddev in (("x", OUTLIER_X_SPREAD), ("y", OUTLIER_Y_SPREAD))
    }
    return points.withColumns({**coordinates, "is_outlier": is_outlier})
