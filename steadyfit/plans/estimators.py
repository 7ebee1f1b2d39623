"""Jobs that compute alternative estimates of each set's line, noise and uncertainty.

Each job returns one row per set, computed from its usable rows, including duplicates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.lines import is_inlier, signed_residual
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import snap_to_zero
from steadyfit.operators import regression
from steadyfit.operators.draws import Search
from steadyfit.operators.groups import Groups, apply_by_group_size
from steadyfit.operators.medians import exact_median
from steadyfit.settings import CUTOFF, ITERATIONS, SEED
from steadyfit.sources.tables import SET_KEYS, read_active_lines, read_usable_points

# Converts the median absolute deviation (MAD) of Gaussian noise to its standard deviation.
MAD_TO_SIGMA = 1.4826


def noise_scale_and_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the noise around each set's active line and suggest a cutoff in the set's units.

    The noise scale is derived from the exact median absolute deviation of the signed residuals,
    which is robust to outliers. Like the default, the suggested cutoff is twice the noise scale.
    """
    lines = read_active_lines(spark, data_dir)

    def compute_mad(sets: Groups) -> DataFrame:
        sets = _compute_residuals(sets, lines)
        medians = sets.holding(exact_median(sets, F.col("r"))).pinned().rows
        medians = medians.selectExpr("set_id", "median AS centre")
        mads = exact_median(sets.attach(medians), F.expr("abs(r - centre)"))
        return mads.join(medians.hint("merge"), SET_KEYS)

    estimates = {
        "n_usable": "n_values",
        "median_residual": snap_to_zero("centre"),
        "noise_scale": snap_to_zero(f"{MAD_TO_SIGMA}d * median"),
        "suggested_cutoff": snap_to_zero(f"2 * ({MAD_TO_SIGMA}d * median)"),
    }
    return apply_by_group_size(
        read_usable_points(spark, data_dir), SET_KEYS, compute_mad
    ).select("set_id", *alias_columns(estimates))


def learn_inlier_mixture(
    spark: SparkSession, data_dir: str, n_steps: int = 10
) -> DataFrame:
    """Estimate each set's noise `sigma` and `inlier_share` around its active line, unsupervised."""
    lines = read_active_lines(spark, data_dir)

    def fit_mixture(sets: Groups) -> DataFrame:
        return regression.fit_inlier_mixture(_compute_residuals(sets, lines), n_steps)

    return apply_by_group_size(
        read_usable_points(spark, data_dir), SET_KEYS, fit_mixture
    )


def refit_until_stable(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, max_refits: int = 10
) -> DataFrame:
    """Iteratively refit each active line to its inliers until they stop changing.

    `status` is the stopping reason: `stable` (converged), `stuck` (fewer than two distinct x
    values) or `limit` (reached `max_refits`).
    """
    lines = read_active_lines(spark, data_dir)

    def refit(sets: Groups) -> DataFrame:
        return regression.refit_repeatedly(
            sets, sets.share_of(lines), cutoff, max_refits
        )

    refitted = apply_by_group_size(read_usable_points(spark, data_dir), SET_KEYS, refit)
    return refitted.withColumns({name: snap_to_zero(name) for name in ("a", "b")})


def least_absolute_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each set by least absolute deviations, which needs no cutoff or random sampling."""
    return apply_by_group_size(
        read_usable_points(spark, data_dir), SET_KEYS, regression.fit_least_absolute
    )


def median_slope_line(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS, seed: int = SEED
) -> DataFrame:
    """Fit each set by its median pairwise slope (Theil-Sen), a robust fit that needs no cutoff.

    Sets with more than `iterations` pairs use a random sample of that many pairs.
    """
    fit = partial(regression.fit_median_slope, search=Search(iterations, seed=seed))
    return apply_by_group_size(read_usable_points(spark, data_dir), SET_KEYS, fit)


def bootstrap_slope_interval(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, seed: int = SEED
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the slope of each set's inliers.

    Inliers are determined by the active line, and `slope` is their least-squares slope.
    """
    lines = read_active_lines(spark, data_dir)
    bootstrap = partial(regression.bootstrap_slope, seed=seed)

    def bootstrap_inliers(sets: Groups) -> DataFrame:
        return bootstrap(sets.look_up(lines).where(is_inlier(cutoff)).keeping("x", "y"))

    intervals = apply_by_group_size(
        read_usable_points(spark, data_dir), SET_KEYS, bootstrap_inliers
    )
    intervals = intervals.withColumn("slope", snap_to_zero("slope"))
    return intervals.withColumnRenamed("n_points", "n_inliers")


def _compute_residuals(sets: Groups, lines: DataFrame) -> Groups:
    """Return each point's signed residual as `r`, dropping sets without a line."""
    return sets.look_up(lines).keeping(signed_residual().alias("r"))
