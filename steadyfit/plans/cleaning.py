"""Jobs that use each set's fitted line to clean its points, deduplicated by `point_id`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.lines import capped_loss, is_inlier, predicted_y
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import all_finite
from steadyfit.operators.consensus import find_best_models_in_groups, best_models
from steadyfit.operators.draws import Search, count_required_draws
from steadyfit.operators.groups import Groups, apply_by_group_size
from steadyfit.operators.lookup import lookup_join
from steadyfit.settings import CUTOFF, SEED
from steadyfit.sources.commits import CommitTable, publish
from steadyfit.sources.tables import SET_KEYS, read_set_points
from steadyfit.sources.workspace import resolve_output_dir, store


class SavedLines:
    """One robust line per set, persisted in a table so it can be applied without retraining."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "set_id BIGINT, a DOUBLE, b DOUBLE, total_score DOUBLE, n_inliers BIGINT"
        )
        self.table = CommitTable(spark, path, schema)

    def train(
        self, points: DataFrame, cutoff: float = CUTOFF, seed: int = SEED
    ) -> None:
        """Fit a line to each set's deduplicated usable points, and overwrite the saved lines."""
        usable = points.filter(all_finite("x", "y"))
        search = Search(count_required_draws(0.02), cutoff, seed)
        self.table.replace(best_models(usable, SET_KEYS, search, unique="point_id"))

    def apply(self, points: DataFrame) -> DataFrame:
        """Join each point to its set's saved `a` and `b`, which are null if the set has no line."""
        return lookup_join(
            points, self.table.read().select("set_id", "a", "b"), SET_KEYS, "left"
        )


def fit_and_split_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit each set, label its points against the fit, and quarantine everything but the inliers.

    Returns one row per `point_id`, labelled `inlier`, `outlier`, `unusable`, or `no_fit` if the set
    has no line. Writes lines to the `fits` table, inliers to `clean` and the rest to `quarantine`.
    """
    out_dir = resolve_output_dir(spark, "cleaning", out_dir)
    search = Search(count_required_draws(0.02), cutoff, seed)
    label = (
        F.when(~all_finite("x", "y"), "unusable")
        .when(F.col("a").isNull(), "no_fit")
        .when(is_inlier(cutoff), "inlier")
        .otherwise("outlier")
    )

    def fit_and_label(sets: Groups) -> DataFrame:
        sets = sets.pinned()
        lines = find_best_models_in_groups(sets, search).select("set_id", "a", "b")
        return sets.attach(lines, "left").rows.withColumn("label", label)

    points = read_set_points(spark, data_dir, "point_id")
    labelled = store(
        apply_by_group_size(points, SET_KEYS, fit_and_label, unique="point_id")
    )
    fit_aggs = {
        "total_score": F.sum(capped_loss(cutoff)),
        "n_inliers": "count_if(label = 'inlier')",
    }
    fitted = labelled.filter("label IN ('inlier', 'outlier')")
    publish(
        fitted.groupBy("set_id", "a", "b").agg(*alias_columns(fit_aggs)),
        f"{out_dir}/fits",
    )
    clean = publish(labelled.filter("label = 'inlier'"), f"{out_dir}/clean")
    quarantine = publish(labelled.filter("label <> 'inlier'"), f"{out_dir}/quarantine")
    return clean.union(quarantine).select("point_id", "set_id", "a", "b", "label")


def learn_and_impute_y(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Train a robust line per set, save it to the `lines` table, and impute missing y values.

    Returns one row per point with a finite x but no finite y. `y_filled` is predicted from the
    reloaded line, and is null if the set has no line.
    """
    lines = SavedLines(
        spark, f"{resolve_output_dir(spark, 'imputation', out_dir)}/lines"
    )
    points = read_set_points(spark, data_dir, "point_id")
    lines.train(points, cutoff, seed)
    points_missing_y = points.filter(all_finite("x") & ~all_finite("y")).dropDuplicates(
        ["point_id"]
    )
    imputed_y = predicted_y().alias("y_filled")
    return lines.apply(points_missing_y).select(
        "point_id", "set_id", "x", "a", "b", imputed_y
    )
