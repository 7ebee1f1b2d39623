"""Supervised learning jobs that use the manually labelled points in `point_reviews`.

Each point takes its latest non-null label. Only usable points from sets with an active line are
included, deduplicated by `point_id`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.lines import residual
from steadyfit.functions.naming import alias_columns
from steadyfit.operators.classifier import OutlierForest, build_point_features
from steadyfit.operators.groups import Groups, apply_by_group_size, lowest
from steadyfit.operators.lookup import lookup_join
from steadyfit.settings import CUTOFF, SEED
from steadyfit.sources.tables import (
    SET_KEYS,
    read_active_lines,
    read_table,
    normalised_rig_name,
    read_usable_points,
)
from steadyfit.sources.workspace import (
    resolve_output_dir,
    materialize_and_measure,
    store,
)

_HOLDOUT_MODULUS = 5


def learn_cutoff_from_reviews(
    spark: SparkSession, data_dir: str, max_cutoff: int = 100
) -> DataFrame:
    """Find the integer cutoff that misclassifies the fewest labelled points for each rig.

    `n_mistakes` counts errors at the best cutoff, and `n_mistakes_default` at the default cutoff.
    Residuals are first bucketed into integer bins so that cutoffs are evaluated on a histogram.
    """
    points = read_usable_points(spark, data_dir, "point_id")
    labelled = lookup_join(points, _read_latest_labels(spark, data_dir), ["point_id"])
    labelled = labelled.dropDuplicates(["point_id"])
    residual_bin = F.floor(F.least(residual(), F.lit(max_cutoff))).alias(
        "whole_residual"
    )
    cutoff_aggs = {
        "n_labelled": "sum(count)",
        "n_mistakes": "sum(if((whole_residual >= cutoff) = is_outlier, 0, count))",
    }
    error_counts = (
        lookup_join(
            labelled,
            read_active_lines(spark, data_dir, normalised_rig_name()),
            SET_KEYS,
        )
        .groupBy("rig", residual_bin, "is_outlier")
        .count()
        .selectExpr("*", f"explode(sequence(1, {max_cutoff})) AS cutoff")
        .groupBy("rig", "cutoff")
        .agg(*alias_columns(cutoff_aggs))
    )
    default_errors = f"max(n_mistakes) FILTER (WHERE cutoff = {CUTOFF})"
    best = lowest(
        error_counts, ["rig"], "n_mistakes", "cutoff", n_mistakes_default=default_errors
    )
    return best.selectExpr(
        "rig", "n_labelled", "cutoff AS best_cutoff", "n_mistakes", "n_mistakes_default"
    )


def learn_outlier_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train a random forest on labelled points and predict each point's outlier probability.

    The forest is saved as `model` and reloaded for scoring. A fifth of the labelled points are
    held out as the `test` split. Falls back to the default cutoff if there is no training data.
    """
    lines = read_active_lines(spark, data_dir)

    def build_features(sets: Groups) -> DataFrame:
        return build_point_features(sets, sets.share_of(lines), seed)

    split = (
        F.when(F.col("is_outlier").isNull(), "unlabelled")
        .when(F.col("point_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    points = apply_by_group_size(
        read_usable_points(spark, data_dir, "point_id"),
        SET_KEYS,
        build_features,
        unique="point_id",
    )
    points = points.join(
        _read_latest_labels(spark, data_dir), "point_id", "left"
    ).withColumn("split", split)
    points, metrics = materialize_and_measure(
        points, store, n_train="count_if(split = 'train')"
    )
    if metrics["n_train"]:
        forest = OutlierForest(
            spark, f"{resolve_output_dir(spark, 'classifier', out_dir)}/model"
        )
        forest.train(points.filter("split = 'train'"), seed)
        points = forest.apply(points)
    else:
        is_beyond_cutoff = F.col("from_line_in_use") >= CUTOFF
        points = points.withColumn(
            "outlier_probability", is_beyond_cutoff.cast("double")
        )
    return points.select("point_id", "split", "outlier_probability")


def _read_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_reviews = read_table(spark, data_dir, "point_reviews").dropna(
        subset="is_outlier"
    )
    latest_label = F.expr(
        "max_by(is_outlier, struct(reviewed_at, review_id)) AS is_outlier"
    )
    return labelled_reviews.groupBy("point_id").agg(latest_label)
