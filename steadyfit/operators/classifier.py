"""Per-point features and a random forest outlier classifier, an alternative to the fixed cutoff.

The current line may be inaccurate, and noise levels vary between sets, so the features also compare
each point with a robust fit of its own set. The features do not use labels.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.naming import alias_columns
from steadyfit.operators.consensus import find_best_models_in_groups
from steadyfit.operators.draws import Search
from steadyfit.operators.groups import Groups
from steadyfit.settings import CUTOFF, SCORE_DECIMALS, SEED
from steadyfit.sources.commits import CommitFolder
from steadyfit.sources.workspace import materialize_and_measure, store

_N_DRAWS = 300
_ROWS_PER_TASK = 500_000

# The forest rejects infinite values, and an extreme but finite point's distance can overflow.
_MAX_FEATURE_VALUE = 1e100

# A point's absolute residuals from the current line and the fitted line, its set's inlier ratio
# under the fitted line, and the fitted residual normalised by the mean inlier residual.
FEATURES = {
    "from_line_in_use": "abs(y - (a * x + b))",
    "from_fit": "abs(y - (fit_a * x + fit_b))",
    "inlier_share": "n_inliers / n_rows",
    "in_noise_units": "from_fit / (noise + 0.1)",
}


def build_point_features(
    groups: Groups, lines: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return `point_id` and `FEATURES` for the usable points of each group present in `lines`."""
    keys, groups = groups.keys, groups.pinned()
    noise_sql = (
        f"try_divide(total_score - {CUTOFF} * (n_rows - n_inliers), n_inliers) AS noise"
    )
    fits = find_best_models_in_groups(groups, Search(_N_DRAWS, seed=seed))
    fits = fits.selectExpr(
        *keys, "a AS fit_a", "b AS fit_b", "n_rows", "n_inliers", noise_sql
    )
    points = groups.attach(lines.join(fits, keys, "left")).rows
    features = points.select("point_id", *alias_columns(FEATURES)).fillna(0.0)
    clipped = {name: F.least(name, F.lit(_MAX_FEATURE_VALUE)) for name in FEATURES}
    return features.withColumns(
        {name: F.round(clipped[name], SCORE_DECIMALS) for name in FEATURES}
    )


class OutlierForest:
    """Random forest persisted to a directory so that it can be reused without retraining.

    Uses regression on 0/1 labels, which minimises the squared error of the predicted probabilities.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = CommitFolder(spark, path)
        self.assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def train(self, points: DataFrame, seed: int = SEED) -> None:
        """Train a model to predict `is_outlier` from the features and replace the saved model."""
        regressor = RandomForestRegressor(
            predictionCol="outlier_probability",
            numTrees=12,
            maxDepth=6,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        labelled = points.selectExpr(
            "point_id", *FEATURES, "double(is_outlier) AS label"
        )
        labelled, metrics = materialize_and_measure(labelled, store, n_rows="count(*)")
        # The forest samples rows by position, so partition and sort by id for reproducibility.
        partitioned = labelled.repartition(
            metrics["n_rows"] // _ROWS_PER_TASK + 1, "point_id"
        )
        model = regressor.fit(
            self.assembler.transform(partitioned.sortWithinPartitions("point_id"))
        )

        def save(version_dir: str) -> None:
            model.save(f"{version_dir}/forest")
            # Write the feature list last, since it also marks the version as complete.
            single_row_df = points.sparkSession.range(1, numPartitions=1)
            single_row_df.select(F.explode(F.lit(list(FEATURES)))).write.mode(
                "append"
            ).text(version_dir)

        self.versions.commit(save, full=True)

    def apply(self, points: DataFrame) -> DataFrame:
        """Add `outlier_probability` to the points using the saved model."""
        (version_dir,) = self.versions.current_folders()
        model = RandomForestRegressionModel.load(f"{version_dir}/forest")
        return model.transform(self.assembler.transform(points)).drop("features")
