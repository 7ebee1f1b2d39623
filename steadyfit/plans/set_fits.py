"""Jobs that fit a line to each point set. Duplicates are retained unless noted otherwise.

Except for the main fit, these jobs sample pairs with distinct x values with replacement, and omit
sets that have no such pair. Jobs without an `iterations` parameter sample enough pairs to find a
line in the top few percent with high probability.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyfit.functions.lines import capped_loss, is_inlier, residual
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import all_finite
from steadyfit.kernels.search import SequentialFitConfig
from steadyfit.kernels.shapes import PARABOLA
from steadyfit.operators import consensus
from steadyfit.operators.charts import draw_charts
from steadyfit.operators.draws import Search, count_required_draws
from steadyfit.operators.groups import Groups, apply_by_group_size
from steadyfit.operators.line_fit import fit_line
from steadyfit.operators.lookup import lookup_join
from steadyfit.settings import CUTOFF, ITERATIONS, SCORE_DECIMALS, SEED
from steadyfit.sources.tables import (
    SET_KEYS,
    read_table,
    normalised_rig_name,
    read_set_points,
    read_usable_points,
)
from steadyfit.sources.workspace import materialize, store

_FIRST_STAGE_DRAWS = 10

_FIT_COLUMNS = ["a", "b", "total_score"]
_DRAW_COLUMNS = ["slot", "point_id_1", "point_id_2"]


def fit_each_set(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Run the main fit for each set with at least one usable point.

    Pairs come from zipping two samples drawn without replacement, so the pair count is capped at
    the set's usable row count. `n_drawn` and `n_distinct` count the candidate lines before and
    after deduplication.
    """
    points = read_set_points(spark, data_dir, "point_id")
    fits = fit_line(points, iterations, cutoff, keys=SET_KEYS, seed=seed)
    return fits.select("set_id", "n_rows", "n_drawn", "n_distinct", *_FIT_COLUMNS)


def chart_each_set(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Render each set's points and main fit as an `svg` chart for visual inspection."""
    fits = fit_each_set(spark, data_dir, iterations, cutoff, seed)
    fits = materialize(fits.select("set_id", "a", "b"))
    points = read_usable_points(spark, data_dir)
    return apply_by_group_size(
        points, SET_KEYS, lambda groups: draw_charts(groups, groups.share_of(fits))
    )


def fit_line_with_replacement(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit every set from pairs drawn with replacement, which also serves very small sets.

    One row per set: the earliest draw with the lowest score, and the two points behind it.
    """
    points = read_set_points(spark, data_dir, "point_id")
    fits = consensus.first_best_draw(points, SET_KEYS, Search(iterations, cutoff, seed))
    return fits.select("set_id", "n_rows", *_DRAW_COLUMNS, *_FIT_COLUMNS)


def fit_line_trace(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Trace the convergence of each fit by recording every improvement in draw order.

    Returns one row per draw that scores lower than all earlier draws. `is_final` marks the last
    row of each set.
    """
    points = read_set_points(spark, data_dir, "point_id")
    trace = consensus.improvements(points, SET_KEYS, Search(iterations, cutoff, seed))
    return trace.select("set_id", *_DRAW_COLUMNS, *_FIT_COLUMNS, "is_final")


def fit_exhaustive_or_sampled(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit each set exhaustively if it has at most `iterations` pairs, otherwise by sampling.

    Points are deduplicated by `point_id`. Scores are rounded to six decimals, and ties are broken
    by the lowest `a`, then `b`.
    """
    points = read_set_points(spark, data_dir, "point_id")
    search = Search(iterations, cutoff, seed)
    fits = consensus.best_models(
        points, SET_KEYS, search, unique="point_id", decimals=SCORE_DECIMALS
    )
    method_expr = f"if(n_usable / 2 * (n_usable - 1) <= {iterations}, 'exhaustive', 'sampled') AS method"
    return fits.selectExpr("set_id", "n_usable", method_expr, *_FIT_COLUMNS)


def fit_until_confident(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    risk: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Fit each set with early stopping, doubling the number of draws at each stage.

    Returns one row per set and stage, with the best of the first `n_drawn` lines. A set stops when
    the probability of not having sampled an inlier pair is at most `risk`, or after `iterations`
    draws. `is_final` marks that stage.
    """
    search = Search(iterations, cutoff, seed)
    stage_ends = [min(_FIRST_STAGE_DRAWS, iterations)]
    while stage_ends[-1] < iterations:
        stage_ends.append(min(2 * stage_ends[-1], iterations))
    points = read_set_points(spark, data_dir)
    stages = consensus.best_until_confident(points, SET_KEYS, search, stage_ends, risk)
    is_final = f"is_confident OR n_drawn = {iterations} AS is_final"
    return stages.selectExpr("set_id", "n_drawn", *_FIT_COLUMNS, "n_inliers", is_final)


def fit_stability_over_seeds(
    spark: SparkSession,
    data_dir: str,
    n_runs: int = 10,
    iterations: int = 100,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Repeat a short fit with independent draws to measure its sensitivity to random sampling.

    Returns one row per set and `run_no`. `a_spread` and `score_spread` are the ranges of the slope
    and score across a set's runs.
    """
    search = Search(iterations, cutoff, seed)
    runs = consensus.best_of_runs(
        read_set_points(spark, data_dir), SET_KEYS, search, n_runs
    )
    set_window = Window.partitionBy("set_id")
    spread_exprs = {
        alias: F.max(column).over(set_window) - F.min(column).over(set_window)
        for alias, column in (("a_spread", "a"), ("score_spread", "total_score"))
    }
    return runs.select("set_id", "run_no", *_FIT_COLUMNS, *alias_columns(spread_exprs))


def cross_validate_fit(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate each set's fit on held-out points using k-fold cross-validation.

    Usable points are deduplicated and assigned to folds by `point_id`. Returns one row per set and
    `fold`, with the line fitted to the other folds and its mean capped residual on the training
    and test points.
    """
    test_fold_expr = f"int(pmod(point_id, {n_folds}))"
    train_folds_expr = F.expr(
        f"explode(array_remove(sequence(0, {n_folds - 1}), {test_fold_expr})) AS fold"
    )
    search = Search(count_required_draws(0.05), cutoff, seed)
    train_exprs = [
        "fold",
        "n_rows AS n_train",
        "a",
        "b",
        "total_score / n_rows AS train_loss",
    ]
    test_aggs = {"n_test": "count(*)", "test_loss": F.avg(capped_loss(cutoff))}

    def cross_validate_groups(groups: Groups) -> DataFrame:
        groups = groups.pinned()
        train_groups = groups.keeping(*groups.fields, train_folds_expr).split_by(
            "fold", n_folds
        )
        fits = consensus.find_best_models_in_groups(train_groups, search).selectExpr(
            "set_id", *train_exprs
        )
        # A direct equality would make the fold a join key and reshuffle the points.
        test_groups = groups.attach(fits).where(f"fold - {test_fold_expr} <=> 0")
        return test_groups.rows.groupBy(fits.columns).agg(*alias_columns(test_aggs))

    folds = apply_by_group_size(
        read_usable_points(spark, data_dir, "point_id"),
        SET_KEYS,
        cross_validate_groups,
        unique="point_id",
    )
    return folds.select(
        "set_id", "fold", "n_train", "n_test", "a", "b", "train_loss", "test_loss"
    )


def fit_per_day(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, seed: int = SEED
) -> DataFrame:
    """Fit each set per day and report slope changes to detect drift.

    Days are the UTC dates of `observed_at`. `slope_change` is relative to `previous_day`, the most
    recent earlier day with a fit, and is null for a set's first fit.
    """
    points = read_set_points(spark, data_dir, "observed_at").filter(
        "observed_at IS NOT NULL"
    )
    points = points.selectExpr("set_id", "date(observed_at) AS day", "x", "y")
    search = Search(count_required_draws(0.02), cutoff, seed)
    fits = consensus.best_models(points, ["set_id", "day"], search)
    day_window = Window.partitionBy("set_id").orderBy("day")
    drift_exprs = {
        "previous_day": F.lag("day").over(day_window),
        "slope_change": F.col("a") - F.lag("a").over(day_window),
    }
    return fits.select(
        "set_id", "day", "n_rows", *_FIT_COLUMNS, *alias_columns(drift_exprs)
    )


def fit_rig_and_flag_sets(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, seed: int = SEED
) -> DataFrame:
    """Fit one line to each rig's pooled usable points and flag the sets that deviate from it.

    Returns one row per set with a rig name. `disagrees` is true if fewer than half of the set's
    rows are inliers.
    """
    rigs = read_table(spark, data_dir, "point_sets").select(
        "set_id", normalised_rig_name(missing=None)
    )
    points = store(
        lookup_join(read_usable_points(spark, data_dir), rigs.dropna(), SET_KEYS)
    )
    fits = consensus.best_models(
        points, ["rig"], Search(count_required_draws(0.02), cutoff, seed)
    )
    fits = fits.selectExpr("rig", "a", "b", "total_score AS rig_score")
    return (
        lookup_join(points, fits, ["rig"])
        .groupBy("set_id", *fits.columns)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.count_if(is_inlier(cutoff)).alias("n_inliers"),
        )
        .withColumn("disagrees", F.expr("2 * n_inliers < n_rows"))
    )


def extract_multiple_lines(
    spark: SparkSession,
    data_dir: str,
    max_lines: int = 3,
    cutoff: float = CUTOFF,
    min_inliers: int = 10,
    min_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Extract multiple lines per set with sequential RANSAC: fit, remove inliers and repeat.

    Returns one row per set and `line_no`, fitted to the `n_remaining` usable rows. A line is
    `accepted` if it has at least `min_inliers` inliers and covers at least `min_share` of the set.
    Each set stops at its first rejected line.
    """
    points = read_set_points(spark, data_dir)
    search = Search(count_required_draws(0.01), cutoff, seed)
    fit_config = SequentialFitConfig(max_lines, min_inliers, min_share)
    return consensus.peel_models(
        points, SET_KEYS, search, fit_config, residual()
    ).selectExpr(
        "set_id",
        "model_no AS line_no",
        "n_rows AS n_remaining",
        *_FIT_COLUMNS,
        "n_inliers",
        "accepted",
    )


def fit_parabola(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, seed: int = SEED
) -> DataFrame:
    """Fit the parabola `c2*t*t + c1*t + c0` to each set with at least three distinct x values.

    `t = x - x0`, where `x0` is the set's minimum usable x. The shift avoids precision loss for
    points far from the origin.
    """
    search = Search(count_required_draws(0.02), cutoff, seed, PARABOLA)

    def fit_groups(groups: Groups) -> DataFrame:
        origins = groups.aggregate(x0=F.min(F.when(all_finite("x", "y"), F.col("x"))))
        shifted_groups = groups.attach(origins).keeping(F.expr("x - x0 AS x"), "y")
        return consensus.find_best_models_in_groups(shifted_groups, search).join(
            origins, SET_KEYS
        )

    fits = apply_by_group_size(read_set_points(spark, data_dir), SET_KEYS, fit_groups)
    return fits.select(
        "set_id", "n_rows", "x0", *PARABOLA.parameters, "total_score", "n_inliers"
    )
