"""Jobs that evaluate each point set's candidate lines from `candidate_lines`.

Only candidates with a finite `a` and `b` are used. Scores are rounded to six decimals before they
are compared and, unless a job states otherwise, ties are broken by the lowest `model_id`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.lines import capped_loss, is_inlier
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import snap_to_zero
from steadyfit.operators.change_point import find_best_split
from steadyfit.operators.groups import (
    Groups,
    GroupAggregate,
    apply_by_group_size,
    lowest,
)
from steadyfit.operators.medians import find_least_median_line
from steadyfit.operators.ordered import running_max, with_rank, with_totals
from steadyfit.operators.regression import least_squares
from steadyfit.operators.sampling import shuffled_samples
from steadyfit.operators.scoring import (
    assign_nearest_line,
    round_score,
    score_lines,
    score_models,
)
from steadyfit.settings import CUTOFF, SCORE_DECIMALS, SEED
from steadyfit.sources.tables import (
    SET_KEYS,
    read_candidate_lines,
    read_set_points,
    read_usable_points,
)
from steadyfit.sources.workspace import materialize, store

SWEPT_CUTOFFS = (5, 10, 20, 40, 80)

# Losses that are additive over a set's points, as SQL over the scoring operator's measures.
_SUMMED_LOSSES = {
    "capped_absolute": "total_score",
    "capped_square": "square_loss",
    "outlier_count": "double(n_usable - n_inliers)",
}


def candidate_scores(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Score each candidate line against all points in its set, and rank the lines within each set.

    Returns one row per `model_id`. Duplicates are included, an empty set scores 0, and tied scores
    share a `score_rank`.
    """
    lines = read_candidate_lines(spark, data_dir)

    def score_and_rank(sets: Groups) -> DataFrame:
        scored = score_models(
            sets, sets.share_of(lines), cutoff=cutoff, measures=["n_inliers"]
        )
        return with_rank(
            sets.of_partners(round_score(scored)), "total_score", "score_rank"
        )

    points = read_set_points(spark, data_dir)
    ranked = apply_by_group_size(
        points, SET_KEYS, score_and_rank, partners=lines, reads_once=True
    )
    return ranked.select("model_id", "set_id", "total_score", "n_inliers", "score_rank")


def best_candidate(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Select each set's best candidate line under two tie-breaking rules.

    Returns one row per non-empty set. Among the `n_tied` lines with the lowest score, `model_id`,
    `a` and `b` describe the one with the lowest coefficients, and the `first_` columns describe
    the one entered first (lowest `model_id`).
    """
    scored = score_lines(
        read_set_points(spark, data_dir),
        read_candidate_lines(spark, data_dir),
        SET_KEYS,
        cutoff,
    )
    tie_aggs = {
        "n_tied": "count(*)",
        "least": "min(struct(a, b, model_id))",
        "oldest": "min(struct(model_id, a, b))",
    }
    ties = (
        scored.filter("n_rows > 0")
        .groupBy("set_id", "total_score")
        .agg(*alias_columns(tie_aggs))
    )
    line_cols = ("model_id", "a", "b")
    return lowest(ties, SET_KEYS, "total_score").selectExpr(
        "set_id",
        "total_score",
        "n_tied",
        *(f"least.{name}" for name in line_cols),
        *(f"oldest.{name} AS first_{name}" for name in line_cols),
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each set's best candidate line at several cutoffs, to measure cutoff sensitivity.

    Returns one row per non-empty set and cutoff. All cutoffs are scored in one pass over the data.
    """
    cutoffs = F.explode(F.lit([float(cutoff) for cutoff in SWEPT_CUTOFFS])).alias(
        "cutoff"
    )
    scored = score_lines(
        read_set_points(spark, data_dir),
        read_candidate_lines(spark, data_dir, cutoffs),
        SET_KEYS,
    )
    best = lowest(
        scored.filter("n_rows > 0"), ["set_id", "cutoff"], "total_score", "model_id"
    )
    int_cutoff = F.col("cutoff").cast("int")
    return best.select("set_id", int_cutoff, "model_id", "total_score", "n_inliers")


def compare_loss_rules(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Select each set's best candidate line under four robust losses, to check whether they agree.

    Returns one row per set and `loss_rule`, computed over usable rows: the sum of capped residuals,
    the sum of their squares, the outlier count, or the lower median of the residuals.
    """
    candidates = read_candidate_lines(spark, data_dir)

    def select_best_per_rule(scored: DataFrame, rules: dict[str, str]) -> DataFrame:
        stack_args = (
            f"'{rule}', round({loss}, {SCORE_DECIMALS})" for rule, loss in rules.items()
        )
        unpivot_sql = (
            f"stack({len(rules)}, {', '.join(stack_args)}) AS (loss_rule, loss)"
        )
        losses = scored.filter("n_rows > 0").selectExpr(
            *candidates.columns, unpivot_sql
        )
        return lowest(losses, ["set_id", "loss_rule"], "loss", "model_id")

    def compare_losses(sets: Groups) -> DataFrame:
        lines = sets.share_of(candidates)
        measures = ["n_inliers", "square_loss"]
        if not sets.is_large:
            scored = score_models(
                sets, lines, cutoff=cutoff, measures=[*measures, "median"]
            )
            return select_best_per_rule(
                scored, {**_SUMMED_LOSSES, "median_residual": "median"}
            ).drop("a", "b")
        scored = score_models(sets, lines, cutoff=cutoff, measures=measures)
        best = materialize(select_best_per_rule(scored, _SUMMED_LOSSES))
        initial_lines = best.filter("loss_rule = 'capped_absolute'").select(
            lines.columns
        )
        best_by_median = find_least_median_line(sets, lines, initial_lines).selectExpr(
            "set_id", "'median_residual' AS loss_rule", "model_id", "median AS loss"
        )
        return best.drop("a", "b").unionByName(best_by_median)

    best = apply_by_group_size(
        read_usable_points(spark, data_dir),
        SET_KEYS,
        compare_losses,
        partners=candidates,
    )
    return best.select("set_id", "loss_rule", "model_id", "loss")


def refit_on_inliers(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Refine each set's best candidate line with a least-squares fit to its inliers.

    Returns one row per non-empty set. The refit is null if the inliers have fewer than two distinct
    x values. `r_squared` is also null if their y is constant.
    """
    lines = read_candidate_lines(spark, data_dir)
    inlier_coords = {
        axis: F.when(is_inlier(cutoff), F.col(axis)) for axis in ("x", "y")
    }

    def refit(sets: Groups) -> DataFrame:
        scored = round_score(score_models(sets, sets.share_of(lines), cutoff=cutoff))
        best = lowest(scored, SET_KEYS, "total_score", "model_id").select(lines.columns)
        inliers = sets.attach(best).keeping("model_id", *alias_columns(inlier_coords))
        return inliers.aggregate(
            *least_squares(),
            model_id="first(model_id)",
            n_inliers="count(x)",
            r_squared="if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL)",
        )

    output_cols = {"refit_a": "ols_a", "refit_b": "ols_b", "r_squared": "r_squared"}
    snapped_cols = {
        name: snap_to_zero(source_col) for name, source_col in output_cols.items()
    }
    refits = apply_by_group_size(
        read_set_points(spark, data_dir), SET_KEYS, refit, partners=lines
    )
    return refits.select(
        "set_id", "model_id", "n_inliers", *alias_columns(snapped_cols)
    )


def assign_points_to_lines(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Assign each point to the nearest candidate line in its set, to separate mixed structures.

    Returns one row per `point_id`. `n_near` counts the lines within the cutoff; if there are none,
    `model_id` and `residual` are null.
    """
    lines = read_candidate_lines(spark, data_dir)

    def assign(sets: Groups) -> DataFrame:
        return assign_nearest_line(sets, sets.share_of(lines), cutoff)

    points = read_set_points(spark, data_dir, "point_id")
    return apply_by_group_size(
        points, SET_KEYS, assign, unique="point_id", partners=lines, reads_once=True
    )


def locate_line_change(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Find each set's best change point between two candidate lines, to date a recalibration.

    A set's usable, timestamped points are deduplicated and split into an earlier and a later
    segment, each assigned the line with the fewest outliers. The split with the fewest total
    outliers is selected, with ties going to the earliest. `n_outliers_unsplit` is the outlier count
    of the best single line.
    """
    lines = read_candidate_lines(spark, data_dir)
    points = read_usable_points(spark, data_dir, "point_id", "observed_at").dropna(
        subset="observed_at"
    )

    def find_split(sets: Groups) -> DataFrame:
        return find_best_split(
            sets, sets.share_of(lines), ["observed_at", "point_id"], cutoff
        )

    splits = apply_by_group_size(
        points, SET_KEYS, find_split, unique="point_id", partners=lines
    )
    return splits.withColumnRenamed("observed_at", "changed_at")


def score_lines_as_of(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Backtest by scoring each point against the latest line proposed as of its observation time.

    Returns one row per `point_id`; `model_id` and `loss` are null if no line had been proposed yet.
    The as-of join unions points and candidates into one timeline per set and forward-fills the
    latest line.
    """
    points = read_set_points(
        spark, data_dir, "point_id", F.expr("observed_at AS moment")
    )
    candidates = read_candidate_lines(spark, data_dir, "proposed_at").dropna(
        subset="proposed_at"
    )
    candidates = candidates.withColumnRenamed("proposed_at", "moment")
    timeline = points.unionByName(candidates, allowMissingColumns=True)
    latest_line = running_max(
        F.expr("if(point_id IS NULL, struct(moment, model_id, a, b), NULL)")
    )

    def forward_fill(sets: Groups) -> DataFrame:
        deduplicated = sets.holding(
            sets.rows.dropDuplicates(["set_id", "point_id", "model_id"])
        )
        # Nulls sort first: points with no timestamp lead, and candidates precede same-time points.
        return with_totals(deduplicated, ["moment", "point_id"], newest=latest_line)

    loss = F.when(F.col("model_id").isNotNull(), capped_loss(cutoff)).alias("loss")
    return (
        apply_by_group_size(timeline, SET_KEYS, forward_fill)
        .filter("point_id IS NOT NULL")
        .select("point_id", "set_id", "x", "y", "newest.*")
        .select("point_id", "set_id", "model_id", loss)
    )


def estimate_candidate_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = CUTOFF,
    sample_size: int = 6000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each candidate line's score from a sample of each large set, and select the best.

    Returns one row per `model_id` with a non-empty set. By Hoeffding's bound, with 6,000 rows the
    probability of an error of 5% of the maximum possible score is below 1e-12. Sampling is
    deterministic in the row values, and each duplicate is as likely to be sampled as any other row.
    Sets with at most `sample_size` rows are scored exactly.
    """
    lines = read_candidate_lines(spark, data_dir)
    extrapolated_sql = f"least(total_score / n_rows, {cutoff}d) * population"
    estimate_sql = (
        f"if(n_rows < population, {extrapolated_sql}, total_score) AS estimated_score"
    )
    best_model_id = F.expr("min_by(model_id, struct(estimated_score, model_id))")

    def sample_points(sets: Groups) -> DataFrame:
        return shuffled_samples(sets.with_draws(sample_size), sample_size, [seed])

    def estimate_scores(sets: Groups) -> DataFrame:
        scored = score_models(sets, sets.share_of(lines), cutoff=cutoff).filter(
            "n_rows > 0"
        )
        sizes = sets.aggregate(population="max(population)")
        estimates = sets.of_partners(round_score(scored)).attach(sizes)
        estimates = estimates.keeping("model_id", "population", F.expr(estimate_sql))
        return estimates.pinned().with_aggregates(pick=best_model_id).rows

    population_agg = {"population": GroupAggregate(F.count, F.lit(1))}
    sample = apply_by_group_size(
        read_set_points(spark, data_dir),
        SET_KEYS,
        sample_points,
        tallies=population_agg,
        reads_once=True,
    )
    sample = store(sample.select("set_id", "x", "y", "population"))
    return apply_by_group_size(
        sample, SET_KEYS, estimate_scores, partners=lines
    ).selectExpr(
        "model_id",
        "set_id",
        "population n_rows",
        "estimated_score",
        "pick = model_id AS is_pick",
    )
