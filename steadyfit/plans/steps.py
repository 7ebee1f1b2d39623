"""Jobs that expose the intermediate output of each fit step for debugging."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit import settings
from steadyfit.functions import lines
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.seeded import sample_fraction, uniform
from steadyfit.operators.consensus import pairs_with_replacement
from steadyfit.operators.draws import Search
from steadyfit.operators.groups import Groups, apply_by_group_size
from steadyfit.operators.line_fit import (
    FitRules,
    deduplicate_pair_lines,
    draw_pairs,
    fit_pairs,
)
from steadyfit.operators.lookup import lookup_join
from steadyfit.operators.ordered import with_position
from steadyfit.operators.sampling import shuffled_samples
from steadyfit.operators.scoring import score_lines, score_line_per_group
from steadyfit.plans.samples import PAIR_COLUMNS
from steadyfit.settings import CUTOFF, ITERATIONS, PREVIEW_PAIRS, SCORE_DECIMALS, SEED
from steadyfit.sources.tables import (
    SET_KEYS,
    read_active_lines,
    read_points_with_lines,
    read_candidate_lines,
    read_set_points,
    read_usable_pairs,
    read_usable_points,
)

_PAIRS_PER_SET = 128
_BEST_LINE_COLUMNS = ["set_id", "first_slot", "a", "b", "total_score"]


def cached_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the points across all cores and cache them for repeated fits.

    The caller must unpersist the result.
    """
    points = read_set_points(spark, data_dir, "point_id")
    points = points.repartition(settings.task_count(spark)).persist()
    points.count()
    return points


def count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each set."""
    return (
        read_set_points(spark, data_dir)
        .groupBy("set_id")
        .agg(F.expr("count(*) AS n_points"))
    )


def sample_fractions(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each set's Bernoulli sampling fraction for `iterations` draws."""
    fraction = sample_fraction(f"{iterations}", "n_points")
    return count_points(spark, data_dir).withColumn("fraction", fraction)


def index_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based row index to each set's distinct points, ordered by `point_id`."""
    points = read_set_points(spark, data_dir, "point_id").select("set_id", "point_id")
    add_row_index = partial(with_position, order=["point_id"], position="row_index")
    return apply_by_group_size(points, SET_KEYS, add_row_index, unique="point_id")


def shuffled_points(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS, seed: int = SEED
) -> DataFrame:
    """Sample one side of the pairs: up to `iterations` usable points per set, in random order."""

    def sample_groups(groups: Groups) -> DataFrame:
        return shuffled_samples(groups.with_draws(iterations), iterations, [seed])

    sampled_points = apply_by_group_size(
        read_usable_points(spark, data_dir, "point_id"), SET_KEYS, sample_groups
    )
    return sampled_points.select("set_id", "slot", "point_id", "x", "y")


def whole_table_pairs(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Zip two samples of all points into the candidate pairs for the whole-table fit."""
    points = read_set_points(spark, data_dir, "point_id")
    return draw_pairs(points, keys=(), iterations=iterations).select(PAIR_COLUMNS)


def first_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first pairs sampled for each set's fit."""
    pairs = draw_pairs(
        read_set_points(spark, data_dir, "point_id"), SET_KEYS, PREVIEW_PAIRS
    )
    return pairs.select("set_id", *PAIR_COLUMNS)


def unrestricted_pairs(
    spark: SparkSession,
    data_dir: str,
    iterations: int = _PAIRS_PER_SET,
    seed: int = SEED,
) -> DataFrame:
    """Draw both points of each pair by position, with replacement; they may share their x."""

    def sample_groups(groups: Groups) -> DataFrame:
        random_position = uniform(seed, "position", "set_id", "slot", "side") * F.col(
            "n_points"
        )
        sampled_positions = (
            groups.aggregate(n_points="count(*)")
            .selectExpr("*", f"explode(sequence(1L, {iterations})) AS slot")
            .selectExpr("*", "explode(array(1, 2)) AS side")
            .select(
                "set_id", "slot", "side", F.floor(random_position).alias("position")
            )
        )
        indexed_points = with_position(groups, ["point_id"])
        return indexed_points.join(
            sampled_positions.hint("merge"), ["set_id", "position"]
        )

    sampled_points = apply_by_group_size(
        read_usable_points(spark, data_dir, "point_id"), SET_KEYS, sample_groups
    )
    coordinate_aggs = {
        f"{axis}{side}": f"max(if(side = {side}, {axis}, NULL))"
        for side in (1, 2)
        for axis in ("x", "y")
    }
    return sampled_points.groupBy("set_id", "slot").agg(*alias_columns(coordinate_aggs))


def pairs_with_different_x(
    spark: SparkSession,
    data_dir: str,
    iterations: int = _PAIRS_PER_SET,
    seed: int = SEED,
) -> DataFrame:
    """Draw each set's pairs with replacement, among those whose points differ in x."""
    points = read_usable_points(spark, data_dir, "point_id")
    pairs = pairs_with_replacement(points, SET_KEYS, Search(iterations, seed=seed))
    return pairs.select("set_id", *PAIR_COLUMNS)


def pair_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `dx` for each usable logged pair, guarded against division by zero."""
    return read_usable_pairs(spark, data_dir).select(
        "set_id", "slot", lines.safe_dx().alias("dx")
    )


def pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable logged pair with the line through its points."""
    return read_usable_pairs(spark, data_dir).withColumns(lines.line_through_pair())


def different_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each set's logged lines."""
    return deduplicate_pair_lines(read_usable_pairs(spark, data_dir), SET_KEYS)


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each set's logged lines before and after deduplication."""
    count_aggs = F.expr("sum(n_draws) AS n_drawn"), F.expr("count(*) AS n_distinct")
    return different_lines(spark, data_dir).groupBy("set_id").agg(*count_aggs)


def line_at_position(
    spark: SparkSession, data_dir: str, position: int = 5
) -> DataFrame:
    """Return each set's candidate line at the zero-based `position`, ordered by `model_id`."""
    add_row_index = partial(with_position, order=["model_id"])
    indexed_lines = apply_by_group_size(
        read_candidate_lines(spark, data_dir), SET_KEYS, add_row_index
    )
    return indexed_lines.filter(F.col("position") == position).drop("position")


def count_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the point-to-line comparisons needed to score each set's candidate lines."""
    line_counts = read_candidate_lines(spark, data_dir).groupBy("set_id").count()
    set_counts = count_points(spark, data_dir).join(line_counts, SET_KEYS)
    return set_counts.selectExpr("set_id", "n_points * count AS n_comparisons")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict y for each usable point using its set's active line."""
    points = read_points_with_lines(spark, data_dir, "point_id")
    return points.select("point_id", "set_id", lines.predicted_y().alias("pred_y"))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable point's vertical distance from its set's active line."""
    points = read_points_with_lines(spark, data_dir, "point_id")
    return points.select("point_id", "set_id", lines.residual().alias("residual"))


def capped_losses(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Return each point's capped loss against its set's active line, including unusable points."""
    points = read_set_points(spark, data_dir, "point_id")
    points = lookup_join(points, read_active_lines(spark, data_dir), SET_KEYS)
    return points.select("point_id", "set_id", lines.capped_loss(cutoff).alias("loss"))


def line_in_use_scores(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Sum the capped losses for each active line."""
    points = read_set_points(spark, data_dir)
    active_lines = read_active_lines(spark, data_dir)
    return score_line_per_group(points, active_lines, SET_KEYS, cutoff).select(
        *active_lines.columns, "total_score"
    )


def logged_line_scores(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Score each distinct logged line against all points in its set."""
    scored_lines = score_lines(
        read_set_points(spark, data_dir),
        different_lines(spark, data_dir),
        SET_KEYS,
        cutoff,
    )
    return scored_lines.select(_BEST_LINE_COLUMNS)


def best_logged_line(
    spark: SparkSession, data_dir: str, ties_to_first: bool = False
) -> DataFrame:
    """Select each set's lowest-scoring logged line, breaking ties by `a`, then `b`, by default."""
    rules = FitRules(ties_to_first=ties_to_first, decimals=SCORE_DECIMALS)
    points = read_set_points(spark, data_dir)
    pairs = read_usable_pairs(spark, data_dir)
    return fit_pairs(points, pairs, SET_KEYS, rules=rules).select(_BEST_LINE_COLUMNS)


def earliest_best_logged_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each set's lowest-scoring logged line, breaking ties by the earliest draw."""
    return best_logged_line(spark, data_dir, ties_to_first=True)
