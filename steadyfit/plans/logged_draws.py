"""Jobs that analyse the point pairs sampled by earlier runs and stored in `logged_pairs`.

Each pair with four finite coordinates defines a line. Lines are scored against all rows in their
set, including duplicates, and scores are rounded to six decimal places before comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.lines import safe_dx, line_through_pair
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import all_finite, snap_to_zero
from steadyfit.operators.backlog import ITEMS_PER_COMMIT, process_in_batches
from steadyfit.operators.groups import Groups, apply_by_group_size, lowest
from steadyfit.operators.line_fit import FitRules, deduplicate_pair_lines, fit_pairs
from steadyfit.operators.lookup import Lookup
from steadyfit.operators.ordered import (
    WindowAggregate,
    running_min,
    running_sum,
    with_totals,
)
from steadyfit.operators.regression import least_squares
from steadyfit.operators.scoring import round_score, score_lines, score_models
from steadyfit.settings import CUTOFF, SCORE_DECIMALS
from steadyfit.sources.commits import CommitTable
from steadyfit.sources.tables import (
    SET_KEYS,
    read_logged_lines,
    read_table,
    read_set_points,
    read_usable_pairs,
)
from steadyfit.sources.workspace import resolve_output_dir, materialize

BUDGETS = (1, 2, 5, 10, 20, 50, 100)

_REPLAYED_FITS_SCHEMA = "set_id BIGINT, n_drawn BIGINT, n_distinct BIGINT, a DOUBLE, b DOUBLE, total_score DOUBLE"


def lines_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line through each logged pair, guarding against division by zero.

    Returns one row per pair. Pairs with equal x use a tiny `dx`, producing a very steep line.
    Pairs with a non-finite coordinate produce nulls.
    """
    is_usable = all_finite("x1", "y1", "x2", "y2")
    line_exprs = {
        "same_x": F.expr("x1 - x2 = 0"),
        "dx": safe_dx(),
        **line_through_pair(),
    }
    columns = alias_columns(
        {name: F.when(is_usable, value) for name, value in line_exprs.items()}
    )
    return read_table(spark, data_dir, "logged_pairs").select(
        "set_id", "slot", *columns
    )


def distinct_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lines defined by each set's pairs so that each is scored only once.

    `first_slot` is a line's first occurrence and `n_draws` its number of occurrences. `n_drawn`
    and `n_distinct` count the set's lines before and after deduplication.
    """

    def deduplicate_lines(sets: Groups) -> DataFrame:
        lines = sets.holding(deduplicate_pair_lines(sets.rows, SET_KEYS)).pinned()
        return lines.with_aggregates(
            n_drawn=F.sum("n_draws"), n_distinct=F.count("*")
        ).rows

    lines = apply_by_group_size(
        read_usable_pairs(spark, data_dir), SET_KEYS, deduplicate_lines
    )
    return lines.select(
        "set_id", "first_slot", "a", "b", "n_draws", "n_drawn", "n_distinct"
    )


def running_best(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Compute the running best line for each set in draw order.

    Returns one row per line. Only a strictly lower score replaces the best and sets `improved`.
    """
    best = running_min(F.struct("total_score", "slot"))
    return _score_draws_in_order(spark, data_dir, cutoff, best=best).selectExpr(
        "set_id",
        "slot",
        "total_score",
        "best.slot AS best_slot",
        "best.total_score AS best_score",
        "best.slot = slot AS improved",
    )


def draw_budget_curve(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Measure how the best score improves with more draws, to tune the number of iterations.

    Returns one row per `budget`, aggregated over the `n_sets` non-empty sets with at least that
    many lines. A set's gap is the best score among its first `budget` lines minus its overall best
    score, divided by its row count. `n_settled` counts the sets with a gap of zero.
    """
    min_score = running_min(F.col("total_score"))
    aggs = {
        "budget": running_sum(F.lit(1)),
        "so_far": min_score,
        "best": min_score.over_group(),
    }
    gaps = (
        _score_draws_in_order(spark, data_dir, cutoff, **aggs)
        .filter(F.col("budget").isin(*BUDGETS) & F.expr("n_rows > 0"))
        .selectExpr("int(budget) AS budget", "so_far - best AS gap", "n_rows")
    )
    all_budgets = spark.range(1).select(F.explode(F.lit(list(BUDGETS))).alias("budget"))
    budget_aggs = {
        "n_sets": "count(gap)",
        "n_settled": "count_if(gap = 0)",
        "mean_gap": "avg(gap / n_rows)",
    }
    gaps = gaps.unionByName(all_budgets, allowMissingColumns=True)
    return gaps.groupBy("budget").agg(*alias_columns(budget_aggs))


def replay_logged_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
    sets_per_commit: int = ITEMS_PER_COMMIT,
) -> DataFrame:
    """Replay the main fit from each non-empty set's logged pairs and write to the `fits` table.

    Results are committed in batches, and sets already in the table are skipped. Restarting an
    interrupted run with the same `out_dir` therefore gives the same rows as an uninterrupted run.
    """
    fits = CommitTable(
        spark,
        f"{resolve_output_dir(spark, 'replay', out_dir)}/fits",
        _REPLAYED_FITS_SCHEMA,
    )
    points = read_set_points(spark, data_dir)
    pairs = read_usable_pairs(spark, data_dir)
    is_resumed = fits.exists()

    def replay_batch(sets: DataFrame, batch_filter: Column) -> DataFrame:
        batch_points = points.filter(batch_filter)
        batch_pairs = pairs.filter(batch_filter)
        if is_resumed:
            unsaved = Lookup(sets, SET_KEYS)
            batch_points = unsaved.join(batch_points)
            batch_pairs = unsaved.join(batch_pairs)
        return fit_pairs(
            batch_points,
            batch_pairs,
            SET_KEYS,
            cutoff,
            FitRules(decimals=SCORE_DECIMALS),
        )

    pending = pairs.select("set_id").distinct().join(fits.read(), SET_KEYS, "left_anti")
    process_in_batches(pending, "set_id", replay_batch, fits, sets_per_commit)
    return fits.read()


def compare_fit_variants(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Compare how the handling of duplicates, equal x and ties affects the fit on the same pairs.

    Returns one row per non-empty set and `variant`. `distinct` is the main fit. `accumulate`
    multiplies a line's score by its draw count. `first_drawn` drops pairs with equal x and breaks
    ties by earliest draw. Each line is scored once, then ranked under all three variants.
    """
    logged_lines = read_logged_lines(spark, data_dir, F.expr("x1 = x2 AS same_x"))
    line_aggs = {
        "n_draws": "count(*)",
        "only_same_x": "bool_and(same_x)",
        "first_slot": "coalesce(min(slot) FILTER (WHERE NOT same_x), 0)",
    }

    def score_distinct_lines(sets: Groups) -> DataFrame:
        lines = (
            sets.share_of(logged_lines)
            .groupBy("set_id", "a", "b")
            .agg(*alias_columns(line_aggs))
        )
        return score_models(sets, lines, cutoff=cutoff)

    variants = """stack(3,
        'distinct', total_score, 0L, true,
        'accumulate', total_score * n_draws, 0L, true,
        'first_drawn', total_score, first_slot, NOT only_same_x
    ) AS (variant, charged, seniority, is_eligible)"""
    candidates = (
        apply_by_group_size(
            read_set_points(spark, data_dir),
            SET_KEYS,
            score_distinct_lines,
            partners=logged_lines,
        )
        .filter("n_rows > 0")
        .selectExpr("set_id", "a", "b", variants)
        .filter("is_eligible")
        .withColumn("total_score", F.round("charged", SCORE_DECIMALS))
    )
    best_lines = lowest(
        candidates, ["set_id", "variant"], "total_score", "seniority", "a", "b"
    )
    return best_lines.select("set_id", "variant", "a", "b", "total_score")


def least_squares_versus_robust(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Compare the best logged line with the outlier-sensitive ordinary least squares (OLS) fit.

    Returns one row per set whose usable rows have at least two distinct x values. `robust_score`
    and `winner` are null for sets with no logged lines.
    """
    points = read_set_points(spark, data_dir)
    ols_lines = (
        points.filter(all_finite("x", "y")).groupBy("set_id").agg(*least_squares())
    )
    line_exprs = {
        "a": snap_to_zero("ols_a"),
        "b": snap_to_zero("ols_b"),
        "is_plain": "true",
    }
    ols_lines = materialize(
        ols_lines.filter("ols_a IS NOT NULL").select(
            "set_id", *alias_columns(line_exprs)
        )
    )
    logged_lines = read_logged_lines(spark, data_dir, F.expr("false AS is_plain"))
    lines = logged_lines.unionByName(ols_lines.withColumn("slot", F.lit(0)))
    comparison_aggs = {
        "ols_a": "max(a) FILTER (WHERE is_plain)",
        "ols_b": "max(b) FILTER (WHERE is_plain)",
        "ols_score": "max(total_score) FILTER (WHERE is_plain)",
        "robust_score": "min(total_score) FILTER (WHERE NOT is_plain)",
    }
    winner = (
        "CASE WHEN robust_score < ols_score THEN 'robust' WHEN robust_score = ols_score THEN 'tie'"
        " WHEN robust_score > ols_score THEN 'least_squares' END AS winner"
    )
    scores = (
        score_lines(points, lines, SET_KEYS, cutoff)
        .groupBy("set_id")
        .agg(*alias_columns(comparison_aggs))
    )
    return scores.filter("ols_score IS NOT NULL").selectExpr("*", winner)


def _score_draws_in_order(
    spark: SparkSession, data_dir: str, cutoff: float, **window_aggs: WindowAggregate
) -> DataFrame:
    """Score each logged line and add window aggregates, partitioned by set and ordered by slot."""
    lines = read_logged_lines(spark, data_dir)

    def score_and_aggregate(sets: Groups) -> DataFrame:
        scored = round_score(score_models(sets, sets.share_of(lines), cutoff=cutoff))
        draws = (
            sets.of_partners(scored).keeping("slot", "n_rows", "total_score").pinned()
        )
        return with_totals(draws, ["slot"], **window_aggs)

    return apply_by_group_size(
        read_set_points(spark, data_dir), SET_KEYS, score_and_aggregate, partners=lines
    )
