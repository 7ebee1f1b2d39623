"""Robust line fitting: zip two samples into pairs, score the distinct lines and select the best."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyfit.functions.lines import line_through_pair, segment_endpoints
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import all_finite
from steadyfit.functions.points import point_columns
from steadyfit.kernels.shapes import LINE
from steadyfit.operators.groups import (
    Groups,
    GroupAggregate,
    apply_by_group_size,
    lowest,
    on_any_keys,
    union_by_name,
)
from steadyfit.operators.sampling import population_aggregates, sample_point_pairs
from steadyfit.operators.scoring import round_score, quantised_score, score_models
from steadyfit.operators.shortlist import SelectionCriteria
from steadyfit.settings import CUTOFF, ITERATIONS, SEED, validate_fit_settings
from steadyfit.sources.workspace import materialize


@dataclass(frozen=True)
class FitRules:
    """Options for selecting the best line from the sampled pairs.

    By default, duplicate lines count once and ties are broken by the lowest `a`, then `b`.

    charge_repeats: multiply each line's score by the number of times it was sampled.
    drop_same_x: drop pairs with equal x instead of producing a very steep line.
    ties_to_first: break ties in favour of the line sampled first.
    decimals: round scores to this many decimal places before comparing them.
    count_inliers: include the best line's `n_inliers` in the result.
    """

    charge_repeats: bool = False
    drop_same_x: bool = False
    ties_to_first: bool = False
    decimals: int | None = None
    count_inliers: bool = False


DEFAULT_RULES = FitRules()


@on_any_keys
def fit_line(
    points: DataFrame,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    *,
    keys: Sequence[str] = (),
    seed: int = SEED,
    rules: FitRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit an outlier-robust line `y = a*x + b` to the points, either globally or per key.

    Samples `min(iterations, usable points)` pairs. The result contains `a`, `b`, `total_score`, the
    counts `n_rows`, `n_usable`, `n_drawn` and `n_distinct`, and the best line's `first_slot` and
    `n_draws`. If the points have a `point_id`, the IDs of the selected pair are also included.
    """
    validate_fit_settings(iterations, cutoff)
    fit_groups = partial(
        _draw_and_fit, iterations=iterations, cutoff=cutoff, seed=seed, rules=rules
    )
    return apply_by_group_size(
        as_points(points, keys),
        keys,
        fit_groups,
        tallies=population_aggregates("x", "y"),
    )


@on_any_keys
def fit_with_segment(
    points: DataFrame,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
    *,
    keys: Sequence[str] = (),
    rules: FitRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit lines as in `fit_line` and add segment endpoints spanning each group's finite x range."""
    validate_fit_settings(iterations, cutoff)
    finite_x = F.when(all_finite("x"), F.col("x"))
    x_bounds = {
        "x_min": GroupAggregate(F.min, finite_x),
        "x_max": GroupAggregate(F.max, finite_x),
    }

    def fit_groups(groups: Groups) -> DataFrame:
        lines = _draw_and_fit(groups, iterations, cutoff, seed, rules)
        return lines.join(groups.tallied(*x_bounds), keys).select(
            *lines.columns, *segment_endpoints()
        )

    return apply_by_group_size(
        as_points(points, keys),
        keys,
        fit_groups,
        tallies=population_aggregates("x", "y") | x_bounds,
    )


@on_any_keys
def draw_pairs(
    points: DataFrame,
    keys: Sequence[str],
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return the pairs that `fit_line` samples, indexed by `slot`, for logging or inspection."""

    def sample_pairs(groups: Groups) -> DataFrame:
        return sample_point_pairs(groups.with_draws(iterations), iterations, seed)

    aggregates = population_aggregates("x", "y")
    return apply_by_group_size(
        as_points(points, keys), keys, sample_pairs, tallies=aggregates, reads_once=True
    )


@on_any_keys
def fit_pairs(
    points: DataFrame,
    pairs: DataFrame,
    keys: Sequence[str],
    cutoff: float = CUTOFF,
    rules: FitRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the line selection step of `fit_line` on the given pairs, for each group with points."""
    pairs = pairs.filter(all_finite("x1", "y1", "x2", "y2"))

    def fit_groups(groups: Groups) -> DataFrame:
        return _select_best_line(groups, groups.share_of(pairs), cutoff, rules)

    return apply_by_group_size(
        as_points(points, keys), keys, fit_groups, partners=pairs
    ).filter("n_rows > 0")


def fit_line_with_pairs(
    points: DataFrame,
    keys: Sequence[str],
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
    rules: FitRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `fit_line` and `draw_pairs`, counting and sampling only once."""
    pair_dfs = []

    def fit_groups(groups: Groups) -> DataFrame:
        groups = groups.with_draws(iterations)
        pair_dfs.append(materialize(sample_point_pairs(groups, iterations, seed)))
        return _select_best_line(groups, groups.share_of(pair_dfs[-1]), cutoff, rules)

    fits = apply_by_group_size(
        as_points(points, keys),
        keys,
        fit_groups,
        tallies=population_aggregates("x", "y"),
    )
    return fits, union_by_name(pair_dfs)


def as_points(
    df: DataFrame, keys: Sequence[str] = (), x: str = "x", y: str = "y"
) -> DataFrame:
    """Select the keys, `point_id` if present, and the two coordinate columns as `x` and `y`."""
    return df.select(*keys, *point_columns(df, x=x, y=y))


def deduplicate_pair_lines(
    pairs: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return the distinct lines through the pairs, each with its `first_slot` and `n_draws`.

    Values for `extra_columns` come from each line's first pair.
    """
    aggregates = {"first_slot": "min(slot)", "n_draws": "count(*)"}
    aggregates |= {name: f"min_by({name}, slot)" for name in extra_columns}
    return (
        pairs.withColumns(line_through_pair())
        .groupBy(*keys, "a", "b")
        .agg(*alias_columns(aggregates))
    )


@on_any_keys
def with_segment(
    lines: DataFrame, points: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add segment endpoints to each group's line at the group's minimum and maximum finite x."""
    x_bounds = points.filter(all_finite("x")).groupBy(*keys)
    x_bounds = x_bounds.agg(F.expr("min(x) AS x_min"), F.expr("max(x) AS x_max"))
    return lines.join(x_bounds, list(keys), how).select(
        *lines.columns, *segment_endpoints()
    )


def _draw_and_fit(
    groups: Groups, iterations: int, cutoff: float, seed: int, rules: FitRules
) -> DataFrame:
    groups = groups.with_draws(iterations)
    return _select_best_line(
        groups, sample_point_pairs(groups, iterations, seed), cutoff, rules
    )


def _select_best_line(
    groups: Groups, pairs: DataFrame, cutoff: float, rules: FitRules
) -> DataFrame:
    if rules.drop_same_x:
        pairs = pairs.filter("x1 <> x2")
    id_columns = [name for name in pairs.columns if name.startswith("point_id_")]
    lines = groups.of_partners(
        deduplicate_pair_lines(pairs, groups.keys, "x1", *id_columns)
    )
    lines = lines.with_aggregates(
        n_drawn=F.sum("n_draws"), n_distinct=F.count("*")
    ).rows

    # Keep the ID columns for small groups so that sampling and scoring can reuse one shuffle.
    points = groups.keeping("x", "y") if groups.is_large else groups
    measures = ["n_inliers"] if rules.count_inliers else []
    weight_col = "n_draws" if rules.charge_repeats else None
    scored = score_models(
        points, lines, LINE, cutoff, measures, SelectionCriteria(charge=weight_col)
    ).drop("x1")
    if weight_col:
        scored = scored.withColumn(
            "total_score", F.col("total_score") * F.col(weight_col)
        )
    tiebreakers = ["first_slot"] if rules.ties_to_first else ["a", "b"]
    return lowest(
        round_score(scored, rules.decimals),
        groups.keys,
        quantised_score(cutoff),
        *tiebreakers,
    )
