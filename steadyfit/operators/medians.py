"""Exact medians for groups of any size, and line selection by least median residual."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit import settings
from steadyfit.functions.lines import residual
from steadyfit.functions.naming import alias_columns
from steadyfit.operators.groups import (
    Groups,
    apply_by_group_size,
    lowest,
    union_by_name,
)
from steadyfit.operators.lookup import Lookup
from steadyfit.operators.ordered import group_sum, running_sum, with_totals
from steadyfit.operators.scoring import score_models
from steadyfit.settings import SCORE_DECIMALS
from steadyfit.sources.workspace import materialize_and_measure, store


def exact_median(groups: Groups, value: Column, lower: bool = False) -> DataFrame:
    """Return `n_values` and the exact `median` for each group. `value` must not be null.

    For an even count, use the mean of the two middle values, or the smaller one if `lower` is set.
    """
    values = groups.keeping(value.alias("value"))
    if groups.is_large:
        middle_values = _find_large_group_middle_values(values)
    else:
        sorted_values = values.aggregate(
            n_values="count(*)", sorted="sort_array(collect_list(value))"
        )
        middle_values = sorted_values.selectExpr(
            "*",
            "sorted[int((n_values - 1) div 2)] AS low",
            "sorted[int(n_values div 2)] AS high",
        )
    median_sql = "low" if lower else "low / 2 + high / 2"
    return middle_values.selectExpr(*groups.keys, "n_values", f"{median_sql} AS median")


def _find_large_group_middle_values(groups: Groups) -> DataFrame:
    """Find each group's two middle values, `low` and `high`, without a full sort.

    Values within the estimated median bounds are ranked; those outside are only counted.
    """
    keys = groups.keys
    bucket_exprs = {
        "side": "CASE WHEN value < floor THEN -1 WHEN value > ceiling THEN 1 ELSE 0 END",
        "value": "if(value < floor OR value > ceiling, NULL, value)",
    }
    with_bounds = groups.attach(_estimate_median_bounds(groups), "left").rows
    counts = store(with_bounds.groupBy(*keys, *alias_columns(bucket_exprs)).count())
    totals = {
        "reached": running_sum(F.col("count")),
        "n_values": group_sum(F.col("count")),
    }
    ranked = apply_by_group_size(
        counts, keys, partial(with_totals, order=list(bucket_exprs), **totals)
    )

    def value_at_sql(position: str) -> str:
        value_sql = f"min_by(value, reached) FILTER (WHERE reached > {position})"
        return f"coalesce({value_sql}, raise_error('a median lies outside its bracket; run again'))"

    middle_aggs = {
        "low": value_at_sql("(n_values - 1) div 2"),
        "high": value_at_sql("n_values div 2"),
    }
    return ranked.groupBy(*keys, "n_values").agg(*alias_columns(middle_aggs))


def _estimate_median_bounds(groups: Groups) -> DataFrame:
    """Estimate `floor` and `ceiling` bounds eight standard errors from a random sample's median.

    The true median falls outside them once in 10^15 times. They are null if the sample is too small.
    """
    sample_size = settings.max_group_rows(groups.rows.sparkSession)
    with_sizes = groups.holding(groups.census.large_groups.join(groups.rows))
    samples = with_sizes.where(f"rand() * group_rows < {sample_size}")
    return samples.aggregate(
        n="count(*)", sorted="sort_array(collect_list(value))"
    ).selectExpr(
        *groups.keys,
        "get(sorted, int(floor(n / 2 - 4 * sqrt(n) - 1))) AS floor",
        "get(sorted, int(ceil(n / 2 + 4 * sqrt(n)))) AS ceiling",
    )


def find_least_median_line(
    groups: Groups, lines: DataFrame, current_best: DataFrame
) -> DataFrame:
    """Return the `model_id` with the smallest lower `median` residual for each large group.

    Each iteration computes the median only for the current best line. A candidate improves on it
    if and only if at least half the points have a residual below that median, which can be counted
    per tile. The best candidate replaces the current line until none improves on it. Ties are
    broken by the lowest `model_id`.
    """
    converged_dfs = []
    while True:
        best_candidates = _find_better_median_line(groups, lines, current_best)
        best_candidates, metrics = materialize_and_measure(
            best_candidates, n_beaten="count_if(beats)"
        )
        converged_dfs.append(
            best_candidates.filter("NOT beats").select(
                *groups.keys, "model_id", "median"
            )
        )
        if not metrics["n_beaten"]:
            return union_by_name(converged_dfs)
        current_best = best_candidates.filter("beats").select(lines.columns)


def _find_better_median_line(
    groups: Groups, lines: DataFrame, current_best: DataFrame
) -> DataFrame:
    """Return each group's line with the most inliers among those improving on the current `median`.

    If none improves on it, return the tied line with the lowest `model_id` and `beats` set to false.
    """
    keys = groups.keys
    active_groups = groups.attach(current_best.select(*keys, "a", "b"))
    medians = exact_median(active_groups, residual(), lower=True)
    medians = Lookup(
        medians.withColumn("median", F.round("median", SCORE_DECIMALS)), keys
    )

    tolerance = f"0.5e-{SCORE_DECIMALS}"
    decimals = SCORE_DECIMALS + 1
    cutoffs_sql = f"""stack(2,
        true, round(median - {tolerance}, {decimals}),
        false, round(median + {tolerance}, {decimals})
    ) AS (beats, cutoff)"""
    candidates = medians.join(lines).selectExpr(*lines.columns, "median", cutoffs_sql)
    scored = score_models(
        active_groups.keeping("x", "y"), candidates, measures=["n_inliers"]
    )
    # Keep the current line as a tie even if its median is so large that the tolerance has no effect.
    baseline = medians.join(current_best).selectExpr("*", "false AS beats")
    eligible = scored.filter("2 * n_inliers >= n_usable")
    eligible = eligible.unionByName(baseline, allowMissingColumns=True)
    return lowest(eligible, keys, F.expr("if(beats, -n_inliers, 0)"), "model_id")
