"""Random sample consensus with replacement, for any shape and one model per group.

A small group is searched within its task. For a large group the steps are Spark stages: draw the
models, shortlist them by bounds, and score the shortlist against every point. Either way the
result holds a model's parameters, `total_score`, `n_inliers`, `n_rows` and `n_usable`. Without
keys, all points form one group.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steadyfit.functions.numeric import all_finite
from steadyfit.functions.points import point_columns
from steadyfit.kernels import search as kernels
from steadyfit.kernels.batches import Kernel
from steadyfit.kernels.search import SequentialFitConfig
from steadyfit.operators.draws import (
    Search,
    draw_models,
    draw_schema,
    id_columns,
    pack_for_draws,
)
from steadyfit.operators.groups import (
    Groups,
    apply_by_group_size,
    lowest,
    on_any_keys,
    union_by_name,
)
from steadyfit.operators.lookup import Lookup
from steadyfit.operators.sampling import population_aggregates
from steadyfit.operators.scoring import (
    round_score,
    quantised_score,
    score_models,
    with_total_score,
)
from steadyfit.operators.shortlist import SelectionCriteria
from steadyfit.operators.tiles import map_packed
from steadyfit.sources.workspace import materialize, materialize_and_measure

# Maximum draws scored in the first pass; enough for most groups that can stop early.
_EARLY_DRAWS = 100

_MEASURES_SCHEMA = "n_rows BIGINT, n_usable BIGINT, loss DOUBLE, n_inliers BIGINT"


@on_any_keys
def best_models(
    points: DataFrame,
    keys: Sequence[str],
    search: Search,
    *,
    unique: str | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return the best model per group, deduplicating points on the `unique` column if given.

    The search is exhaustive when a group has no more possible samples than draws. Ties, after any
    rounding to `decimals`, are broken by the lowest parameters. Groups with no valid sample are
    omitted.
    """

    def fit(groups: Groups) -> DataFrame:
        return find_best_models_in_groups(
            groups.pinned() if unique else groups, search, decimals
        )

    aggregates = {} if unique else population_aggregates(*search.shape.coordinates)
    return apply_by_group_size(points, keys, fit, unique=unique, tallies=aggregates)


def find_best_models_in_groups(
    groups: Groups, search: Search, decimals: int | None = None
) -> DataFrame:
    """Run the `best_models` search on groups that are already split by size."""
    groups = _select_search_columns(groups, search)
    if groups.is_large:
        candidates = _score_large_groups(
            groups, draw_models(groups, search, "x1", all_if_few=True), search
        )
    else:
        kernel = partial(
            kernels.best_in_group, n_draws=search.n_draws, subsets=search.subsets
        )
        candidates = _search_small_groups(groups, search, kernel)
    candidates = round_score(candidates, decimals).drop(
        "slot", *id_columns(groups, search.shape)
    )
    return lowest(
        candidates,
        groups.keys,
        quantised_score(search.cutoff),
        *search.shape.parameters,
    )


@on_any_keys
def best_of_runs(
    points: DataFrame, keys: Sequence[str], search: Search, n_runs: int
) -> DataFrame:
    """Return the earliest lowest-scoring draw for each group and 1-based `run_no`."""
    combined_search = replace(search, n_draws=n_runs * search.n_draws)
    run_no = F.expr(f"int((slot - 1) div {search.n_draws}) + 1")

    def draw_and_score(groups: Groups) -> DataFrame:
        groups = _select_search_columns(groups, combined_search)
        if groups.is_large:
            models = draw_models(groups, combined_search, "x1")
            return _score_large_groups(
                groups, models, search, SelectionCriteria(heat=run_no)
            )
        kernel = partial(
            kernels.best_of_runs_in_group, n_draws=search.n_draws, n_runs=n_runs
        )
        return _search_small_groups(groups, search, kernel)

    draws = apply_by_group_size(
        points,
        keys,
        draw_and_score,
        tallies=population_aggregates(*search.shape.coordinates),
    )
    draws = draws.withColumn("run_no", run_no)
    return lowest(draws, [*keys, "run_no"], quantised_score(search.cutoff), "slot")


def first_best_draw(
    points: DataFrame, keys: Sequence[str], search: Search
) -> DataFrame:
    """Return each group's lowest-scoring draw and its `slot`, preferring the earliest on ties."""
    return best_of_runs(points, keys, search, n_runs=1).drop("run_no")


@on_any_keys
def improvements(points: DataFrame, keys: Sequence[str], search: Search) -> DataFrame:
    """Return draws that score lower than all earlier ones. `is_final` marks the final fit."""
    by_slot = Window.partitionBy(*keys).orderBy("slot")
    score = quantised_score(search.cutoff)
    previous_best = F.min(score).over(
        by_slot.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _find_improving_draws(points, keys, search, [search.n_draws], risk=0.0)
        .withColumn("improves", F.coalesce(score < previous_best, F.lit(True)))
        .filter("improves")
        .withColumn("is_final", F.lead("slot").over(by_slot).isNull())
        .drop("improves")
    )


@on_any_keys
def best_until_confident(
    points: DataFrame,
    keys: Sequence[str],
    search: Search,
    stage_ends: Sequence[int],
    risk: float,
) -> DataFrame:
    """Return the best of the first `n_drawn` draws per stage, stopping once `is_confident` holds.

    A stage is confident if, given the best model's inlier ratio, the probability that no all-inlier
    sample has been drawn so far is at most `risk`.
    """
    draws = _find_improving_draws(points, keys, search, stage_ends, risk)
    return _select_best_by_stage(draws, keys, search, stage_ends, risk)


@on_any_keys
def peel_models(
    points: DataFrame,
    keys: Sequence[str],
    search: Search,
    peeling: SequentialFitConfig,
    distance: Column,
) -> DataFrame:
    """Fit multiple models per group with sequential RANSAC, numbering them by `model_no`.

    Each model's inliers, the usable points whose `distance` is below the cutoff, are removed before
    the next fit. Fitting stops for a group after the first model that is not `accepted`.
    """
    finite_points = points.filter(all_finite(*search.shape.coordinates))
    return apply_by_group_size(
        finite_points,
        keys,
        partial(
            _extract_models_sequentially,
            search=search,
            peeling=peeling,
            distance=distance,
        ),
    )


def _extract_models_sequentially(
    groups: Groups, search: Search, peeling: SequentialFitConfig, distance: Column
) -> DataFrame:
    groups, keys = (
        _select_search_columns(groups.keeping(*search.shape.coordinates), search),
        groups.keys,
    )
    if not groups.is_large:
        options = {
            "n_draws": search.n_draws,
            "subsets": search.subsets,
            "peeling": peeling,
        }
        kernel = partial(kernels.peel_group, **options)
        extra_fields = "model_no INT, accepted BOOLEAN"
        return _search_small_groups(groups, search, kernel, extra_fields).drop("slot")

    results: list[DataFrame] = []
    for model_no in range(1, peeling.n_models + 1):
        if results:
            accepted_models = (
                results[-1].filter("accepted").select(*keys, *search.shape.parameters)
            )
            groups = (
                groups.attach(accepted_models)
                .where(distance >= search.cutoff)
                .keeping(*groups.fields)
            )
            fits = find_best_models_in_groups(groups, search).join(
                results[0].select(*keys, "n_points"), keys
            )
        else:
            fits = find_best_models_in_groups(groups, search).withColumn(
                "n_points", F.col("n_rows")
            )
        is_accepted = peeling.accepts(F.col("n_inliers"), F.col("n_points"))
        fits = fits.withColumns({"model_no": F.lit(model_no), "accepted": is_accepted})
        fits, metrics = materialize_and_measure(fits, n_accepted="count_if(accepted)")
        results.append(fits)
        if not metrics["n_accepted"]:
            break
        groups = groups.with_count(metrics["n_accepted"])
    return union_by_name(results).drop("n_points")


@on_any_keys
def pairs_with_replacement(
    points: DataFrame, keys: Sequence[str], search: Search
) -> DataFrame:
    """Sample an independent, uniform, ordered point pair with distinct x per group and `slot`."""

    def draw_pairs(groups: Groups) -> DataFrame:
        return draw_models(
            _select_search_columns(groups, search), search, "x1", "y1", "x2", "y2"
        )

    aggregates = population_aggregates(*search.shape.coordinates)
    return apply_by_group_size(points, keys, draw_pairs, tallies=aggregates).drop(
        *search.shape.parameters
    )


def _select_search_columns(groups: Groups, search: Search) -> Groups:
    """Project the groups to their coordinates and optional `point_id`, and set the draw count."""
    columns = point_columns(
        groups.rows, **{axis: axis for axis in search.shape.coordinates}
    )
    return groups.keeping(*columns).with_draws(search.n_draws)


def _search_small_groups(
    groups: Groups, search: Search, kernel: Kernel, *extra_fields: str
) -> DataFrame:
    """Run a search kernel on each small group."""
    schema = ", ".join(
        [draw_schema(groups, search.shape), _MEASURES_SCHEMA, *extra_fields]
    )
    kernel = partial(kernel, shape=search.shape, cutoff=search.cutoff)
    selected_models = map_packed(
        pack_for_draws(groups, search.seed), groups.keys, kernel, schema
    )
    return with_total_score(selected_models, search.cutoff, "loss")


def _score_large_groups(
    groups: Groups,
    models: DataFrame,
    search: Search,
    contest: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Score models for large groups, including at least those that meet the selection criteria."""
    points = groups.keeping(*search.shape.coordinates)
    scored = score_models(
        points, models, search.shape, search.cutoff, ["n_inliers"], contest
    )
    return scored.drop("x1")


def _find_improving_draws(
    points: DataFrame,
    keys: Sequence[str],
    search: Search,
    stage_ends: Sequence[int],
    risk: float,
) -> DataFrame:
    """Score at least the draws that improve on all earlier ones, up to the first confident stage."""
    running_best_criteria = SelectionCriteria(so_far=True)
    early_stage_ends = (
        [end for end in stage_ends if end <= _EARLY_DRAWS] if risk else []
    )

    def draw_and_score(groups: Groups) -> DataFrame:
        groups = _select_search_columns(groups, search)
        if not groups.is_large:
            kernel = partial(
                kernels.improvements_in_group, stage_ends=stage_ends, risk=risk
            )
            return _search_small_groups(groups, search, kernel)
        models = draw_models(groups, search, "x1")
        if not early_stage_ends:
            return _score_large_groups(groups, models, search, running_best_criteria)
        is_early = F.col("slot") <= early_stage_ends[-1]
        early_scores = _score_large_groups(
            groups.with_draws(early_stage_ends[-1]),
            models.filter(is_early),
            search,
            running_best_criteria,
        )
        early_scores = materialize(early_scores)
        stages = _select_best_by_stage(
            early_scores, keys, search, early_stage_ends, risk
        )
        group_status = stages.groupBy(*keys).agg(
            F.expr("bool_or(is_confident) AS is_settled")
        )
        pending = Lookup(group_status.filter("NOT is_settled").select(*keys), keys)
        if not pending.n_rows:
            return early_scores
        groups = groups.holding(pending.join(groups.rows))
        remaining_models = models.filter(~is_early)
        return early_scores.unionByName(
            _score_large_groups(
                groups, pending.join(remaining_models), search, running_best_criteria
            )
        )

    return apply_by_group_size(
        points,
        keys,
        draw_and_score,
        tallies=population_aggregates(*search.shape.coordinates),
    )


def _select_best_by_stage(
    draws: DataFrame,
    keys: Sequence[str],
    search: Search,
    stage_ends: Sequence[int],
    risk: float,
) -> DataFrame:
    stage_draws = draws.withColumn(
        "n_drawn", F.explode(F.lit(list(stage_ends)).cast("array<bigint>"))
    )
    stage_draws = stage_draws.filter("slot <= n_drawn")
    best_draws = lowest(
        stage_draws, [*keys, "n_drawn"], quantised_score(search.cutoff), "slot"
    )
    miss_probability = F.expr(
        f"pow(1 - pow(n_inliers / n_usable, {search.shape.sample_size}), n_drawn)"
    )
    first_confident_stage = F.min(F.when(F.col("is_confident"), F.col("n_drawn"))).over(
        Window.partitionBy(*keys)
    )
    return (
        best_draws.withColumn("is_confident", miss_probability <= risk)
        .withColumn("stop", first_confident_stage)
        .filter("stop IS NULL OR n_drawn <= stop")
        .drop("stop")
    )
