"""Score models against all points in their group.

A score is the sum of the points' distances from the model, each capped at the cutoff. A non-finite
point contributes the full cutoff.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit.functions.lines import capped_loss, is_inlier
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import stable_sum
from steadyfit.kernels import bounds, losses
from steadyfit.kernels.search import SCORE_SCALE
from steadyfit.kernels.shapes import LINE, Shape
from steadyfit.operators.groups import Groups, apply_by_group_size, lowest, on_any_keys
from steadyfit.operators.lookup import Lookup
from steadyfit.operators.shortlist import (
    SelectionCriteria,
    should_prune_models,
    prune_models,
)
from steadyfit.operators.tiles import MAX_IN_PLACE_MODELS, Measure, Tiling
from steadyfit.settings import CUTOFF, SCORE_DECIMALS

_BASIC_MEASURES = {
    "n_rows": Measure("BIGINT"),
    "n_usable": Measure("BIGINT"),
    "loss": Measure("DOUBLE", stable_sum),
    "loss_rest": Measure("DOUBLE"),
}
_EXTRA_MEASURES = {
    "n_inliers": Measure("BIGINT"),
    "square_loss": Measure("DOUBLE", stable_sum),
    "median": Measure("DOUBLE"),
}


def score_line_per_group(
    points: DataFrame, lines: DataFrame, keys: Sequence[str], cutoff: float = CUTOFF
) -> DataFrame:
    """Score one line per key, adding `n_rows`, `total_score` and `n_inliers`.

    `total_score` and `n_inliers` are null for a null line.
    """
    lookup = Lookup(lines, keys)
    totals = lookup.join(points).groupBy(*keys)
    totals = totals.agg(
        F.expr("count(*) AS n_rows"),
        F.sum(capped_loss(cutoff)).alias("total_score"),
        F.count_if(is_inlier(cutoff)).alias("n_inliers"),
    )
    return lookup.rows.join(totals, list(keys), "left").selectExpr(
        *lines.columns,
        "coalesce(n_rows, 0) AS n_rows",
        "if(a IS NULL OR b IS NULL, NULL, coalesce(total_score, 0)) AS total_score",
        "if(a IS NULL OR b IS NULL, NULL, coalesce(n_inliers, 0)) AS n_inliers",
    )


@on_any_keys
def score_lines(
    points: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    cutoff: float = CUTOFF,
    *,
    unique: str | None = None,
    decimals: int | None = SCORE_DECIMALS,
) -> DataFrame:
    """Score each line on its group, adding `total_score`, `n_inliers`, `n_rows` and `n_usable`.

    The score is rounded to `decimals`. Points are deduplicated on the `unique` column, if given.
    """

    def score_groups(groups: Groups) -> DataFrame:
        group_points = groups.keeping("x", "y")
        group_lines = groups.share_of(lines)
        return score_models(
            group_points, group_lines, cutoff=cutoff, measures=["n_inliers"]
        )

    scored = apply_by_group_size(
        points, keys, score_groups, unique=unique, partners=lines, reads_once=True
    )
    return round_score(scored, decimals)


def score_models(
    groups: Groups,
    models: DataFrame,
    shape: Shape = LINE,
    cutoff: float = CUTOFF,
    measures: Sequence[str] = (),
    contest: SelectionCriteria | None = None,
) -> DataFrame:
    """Score the models, adding `total_score`, `n_rows`, `n_usable` and any extra `measures`.

    Models must be distinct rows without nulls; a `cutoff` column sets a per-model cutoff. The extra
    measures are `n_inliers`, `square_loss` and, for small groups only, the lower `median` of the
    distances. If `contest` is given, models that cannot be selected under it may be pruned.
    """
    if groups.is_large and "median" in measures:
        raise ValueError("medians do not add up over the tiles of a large group")
    kernel = losses.score_tile
    allow_in_place = groups.census.most_partners <= MAX_IN_PLACE_MODELS
    if contest and should_prune_models(groups, shape):
        models = prune_models(groups, models, shape, cutoff, contest)
        allow_in_place = True
    elif contest and contest.has_one_winner and not groups.is_large:
        kernel = partial(bounds.score_contenders, charge=contest.charge)

    kernel = partial(kernel, shape=shape, cutoff=cutoff, measures=tuple(measures))
    all_measures = _BASIC_MEASURES | {name: _EXTRA_MEASURES[name] for name in measures}
    scored = Tiling(
        groups, models, MAX_IN_PLACE_MODELS if allow_in_place else 0
    ).sum_per_model(kernel, all_measures)
    model_cutoff = "cutoff" if "cutoff" in models.columns else cutoff
    return with_total_score(scored, model_cutoff, "loss", "loss_rest")


def merge_duplicate_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each group's lines, keeping the lowest `model_id` and the count as `copies`."""
    aggregates = {"model_id": "min(model_id)", "copies": "count(*)"}
    return lines.groupBy(*keys, "a", "b").agg(*alias_columns(aggregates))


def assign_nearest_line(
    groups: Groups, lines: DataFrame, cutoff: float = CUTOFF
) -> DataFrame:
    """Return the `model_id` and `residual` of the nearest line for each `point_id`.

    `n_near` counts the lines within the cutoff; if there are none, `model_id` and `residual` are
    null. Ties are broken by the lowest `model_id`.
    """
    schema = "point_id BIGINT, n_near BIGINT, model_id BIGINT, residual DOUBLE"
    tiling = Tiling(groups, merge_duplicate_lines(lines, groups.keys))
    nearest = tiling.map(partial(losses.nearest_lines, cutoff=cutoff), schema, "left")
    if tiling.splits_models:
        nearest = nearest.withColumnRenamed("n_near", "n_in_chunk")
        point_keys = [*groups.keys, "point_id"]
        nearest = lowest(
            nearest, point_keys, "residual", "model_id", n_near="sum(n_in_chunk)"
        )
    match_columns = (
        f"if(n_near > 0, {name}, NULL) AS {name}" for name in ("model_id", "residual")
    )
    return nearest.selectExpr("point_id", *groups.keys, "n_near", *match_columns)


def with_total_score(
    scored: DataFrame, cutoff: float | str, *loss_columns: str
) -> DataFrame:
    """Replace `loss_columns` with `total_score`: their sum plus the cutoff per unusable row."""
    total = f"{' + '.join(loss_columns)} + double(n_rows - n_usable) * {_cutoff_sql(cutoff)} AS total_score"
    return scored.selectExpr(f"* EXCEPT ({', '.join(loss_columns)})", total)


def round_score(scored: DataFrame, decimals: int | None = SCORE_DECIMALS) -> DataFrame:
    """Round `total_score`, unless `decimals` is None."""
    if decimals is None:
        return scored
    return scored.withColumn("total_score", F.round("total_score", decimals))


def quantised_score(cutoff: float | str) -> Column:
    """Quantise `total_score` in negligible steps so floating-point noise does not break ties."""
    return F.expr(
        f"rint(total_score / least({_cutoff_sql(cutoff)}, 1d) * {SCORE_SCALE}d)"
    )


def _cutoff_sql(cutoff: float | str) -> str:
    """Return SQL for a cutoff given as a number or a column name."""
    return cutoff if isinstance(cutoff, str) else f"{float(cutoff)}d"
