"""Prune the models of a large group that cannot have the best score, without scoring them.

Each model gets a lower and an upper bound on its score. A model is pruned only if its lower bound
exceeds another model's upper bound, so the selected model is the same as with exhaustive scoring.
For lines, the bounds come from a fixed grid of pre-aggregated cells: a few dozen of 5,000 lines
remain, and the work per point no longer grows with the number of draws.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steadyfit.functions.lines import signed_residual
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import all_finite
from steadyfit.kernels.bounds import bound_lines_on_grid, bound_tile, may_beat_or_tie
from steadyfit.kernels.shapes import LINE, Shape
from steadyfit.operators.groups import Groups, apply_by_group_size
from steadyfit.operators.ordered import running_min, with_totals
from steadyfit.operators.tiles import (
    MAX_IN_PLACE_MODELS,
    Measure,
    Tiling,
    block_rows,
    pack,
)
from steadyfit.sources.workspace import materialize

# Fine grid columns and rows on each side of the pilot line. Both axes get one more cell for each
# doubling of the distance, for a maximum of about 13,000 cells.
_X_CELLS, _RESIDUAL_CELLS, _DOUBLINGS = 16, 64, 22

_PILOT_CANDIDATES = 160
_BOUNDS = {"lower": Measure("DOUBLE"), "upper": Measure("DOUBLE")}


class SelectionCriteria(NamedTuple):
    """Criteria for selecting the lowest-scoring models, so that the rest need not be scored.

    Models are compared within their group, further partitioned by `heat` if it is set. With
    `so_far`, a model is compared only with those up to its own `slot`. With `charge`, its score is
    first multiplied by that column. Lines require `x1`, the x of one of their sampled points.
    """

    heat: Column | None = None
    so_far: bool = False
    charge: str | None = None

    @property
    def has_one_winner(self) -> bool:
        """Whether all models in a group are compared with each other."""
        return self.heat is None and not self.so_far


def should_prune_models(groups: Groups, shape: Shape) -> bool:
    """Return whether exhaustive scoring is costly enough to justify an extra pass for pruning."""
    n_cores = groups.rows.sparkSession.sparkContext.defaultParallelism
    n_comparisons = groups.census.rows_in_large * groups.census.most_partners
    n_tiles = n_comparisons / block_rows(groups.rows) ** 2
    return groups.is_large and shape.linear_form is not None and n_tiles > 2 * n_cores


def prune_models(
    groups: Groups,
    models: DataFrame,
    shape: Shape,
    cutoff: float,
    contest: SelectionCriteria,
) -> DataFrame:
    """Return a superset of the models that `contest` selects. Lines may have a `cutoff` column."""
    bounded = with_score_bounds(groups, materialize(models), shape, cutoff)
    lower, upper = (F.expr(f"{bound} * {contest.charge or 1}") for bound in _BOUNDS)
    model_groups = groups.of_partners(bounded)
    if contest.heat is not None:
        model_groups = model_groups.holding(bounded.withColumn("heat", contest.heat))
        model_groups = model_groups.split_by("heat", groups.census.most_partners)
    if contest.so_far:
        bounded = with_totals(model_groups, ["slot"], to_beat=running_min(upper))
    else:
        bounded = model_groups.pinned().with_aggregates(to_beat=F.min(upper)).rows
    return bounded.filter(may_beat_or_tie(lower, F.col("to_beat"))).select(
        models.columns
    )


def with_score_bounds(
    groups: Groups, models: DataFrame, shape: Shape, cutoff: float
) -> DataFrame:
    """Add a `lower` and an `upper` bound on each model's score."""
    if shape is not LINE:
        kernel = partial(bound_tile, shape=shape, cutoff=cutoff)
        return Tiling(groups, models, 4 * MAX_IN_PLACE_MODELS).sum_per_model(
            kernel, _BOUNDS
        )

    def compute_bounds(cells: Groups, lines: DataFrame) -> DataFrame:
        kernel = partial(bound_lines_on_grid, cutoff=cutoff)
        return Tiling(cells, lines).sum_per_model(kernel, _BOUNDS)

    keys = groups.keys
    cells = _aggregate_grid_cells(
        groups.attach(_select_pilot_lines(models, keys, cutoff))
    )
    if not groups.has_many_partners:
        return compute_bounds(groups.summarised_by(cells), models)
    cells = materialize(cells)
    return apply_by_group_size(
        cells,
        keys,
        lambda subset: compute_bounds(subset, subset.share_of(models)),
        partners=models,
    )


def _select_pilot_lines(lines: DataFrame, keys: list[str], cutoff: float) -> DataFrame:
    """Return each group's grid parameters: pilot line `a` and `b`, `x_centre` and the axis scales.

    The pilot is the best of a small sample of lines, scored on the points they were drawn through.
    A poor pilot loosens the bounds but never invalidates them.
    """
    if "cutoff" not in lines.columns:
        lines = lines.withColumn("cutoff", F.lit(float(cutoff)))
    hash_window = Window.partitionBy(*keys).orderBy(F.xxhash64("a", "b", "cutoff"))
    sample = lines.withColumn("place", F.row_number().over(hash_window))
    sample = sample.filter(f"place <= {_PILOT_CANDIDATES}").select(
        *keys, "a", "b", "x1", "cutoff"
    )
    loss = """aggregate(
        few, 0d, (total, p) -> total + least(abs((p.a - line.a) * p.x1 + p.b - line.b), r_unit)
    )"""
    return (
        pack(sample, keys, "few")
        .selectExpr("*", "sort_array(few.cutoff)[int(size(few) / 2)] AS r_unit")
        .selectExpr(
            "*",
            f"array_min(transform(few, line -> struct({loss}, line.a AS a, line.b AS b))) AS pilot",
            "sort_array(few.x1) AS xs",
        )
        .selectExpr(
            *keys,
            "pilot.a",
            "pilot.b",
            "r_unit",
            "xs[int(size(xs) / 2)] AS x_centre",
            "xs[int(size(xs) * 5 / 6)] - xs[int(size(xs) / 6)] AS x_unit",
        )
    )


def _aggregate_grid_cells(groups: Groups) -> DataFrame:
    """Compute each cell's point count (`copies`) and the mean and range of `x` and residual `r`.

    Cells are smallest near the pilot line and grow without limit away from it. Non-finite points
    share a single cell with a null range.
    """

    def cell_index_sql(offset: str, unit: str, n_cells: int) -> str:
        scaled_distance = f"(1 + abs({offset}) / coalesce(nullif({unit}, 0), 1))"
        abs_index = f"{n_cells} * (1 - 1 / {scaled_distance}) + least(log2({scaled_distance}), {_DOUBLINGS})"
        return f"floor(sign({offset}) * ({abs_index}))"

    is_usable = all_finite("x", "y")
    coordinates = {
        "x": F.when(is_usable, F.col("x")),
        "r": F.when(is_usable, signed_residual()),
    }
    cell_keys = {
        "is_usable": "x IS NOT NULL",
        "x_cell": cell_index_sql("x - x_centre", "x_unit", _X_CELLS),
        "r_cell": cell_index_sql("r", "2 * r_unit", _RESIDUAL_CELLS),
    }
    aggregates = {
        "copies": "count(*)",
        "pilot_a": "first(a)",
        "pilot_b": "first(b)",
        **{axis: f"avg({axis})" for axis in coordinates},
        **{
            f"{axis}_{stat}": f"{stat}({axis})"
            for axis in coordinates
            for stat in ("min", "max")
        },
    }
    return (
        groups.rows.withColumns(coordinates)
        .groupBy(*groups.keys, *alias_columns(cell_keys))
        .agg(*alias_columns(aggregates))
        .drop(*cell_keys)
    )
