"""Change point detection: split an ordered group in two, with a best-fitting line for each part.

For every position, a sweep finds the line with the fewest outliers before it and the line with the
fewest from it onward. Large groups are swept in parallel over segments of consecutive points,
using each line's precomputed outlier counts for the preceding and following segments.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyfit.functions.naming import alias_columns
from steadyfit.kernels.losses import best_lines_around
from steadyfit.operators.groups import Groups, apply_by_group_size, lowest
from steadyfit.operators.lookup import lookup_join
from steadyfit.operators.ordered import (
    group_sum,
    running_sum,
    with_position,
    with_totals,
)
from steadyfit.operators.scoring import merge_duplicate_lines, score_lines
from steadyfit.operators.tiles import Tiling, block_rows
from steadyfit.settings import CUTOFF
from steadyfit.sources.workspace import materialize

_BEST_LINES_SCHEMA = "outliers_before BIGINT, model_before BIGINT, outliers_after BIGINT, model_after BIGINT"


def find_best_split(
    groups: Groups, lines: DataFrame, order: Sequence[str], cutoff: float = CUTOFF
) -> DataFrame:
    """Return the split that minimises `n_outliers` in each group, preferring the earliest on ties.

    `n_before` is the number of points before the split, and the first order column holds the value
    of the first point after it. `model_before` and `model_after` identify each part's line, with
    ties broken by the lowest `model_id`. `n_outliers_unsplit` counts the best single line's outliers.
    """
    keys, order_col = groups.keys, order[0]
    lines = merge_duplicate_lines(lines, keys).drop("copies")
    indexed = groups.holding(with_position(groups, order)).keeping(
        "position", order_col, "x", "y"
    )
    if groups.is_large:
        splits = _sweep_in_segments(indexed, lines, order_col, cutoff)
    else:
        splits = _sweep_split_positions(
            indexed,
            lines.selectExpr("*", "0L AS before", "0L AS after"),
            order_col,
            cutoff,
        )
    splits = splits.selectExpr(
        *keys,
        "position AS n_before",
        order_col,
        "model_before",
        "model_after",
        "outliers_before + outliers_after AS n_outliers",
    )
    # Position 0 is not a real split. It sorts last and provides the unsplit outlier count.
    unsplit_outliers_sql = "min(n_outliers) FILTER (WHERE n_before = 0)"
    sort_keys = F.expr("n_before = 0"), "n_outliers", "n_before"
    return lowest(
        splits, keys, *sort_keys, n_outliers_unsplit=unsplit_outliers_sql
    ).filter("n_before > 0")


def _sweep_split_positions(
    segments: Groups, lines: DataFrame, order_col: str, cutoff: float
) -> DataFrame:
    """Find the best line on each side of every position. A segment must fit in one tile block."""
    schema = f"position BIGINT, {order_col} {dict(segments.rows.dtypes)[order_col]}, {_BEST_LINES_SCHEMA}"
    tiling = Tiling(segments, lines, few_models=0)
    splits = tiling.map(partial(best_lines_around, cutoff=cutoff), schema)
    if not tiling.splits_models:
        return splits
    merge_aggregates = {
        "outliers_before": "min(outliers_before)",
        "model_before": "min_by(model_before, struct(outliers_before, model_before))",
        "outliers_after": "min(outliers_after)",
        "model_after": "min_by(model_after, struct(outliers_after, model_after))",
    }
    return splits.groupBy(*segments.keys, "position", order_col).agg(
        *alias_columns(merge_aggregates)
    )


def _sweep_in_segments(
    groups: Groups, lines: DataFrame, order_col: str, cutoff: float
) -> DataFrame:
    points = groups.rows.selectExpr(
        "*", f"position div {block_rows(groups.rows)} AS stretch_no"
    )
    lines = materialize(_with_outlier_offsets(points, lines, groups.keys, cutoff))

    def sweep(segments: Groups) -> DataFrame:
        return _sweep_split_positions(
            segments, segments.share_of(lines), order_col, cutoff
        )

    return apply_by_group_size(
        points, [*groups.keys, "stretch_no"], sweep, partners=lines
    )


def _with_outlier_offsets(
    points: DataFrame, lines: DataFrame, keys: list[str], cutoff: float
) -> DataFrame:
    """Return one row per line and segment, with outlier counts `before` and `after` the segment."""
    segment_keys = [*keys, "stretch_no"]
    segment_lines = lookup_join(points.select(segment_keys).distinct(), lines, keys)
    counts = score_lines(points, segment_lines, segment_keys, cutoff)
    counts = materialize(
        counts.selectExpr(*segment_lines.columns, "n_rows - n_inliers AS within")
    )
    totals = {
        "through": running_sum(F.col("within")),
        "overall": group_sum(F.col("within")),
    }
    add_totals = partial(with_totals, order=["stretch_no"], **totals)
    return apply_by_group_size(counts, [*keys, "model_id"], add_totals).selectExpr(
        *segment_lines.columns,
        "through - within AS before",
        "overall - through AS after",
    )
