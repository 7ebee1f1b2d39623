"""Diagnostic jobs for point data quality and the goodness of fit of each set's active line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyfit.functions import lines
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import all_finite, finite_or_null, snap_to_zero
from steadyfit.operators.charts import density_grid
from steadyfit.operators.groups import Groups, apply_by_group_size
from steadyfit.operators.line_fit import with_segment
from steadyfit.operators.lookup import lookup_join
from steadyfit.operators.ordered import with_position
from steadyfit.operators.scoring import score_line_per_group
from steadyfit.settings import CUTOFF
from steadyfit.sources.commits import publish
from steadyfit.sources.tables import (
    SET_KEYS,
    read_active_lines,
    read_points_with_lines,
    read_table,
    normalised_rig_name,
    read_set_points,
    read_usable_points,
)
from steadyfit.sources.workspace import resolve_output_dir

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch is exact up to this many values, with a rank error of about 0.04% beyond that.
_SKETCH_SIZE = 8192
_MERGE_BRANCHES = 256


def point_set_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sets that cannot be fitted or are not registered in `point_sets`.

    Returns one row per set in `sample_points` or `point_sets`. `status` is `empty`, `unusable`,
    `single_x` (all usable rows share one x) or `ready`.
    """
    usable_x = F.when(all_finite("x", "y"), F.col("x")).alias("x")
    points = read_table(spark, data_dir, "sample_points").select(
        "set_id", "point_id", usable_x
    )
    x_aggs = {"n_rows": "sum(count)", "n_repeats": "sum(count - 1)"}
    set_aggs = {
        "n_rows": "sum(n_rows)",
        "n_repeats": "sum(n_repeats)",
        "n_usable": "sum(n_rows) FILTER (WHERE x IS NOT NULL)",
        "n_distinct_x": "count(x)",
    }

    def count_points(sets: Groups) -> DataFrame:
        # Duplicates of a point share the same x, so nested aggregations give both distinct counts
        # without expanding rows.
        distinct_points = sets.rows.groupBy("set_id", "x", "point_id").count()
        distinct_x = distinct_points.groupBy("set_id", "x").agg(*alias_columns(x_aggs))
        return distinct_x.groupBy("set_id").agg(*alias_columns(set_aggs))

    counts = apply_by_group_size(points, SET_KEYS, count_points)
    registered = read_table(spark, data_dir, "point_sets")
    registered = registered.selectExpr("set_id", "true AS is_registered")
    status = (
        "CASE WHEN n_rows = 0 THEN 'empty' WHEN n_usable = 0 THEN 'unusable'"
        " WHEN n_distinct_x = 1 THEN 'single_x' ELSE 'ready' END AS status"
    )
    return (
        registered.join(counts, SET_KEYS, "full")
        .fillna(0)
        .fillna(False)
        .selectExpr("*", status)
    )


def point_residuals(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Compute each point's prediction, residual, loss and inlier flag from its set's active line.

    Returns one row per `point_id`. All four values are null if the set has no active line.
    """
    active_lines = read_active_lines(spark, data_dir)
    has_line = F.col("a").isNotNull()
    metrics = {
        "pred_y": F.when(all_finite("x"), lines.predicted_y()),
        "residual": F.when(all_finite("x", "y"), lines.residual()),
        "loss": F.when(has_line, lines.capped_loss(cutoff)),
        "is_inlier": F.when(has_line, lines.is_inlier(cutoff)),
    }

    def apply_line(sets: Groups) -> DataFrame:
        return sets.look_up(active_lines, "left").rows.select(
            "point_id", "set_id", *alias_columns(metrics)
        )

    return apply_by_group_size(
        read_set_points(spark, data_dir, "point_id"),
        SET_KEYS,
        apply_line,
        unique="point_id",
    )


def score_line_in_use(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Score each registered set's active line to check whether it still fits the points.

    Returns one row per set in `point_sets`. Duplicate points are included. For a set without a
    line, `n_rows` is the only non-null metric.
    """
    sets = read_table(spark, data_dir, "point_sets")
    sets = sets.select("set_id", finite_or_null("a"), finite_or_null("b"))
    scores = score_line_per_group(
        read_set_points(spark, data_dir), sets, SET_KEYS, cutoff
    )
    mean_loss = "try_divide(total_score, n_rows) AS mean_loss"
    return scores.selectExpr("set_id", "n_rows", "n_inliers", "total_score", mean_loss)


def fitted_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the endpoints of each set's active line over the x range of its points.

    Returns one row per set with a finite x. Both y values are null if the set has no active line.
    """
    points = read_set_points(spark, data_dir)
    return with_segment(
        read_active_lines(spark, data_dir), points, SET_KEYS, "right"
    ).drop("a", "b")


def worst_outliers(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, top: int = 10
) -> DataFrame:
    """Return each set's `top` outliers, ranked by residual from its active line.

    Points are deduplicated, and ties are broken by `point_id`. Each task emits only its local top
    rows per set, so a large set is never ranked in full on a single partition.
    """
    rank_window = Window.partitionBy("set_id").orderBy(F.desc("residual"), "point_id")
    return (
        read_points_with_lines(spark, data_dir, "point_id")
        .withColumn("residual", lines.residual())
        .filter(F.col("residual") >= cutoff)
        .dropDuplicates(["point_id"])
        .withColumn("outlier_rank", F.row_number().over(rank_window))
        .filter(f"outlier_rank <= {top}")
        .select("set_id", "outlier_rank", "point_id", "x", "y", "residual")
    )


def scatter_density_grid(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, n_cells: int = 32
) -> DataFrame:
    """Bin each set's points into a grid of counts so that sets of any size can be plotted.

    Returns one row per cell with a usable point. `n_inliers` is null if the set has no active line.
    """
    active_lines = read_active_lines(spark, data_dir)
    n_inliers = F.sum((lines.residual() < cutoff).cast("int"))

    def count_per_cell(sets: Groups) -> DataFrame:
        return density_grid(
            sets.look_up(active_lines, "left"), n_cells, n_inliers=n_inliers
        )

    cells = apply_by_group_size(
        read_usable_points(spark, data_dir), SET_KEYS, count_per_cell
    )
    return cells.select("set_id", "x_cell", "y_cell", "n_points", "n_inliers")


def residuals_by_x_band(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, n_bands: int = 10
) -> DataFrame:
    """Average residuals over equal-frequency bands of x to detect slope error or curvature.

    Returns one row per set and `band`, using the deduplicated usable points of sets with an active
    line. Signed residuals are clipped to the cutoff; outliers above and below the line are counted
    separately.
    """
    active_lines = read_active_lines(spark, data_dir)
    band = F.expr(f"int({n_bands} * position div n_in_set) AS band")
    band_aggs = {
        "n_points": "count(*)",
        "x_from": "min(x)",
        "x_to": "max(x)",
        "mean_residual": snap_to_zero(
            f"avg(greatest(least(r, {cutoff}d), -{cutoff}d))"
        ),
        "n_above": f"count_if(r >= {cutoff}d)",
        "n_below": f"count_if(r <= -{cutoff}d)",
    }

    def summarise_bands(sets: Groups) -> DataFrame:
        sets = sets.look_up(active_lines).keeping(
            "point_id", "x", lines.signed_residual().alias("r")
        )
        numbered = with_position(sets, ["x", "point_id"], size="n_in_set")
        return numbered.groupBy("set_id", band).agg(*alias_columns(band_aggs))

    points = read_usable_points(spark, data_dir, "point_id")
    return apply_by_group_size(points, SET_KEYS, summarise_bands, unique="point_id")


def sensor_bias_report(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Report each sensor's bias and outlier rate.

    Returns one row per sensor, using the deduplicated usable points of sets with an active line.
    `bias` is the sensor's mean signed inlier residual after subtracting each set's mean inlier
    residual, so an offset shared by the whole set is not attributed to the sensor.
    """
    active_lines = read_active_lines(spark, data_dir)
    r = F.when(lines.is_inlier(cutoff), lines.signed_residual())
    set_sensor_aggs = {
        "n_points": "count(*)",
        "n_inliers": F.count(r),
        "total": F.sum(r),
    }
    centred_sum = "sum(total - n_inliers * try_divide(set_total, set_inliers))"
    sensor_aggs = {
        "n_points": "sum(n_points)",
        "n_sets": "count(*)",
        "outlier_share": snap_to_zero("sum(n_points - n_inliers) / sum(n_points)"),
        "bias": snap_to_zero(f"try_divide({centred_sum}, sum(n_inliers))"),
    }

    def aggregate_with_set_totals(sets: Groups) -> DataFrame:
        points = sets.look_up(active_lines).rows
        sensors = points.groupBy("set_id", "sensor_id").agg(
            *alias_columns(set_sensor_aggs)
        )
        set_totals = {"set_total": F.sum("total"), "set_inliers": F.sum("n_inliers")}
        return sets.holding(sensors).pinned().with_aggregates(**set_totals).rows

    points = read_usable_points(spark, data_dir, "point_id", "sensor_id")
    sensors = apply_by_group_size(
        points, SET_KEYS, aggregate_with_set_totals, unique="point_id"
    )
    return (
        sensors.filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id")
        .agg(*alias_columns(sensor_aggs))
    )


def approximate_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-rig quantiles of the residuals from the active lines, to assess the cutoff.

    Uses KLL sketches to avoid shuffling individual residuals. Sketches are merged in two stages
    because every task produces one for a large rig. Duplicate points are included.
    """
    active_lines = read_active_lines(spark, data_dir, normalised_rig_name())
    sketch = F.kll_sketch_agg_double(lines.residual(), _SKETCH_SIZE)
    merged_sketch = F.kll_merge_agg_double("sketch", _SKETCH_SIZE)
    quantiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(probability))
        for name, probability in _QUANTILES.items()
    }
    return (
        lookup_join(read_usable_points(spark, data_dir), active_lines, SET_KEYS)
        .withColumn("branch", F.spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("rig", "branch")
        .agg(F.expr("count(*) AS n_rows"), sketch.alias("sketch"))
        .groupBy("rig")
        .agg(F.expr("sum(n_rows) AS n_rows"), merged_sketch.alias("sketch"))
        .select("rig", "n_rows", *alias_columns(quantiles))
    )


def square_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite y value and its square."""
    points = read_table(spark, data_dir, "sample_points").filter(all_finite("y"))
    return points.selectExpr("point_id", "y", "y * y AS square")


def sum_of_squares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each finite y and its square to `squares`, and return the count and sum of squares."""
    path = f"{resolve_output_dir(spark, 'squares', out_dir)}/squares"
    squares = publish(square_values(spark, data_dir), path)
    return squares.selectExpr(
        "count(*) AS n_values", "coalesce(sum(square), 0) AS sum_of_squares"
    )
