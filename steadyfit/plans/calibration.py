"""Sensor fusion job that jointly estimates sensor offsets and per-set lines."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyfit.functions.lines import capped_loss, signed_residual
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import all_finite, stable_sum
from steadyfit.kernels.offsets import judge_offset
from steadyfit.operators.consensus import find_best_models_in_groups
from steadyfit.operators.draws import Search, count_required_draws
from steadyfit.operators.groups import Groups, apply_by_group_size
from steadyfit.operators.lookup import Lookup, lookup_join
from steadyfit.operators.tiles import map_packed, pack
from steadyfit.settings import CUTOFF, SEED
from steadyfit.sources.commits import publish
from steadyfit.sources.tables import SET_KEYS, read_usable_points
from steadyfit.sources.workspace import resolve_output_dir, scratch_scope, store

_SENSOR_KEYS = ["sensor_id"]

# Offsets are quantized to integer steps, with this many steps per cutoff.
_STEPS_PER_CUTOFF = 1000
_MAX_STEP = 1e17

# A sensor's histogram is summed in segments of this many steps, with one segment centred on 0.
_STEPS_PER_SEGMENT = 8 * _STEPS_PER_CUTOFF

# A set's line is replaced only if the mean loss per point drops by more than this many steps.
_MIN_LINE_GAIN = 2.25


def calibrate_sensors_and_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Jointly estimate each sensor's offset and each set's line, and correct the points.

    Uses the deduplicated usable points that have a sensor, in sets where they have at least two
    distinct x values, and writes them to the `corrected_points` table. Returns one row per set and
    sensor, with its remaining loss.

    A sensor's cost is its points' loss across all sets plus an L1 penalty on its offset, so the
    offset stays 0 unless other sensors disagree. Lines and offsets are optimized alternately. Each
    update must lower the total cost by a minimum amount, and the job converges when no such update
    remains. Only the sets of updated sensors and the sensors of updated sets are recomputed.
    """
    search = Search(count_required_draws(0.02), cutoff, seed)
    path = f"{resolve_output_dir(spark, 'calibration', out_dir)}/corrected_points"
    offset = F.expr("coalesce(offset_steps, 0)") * cutoff / _STEPS_PER_CUTOFF
    points = read_usable_points(spark, data_dir, "point_id", "sensor_id").dropna(
        subset=_SENSOR_KEYS
    )
    with scratch_scope(spark):
        points = store(points.dropDuplicates(["point_id"]))
        initial_fits = apply_by_group_size(
            points, SET_KEYS, lambda sets: find_best_models_in_groups(sets, search)
        )
        coefs_or_zero = {
            name: F.when(all_finite("a", "b"), F.col(name)).otherwise(0)
            for name in "ab"
        }
        lines = Lookup(
            initial_fits.select("set_id", *alias_columns(coefs_or_zero)), SET_KEYS
        )
        set_sensors = store(points.select("set_id", "sensor_id").distinct())
        zero_offsets = set_sensors.selectExpr(
            "sensor_id", "0L AS offset_steps"
        ).distinct()
        updated = _better_offsets(lines.join(points), zero_offsets, cutoff)
        while True:
            offsets = Lookup(updated, _SENSOR_KEYS, n_moved="count_if(has_moved)")
            if not offsets.measured["n_moved"]:
                break
            sets = _build_linked_lookup(
                set_sensors,
                offsets.rows.filter("has_moved").select(_SENSOR_KEYS),
                SET_KEYS,
            )
            corrected = offsets.join(sets.join(points)).withColumn(
                "y", F.col("y") - offset
            )
            with scratch_scope(spark):
                updated = _update_lines(corrected, lines.rows, search)
                lines = Lookup(updated, SET_KEYS, n_changed="count_if(is_changed)")
            if not lines.measured["n_changed"]:
                break
            sensors = _build_linked_lookup(
                set_sensors,
                lines.rows.filter("is_changed").select(SET_KEYS),
                _SENSOR_KEYS,
            )
            stale, unchanged = (
                sensors.join(offsets.rows, how) for how in ("left_semi", "left_anti")
            )
            updated = _better_offsets(lines.join(sensors.join(points)), stale, cutoff)
            unchanged = unchanged.withColumn("has_moved", F.lit(False))
            # Repartition so the union does not increase the partition count on every iteration.
            updated = updated.unionByName(unchanged).repartition(*_SENSOR_KEYS)
        output_cols = {"sensor_offset": offset, "corrected_y": F.col("y") - offset}
        corrected = offsets.join(lines.join(points))
        corrected = publish(
            corrected.select(*points.columns, "a", "b", *alias_columns(output_cols)),
            path,
        )
    losses = corrected.withColumn("y", F.col("corrected_y")).withColumn(
        "loss", capped_loss(cutoff)
    )
    summary_aggs = {name: f"first({name})" for name in ("a", "b", "sensor_offset")}
    summary_aggs = {
        "n_points": "count(*)",
        **summary_aggs,
        "total_score": stable_sum("loss"),
    }
    return losses.groupBy("set_id", "sensor_id").agg(*alias_columns(summary_aggs))


def _build_linked_lookup(
    set_sensors: DataFrame, selected_ids: DataFrame, keys: list[str]
) -> Lookup:
    """Build a lookup of the sets linked to the selected sensors, or vice versa."""
    return Lookup(
        lookup_join(set_sensors, selected_ids, selected_ids.columns)
        .select(keys)
        .distinct(),
        keys,
    )


def _update_lines(corrected: DataFrame, lines: DataFrame, search: Search) -> DataFrame:
    """Return every set's line, replaced and flagged `is_changed` if a refit improves it enough."""

    def refit(sets: Groups) -> DataFrame:
        losses = sets.look_up(lines).keeping(capped_loss(search.cutoff).alias("loss"))
        return find_best_models_in_groups(sets, search).join(
            losses.aggregate(so_far=stable_sum("loss")), SET_KEYS
        )

    exceeds_min_gain = f"so_far - total_score > n_rows * {_MIN_LINE_GAIN * search.cutoff / _STEPS_PER_CUTOFF}d"
    fits = apply_by_group_size(
        store(corrected.select("set_id", "point_id", "x", "y")), SET_KEYS, refit
    )
    fits = fits.filter(F.expr(exceeds_min_gain) & all_finite("a", "b"))
    fits = fits.selectExpr("set_id", "struct(a, b) AS fit")
    return lines.join(fits, SET_KEYS, "left").selectExpr(
        "set_id",
        "nvl(fit.a, a) AS a",
        "nvl(fit.b, b) AS b",
        "fit IS NOT NULL AS is_changed",
    )


def _better_offsets(points: DataFrame, offsets: DataFrame, cutoff: float) -> DataFrame:
    """Return each sensor's `offset_steps`, with `has_moved` set if it was updated.

    An offset moves to the optimum only if that lowers the cost by more than one step per point.
    Residuals are quantized to integer steps, and the optimum is either 0 or one of the residuals.
    """
    step = F.rint(signed_residual() * _STEPS_PER_CUTOFF / cutoff)
    step = F.greatest(F.least(step, F.lit(_MAX_STEP)), F.lit(-_MAX_STEP)).cast("bigint")

    def update_offsets(sensors: Groups) -> DataFrame:
        current_offsets = sensors.share_of(offsets.select("sensor_id", "offset_steps"))
        if sensors.is_large:
            return _update_offsets_by_histogram(sensors.rows, current_offsets)
        packed = pack(sensors.rows, _SENSOR_KEYS).join(
            current_offsets.hint("shuffle_hash"), _SENSOR_KEYS
        )
        kernel = partial(judge_offset, reach=_STEPS_PER_CUTOFF)
        return map_packed(
            packed, _SENSOR_KEYS, kernel, "offset_steps BIGINT, has_moved BOOLEAN"
        )

    residual_steps = store(points.select("sensor_id", step.alias("step")))
    return apply_by_group_size(
        residual_steps, _SENSOR_KEYS, update_offsets, reads_once=True
    )


def _update_offsets_by_histogram(
    residual_steps: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Compute `_better_offsets` for sensors with too many points for a single task."""
    observed = residual_steps.selectExpr(
        "sensor_id", "step", "1L AS n", "false AS is_current"
    )
    baselines = offsets.selectExpr(
        "sensor_id", "stack(2, 0L, 0L, false, offset_steps, 0L, true)"
    )
    bin_aggs = {"n": "sum(n)", "is_current": "bool_or(is_current)"}
    histogram = (
        observed.union(baselines)
        .groupBy("sensor_id", "step")
        .agg(*alias_columns(bin_aggs))
    )
    sensor_aggs = {
        "n_points": "sum(n)",
        "best": "min(struct(cost, abs(step), step))",
        "held": "min(if(is_current, struct(cost, step), NULL))",
    }
    return (
        _with_loss_reduction(histogram)
        .withColumn("cost", F.expr("abs(step) - saving"))
        .groupBy(_SENSOR_KEYS)
        .agg(*alias_columns(sensor_aggs))
        .withColumn("has_moved", F.expr("held.cost - best.cost > n_points"))
        .selectExpr(
            "sensor_id",
            "if(has_moved, best.step, held.step) AS offset_steps",
            "has_moved",
        )
    )


def _with_loss_reduction(histogram: DataFrame) -> DataFrame:
    """Add each step's `saving`: its sensor's sum of `max(0, cutoff - |residual - step|)`, in steps.

    This is computed as a second difference of cumulative sums. Each window partition covers one
    segment plus an overlap of one cutoff on either side, which limits a task to a few thousand
    steps per sensor while replicating few rows.
    """
    segment_window = Window.partitionBy("sensor_id", "stretch").orderBy("place")

    def sum_distances_up_to(upper_bound: int) -> Column:
        window = segment_window.rangeBetween(Window.unboundedPreceding, upper_bound)
        n, moment = (F.expr(f"sum({term})").over(window) for term in ("n", "n * place"))
        return F.zeroifnull((F.col("place") + upper_bound) * n - moment)

    loss_reduction = (
        sum_distances_up_to(_STEPS_PER_CUTOFF)
        - 2 * sum_distances_up_to(0)
        + sum_distances_up_to(-_STEPS_PER_CUTOFF)
    )
    segment_pos = f"pmod(step + {_STEPS_PER_SEGMENT // 2}, {_STEPS_PER_SEGMENT})"
    shifts = (
        f"CASE WHEN {segment_pos} < {_STEPS_PER_CUTOFF} THEN array(0, {_STEPS_PER_SEGMENT})"
        f" WHEN {segment_pos} >= {_STEPS_PER_SEGMENT - _STEPS_PER_CUTOFF} THEN array(0, -{_STEPS_PER_SEGMENT}) ELSE array(0) END"
    )
    return (
        histogram.selectExpr("*", f"explode({shifts}) AS shift")
        .selectExpr("*", f"{segment_pos} + shift AS place", "step - place AS stretch")
        .withColumn("saving", loss_reduction)
        .filter("shift = 0")
    )
