"""Track lines `nx*x + ny*y + d = 0` across numbered frames, without a sequential per-camera loop.

Detections are linked to their temporal neighbours, the links are resolved to each track's first
detection, and each track is smoothed by local regression. Every step reads only a few frames, so
a camera with any number of frames can be distributed across the cluster.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyfit.functions.naming import alias_columns
from steadyfit.sources.workspace import materialize_and_measure, store

# A detection's smoothing weight is divided by this factor for each frame of distance.
_WEIGHT_DECAY = 3


@dataclass(frozen=True)
class TrackerConfig:
    """Region of interest and motion thresholds for matching lines across frames.

    Lines are compared within `reach` pixels of (`focus_x`, `focus_y`). In that region, a line may
    move by `slack` plus `speed` per frame, and may go undetected for up to `max_missed` frames.
    """

    focus_x: float = 640.0
    focus_y: float = 540.0
    reach: float = 180.0
    slack: float = 25.0
    speed: float = 10.0
    max_missed: int = 5


def track_lines(detections: DataFrame, config: TrackerConfig) -> DataFrame:
    """Return a smoothed line per track and frame, from the track's first detection to its last.

    Detections have `camera_id`, `frame_no`, `line_no`, `nx`, `ny` and `d`. A track is keyed by its
    camera, `first_frame_no` and `first_line_no`. `line_no` is null in frames with no detection.
    """
    offset = f"nx * {config.focus_x} + ny * {config.focus_y} + d AS offset"
    detections = detections.selectExpr(
        "camera_id", "struct(frame_no, line_no) AS sighting", "nx", "ny", offset
    )
    linked = detections.join(
        _links(detections, config), ["camera_id", "sighting"], "left"
    )
    return _smooth_tracks(_with_chain_start(linked), config)


def _links(detections: DataFrame, config: TrackerConfig) -> DataFrame:
    """Link each detection to its `previous` mutual nearest neighbour, by time and then distance."""
    earlier = detections.selectExpr(
        "camera_id",
        "sighting.frame_no AS frame_no",
        "sighting AS previous",
        "struct(nx, ny, offset) AS was",
    )
    # Opposite normals describe the same line, with opposite offsets.
    translation = "offset - sign(nx * was.nx + ny * was.ny) * was.offset"
    rotation = f"{config.reach} * (nx * was.ny - ny * was.nx)"
    candidates = (
        detections.selectExpr(
            "*", f"explode(sequence(1, {config.max_missed + 1})) AS gap"
        )
        .selectExpr("*", "sighting.frame_no - gap AS frame_no")
        .join(earlier, ["camera_id", "frame_no"])
        .withColumn("moved", F.expr(f"hypot({translation}, {rotation})"))
        .filter(f"moved <= {config.slack} + {config.speed} * gap")
    )
    for side, other_side in (("sighting", "previous"), ("previous", "sighting")):
        window = Window.partitionBy("camera_id", side).orderBy(
            "gap", "moved", other_side
        )
        candidates = candidates.withColumn(
            f"{side}_choice", F.row_number().over(window)
        )
    mutual_matches = candidates.filter("sighting_choice = 1 AND previous_choice = 1")
    return mutual_matches.select("camera_id", "sighting", "previous")


def _with_chain_start(linked: DataFrame) -> DataFrame:
    """Add each chain's `start` by pointer jumping, doubling the lookback on every iteration.

    While iterating, `start` is the earliest detection reached so far and `beyond` its predecessor.
    """
    state = linked.selectExpr("*", "sighting AS start", "previous AS beyond")
    while True:
        # A checkpoint would keep Spark's size estimate, which the self-join squares each iteration.
        state, metrics = materialize_and_measure(
            state, store, n_unfinished="count(beyond)"
        )
        if not metrics["n_unfinished"]:
            return state.drop("beyond")
        targets = state.selectExpr(
            "camera_id",
            "sighting AS target",
            "start AS far_start",
            "beyond AS far_beyond",
        )
        # Resolved detections join to themselves to avoid null or skewed join keys.
        state = (
            state.withColumn("target", F.coalesce("beyond", "sighting"))
            .join(targets.hint("merge"), ["camera_id", "target"])
            .selectExpr(*linked.columns, "far_start AS start", "far_beyond AS beyond")
        )


def _smooth_tracks(chains: DataFrame, config: TrackerConfig) -> DataFrame:
    """Fit each frame's line to nearby detections in its track, where `step` is the frame offset."""
    # The doubled angle and the foot of the perpendicular do not depend on the normal's sign.
    features = {
        "cos2": "nx * nx - ny * ny",
        "sin2": "2 * nx * ny",
        "foot_x": f"{config.focus_x} - offset * nx",
        "foot_y": f"{config.focus_y} - offset * ny",
    }
    frame_aggs = {
        "is_in_track": "bool_or(step = 0 OR (step < 0 AND frame_no > previous.frame_no))",
        "line_no": "max(sighting.line_no) FILTER (WHERE step = 0)",
        **{name: _local_trend_sql(value) for name, value in features.items()},
    }
    steps = f"explode(sequence(-{config.max_missed}, {config.max_missed})) AS step"
    weight = f"pow({_WEIGHT_DECAY}, -abs(step)) AS weight"
    return (
        chains.selectExpr("*", steps)
        .selectExpr("*", "sighting.frame_no + step AS frame_no", weight)
        .groupBy("camera_id", "start", "frame_no")
        .agg(*alias_columns(frame_aggs))
        .filter("is_in_track")
        .selectExpr(
            "camera_id",
            "start.frame_no AS first_frame_no",
            "start.line_no AS first_line_no",
            "frame_no",
            "line_no",
            "cos(atan2(sin2, cos2) / 2) AS nx",
            "sin(atan2(sin2, cos2) / 2) AS ny",
            "-(nx * foot_x + ny * foot_y) AS d",
        )
    )


def _local_trend_sql(value: str) -> str:
    """Build SQL for the weighted least-squares fit of `value` on `step`, evaluated at step 0."""
    sum_w = "sum(weight)"
    sum_wx = "sum(weight * step)"
    sum_wxx = "sum(weight * step * step)"
    sum_wy = f"sum(weight * ({value}))"
    sum_wxy = f"sum(weight * step * ({value}))"
    intercept = f"({sum_wxx} * {sum_wy} - {sum_wx} * {sum_wxy}) / ({sum_w} * {sum_wxx} - pow({sum_wx}, 2))"
    return f"if(count(*) = 1, max({value}), {intercept})"
