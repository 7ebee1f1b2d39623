"""Computer vision jobs for image edge points in `edge_frames` and 3-D scans in `cloud_points`.

Except in `fit_sample_lists`, distances are perpendicular and non-finite points are ignored.
Duplicate points are retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.numeric import all_finite
from steadyfit.kernels.search import SequentialFitConfig
from steadyfit.kernels.shapes import CIRCLE, FREE_LINE, PLANE, Shape
from steadyfit.operators import consensus
from steadyfit.operators.draws import Search, count_required_draws
from steadyfit.operators.groups import Groups, apply_by_group_size
from steadyfit.operators.ordered import running_max, with_position, with_totals
from steadyfit.operators.tracking import TrackerConfig, track_lines
from steadyfit.settings import CUTOFF, ITERATIONS, SEED
from steadyfit.sources.tables import read_table
from steadyfit.sources.workspace import materialize

PIXEL_CUTOFF = 3.0
METRE_CUTOFF = 0.05
MIN_LANE_POINTS = 10
MIN_NEEDLE_POINTS = 5

_FRAME_KEYS = ["frame_id"]
_LINE_DISTANCE_SQL = "abs(nx * x + ny * y + d)"
_PLANE_DISTANCE_SQL = "abs(nx * x + ny * y + nz * z + d)"


def fit_sample_lists(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit a line to each row's array of points, returning a `model` struct and its `score`.

    Returns one row per frame. Pairs are sampled with replacement. Both columns are null if the
    frame has fewer than two distinct x values.
    """
    frames = read_table(spark, data_dir, "edge_frames")
    search = Search(iterations, cutoff, seed)
    fits = consensus.first_best_draw(_explode_edge_points(frames), _FRAME_KEYS, search)
    fits = fits.selectExpr("frame_id", "struct(a, b) AS model", "total_score AS score")
    sample_counts = frames.selectExpr(
        "frame_id", "bigint(coalesce(array_size(samples), 0)) AS n_samples"
    )
    return sample_counts.join(fits, _FRAME_KEYS, "left")


def fit_circle(
    spark: SparkSession, data_dir: str, cutoff: float = PIXEL_CUTOFF, seed: int = SEED
) -> DataFrame:
    """Fit a circle to the rim in each dial image, ignoring needle and clutter edge points.

    Returns one row per dial frame. The circle passes through three of the frame's usable points
    and is null if all usable points are collinear.
    """
    points = _explode_edge_points(_read_scene_frames(spark, data_dir, "dial"))
    return _fit_or_null(points, "frame_id", _build_search(CIRCLE, cutoff, seed))


def read_dial_needles(
    spark: SparkSession, data_dir: str, cutoff: float = PIXEL_CUTOFF, seed: int = SEED
) -> DataFrame:
    """Measure each dial's needle angle by fitting the rim, then a line to the points inside it.

    Returns one row per frame where both are found. `needle_degrees` is measured from the x axis
    towards the y axis, on the side of the centre where the needle's points lie. A line with too few
    inliers, or more than a tenth of the radius from the centre, is treated as clutter and has
    `is_needle` set to false.
    """
    projection_expr = "(x - centre_x) * ny - (y - centre_y) * nx"
    needle_aggs = {
        "radius": "first(radius)",
        "needle_degrees": f"pmod(degrees(atan2(-sum(nx * ({projection_expr})), sum(ny * ({projection_expr})))), 360)",
        "off_centre": "first(abs(nx * centre_x + ny * centre_y + d))",
        "n_needle_points": "count(*)",
    }

    def measure_needles(frame_groups: Groups) -> DataFrame:
        rim_fits = consensus.find_best_models_in_groups(
            frame_groups, _build_search(CIRCLE, cutoff, seed)
        )
        interior_points = frame_groups.attach(
            materialize(rim_fits.select(*_FRAME_KEYS, *CIRCLE.parameters))
        )
        interior_points = interior_points.where(
            f"hypot(x - centre_x, y - centre_y) <= radius - {cutoff}"
        )
        needle_fits = consensus.find_best_models_in_groups(
            interior_points, _build_search(FREE_LINE, cutoff, seed)
        )
        points_with_fits = interior_points.attach(
            needle_fits.select(*_FRAME_KEYS, *FREE_LINE.parameters)
        )
        return points_with_fits.where(f"{_LINE_DISTANCE_SQL} < {cutoff}").aggregate(
            **needle_aggs
        )

    points = _explode_edge_points(_read_scene_frames(spark, data_dir, "dial")).filter(
        all_finite("x", "y")
    )
    is_needle = F.expr(
        f"n_needle_points >= {MIN_NEEDLE_POINTS} AND off_centre <= radius / 10"
    )
    return apply_by_group_size(points, _FRAME_KEYS, measure_needles).withColumn(
        "is_needle", is_needle
    )


def fit_plane(
    spark: SparkSession, data_dir: str, cutoff: float = METRE_CUTOFF, seed: int = SEED
) -> DataFrame:
    """Find the dominant plane, such as a floor or a wall, in each 3-D scan.

    One row per scan, with the plane `nx*x + ny*y + nz*z + d = 0`. Its normal has length 1, and a
    positive last non-zero component. It is null if all usable points lie on one straight line.
    """
    points = read_table(spark, data_dir, "cloud_points")
    return _fit_or_null(points, "scan_id", _build_search(PLANE, cutoff, seed))


def extract_planes(
    spark: SparkSession,
    data_dir: str,
    max_planes: int = 3,
    cutoff: float = METRE_CUTOFF,
    min_inliers: int = 10,
    min_share: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Extract planes from each 3-D scan with sequential RANSAC: fit, remove inliers and repeat.

    Returns one row per scan and `plane_no`, for planes that have at least `min_inliers` inliers and
    cover at least `min_share` of the scan. `tilt_degrees` is 0 for a horizontal floor and 90 for a
    vertical wall.
    """
    points = read_table(spark, data_dir, "cloud_points")
    search = _build_search(PLANE, cutoff, seed)
    fit_config = SequentialFitConfig(max_planes, min_inliers, min_share)
    planes = consensus.peel_models(
        points, ["scan_id"], search, fit_config, F.expr(_PLANE_DISTANCE_SQL)
    )
    tilt_expr = "degrees(atan2(hypot(nx, ny), nz)) AS tilt_degrees"
    return planes.filter("accepted").selectExpr(
        "scan_id", "model_no AS plane_no", *PLANE.parameters, tilt_expr, "n_inliers"
    )


def detect_lane_lines(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = PIXEL_CUTOFF,
    max_lines: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Detect lane markings at any angle, including vertical, in each road image.

    Returns one row per frame and `line_no`, with the line `nx*x + ny*y + d = 0` that best fits the
    points remaining after earlier lines' inliers are removed. `is_lane` is true if the line has at
    least `MIN_LANE_POINTS` inliers.
    """
    points = _explode_edge_points(_read_scene_frames(spark, data_dir, "road"))
    search = _build_search(FREE_LINE, cutoff, seed)
    fit_config = SequentialFitConfig(max_lines)
    return consensus.peel_models(
        points, _FRAME_KEYS, search, fit_config, F.expr(_LINE_DISTANCE_SQL)
    ).selectExpr(
        "frame_id",
        "model_no AS line_no",
        "n_rows AS n_remaining",
        *FREE_LINE.parameters,
        "total_score",
        "n_inliers",
        f"n_inliers >= {MIN_LANE_POINTS} AS is_lane",
    )


def track_lanes_over_frames(
    spark: SparkSession,
    data_dir: str,
    tracker: TrackerConfig | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Track lane markings across each camera's frames, smoothing the lines and filling gaps.

    Returns one row per `track_id` and frame, from the first detection to the last. In frames with
    no detection, `is_bridged` is true and `line_no` is null. A frame with a null timestamp is
    ordered directly after the frame with the next lower ID.
    """

    def index_frames(camera_groups: Groups) -> DataFrame:
        timestamp_struct = F.expr(
            "if(captured_at IS NULL, NULL, struct(frame_id, captured_at))"
        )
        filled_frames = with_totals(
            camera_groups, _FRAME_KEYS, last=running_max(timestamp_struct)
        )
        filled_frames = filled_frames.selectExpr(
            *camera_groups.rows.columns, "last.captured_at AS moment"
        )
        return with_position(
            camera_groups.holding(filled_frames), ["moment", "frame_id"], "frame_no"
        )

    frames = read_table(spark, data_dir, "edge_frames")
    frames = frames.select("camera_id", "frame_id", "captured_at")
    frames = materialize(apply_by_group_size(frames, ["camera_id"], index_frames))
    detections = (
        detect_lane_lines(spark, data_dir, seed=seed)
        .filter("is_lane")
        .join(frames, _FRAME_KEYS)
    )
    tracks = track_lines(materialize(detections), tracker or TrackerConfig())
    return tracks.join(frames, ["camera_id", "frame_no"]).selectExpr(
        "camera_id",
        "concat_ws('-', camera_id, first_frame_no, first_line_no) AS track_id",
        "frame_id",
        "captured_at",
        "line_no",
        "line_no IS NULL AS is_bridged",
        *FREE_LINE.parameters,
    )


def _build_search(shape: Shape, cutoff: float, seed: int) -> Search:
    """Build a search with enough draws to find a model in the top 1% with high probability."""
    return Search(count_required_draws(0.01), cutoff, seed, shape)


def _read_scene_frames(spark: SparkSession, data_dir: str, scene: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_frames").filter(F.col("scene") == scene)


def _explode_edge_points(frames: DataFrame) -> DataFrame:
    """Explode `samples` into one row per point. A null or empty array yields one row of nulls."""
    return frames.selectExpr("frame_id", "inline_outer(samples)")


def _fit_or_null(points: DataFrame, group_key: str, search: Search) -> DataFrame:
    """Return every group's `n_usable` count and best model, with nulls if it has no model."""
    is_usable = all_finite(*search.shape.coordinates)
    usable_counts = points.groupBy(group_key).agg(
        F.count_if(is_usable).alias("n_usable")
    )
    fits = consensus.best_models(points.filter(is_usable), [group_key], search)
    fits = fits.select(group_key, *search.shape.parameters, "total_score", "n_inliers")
    return usable_counts.join(fits, group_key, "left")
