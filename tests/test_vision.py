"""Test image and point cloud fits against brute force, and lane tracks against ground truth."""

import numpy as np
import pandas as pd
import pytest

from steadyfit.operators.tracking import TrackerConfig, track_lines
from steadyfit.plans import vision
from tests import brute_force as brute
from tests.awkward_tables import lane_x, write_table
from tests.brute_force import assert_good_line, close, usable
from tests.support import create_df


def load_frame_points(tables, scene=None) -> dict[int, pd.DataFrame]:
    frames = tables.database.sql(
        "SELECT frame_id, scene, samples FROM edge_frames"
    ).fetchall()
    return {
        frame_id: pd.DataFrame(
            [point or {} for point in points or []], columns=["x", "y"]
        )
        for frame_id, frame_scene, points in frames
        if scene in (None, frame_scene)
    }


def get_nondegenerate_triangles(points: np.ndarray):
    """Return the 3D vertices and normals of all non-collinear point triples."""
    if len(points) < 3:
        return np.empty((4, 0, 3))
    p, q, r = brute.generate_ordered_samples(
        np.pad(points, [(0, 0), (0, 3 - points.shape[1])]), 3
    )
    normals = np.cross(q - p, r - p)
    return np.array([p, q, r, normals])[:, np.linalg.norm(normals, axis=1) > 1e-9]


def assert_valid_model(
    fit, distances, candidate_residuals, cutoff, sample_size
) -> None:
    assert fit.total_score == close(np.minimum(distances, cutoff).sum())
    assert fit.n_inliers == (distances < cutoff).sum()
    assert (distances < 1e-6).sum() >= sample_size
    candidate_scores = np.minimum(np.abs(candidate_residuals), cutoff).sum(axis=1)
    assert brute.share_below(candidate_scores, fit.total_score) <= 0.01


def test_fit_sample_lists(tables):
    frames = load_frame_points(tables)
    fits = tables.run(vision.fit_sample_lists)
    assert sorted(fits.frame_id) == sorted(frames)
    for fit in fits.itertuples():
        rows = frames[fit.frame_id]
        assert fit.n_samples == len(rows)
        if len({*usable(rows)[:, 0]}) < 2:
            assert fit.model is None and np.isnan(fit.score)
        else:
            assert_good_line(rows, fit.model["a"], fit.model["b"], fit.score, 0.005)


def test_fit_circle(tables):
    frames = load_frame_points(tables, "dial")
    fits = tables.run(vision.fit_circle)
    assert sorted(fits.frame_id) == sorted(frames)
    for fit in fits.itertuples():
        points = usable(frames[fit.frame_id])
        assert fit.n_usable == len(points)
        assert np.isnan(fit.radius) == (
            get_nondegenerate_triangles(np.unique(points, axis=0)).size == 0
        )
        p, q, r, _ = get_nondegenerate_triangles(points)[..., :2]
        if len(p):
            sides = np.stack([q - p, r - p], axis=1)
            centres = (
                p
                + np.linalg.solve(2 * sides, (sides**2).sum(axis=2)[..., None])[..., 0]
            )
            candidate_residuals = np.linalg.norm(points - centres[:, None], axis=2)
            candidate_residuals -= np.linalg.norm(p - centres, axis=1)[:, None]
            residuals = (
                np.linalg.norm(points - (fit.centre_x, fit.centre_y), axis=1)
                - fit.radius
            )
            assert_valid_model(fit, np.abs(residuals), candidate_residuals, 3, 3)


def test_fit_plane(tables):
    scans = dict(iter(tables.sql("FROM cloud_points").groupby("scan_id")))
    fits = tables.run(vision.fit_plane)
    assert sorted(fits.scan_id) == sorted(scans)
    for fit in fits.itertuples():
        points = usable(scans[fit.scan_id], "xyz")
        normal = np.array([fit.nx, fit.ny, fit.nz])
        assert fit.n_usable == len(points)
        assert np.isnan(fit.d) == (
            get_nondegenerate_triangles(np.unique(points, axis=0)).size == 0
        )
        vertices, _, _, normals = get_nondegenerate_triangles(points)
        if len(vertices):
            assert np.linalg.norm(normal) == close(1) and normal[normal != 0][-1] > 0
            normals /= np.linalg.norm(normals, axis=1)[:, None]
            candidate_residuals = (
                normals @ points.T - (normals * vertices).sum(axis=1)[:, None]
            )
            assert_valid_model(
                fit,
                np.abs((points * normal).sum(axis=1) + fit.d),
                candidate_residuals,
                0.05,
                3,
            )


def test_reads_dial_needles_at_any_angle(spark, tmp_path, either_size):
    rng = np.random.default_rng(3)
    degrees = [5, 90, 135, 180, 270, 310]

    def make_dial_points(radius, angle):
        points = (
            600
            + 300j
            + radius * np.exp(1j * angle)
            + rng.normal(0, 0.5, np.shape(angle))
        )
        return list(zip(points.real, points.imag))

    rim = make_dial_points(200, rng.uniform(0, 6.3, 50))
    clutter = make_dial_points(rng.uniform(60, 400, 12), rng.uniform(0, 6.3, 12)) + [
        None,
        (np.nan, 1),
    ]
    needles = [
        make_dial_points(np.linspace(10, 160, 12), np.radians([angle] * 12))
        for angle in degrees
    ]
    frames = [rim + clutter + needle for needle in [*needles, []]] + [None, rim[:2]]
    rows = [(i, 1, "dial", None, samples) for i, samples in enumerate(frames)]
    write_table(tmp_path / "edge_frames.parquet", "edge_frames", rows)
    readings = (
        vision.read_dial_needles(spark, str(tmp_path))
        .toPandas()
        .sort_values("frame_id")
    )
    assert list(readings.is_needle) == [True] * len(degrees) + [False]
    assert list(readings.needle_degrees[readings.is_needle]) == pytest.approx(
        degrees, abs=1.5
    )


def test_extracts_floor_and_wall_planes_and_ignores_clutter(
    spark, tmp_path, either_size
):
    rng = np.random.default_rng(4)
    floor = [(x, y, x / 10) for x, y in rng.uniform(0, 5, (120, 2))]
    wall = [(6, y, z) for y, z in rng.uniform(1, 5, (60, 2))]
    scan = [*floor, *wall, *rng.uniform(1, 5, (30, 3)), (np.nan, 0, 0), (None, 0, 0)]
    rows = [(1, *point) for point in scan] + [(2, 0, 0, 0)]
    write_table(tmp_path / "cloud_points.parquet", "cloud_points", rows)
    planes = (
        vision.extract_planes(spark, str(tmp_path)).toPandas().sort_values("plane_no")
    )
    assert list(planes.n_inliers) == [120, 60]
    assert list(planes.tilt_degrees) == pytest.approx([np.degrees(np.arctan(0.1)), 90])


def test_detect_lane_lines(tables):
    frames = load_frame_points(tables, "road")
    detections = tables.run(vision.detect_lane_lines).set_index(["frame_id", "line_no"])
    n_expected = 0
    for frame_id, rows in frames.items():
        remaining = usable(rows)
        for line_no in (1, 2):
            if len(np.unique(remaining, axis=0)) < 2:
                break
            n_expected += 1
            fit = detections.loc[frame_id, line_no]
            assert np.hypot(fit.nx, fit.ny) == close(1) and (fit.nx or fit.ny) > 0
            assert (fit.n_remaining, fit.is_lane) == (
                len(remaining),
                fit.n_inliers >= 10,
            )
            p, q = brute.generate_ordered_samples(remaining, 2)
            p, normals = (
                values[(p != q).any(axis=1)]
                for values in (p, (q - p)[:, ::-1] * (1, -1))
            )
            normals /= np.linalg.norm(normals, axis=1)[:, None]
            candidate_residuals = (
                normals @ remaining.T - (normals * p).sum(axis=1)[:, None]
            )
            distances = np.abs(
                fit.nx * remaining[:, 0] + fit.ny * remaining[:, 1] + fit.d
            )
            assert_valid_model(fit, distances, candidate_residuals, 3, 2)
            remaining = remaining[distances >= 3]
    assert len(detections) == n_expected


def test_each_detection_is_in_exactly_one_track(tables):
    lanes = tables.run(vision.detect_lane_lines).query("is_lane")
    tracks = tables.run(vision.track_lanes_over_frames)
    observed = tracks[~tracks.is_bridged]
    assert sorted(zip(observed.frame_id, observed.line_no)) == sorted(
        zip(lanes.frame_id, lanes.line_no)
    )
    assert not tracks.duplicated(["track_id", "frame_id"]).any()
    assert (tracks.groupby("track_id").camera_id.nunique() == 1).all()


def test_tracks_follow_ground_truth_lanes_across_gaps(awkward):
    tracks = awkward.run(vision.track_lanes_over_frames).sort_values("frame_id")
    tracks_by_lane = sorted(
        (rows for _, rows in tracks.groupby("track_id")), key=lambda t: -t.nx.mean()
    )
    assert [list(track.frame_id[track.is_bridged]) for track in tracks_by_lane] == [
        [9],
        [5, 6, 9],
    ]
    for lane, track in enumerate(tracks_by_lane):
        assert list(track.frame_id) == list(range(14))
        for y in (400, 700):
            x = lane_x(track.frame_id, lane, y)
            assert abs(track.nx * x + track.ny * y + track.d).max() < 2


def test_smoothing_reduces_noise_and_long_gap_ends_track(spark):
    frame_no = np.r_[0:150, 160:200]
    ground_truth = 600 + 0.5 * frame_no
    measured = ground_truth + np.random.default_rng(2).normal(0, 2, len(ground_truth))
    sign = (-1.0) ** frame_no
    ones = np.ones_like(frame_no)
    line_params = {"nx": sign, "ny": 0 * sign, "d": -sign * measured}
    detections_df = create_df(
        spark, camera_id=ones, frame_no=frame_no, line_no=ones, **line_params
    )
    tracks = (
        track_lines(detections_df, TrackerConfig()).toPandas().sort_values("frame_no")
    )
    assert list(tracks.first_frame_no) == [0] * 150 + [160] * 40
    assert list(tracks.nx) == pytest.approx(ones)
    assert np.std(-tracks.d - ground_truth) < 0.7 * np.std(measured - ground_truth)
