"""Small edge-case tables. All data, including the malformed lines, is synthetic."""

from datetime import datetime, timedelta
from itertools import count
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Two hours before daylight saving time starts in the test session's time zone.
START_TIME = datetime(2025, 3, 9)

LINE_WITH_OUTLIERS = [(0, 1), (1, 3), (2, 5), (3, 7), (4, 9), (2, 50), (5, -40)]
FOUR_WAY_TIE = [(0, 0), (1, 0), (0, 100), (1, 100)]
UNUSABLE_POINTS = [(None, 1), (1, nan), (1, inf), (-inf, 2), (None, None)]

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_XY_FIELDS = {"x": _DOUBLE, "y": _DOUBLE}
_LINE_FIELDS = {"a": _DOUBLE, "b": _DOUBLE}
_TABLE_SCHEMAS = {
    "sample_points": dict(
        point_id=_LONG,
        set_id=_LONG,
        sensor_id=_LONG,
        **_XY_FIELDS,
        observed_at=_TIME,
        received_at=_TIME,
    ),
    "point_sets": dict(
        set_id=_LONG, rig=_TEXT, **_LINE_FIELDS, opened_at=_TIME, remark=_TEXT
    ),
    "csv_lines": dict(csv_path=_TEXT, file_no=_INT, line_no=_LONG, line_text=_TEXT),
    "logged_pairs": dict(
        set_id=_LONG, slot=_LONG, x1=_DOUBLE, y1=_DOUBLE, x2=_DOUBLE, y2=_DOUBLE
    ),
    "candidate_lines": dict(
        model_id=_LONG, set_id=_LONG, **_LINE_FIELDS, proposed_at=_TIME
    ),
    "fit_requests": dict(
        request_id=_LONG,
        revision=_INT,
        set_id=_LONG,
        iterations=_INT,
        cutoff_dist=_DOUBLE,
        submitted_at=_TIME,
    ),
    "sample_specs": dict(spec_id=_LONG, n_samples=_LONG, n_outliers=_LONG, b=_DOUBLE),
    "point_fixes": dict(
        fix_id=_LONG,
        point_id=_LONG,
        set_id=_LONG,
        fix_kind=_TEXT,
        **_XY_FIELDS,
        fixed_at=_TIME,
    ),
    "point_reviews": dict(
        review_id=_LONG, point_id=_LONG, is_outlier=pa.bool_(), reviewed_at=_TIME
    ),
    "edge_frames": dict(
        frame_id=_LONG,
        camera_id=_LONG,
        scene=_TEXT,
        captured_at=_TIME,
        samples=pa.list_(pa.struct(_XY_FIELDS)),
    ),
    "cloud_points": dict(scan_id=_LONG, **_XY_FIELDS, z=_DOUBLE),
    "documents": dict(doc_id=_LONG, text=_TEXT, n_chars=_LONG),
}


def timestamp_at(minutes: float | None) -> datetime | None:
    return None if minutes is None else START_TIME + timedelta(minutes=float(minutes))


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = _TABLE_SCHEMAS[name]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_edge_case_tables(data_dir: Path) -> None:
    rng = np.random.default_rng(5)
    point_sets = _make_point_sets(rng)
    points = _make_sample_points(point_sets, rng)
    tables = {
        "sample_points": points,
        "point_sets": _make_set_registry(),
        "csv_lines": _make_csv_lines(rng),
        "logged_pairs": _make_logged_pairs(point_sets, rng),
        "candidate_lines": _make_candidate_lines(rng),
        "fit_requests": _make_fit_requests(),
        "sample_specs": _make_sample_specs(),
        "point_fixes": _make_point_fixes(),
        "point_reviews": _make_point_reviews(points, rng),
        "edge_frames": _make_edge_frames(rng),
        "cloud_points": _make_cloud_points(rng),
        "documents": _make_documents(rng),
    }
    for name, rows in tables.items():
        shuffled = [rows[i] for i in rng.permutation(len(rows))]
        write_table(data_dir / f"{name}.parquet", name, shuffled)


def _make_noisy_line(rng, n, a, b, outlier_rate=0.25, centre=0.0):
    x = rng.normal(centre, 3, n)
    y = (
        a * x
        + b
        + rng.normal(0, 6, n)
        + (rng.random(n) < outlier_rate) * rng.normal(0, 300, n)
    )
    return list(zip(x, y))


def _make_point_sets(rng) -> dict[int, list]:
    parabola_x = rng.uniform(-10, 10, 70)
    return {
        1: _make_noisy_line(rng, 260, 30, 5) + UNUSABLE_POINTS + [(0.5, -9999)],
        2: LINE_WITH_OUTLIERS + UNUSABLE_POINTS + [(-0.0, 21), (1, -17)],
        3: FOUR_WAY_TIE,
        4: [(0.0 if i % 2 else -0.0, i) for i in range(80)],
        5: [(i, None) for i in range(70)],
        6: [(3, 4)],
        -7: [(1, 1), (2, 4)],
        8: [(1, y) for y in rng.normal(10, 3, 150)] + [(5, 50), (9, -70)],
        9: _make_noisy_line(rng, 40, 2, -90_000, centre=45_000),
        10: _make_noisy_line(rng, 50, 10, 0, 0.05)
        + _make_noisy_line(rng, 45, -10, 400, 0.05),
        11: list(
            zip(parabola_x, 4 * parabola_x**2 - parabola_x + rng.normal(0, 3, 70))
        ),
        12: _make_noisy_line(rng, 20, 1, 1),
        14: [(i % 9, 3 * (i % 9) + 2) for i in range(66)],
        15: [(i, 100 + i) for i in range(8)],
    }


def _make_sample_points(point_sets, rng) -> list[tuple]:
    # Event times for set 15: gaps of exactly ten minutes, followed by one of just over ten.
    burst_times = [100, 110, 120, 130.001, 130.001, 135, 200, 205]
    rows, ids = [], count(-30, 3)
    for set_id, points in point_sets.items():
        for i, (x, y) in enumerate(points):
            minute = (
                burst_times[i] if set_id == 15 else i // 2 * (25 if set_id == 1 else 4)
            )
            delay = (
                60
                if set_id == 15
                else rng.choice([1, 1, 1, 1, 1, 1, -5, 60, 60.001, 900])
            )
            observed_minute = None if i % 37 == 36 else minute
            sensor_id = None if i % 11 == 10 else 99 if set_id == 15 else i % 4
            rows.append(
                (
                    next(ids),
                    set_id,
                    sensor_id,
                    x,
                    y,
                    timestamp_at(observed_minute),
                    timestamp_at(minute + delay),
                )
            )
    set_12_row = next(row for row in rows if row[1] == 12)
    return rows + rows[::29] + [rows[3]] * 130 + [set_12_row] * 90


def _make_set_registry() -> list[tuple]:
    rows = [
        (1, "north", 28, 9),
        (2, " NORTH ", 2, 1),
        (3, "", 0, 0),
        (4, "flat", 1, 30),
        (5, None, 1, 1),
        (6, "lone", 0, 1000),
        (-7, "süd", nan, 1),
        (8, "SÜD", 10, 0),
        (9, "far", 2, -90_003),
        (10, "north", 10, 1),
        (11, "  ", -0.0, 60),
        (13, "unused", 1, 1),
        (14, "exact", 3, 2),
        (15, None, 0, 0),
        (16, "unused", None, inf),
    ]
    return [(*row, START_TIME, None) for row in rows]


def _make_candidate_lines(rng) -> list[tuple]:
    rows = [
        (1, a, b, rng.integers(60) * 50)
        for a, b in rng.normal((30, 5), (2, 4), (70, 2))
    ]
    rows += [(14, 3, 2, 0)] * 40 + [(14, 3 + i % 5, 2 - i, i) for i in range(30)]
    rows += [
        (3, a, b, 0)
        for a, b in [(0, 0), (100, 0), (-0.0, 100), (-100, 100), (-100, 100)]
    ]
    rows += [
        (2, 2, 1, 4),
        (2, 2, 1, 4),
        (2, 0, 0, None),
        (2, nan, 0, 0),
        (2, 1, None, 0),
    ]
    rows += [
        (10, 10, 0, 8),
        (10, -10, 400, 100),
        (10, 0, 200, 100),
        (4, 5, 40, 0),
        (5, 1, 1, 0),
    ]
    rows += [
        (13, 1, 1, 0),
        (13, 2, 2, 0),
        (6, 1, 1, 0),
        (-7, 0, 1e6, 0),
        (9, 2, -90_000, 0),
    ]
    rows += [(11, inf, 0, 0), (12, 1, 1, 0), (12, 0, 0, 0), (15, 0, 110, 0)]
    return [
        (7 * i, set_id, a, b, timestamp_at(minute))
        for i, (set_id, a, b, minute) in enumerate(rows)
    ]


def _make_logged_pairs(point_sets, rng) -> list[tuple]:
    rows = [(13, 1, 0, 0, 1, 1), (13, 5, 1, 1, 1, 1)]
    for set_id, points in point_sets.items():
        for slot in range({1: 130, 14: 110, 12: 0}.get(set_id, 22)):
            first, second = rng.integers(len(points), size=2)
            rows.append((set_id, 2 * slot, *points[first], *points[second]))
    return rows


def _make_fit_requests() -> list[tuple]:
    rows = [
        (1, 1, 1, 5, 20),
        (1, 3, 1, 5000, None),
        (1, 3, 1, 5000, None),
        (1, 2, 2, 1, 1),
    ]
    settings = [
        (1, 200, 5),
        (1, 200, 5),
        (1, 100, 5),
        (1, 1, 20),
        (2, 2**31 - 1, 1e300),
    ]
    settings += [
        (4, 50, 20),
        (5, 50, 20),
        (6, 9, 20),
        (10, 80, 2.5),
        (404, 9, 20),
        (None, 9, 20),
    ]
    settings += [
        (1, None, 20),
        (1, 0, 20),
        (None, -1, 20),
        *((1, 9, c) for c in (0, -2, nan, inf)),
    ]
    settings += [(15, 1, 20), (15, 3, 20)]
    rows += [(10 + i, 1, *setting) for i, setting in enumerate(settings)]
    return [(*row, START_TIME) for row in rows]


def _make_sample_specs() -> list[tuple]:
    rows = [
        (None, None, None),
        (1500, 0, -2.5e-7),
        (1, 0, 1),
        (2, 2, 1e12),
        (130, -4, 0),
    ]
    rows += [
        (0, 0, 1),
        (-3, -9, 1),
        (10, 11, 1),
        (20, None, 1),
        (100, 5, nan),
        (100, 5, inf),
    ]
    return [(i - 2, *row) for i, row in enumerate(rows)]


def _make_point_fixes() -> list[tuple]:
    rows = [
        (0, 1, "put", 1, 35, 60),
        (0, 1, "delete", None, None, 0),
        (3, 1, "put", 1, 35, 60),
        (3, 1, " DELETE ", None, None, 60),
        (6, 13, "PUT", 2, 6, 0),
        (9, 1, "put", None, nan, 0),
        (12, 1, "hold", 0, 0, 0),
        (15, 1, None, 0, 0, 0),
        (-21, 1, "delete", None, None, 0),
        (100_001, 3, "put", 2, 200, 0),
        (100_002, 3, "delete", None, None, 0),
    ]
    rows = [(i, *row[:-1], timestamp_at(row[-1])) for i, row in enumerate(rows)]
    return rows + rows[::3]


def _make_point_reviews(points, rng) -> list[tuple]:
    rows = [(999_999, True, 0)]
    for point_id, set_id, _, x, y, *_ in points[::2]:
        is_outlier = (
            set_id == 1 and None not in (x, y) and bool(abs(y - 30 * x - 5) > 25)
        )
        rows.append((point_id, is_outlier, 60))
        if rng.random() < 0.3:
            rows.append(
                (point_id, rng.choice([True, False, None]), rng.choice([0, 0, 0, 60]))
            )
    return [
        (i, point_id, label, timestamp_at(minute))
        for i, (point_id, label, minute) in enumerate(rows)
    ]


def _make_csv_lines(rng) -> list[tuple]:
    def make_data_lines(n, a, b, template):
        return [
            template.format(i=i, x=x, y=y)
            for i, (x, y) in enumerate(_make_noisy_line(rng, n, a, b))
        ]

    malformed = [
        "1,abc,2",
        "2,nan,inf",
        "3,1e999,1",
        "4,3.1mm,1",
        '5,"3,10",1',
        "6,1d,0x10",
        "7,1",
    ]
    malformed += [
        "",
        "   ",
        ",x,y",
        ",x,y",
        ",,",
        '8," 1.5 ","+2E1"',
        "9, .5 ,-3.,surplus",
        "1.0,1,2",
    ]
    malformed += ["9223372036854775808,1,2", "-4,1,2", "-4,1,2", "10,1,2\r", "11,١,2"]
    quoted_field = '"' + 'said ""so"", twice, ' * 400 + '"'
    multi_file_path = "in/samples_for_line_a_7.5_b_-1e1.csv"
    files = {
        (multi_file_path, 0): [
            "",
            ",x,y",
            *make_data_lines(150, 7.5, -10, "{i},{x},{y}"),
        ],
        (multi_file_path, 3): [",Y, X", *make_data_lines(30, 7.5, -10, "{i},{y},{x}")],
        ("samples_for_line_a_1_b_1.csv", 0): [",x,y", *malformed],
        ("ünï code/a=b%20:*.csv", -1): [
            'note,"x",y,x',
            *make_data_lines(25, 2, 0, quoted_field + ",{x},{y},0"),
        ],
        ("in/samples_for_line_a_nan_b_1.csv", 0): [",u,v", "0,1,2", "1,2,3"],
        ("in/Samples_for_line_a_1_b_1.csv", 0): [",x,v", "0,1,2"],
        ("in/samples_for_line_a_2_b_3.csv", 0): [",x,y"],
        ("in/old_samples_for_line_a_2_b_3.csv", 0): ["", " "],
        ("deep/" * 80, 0): [
            "x,y",
            *(f"{i % 3},{i % 3 * 2 + (i == 5) * 90}" for i in range(40)),
        ],
        ("", 0): ["x,y", "4,1", "4,2"],
    }
    return [
        (*file_key, 5 * i, line)
        for file_key, lines in files.items()
        for i, line in enumerate(lines)
    ]


def lane_x(frame_no: int, lane: int, y):
    """Return a lane marking's x at `y`. Lane 0 rotates through vertical; lane 1 drifts sideways."""
    return (
        500 + (y - 540) * (frame_no - 4) / 80 if lane == 0 else 400 + y + 3 * frame_no
    )


def _make_edge_frames(rng) -> list[tuple]:
    def make_noise_points(n):
        return list(zip(rng.uniform(0, 1280, n), rng.uniform(0, 720, n)))

    rows = []
    for frame_no in range(14):
        samples = make_noise_points(8) + [None, (nan, 3)]
        for lane in (0,) if frame_no in (5, 6) else (0, 1):
            y = rng.uniform(360, 720, 30)
            samples += zip(
                lane_x(frame_no, lane, y) + rng.normal(0, 0.7 * (frame_no != 4), 30), y
            )
        minute = None if frame_no == 3 else frame_no
        rows.append((1, "road", minute, None if frame_no == 9 else samples))
    angles = rng.uniform(0, 6.3, 50)
    circle = list(
        zip(
            600 + 200 * np.cos(angles),
            300 + 200 * np.sin(angles) + rng.normal(0, 1, 50),
        )
    )
    collinear = [(0.1 * i, 0.3 * i + 7) for i in range(70)]
    degenerate_samples = [None, [], [None], [(1, 1)], [(1, 1)] * 5, [(1, 1), (1, 9)]]
    dial_samples = [
        circle + make_noise_points(15) + circle[:3],
        circle[:9],
        collinear,
        [*collinear, (5, 90)],
    ]
    dial_samples.append([(1, 1)] * 70 + [(9, 1), (1, 9)])
    rows += [(2, "dial", 0, samples) for samples in dial_samples + degenerate_samples]
    rows += [(3, "road", 0, samples) for samples in degenerate_samples]
    rows += [
        (4, scene, 0, LINE_WITH_OUTLIERS + UNUSABLE_POINTS)
        for scene in (None, "Road", "dial ")
    ]
    return [
        (i, camera_id, scene, timestamp_at(time), s)
        for i, (camera_id, scene, time, s) in enumerate(rows)
    ]


def _make_cloud_points(rng) -> list[tuple]:
    plane = [
        (x, y, 0.1 * x + rng.normal(0, 0.02)) for x, y in rng.uniform(0, 5, (55, 2))
    ]
    collinear = [(0.1 * i, 0.2 * i, 0.7 * i) for i in range(70)]
    scans = [
        plane
        + list(rng.uniform(0, 5, (20, 3)))
        + plane[:2]
        + [(nan, 0, 0), (0, None, 0)],
        [(2, y, z) for y, z in rng.uniform(0, 3, (12, 2))],
        collinear,
        [*collinear, (9, 0, 0)],
        [(0, 0, 0), (1, 0, 0)],
        [(inf, 0, 0)],
    ]
    return [
        (scan_id, *point) for scan_id, points in enumerate(scans) for point in points
    ]


def _make_documents(rng) -> list[tuple]:
    texts = [
        " ".join(["wörd" + "s" * rng.integers(3)] * n) for n in rng.integers(1, 60, 90)
    ]
    texts += ["", "  ", "tab\tand\nnewline", "x" * 4000, texts[0]]
    rows = [(text, len(text)) for text in texts] + [(None, 5), ("no length", None)]
    return [(i, *row) for i, row in enumerate(rows)]
