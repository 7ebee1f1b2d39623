"""Test SVG charts by parsing the rendered XML."""

from xml.etree import ElementTree

import pytest

import steadyfit
from steadyfit.cli import main
from steadyfit.plans import set_fits
from tests.awkward_tables import UNUSABLE_POINTS
from tests.brute_force import get_fittable_groups, usable
from tests.support import create_points_df


def parse_marks_and_line(svg: str) -> tuple[dict, dict]:
    plot_group = ElementTree.fromstring(svg).find(".//{*}g")
    marks = {
        (int(mark.get("x")), int(mark.get("y"))): float(mark.get("opacity"))
        for mark in plot_group.findall("{*}rect")
    }
    return marks, plot_group.find("{*}line").attrib


def test_renders_points_and_line_at_expected_coordinates(spark, either_size):
    points = create_points_df(
        spark, [(0, 10), (4, 50), *[(2, 20)] * 100, *UNUSABLE_POINTS]
    )
    svg = steadyfit.draw_chart(points, {"a": 5, "b": 10})
    marks, line = parse_marks_and_line(svg)
    assert set(marks) == {(0, 0), (119, 119), (60, 30)} and marks[60, 30] > marks[0, 0]
    assert (float(line["y1"]), float(line["y2"])) == (0, 60)
    assert "over 102 points" in svg


def test_draw_chart_returns_none_without_usable_points(spark):
    assert (
        steadyfit.draw_chart(create_points_df(spark, UNUSABLE_POINTS), {"a": 1, "b": 0})
        is None
    )


def test_renders_each_set_with_its_fitted_line(tables):
    point_sets = get_fittable_groups(tables.points(), "set_id", n_sites=1)
    charts = tables.run(set_fits.chart_each_set)
    assert (
        len(charts.merge(tables.run(set_fits.fit_each_set)))
        == len(charts)
        == len(point_sets)
    )
    for chart in charts.itertuples():
        points = usable(point_sets[chart.set_id])
        spans = (points.max(axis=0) - points.min(axis=0)).clip(min=1e-300)
        cells = ((points - points.min(axis=0)) / spans * 120).astype(int).clip(max=119)
        assert chart.n_points == len(points)
        assert set(parse_marks_and_line(chart.svg)[0]) == set(map(tuple, cells))


def test_fit_command_saves_chart(spark, tmp_path):
    (tmp_path / "points.csv").write_text(
        "x,y\n" + "".join(f"{i},{2 * i}\n" for i in range(30))
    )
    assert (
        main(["fit", str(tmp_path / "points.csv"), "--plot", str(tmp_path / "fit.svg")])
        == 0
    )
    marks, line = parse_marks_and_line((tmp_path / "fit.svg").read_text())
    assert len(marks) == 30 and float(line["y2"]) == pytest.approx(120)
