"""Tests for generated sample data: distribution, output files and recovery of the true line."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from steadyfit.functions.csv_text import written_name
from steadyfit.plans import sample_data
from steadyfit.settings import BROADCAST_BYTES_KEY
from tests import brute_force as brute
from tests.awkward_tables import write_table
from tests.brute_force import assert_good_line, assert_standard_normal, close
from tests.support import session_settings


def get_valid_specs(tables, min_samples=1) -> pd.DataFrame:
    specs_query = (
        "SELECT spec_id, coalesce(n_samples, 1000) AS n_samples,"
        " coalesce(n_outliers, 50) AS n_outliers, coalesce(b, 1) AS b FROM sample_specs"
    )
    predicate = (
        f"n_samples >= {min_samples} AND n_outliers <= n_samples AND isfinite(b)"
    )
    return tables.sql(f"FROM ({specs_query}) WHERE {predicate}").set_index("spec_id")


def read_sample_file(out_dir, spec_id) -> tuple[str, pd.DataFrame]:
    (partition_dir,) = out_dir.glob(f"files/*/spec_id={spec_id}/file_name=*")
    parts = list(partition_dir.glob("*.csv"))
    assert all(part.read_text().startswith(",x,y\n") for part in parts)
    rows = pd.concat(
        pd.read_csv(part, index_col=0, float_precision="round_trip") for part in parts
    )
    return partition_dir.name.removeprefix("file_name="), rows.sort_index()


def parse_line_coefficients(name: str) -> tuple[float, ...]:
    return tuple(
        map(float, re.fullmatch(r"samples_for_line_a_(.+)_b_(.+)\.csv", name).groups())
    )


def test_generated_files_match_specs(tables, tmp_path):
    specs = get_valid_specs(tables)
    points = tables.run(sample_data.generate_sample_files, out_dir=str(tmp_path))
    rejected = tables.sql(f"FROM '{tmp_path}/rejected_specs/*/*.parquet'")
    assert set(points.spec_id) == set(specs.index)
    assert {*rejected.spec_id} == {*tables.sql("FROM sample_specs").spec_id} - {
        *specs.index
    }
    points["z1"] = points.x / np.where(points.is_outlier, 2, 1)
    points["z2"] = (
        points.y - ~points.is_outlier * (points.a * points.x + points.b)
    ) / 10
    assert_standard_normal(points.z1, points.z2)
    for spec_id, rows in points.sort_values("row_index").groupby("spec_id"):
        name, written_rows = read_sample_file(tmp_path, spec_id)
        a, b = parse_line_coefficients(name)
        assert {*zip(rows.file_name, rows.a, rows.b)} == {(name, a, b)}
        assert 0 < a < 100 and b == specs.b[spec_id]
        assert (
            [*rows.row_index]
            == [*written_rows.index]
            == [*range(specs.n_samples[spec_id])]
        )
        assert rows.is_outlier.equals(rows.row_index < specs.n_outliers[spec_id])
        np.testing.assert_array_equal(written_rows, rows[["x", "y"]])
        if len(rows) >= 100:
            assert_standard_normal(rows.z1, rows.z2)


def test_point_distribution_before_outlier_injection(tables):
    points = tables.run(sample_data.generate_line_points)
    assert (
        points.groupby("spec_id").size().to_dict()
        == get_valid_specs(tables).n_samples.to_dict()
    )
    assert_standard_normal(points.x, (points.y - points.a * points.x - points.b) / 10)


def test_coefficients_round_trip_through_file_names(awkward):
    parsed = awkward.run(sample_data.lines_in_sample_names)
    expected = (
        awkward.run(sample_data.generate_line_points)
        .groupby(["spec_id", "a", "b"])
        .size()
    )
    assert (
        parsed.set_index(["spec_id", "a", "b"]).n_points.to_dict() == expected.to_dict()
    )
    assert expected.min() == 1


def test_file_name_is_parsed_per_file_not_per_row(spark, tmp_path, monkeypatch):
    n_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda path: n_calls.add(1) or path)
    monkeypatch.setattr(
        sample_data, "written_name", lambda path: written_name(counting_udf(path))
    )
    write_table(tmp_path / "sample_specs.parquet", "sample_specs", [(1, 500, 0, 2.5)])
    (parsed,) = sample_data.lines_in_sample_names(spark, str(tmp_path)).collect()
    assert (parsed.a, parsed.b) == parse_line_coefficients(
        parsed.file_name
    ) and parsed.n_points == 500
    assert 1 <= n_calls.value <= 5


def test_file_names_do_not_push_lines_over_broadcast_threshold(spark, tmp_path, capsys):
    write_table(tmp_path / "sample_specs.parquet", "sample_specs", [(1, 5, 0, 2.5)])
    with session_settings(spark, {BROADCAST_BYTES_KEY: "64"}):
        sample_data.lines_in_sample_names(spark, str(tmp_path)).explain()
    assert "salt" not in capsys.readouterr().out


def test_fit_recovers_generated_line(tables, tmp_path):
    specs = get_valid_specs(tables, min_samples=2)
    results = tables.run(sample_data.generate_and_recover_line, out_dir=str(tmp_path))
    assert sorted(results.spec_id) == sorted(specs.index)
    for result in results.join(specs, on="spec_id").itertuples():
        name, rows = read_sample_file(tmp_path, result.spec_id)
        assert (result.true_a, result.true_b) == parse_line_coefficients(
            name
        ) and result.true_b == result.b
        assert result.n_points == len(rows) == result.n_samples
        assert result.true_score == close(
            brute.line_scores(rows, result.true_a, result.true_b)
        )
        assert_good_line(rows, result.fit_a, result.fit_b, result.fit_score, 0.02)
        if result.n_samples >= max(1000, 20 * result.n_outliers):
            assert (result.fit_a, result.fit_b) == pytest.approx(
                parse_line_coefficients(name), abs=5
            )
            assert result.fit_score <= 1.05 * result.true_score


def test_outliers_replace_first_five_percent_of_each_set(tables):
    before = tables.points(once=True).set_index("point_id").sort_index()
    after = tables.run(sample_data.inject_outliers).set_index("point_id").sort_index()
    sets = before.groupby("set_id")
    outlier_mask = sets.cumcount() < sets.x.transform("size") // 20
    assert after.is_outlier.equals(outlier_mask) and after.set_id.equals(before.set_id)
    unchanged_points = before.loc[~outlier_mask, ["x", "y"]].replace(
        [np.inf, -np.inf], np.nan
    )
    np.testing.assert_array_equal(
        after.loc[~outlier_mask, ["x", "y"]], unchanged_points
    )
    assert_standard_normal(after.x[outlier_mask] / 2, after.y[outlier_mask] / 10)
