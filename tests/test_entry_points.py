"""Test the high-level API and the CLI."""

import re

import pytest

import steadyfit
from steadyfit.cli import main
from tests.awkward_tables import LINE_WITH_OUTLIERS, UNUSABLE_POINTS


def test_generate_write_and_fit(spark, tmp_path):
    points, true_model = steadyfit.generate_samples(
        spark, 10_000, 500, 5, str(tmp_path), seed=7
    )
    (path,) = tmp_path.iterdir()
    assert path.name == f"samples_for_line_a_{true_model['a']}_b_5.0.csv"
    assert (points.count(), points.filter("is_outlier").count()) == (10_000, 500)
    assert steadyfit.fit_file(spark, str(path))["model"] == pytest.approx(
        true_model, abs=1
    )


def test_rejects_more_outliers_than_samples(spark):
    with pytest.raises(ValueError, match="more outliers"):
        steadyfit.generate_samples(spark, 10, 11)


def test_fit_a_list_of_samples(spark):
    samples = [{"x": x, "y": y} for x, y in LINE_WITH_OUTLIERS]
    assert steadyfit.fit_samples(spark, samples) == {
        "model": {"a": 2, "b": 1},
        "score": 40,
    }
    assert steadyfit.fit_samples(spark, samples[:1]) is None


def test_score_a_given_line(spark):
    samples = [{"x": x, "y": y} for x, y in LINE_WITH_OUTLIERS + UNUSABLE_POINTS]
    line = {"a": 2, "b": 1}
    assert steadyfit.score_samples(spark, samples, line, cutoff=50) == 45 + 50 + 5 * 50
    assert steadyfit.score_samples(spark, [], line) == 0


def test_fit_command(spark, tmp_path, capsys):
    path = tmp_path / "my points.csv"
    path.write_text(
        ",y,x\r\n" + "".join(f"{i},{3 * i + 1},{i}\r\n" for i in range(50)) + "50,,1"
    )
    assert (
        main(["fit", str(path), "--iterations", "30", "--cutoff", "7", "--show-pairs"])
        == 0
    )
    report = capsys.readouterr().out
    assert len(re.findall(r"^pair \d+:", report, re.MULTILINE)) == 20
    for expected in [
        "30 lines",
        "y = 3.0 * x + 1.0",
        "score:   7.0",
        "to (49.0, 148.0)",
        "elapsed",
    ]:
        assert expected in report


@pytest.mark.parametrize(
    "variant, score", [("zipped", 7), ("accumulate", 70), ("replacement", 7)]
)
def test_fit_command_variants(spark, tmp_path, capsys, variant, score):
    path = tmp_path / "points.csv"
    path.write_text("x,y\n" + "".join(f"{i},{3 * i + 1}\n" for i in range(500)) + "1,")
    assert (
        main(["fit", str(path), "--iterations=10", "--cutoff=7", "--variant", variant])
        == 0
    )
    report = capsys.readouterr().out
    assert "y = 3.0 * x + 1.0" in report and f"score:   {score}.0" in report


def test_fit_command_without_usable_points(spark, tmp_path):
    (tmp_path / "empty.csv").write_text(",x,y\n")
    assert main(["fit", str(tmp_path)]) == 1


def test_generate_command(spark, tmp_path):
    assert main(["generate", str(tmp_path), "--samples", "70", "--outliers", "2"]) == 0
    assert steadyfit.load_points(spark, str(tmp_path)).count() == 70


def test_run_command(awkward, tmp_path, capsys):
    options = ["--cutoff", "5", "--out-dir", str(tmp_path)]
    assert main(["run", "score_line_in_use", str(awkward.folder), *options]) == 0
    assert "mean_loss" in capsys.readouterr().out
    assert awkward.sql(f"FROM '{tmp_path}/result/*/*.parquet'").mean_loss.max() == 5


def test_jobs_command(capsys):
    assert main(["jobs"]) == 0
    assert "fit_plane: Find the dominant plane" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "fit points.csv --iterations 0",
        "fit points.csv --cutoff -1",
        "run fitted_segment tables --cutoff 3",
        "run no_such_job tables",
    ],
)
def test_rejects_invalid_cli_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
