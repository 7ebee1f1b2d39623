"""Tests for reading CSV point files. All file contents, including malformed lines, are synthetic."""

import gzip

import pytest

from steadyfit.plans import point_files
from steadyfit.settings import GROUP_ROWS_KEY, WHOLE_FILE_BYTES_KEY
from steadyfit.sources.csv_points import read_points
from tests.awkward_tables import write_table
from tests.support import DEFAULT_FILE_LISTING_CONF, session_settings, stage_widths

SPLIT_READ_CONF = {
    WHOLE_FILE_BYTES_KEY: "0",
    "spark.sql.files.maxPartitionBytes": "700",
}


@pytest.fixture(params=[{}, SPLIT_READ_CONF], ids=["whole", "in splits"])
def either_way(request, spark):
    with session_settings(spark, request.param):
        yield


def test_skips_only_first_header_row(spark, tmp_path, either_way):
    rows = "".join(f"{i},{-i}\ny,x\n" for i in range(500))
    text = "\N{BYTE ORDER MARK}" + "\n" * 900 + "y,x\n" + rows
    (tmp_path / "long.csv").write_text(text, encoding="utf-8")
    points = read_points(spark, str(tmp_path)).toPandas()
    assert len(points) == 1000 and sorted(-points.x.dropna()) == list(range(500))


def test_resolves_columns_from_each_file_header(spark, tmp_path, either_way):
    (tmp_path / "indexed.csv").write_text(",x,y\r\n7,1,2\r\n")
    (tmp_path / "swapped.csv.gz").write_bytes(gzip.compress(b'note,Y," x"\n"a,b",4,3'))
    (tmp_path / "blank.csv").write_text("\n \n")
    (tmp_path / "empty.csv").touch()
    points = read_points(spark, str(tmp_path)).select("x", "y", "row_index").collect()
    assert sorted(points) == [(1, 2, 7), (3, 4, None)]


def test_reads_mix_of_small_and_large_files(awkward):
    with session_settings(
        awkward.spark, {WHOLE_FILE_BYTES_KEY: "100", GROUP_ROWS_KEY: "60"}
    ):
        awkward.assert_matches_sql(point_files.scan_point_files)


def test_task_count_is_bounded_when_fitting_many_files(spark, tmp_path):
    lines = [
        (f"points-{i}.csv", 0, line_no, text)
        for i in range(600)
        for line_no, text in enumerate(
            ["x,y", f"0,{i}"] if i % 2 else ["y,x", f"{i},0"]
        )
    ]
    write_table(tmp_path / "csv_lines.parquet", "csv_lines", lines)
    with session_settings(spark, DEFAULT_FILE_LISTING_CONF), stage_widths(
        spark
    ) as task_counts:
        fits = point_files.fit_line_accumulate(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
    assert {fit.csv_path: fit.b for fit in fits} == {
        f"points-{i}.csv": i for i in range(600)
    }
    assert len([*tmp_path.glob("out/files/*/*/file=*/part-*")]) == 600
    assert max(task_counts) <= 4 * max(8, spark.sparkContext.defaultParallelism)


def test_restores_archive_to_remote_storage(awkward, monkeypatch):
    monkeypatch.setattr("steadyfit.sources.line_archive.is_mounted", lambda *_: False)
    awkward.assert_matches_sql(point_files.scan_point_files)


def test_parses_small_files_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "short.csv").write_text("x,y\n1,2\n")
    read_points(spark, str(tmp_path)).explain()
    assert "Exchange" not in capsys.readouterr().out
