"""High-level API for scripts and notebooks that need results as plain Python values."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import TypedDict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.lines import capped_loss
from steadyfit.functions.numeric import all_finite
from steadyfit.operators.charts import draw_charts
from steadyfit.operators.consensus import first_best_draw
from steadyfit.operators.draws import Search
from steadyfit.operators.groups import (
    GLOBAL_GROUP_KEYS,
    with_global_group_key,
    apply_by_group_size,
)
from steadyfit.operators.line_fit import (
    DEFAULT_RULES,
    FitRules,
    as_points,
    draw_pairs,
    fit_line,
)
from steadyfit.operators.synthetic import (
    SPEC_DEFAULTS,
    validate_specs,
    generate_points,
    with_slope,
)
from steadyfit.settings import (
    CUTOFF,
    ITERATIONS,
    PREVIEW_PAIRS,
    SEED,
    validate_fit_settings,
)
from steadyfit.sources.commits import CommitFolder
from steadyfit.sources.csv_points import read_points, write_points

_log = logging.getLogger(__name__)

# Points with `x` and `y` fields, as a DataFrame or a small in-memory collection.
Samples = DataFrame | Iterable[Mapping[str, float]]


class Line(TypedDict):
    """The line `y = a*x + b`."""

    a: float
    b: float


class Fit(TypedDict):
    """A fitted line and its sum of capped residuals."""

    model: Line
    score: float


def load_points(spark: SparkSession, path: str) -> DataFrame:
    """Load `x` and `y` from Parquet if the path ends in `.parquet`, otherwise from CSV.

    For a job's export directory, only the latest committed export is read.
    """
    if _is_parquet(path):
        return as_points(spark.read.parquet(path))
    exports = (
        []
        if path.endswith((".csv", "*"))
        else CommitFolder(spark, path).current_folders()
    )
    return read_points(spark, exports[-1] if exports else path).select("x", "y")


@contextmanager
def loaded_points(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Load points for a multi-pass fit, caching CSV input until exit so it is parsed only once."""
    points = load_points(spark, path)
    try:
        yield points if _is_parquet(path) else points.persist()
    finally:
        points.unpersist()


def preview_pairs(
    points: DataFrame, iterations: int = ITERATIONS, seed: int = SEED
) -> list[Row]:
    """Return the first few point pairs that `fit_line` samples."""
    pairs = draw_pairs(
        points, keys=(), iterations=min(iterations, PREVIEW_PAIRS), seed=seed
    )
    return sorted(pairs.select("slot", "x1", "y1", "x2", "y2").collect())


def fit_file(
    spark: SparkSession,
    path: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
    rules: FitRules = DEFAULT_RULES,
) -> Fit | None:
    """Fit a line to the points at `path`, or return None if there are no valid points."""
    validate_fit_settings(iterations, cutoff)
    with loaded_points(spark, path) as points:
        best_fit = fit_line(points, iterations, cutoff, seed=seed, rules=rules).first()
    if best_fit:
        _log.info(
            "Tried %d lines, %d of them different",
            best_fit.n_drawn,
            best_fit.n_distinct,
        )
    return _row_to_fit(best_fit)


def fit_samples(
    spark: SparkSession,
    samples: Samples,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> Fit | None:
    """The best line through pairs drawn with replacement, or None without two different x."""
    search = Search(iterations, cutoff, seed)
    return _row_to_fit(
        first_best_draw(_to_dataframe(spark, samples), keys=(), search=search).first()
    )


def score_samples(
    spark: SparkSession, samples: Samples, line: Line, cutoff: float = CUTOFF
) -> float:
    """Return the sum of capped residuals for the given line."""
    points = _to_dataframe(spark, samples).withColumns(_to_literal_columns(line))
    return points.agg(F.sum(capped_loss(cutoff))).first()[0] or 0.0


def generate_samples(
    spark: SparkSession,
    n_samples: int = SPEC_DEFAULTS["n_samples"],
    n_outliers: int = SPEC_DEFAULTS["n_outliers"],
    b: float = SPEC_DEFAULTS["b"],
    out_dir: str | None = None,
    seed: int = SEED,
) -> tuple[DataFrame, Line]:
    """Generate noisy points with outliers around a line with a random slope.

    Return the points and the line. If `out_dir` is set, also write the points there, with the line
    parameters encoded in the file name.
    """
    spec_data = {
        "spec_id": [0],
        "n_samples": [n_samples],
        "n_outliers": [n_outliers],
        "b": [float(b)],
    }
    specs = validate_specs(spark.createDataFrame(pa.table(spec_data)))
    spec = with_slope(specs, seed).first()
    if spec.problem:
        raise ValueError(spec.problem)
    points = generate_points(specs, seed).select("row_index", "x", "y", "is_outlier")
    if out_dir is not None:
        write_points(points, f"{out_dir}/{spec.file_name}")
    return points, Line(a=spec.a, b=spec.b)


def draw_chart(points: DataFrame, line: Line) -> str | None:
    """Render the line over any number of points as SVG, or return None if no point is valid."""
    valid_points = with_global_group_key(as_points(points).filter(all_finite("x", "y")))
    lines = with_global_group_key(points.sparkSession.range(1)).withColumns(
        _to_literal_columns(line)
    )
    chart = apply_by_group_size(
        valid_points, GLOBAL_GROUP_KEYS, lambda groups: draw_charts(groups, lines)
    ).first()
    return chart.svg if chart else None


def _to_dataframe(spark: SparkSession, samples: Samples) -> DataFrame:
    if isinstance(samples, DataFrame):
        return as_points(samples)
    schema = pa.schema({"x": pa.float64(), "y": pa.float64()})
    return spark.createDataFrame(pa.Table.from_pylist(list(samples), schema))


def _to_literal_columns(line: Line) -> dict[str, Column]:
    return {name: F.lit(float(line[name])) for name in ("a", "b")}


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _row_to_fit(row: Row | None) -> Fit | None:
    return Fit(model=Line(a=row.a, b=row.b), score=row.total_score) if row else None
