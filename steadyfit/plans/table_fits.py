"""Jobs that fit a single line to a whole table."""

from pyspark.sql import DataFrame, SparkSession

from steadyfit.operators.consensus import first_best_draw
from steadyfit.operators.draws import Search
from steadyfit.operators.line_fit import FitRules, as_points, fit_line, fit_with_segment
from steadyfit.settings import CUTOFF, ITERATIONS, SEED
from steadyfit.sources.tables import read_table
from steadyfit.sources.workspace import store


def fit_and_plot_whole_table(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit one line to the measured points across all sets and return the segment to plot.

    Returns one row, including the point pair that defines the line, or no rows if no point is
    usable. The `steadyfit fit` command does the same for any table or file and reports the elapsed
    time.
    """
    fit = fit_with_segment(
        read_table(spark, data_dir, "sample_points"), iterations, cutoff, seed
    )
    best_fit_columns = ["point_id_1", "point_id_2", "a", "b", "total_score"]
    return fit.select(
        "n_rows", "n_drawn", *best_fit_columns, "x_min", "y_at_min", "x_max", "y_at_max"
    )


def fit_whole_table_with_replacement(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit one line to all measured points from pairs drawn with replacement."""
    points = read_table(spark, data_dir, "sample_points")
    fit = first_best_draw(points, keys=(), search=Search(iterations, cutoff, seed))
    return fit.select(
        "n_rows", "slot", "point_id_1", "point_id_2", "a", "b", "total_score"
    )


def document_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to a point: x is its space-separated word count, y its character count."""
    word_count_expr = (
        "octet_length(text) - octet_length(replace(text, ' ', '')) + 1 AS n_words"
    )
    documents = read_table(spark, data_dir, "documents")
    document_lengths = documents.selectExpr(
        "doc_id AS point_id", word_count_expr, "n_chars"
    )
    return as_points(document_lengths, x="n_words", y="n_chars")


def fit_document_length(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ITERATIONS,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the number of characters per additional word in a document, ignoring outliers.

    The text is scanned once, and the fit uses only each document's word and character counts.
    """
    points = store(document_points(spark, data_dir).drop("point_id"))
    fit = fit_line(
        points, iterations, cutoff, seed=seed, rules=FitRules(count_inliers=True)
    )
    return fit.select("n_rows", "n_drawn", "a", "b", "total_score", "n_inliers")
