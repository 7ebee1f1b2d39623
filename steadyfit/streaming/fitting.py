"""Streaming jobs that incrementally update scores and fits as points and files arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.numeric import all_finite
from steadyfit.operators.consensus import best_models
from steadyfit.operators.draws import Search, count_required_draws
from steadyfit.operators.groups import lowest
from steadyfit.operators.lookup import Lookup, lookup_join
from steadyfit.operators.scoring import round_score, score_lines
from steadyfit.settings import CUTOFF, SEED, max_batch_bytes
from steadyfit.sources import csv_points
from steadyfit.sources.commits import CommitTable, UpsertTable
from steadyfit.sources.line_archive import LineArchive
from steadyfit.sources.tables import (
    SET_KEYS,
    read_point_stream,
    read_candidate_lines,
    read_table,
)
from steadyfit.sources.workspace import hadoop_path, resolve_output_dir, store
from steadyfit.streaming import feeds

WINDOW_LENGTH = "6 hours"
WINDOW_STEP = "3 hours"

_SCORES_SCHEMA = "set_id BIGINT, n_points BIGINT, model_id BIGINT, total_score DOUBLE"
_FIT_SCHEMA = "a DOUBLE, b DOUBLE, total_score DOUBLE"
_WINDOW_FITS_SCHEMA = (
    f"set_id BIGINT, window_start TIMESTAMP_NTZ, n_points BIGINT, {_FIT_SCHEMA}"
)
_WINDOW_DAY_AGGREGATES = {
    "first_days": "collect_set(unix_date(date(window_start)))",
    "last_days": f"collect_set(unix_date(date(window_start + INTERVAL {WINDOW_LENGTH})))",
}


def stream_best_candidate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Upsert each candidate line's score into `scores`, and each set's best into `leaders`.

    Scores are additive, so each batch scores only its own points and adds the stored totals. Late
    points are always included, and ties are broken by the lowest `model_id`.
    """
    out_dir = resolve_output_dir(spark, "leaders", out_dir)
    scores = UpsertTable(
        spark, f"{out_dir}/scores", _SCORES_SCHEMA, ["set_id", "model_id"]
    )
    leaders = UpsertTable(spark, f"{out_dir}/leaders", _SCORES_SCHEMA, SET_KEYS)

    def upsert_scores(batch_df: DataFrame, batch_id: int) -> None:
        lines = read_candidate_lines(batch_df.sparkSession, data_dir)
        if batch_id > 0:
            lines = lookup_join(
                lines, batch_df.select(SET_KEYS).distinct(), SET_KEYS, "left_semi"
            )
        batch_scores = score_lines(batch_df, lines, SET_KEYS, cutoff, decimals=None)
        batch_scores = batch_scores.filter("n_rows > 0").withColumnRenamed(
            "n_rows", "n_points"
        )
        totals = feeds.add_stored_sums(
            batch_scores, scores, ["n_points", "total_score"]
        )
        totals = round_score(scores.append(totals, batch_id))
        leaders.append(lowest(totals, SET_KEYS, "total_score", "model_id"), batch_id)

    points = read_point_stream(spark, data_dir).select(
        "point_id", "set_id", "x", "y", "received_at"
    )
    feeds.process_available_batches(
        points, feeds.SeenPoints(out_dir).only_new(upsert_scores), out_dir
    )
    return leaders.read()


def stream_window_fits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit a line to the usable, on-time points per set and sliding window, and upsert into `fits`.

    A window may have too many points for a single state row. Points are therefore stored in the
    `seen` table, partitioned by day, and each batch refits only the windows that it affects.
    """
    out_dir = resolve_output_dir(spark, "window-fits", out_dir)
    search = Search(count_required_draws(0.02), cutoff, seed)
    seen = feeds.SeenPoints(
        out_dir, "observed_at", kept=["set_id", "observed_at", "x", "y"]
    )
    fits = UpsertTable(
        spark, f"{out_dir}/fits", _WINDOW_FITS_SCHEMA, ["set_id", "window_start"]
    )

    def refit_affected_windows(batch_df: DataFrame, batch_id: int) -> None:
        window_points = _assign_sliding_windows(batch_df)
        if batch_id > 0:
            windows = Lookup(
                window_points.select(fits.keys).distinct(),
                fits.keys,
                **_WINDOW_DAY_AGGREGATES,
            )
            days = [
                day for name in _WINDOW_DAY_AGGREGATES for day in windows.measured[name]
            ]
            seen_points = windows.join(
                _assign_sliding_windows(seen.before(batch_id, days, like=batch_df))
            )
            window_points = window_points.unionByName(seen_points)
        models = best_models(window_points, fits.keys, search, unique="point_id")
        fits.append(models.withColumnRenamed("n_rows", "n_points"), batch_id)

    points = read_point_stream(spark, data_dir).filter(
        feeds.is_on_time() & all_finite("x", "y")
    )
    feeds.process_available_batches(
        points.select(seen.columns), seen.only_new(refit_affected_windows), out_dir
    )
    return fits.read()


def _assign_sliding_windows(points: DataFrame) -> DataFrame:
    windowed = points.withColumn(
        "window", F.window("observed_at", WINDOW_LENGTH, WINDOW_STEP)
    )
    return windowed.selectExpr(
        "set_id", "window.start AS window_start", "point_id", "x", "y"
    )


def fit_arriving_files(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    cutoff: float = CUTOFF,
    seed: int = SEED,
    identify: Callable[[DataFrame], DataFrame] | None = None,
    identity: str = "file STRING",
) -> DataFrame:
    """Fit a line to each new point file under `inbox`, append it to `fits`, and return that table.

    Files must appear atomically, e.g. by a rename. A file that cannot be fitted gets a null fit
    rather than failing the stream. Files are keyed by their path, `file`, unless `identify` adds
    the key columns declared in `identity`. In that case a file may have several parts, so the
    producer is responsible for limiting the batch size.
    """
    search = Search(count_required_draws(0.02), cutoff, seed)
    fits = CommitTable(
        spark, f"{out_dir}/fits", f"{identity}, n_rows BIGINT, {_FIT_SCHEMA}"
    )
    keys = fits.schema.names[: fits.schema.names.index("n_rows")]

    def fit_files(text_df: DataFrame, batch_id: int) -> None:
        parsed = csv_points.parse_lines(
            store(csv_points.number_lines(text_df)), csv_points.FILE
        )
        points = store(
            (identify(parsed) if identify else parsed).select(*keys, "x", "y")
        )
        row_counts = points.groupBy(keys).agg(F.expr("count(*) AS n_rows"))
        models = best_models(points, keys, search).drop("n_rows")
        fits.append(row_counts.join(models, keys, "left"), batch_id)

    fs, inbox_path = hadoop_path(spark, inbox)
    if fs.exists(inbox_path):
        batch_bytes = None if identify else max_batch_bytes(spark)
        feeds.process_available_batches(
            csv_points.stream_text(spark, inbox, batch_bytes), fit_files, out_dir
        )
    return fits.read()


def stream_fit_arriving_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Deliver the archived point files to a watched folder, and fit each once as it arrives.

    Returns one row per `csv_path` and `file_no` with at least one data row. A rerun first processes
    any pending deliveries, then delivers the files newly added to the archive.
    """
    out_dir = resolve_output_dir(spark, "arriving-files", out_dir)
    archive = LineArchive(read_table(spark, data_dir, "csv_lines"))
    inbox = f"{out_dir}/inbox"
    key_options = {
        "identify": archive.identify,
        "identity": "csv_path STRING, file_no INT",
    }
    process_inbox = partial(
        fit_arriving_files, spark, inbox, out_dir, cutoff, seed, **key_options
    )
    fits = process_inbox()
    for _ in archive.deliver(inbox, staging=f"{out_dir}/staging", done=fits):
        fits = process_inbox()
    return fits
