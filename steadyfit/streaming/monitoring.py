"""Streaming jobs that monitor incoming points against each set's active line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyfit.functions.lines import capped_loss, is_inlier, residual, signed_residual
from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import all_finite
from steadyfit.operators.lookup import Lookup
from steadyfit.settings import CUTOFF
from steadyfit.sources.commits import CommitTable, UpsertTable
from steadyfit.sources.tables import SCHEMAS, SET_KEYS, read_point_stream
from steadyfit.sources.workspace import resolve_output_dir
from steadyfit.streaming import feeds

BURST_GAP = "10 minutes"
MIN_BURST_SIZE = 3

_ALERTS_SCHEMA = (
    "point_id BIGINT, set_id BIGINT, sensor_id BIGINT, observed_at TIMESTAMP_NTZ,"
    " signed_residual DOUBLE"
)
_HOURLY_STATS_SCHEMA = (
    "set_id BIGINT, hour_start TIMESTAMP_NTZ, n_points BIGINT, n_inliers BIGINT, total_loss DOUBLE,"
    " mean_loss DOUBLE, needs_refit BOOLEAN"
)
_BURSTS_SCHEMA = (
    "set_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, n_outliers BIGINT,"
    " max_residual DOUBLE"
)


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Emit one alert per incoming point whose residual from the active line is at least `cutoff`.

    Alerts are appended to the `alerts` table. Late-arriving points also trigger alerts.
    """
    out_dir = resolve_output_dir(spark, "alerts", out_dir)
    alerts_table = CommitTable(spark, f"{out_dir}/alerts", _ALERTS_SCHEMA)
    outliers = _select_outliers(read_point_stream(spark, data_dir), data_dir, cutoff)
    outliers = outliers.select(*alerts_table.schema.names, "received_at")
    feeds.process_available_batches(
        outliers, feeds.SeenPoints(out_dir).only_new(alerts_table.append), out_dir
    )
    return alerts_table.read()


def stream_hourly_fit_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
    min_points: int = 10,
) -> DataFrame:
    """Upsert hourly fit quality metrics for each set's active line into the `hours` table.

    An hour is flagged `needs_refit` if it has at least `min_points` points and fewer than half are
    inliers. Points that arrive late or have no event time go to the `set_aside` table instead.
    """
    out_dir = resolve_output_dir(spark, "hourly-quality", out_dir)
    hourly_table = UpsertTable(
        spark, f"{out_dir}/hours", _HOURLY_STATS_SCHEMA, ["set_id", "hour_start"]
    )
    quarantine_table = CommitTable(
        spark, f"{out_dir}/set_aside", SCHEMAS["sample_points"]
    )
    aggregations = {
        "n_points": "count(*)",
        "n_inliers": F.count_if(is_inlier(cutoff)),
        "total_loss": F.sum(capped_loss(cutoff)),
    }
    derived_columns = {
        "mean_loss": "total_loss / n_points",
        "needs_refit": f"n_points >= {min_points} AND 2 * n_inliers < n_points",
    }

    def in_batch_range(batch_stats: DataFrame) -> Column:
        return F.col("hour_start").between(
            *feeds.time_span(batch_stats, "0 hours", "hour_start")
        )

    def upsert_hourly_stats(batch: DataFrame, batch_id: int) -> None:
        quarantine_table.append(batch.filter(~feeds.is_on_time()), batch_id)
        eligible_points = batch.filter(feeds.is_on_time() & F.col("a").isNotNull())
        batch_stats = eligible_points.groupBy(
            "set_id", F.window("observed_at", "1 hour")
        ).agg(*alias_columns(aggregations))
        batch_stats = batch_stats.withColumn("hour_start", F.col("window.start"))
        totals = feeds.add_stored_sums(
            batch_stats, hourly_table, list(aggregations), in_batch_range
        )
        hourly_table.append(
            totals.select("*", *alias_columns(derived_columns)), batch_id
        )

    points = feeds.with_active_line(
        read_point_stream(spark, data_dir), data_dir, "left"
    )
    feeds.process_available_batches(
        points, feeds.SeenPoints(out_dir).only_new(upsert_hourly_stats), out_dir
    )
    return hourly_table.read().drop("total_loss")


def stream_outlier_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Sessionize outliers into bursts to distinguish disturbances from isolated outliers.

    A gap longer than `BURST_GAP` starts a new burst. Points that arrive late or have no event time
    are dropped. The `bursts` table also retains bursts smaller than `MIN_BURST_SIZE`, because an
    out-of-order outlier can extend one or merge two of them.
    """
    out_dir = resolve_output_dir(spark, "bursts", out_dir)
    bursts_table = UpsertTable(
        spark, f"{out_dir}/bursts", _BURSTS_SCHEMA, ["set_id", "started_at"]
    )

    def upsert_bursts(batch: DataFrame, batch_id: int) -> None:
        partial_bursts = _aggregate_partial_bursts(batch)
        if not bursts_table.exists():
            bursts_table.append(_merge_partial_bursts(partial_bursts), batch_id)
            return
        range_start, range_end = feeds.time_span(batch, BURST_GAP)
        in_batch_range = (F.col("ended_at") >= range_start) & (
            F.col("started_at") <= range_end
        )
        batch_sets = Lookup(batch.select(SET_KEYS).distinct(), SET_KEYS)
        existing = bursts_table.read(
            lambda df: batch_sets.join(df.filter(in_batch_range))
        ).filter("n_outliers > 0")
        merged = _merge_partial_bursts(partial_bursts.unionByName(existing))
        # A burst that now starts earlier has a new key, so soft-delete its old row (n_outliers = 0).
        tombstones = existing.join(merged, bursts_table.keys, "left_anti").withColumn(
            "n_outliers", F.lit(0)
        )
        bursts_table.append(merged.unionByName(tombstones), batch_id)

    on_time_points = read_point_stream(spark, data_dir).filter(feeds.is_on_time())
    outliers = _select_outliers(on_time_points, data_dir, cutoff)
    outliers = outliers.select("point_id", "set_id", "observed_at", "signed_residual")
    seen_points = feeds.SeenPoints(out_dir, "observed_at")
    feeds.process_available_batches(
        outliers, seen_points.only_new(upsert_bursts), out_dir
    )
    return bursts_table.read().filter(f"n_outliers >= {MIN_BURST_SIZE}")


def _select_outliers(points: DataFrame, data_dir: str, cutoff: float) -> DataFrame:
    """Return finite outliers. Filtering first keeps inlier IDs out of the deduplication state."""
    points_with_line = feeds.with_active_line(
        points.filter(all_finite("x", "y")), data_dir
    )
    return points_with_line.filter(residual() >= cutoff).withColumn(
        "signed_residual", signed_residual()
    )


def _aggregate_partial_bursts(outliers: DataFrame) -> DataFrame:
    """Pre-aggregate outliers into tumbling `BURST_GAP` windows, which cannot span two bursts.

    The number of rows to sort per set then grows with elapsed time rather than point count.
    """
    aggregations = {
        "started_at": "min(observed_at)",
        "ended_at": "max(observed_at)",
        "n_outliers": "count(*)",
        "max_residual": "max(abs(signed_residual))",
    }
    windows = outliers.groupBy("set_id", F.window("observed_at", BURST_GAP))
    return windows.agg(*alias_columns(aggregations)).drop("window")


def _merge_partial_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Merge partial bursts that overlap or are at most `BURST_GAP` apart."""
    window_spec = Window.partitionBy("set_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.expr(f"started_at > reached + INTERVAL {BURST_GAP}")
    aggregations = {
        "started_at": "min(started_at)",
        "ended_at": "max(ended_at)",
        "n_outliers": "sum(n_outliers)",
        "max_residual": "max(max_residual)",
    }
    return (
        partial_bursts.withColumn("reached", max_previous_end)
        .withColumn("burst_no", F.count_if(is_new_burst).over(window_spec))
        .groupBy("set_id", "burst_no")
        .agg(*alias_columns(aggregations))
        .drop("burst_no")
    )
