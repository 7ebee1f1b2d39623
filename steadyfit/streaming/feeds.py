"""Shared streaming helpers for late data, deduplication and query execution."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit.operators.lookup import Lookup
from steadyfit.sources.commits import UpsertTable
from steadyfit.sources.tables import SET_KEYS, read_active_lines, read_set_points
from steadyfit.sources.workspace import (
    hadoop_path,
    materialize_and_measure,
    scratch_scope,
    store,
)

BatchHandler = Callable[[DataFrame, int], None]

MAX_DELAY = "1 hour"


def is_on_time() -> Column:
    """Return whether a point has an event time and was received within `MAX_DELAY` of it.

    Lateness is computed per row. A watermark would depend on batch boundaries and file order.
    """
    return F.expr(f"coalesce(received_at <= observed_at + INTERVAL {MAX_DELAY}, false)")


class SeenPoints:
    """A stream's deduplication state, stored in the `seen` table and partitioned by day.

    Duplicates of a point are identical rows, so they share the date of their `time` column, which
    must not be null. A batch therefore reads only the partitions for its own dates, and duplicates
    are dropped however late they arrive. The `kept` columns are stored alongside `point_id`.
    """

    def __init__(
        self, out_dir: str, time: str = "received_at", kept: Sequence[str] = ()
    ):
        self.path = f"{out_dir}/seen"
        self.columns = ["point_id", *kept]
        self.day = f"unix_date(date({time}))"

    def only_new(self, handler: BatchHandler) -> BatchHandler:
        """Wrap `handler` to deduplicate points across batches and skip batches with no new ones."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            deduplicated = batch_df.dropDuplicates(["point_id"])
            points, metrics = materialize_and_measure(
                deduplicated, store, n_rows="count(*)", days=f"collect_set({self.day})"
            )
            if batch_id > 0:
                seen_points = self.before(batch_id, metrics["days"], like=points)
                new_points = points.join(seen_points, "point_id", "left_anti")
                points, metrics = materialize_and_measure(
                    new_points, store, n_rows="count(*)"
                )
            if metrics["n_rows"]:
                self._record(points, batch_id)
                handler(points, batch_id)

        return process_batch

    def before(self, batch_id: int, days: Sequence[int], like: DataFrame) -> DataFrame:
        """Read the points that earlier batches recorded for `days`. Replays leave duplicates."""
        spark = like.sparkSession
        empty_df = like.select(self.columns).limit(0)
        partitions = (
            hadoop_path(spark, f"{self.path}/day={day}") for day in sorted(set(days))
        )
        folders = [folder.toString() for fs, folder in partitions if fs.exists(folder)]
        if not folders:
            return empty_df
        reader = spark.read.schema(empty_df.selectExpr("*", "0L AS batch_id").schema)
        return (
            reader.parquet(*folders).filter(f"batch_id < {batch_id}").drop("batch_id")
        )

    def _record(self, points: DataFrame, batch_id: int) -> None:
        rows = points.selectExpr(
            *self.columns, f"{batch_id}L AS batch_id", f"{self.day} AS day"
        )
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(
            self.path, mode="append"
        )


def with_active_line(points: DataFrame, data_dir: str, how: str = "inner") -> DataFrame:
    """Join incoming points to their set's `a` and `b` as of the start of the run."""
    spark = points.sparkSession
    lines = Lookup(read_active_lines(spark, data_dir), SET_KEYS)
    return lines.join(points, how, like=read_set_points(spark, data_dir))


def process_available_batches(
    stream: DataFrame, handler: BatchHandler, out_dir: str
) -> None:
    """Call `handler` on every available micro-batch, checkpointing progress under `out_dir`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/progress")
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def time_span(
    rows: DataFrame, margin: str, time: str = "observed_at"
) -> tuple[Column, Column]:
    """Return the min and max of `time`, widened by `margin`, as literals for data skipping."""
    bounds = (
        f"string({agg}({time}) {sign} INTERVAL {margin})"
        for agg, sign in (("min", "-"), ("max", "+"))
    )
    start, end = (
        F.lit(bound).cast("timestamp_ntz") for bound in rows.selectExpr(*bounds).first()
    )
    return start, end


def add_stored_sums(
    batch_sums: DataFrame,
    table: UpsertTable,
    sum_cols: Sequence[str],
    build_predicate: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """Add the table's stored totals to the batch's `sum_cols` for each key in the batch.

    `build_predicate` takes the batch sums and returns a key predicate for data skipping, which
    every row in the batch must satisfy. It is not called while the table has no files.
    """
    if not table.exists():
        return batch_sums.select(*table.keys, *sum_cols)
    deltas = Lookup(batch_sums.select(*table.keys, *sum_cols), table.keys)
    predicate = build_predicate(deltas.rows) if build_predicate else F.lit(True)

    def filter_affected_keys(rows: DataFrame) -> DataFrame:
        return deltas.join(rows.filter(predicate), "left_semi")

    combined = deltas.rows.unionByName(
        table.read(filter_affected_keys).select(deltas.rows.columns)
    )
    return combined.groupBy(table.keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
