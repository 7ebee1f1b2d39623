"""Running aggregates, row numbers and ranks within groups of any size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steadyfit.functions.naming import alias_columns
from steadyfit.operators.groups import Groups
from steadyfit.operators.lookup import lookup_join
from steadyfit.sources.workspace import store


class WindowAggregate(NamedTuple):
    """A window aggregate up to the current row, or over the entire group if `whole` is set.

    `merge` combines one range partition's result with any carryover from other partitions.
    """

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    whole: bool = False

    def over_group(self) -> Self:
        """Return a copy whose window frame covers the entire group."""
        return self._replace(whole=True)


def running_sum(value: Column) -> WindowAggregate:
    """Define a running sum of non-null integers."""
    return WindowAggregate(
        value,
        F.sum,
        lambda subtotal, carryover: subtotal + F.coalesce(carryover, F.lit(0)),
    )


def group_sum(value: Column) -> WindowAggregate:
    """Define a sum of non-null integers over the entire group."""
    return running_sum(value).over_group()


def running_min(value: Column) -> WindowAggregate:
    """Define a running minimum."""
    return WindowAggregate(value, F.min, F.least)


def running_max(value: Column) -> WindowAggregate:
    """Define a running maximum."""
    return WindowAggregate(value, F.max, F.greatest)


def with_totals(
    groups: Groups, order: Sequence[str], **totals: WindowAggregate
) -> DataFrame:
    """Add one column per window aggregate, evaluated in the given order within each group.

    Large groups are range-partitioned on `order`. Each partition is aggregated in its own window,
    then merged with the subtotals of the other partitions.
    """
    keys = groups.keys
    if not groups.is_large:
        return _with_window_aggregates(groups.rows, keys, order, totals)
    partitioned = store(_range_partition(groups, order))
    range_keys = [*keys, "range_no"]
    by_range = partitioned.repartitionById(groups.census.n_tasks, "range_no")
    local_totals = _with_window_aggregates(by_range, range_keys, order, totals)
    merged_columns = {
        name: spec.merge(F.col(name), F.col(f"carried_{name}"))
        for name, spec in totals.items()
    }
    carryover = F.broadcast(_compute_range_carryover(partitioned, keys, totals))
    result = local_totals.join(carryover, range_keys, "left").withColumns(
        merged_columns
    )
    return result.select(*groups.rows.columns, *totals)


def with_position(
    groups: Groups,
    order: Sequence[str],
    position: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group, and the group's row count if `size` is given.

    Large groups are numbered within sorted range partitions, then shifted by a per-range offset.
    """
    keys = groups.keys
    size_columns = [size] if size else []
    if not groups.is_large:
        totals = {position: running_sum(F.lit(1))} | {
            name: group_sum(F.lit(1)) for name in size_columns
        }
        return with_totals(groups, order, **totals).withColumn(
            position, F.col(position) - 1
        )
    partitioned = _range_partition(groups, order).sortWithinPartitions(*keys, *order)
    partitioned = store(
        partitioned.withColumn("serial", F.monotonically_increasing_id())
    )
    range_aggs = {"first_serial": "min(serial)", "n_in_range": "count(*)"}
    range_stats = partitioned.groupBy(*keys, "range_no").agg(*alias_columns(range_aggs))
    n_in_range = F.col("n_in_range")
    totals = {"reached": running_sum(n_in_range)} | {
        name: group_sum(n_in_range) for name in size_columns
    }
    offsets = _with_window_aggregates(
        range_stats, keys, ["range_no"], totals
    ).selectExpr(
        *keys,
        "range_no",
        "reached - n_in_range - first_serial AS offset",
        *size_columns,
    )
    with_offsets = lookup_join(partitioned, offsets, [*keys, "range_no"])
    return with_offsets.selectExpr(
        *groups.rows.columns, f"serial + offset AS {position}", *size_columns
    )


def _range_partition(groups: Groups, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add a `range_no` that increases with the sort order.

    Persist the result before reusing it: range bounds are sampled and change on recomputation.
    Using the source partition ID as the last sort key lets a long run of ties span several ranges.
    """
    return (
        groups.rows.withColumn("range_no", F.spark_partition_id())
        .repartitionByRange(groups.census.n_tasks, *groups.keys, *order, "range_no")
        .withColumn("range_no", F.spark_partition_id())
    )


def with_rank(groups: Groups, value: str, rank_col: str) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a lower value."""
    keys = groups.keys
    if not groups.is_large:
        window = Window.partitionBy(*keys).orderBy(value)
        return groups.rows.withColumn(rank_col, F.rank().over(window).cast("bigint"))
    df = groups.pinned().rows
    value_counts = groups.holding(df.groupBy(*keys, value).count())
    ranks = with_totals(value_counts, [value], reached=running_sum(F.col("count")))
    ranks = ranks.selectExpr(*keys, value, f"reached - count + 1 AS {rank_col}")
    return lookup_join(df, ranks, [*keys, value])


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                full_window if spec.whole else running_window
            )
            for name, spec in totals.items()
        }
    )


def _compute_range_carryover(
    partitioned: DataFrame, keys: list[str], totals: dict[str, WindowAggregate]
) -> DataFrame:
    """Compute the carryover into each range partition from the same group's other partitions.

    Only a partition's first and last groups can extend beyond it, giving at most two rows per task.
    """
    subtotals = partitioned.groupBy(*keys, "range_no").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = group_window.orderBy(F.desc("range_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    columns = [F.count("*").over(group_window).alias("n_ranges")]
    for name, spec in totals.items():
        carryover = spec.aggregate(name).over(preceding_window)
        if spec.whole:
            following_total = spec.aggregate(name).over(following_window)
            carryover = F.coalesce(
                spec.merge(carryover, following_total), following_total
            )
        columns.append(carryover.alias(f"carried_{name}"))
    return (
        subtotals.select(*keys, "range_no", *columns)
        .filter("n_ranges > 1")
        .drop("n_ranges")
    )
