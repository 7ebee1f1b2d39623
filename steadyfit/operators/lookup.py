"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from steadyfit import settings
from steadyfit.sources.workspace import materialize, materialize_and_measure

_HOT_KEYS_PER_TASK = 4
_SAMPLED_ROWS_PER_SALT = 64


class Lookup:
    """A materialized lookup table that uses a broadcast join if small enough, else a salted join.

    Extra SQL `aggregates` are computed in the same pass as its size and stored in `measured`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], **aggregates: str):
        self.keys = list(keys)
        self.rows, self.measured = materialize_and_measure(
            rows, n_rows="count(*)", n_bytes=_table_size_sql(rows), **aggregates
        )
        self.n_rows: int = self.measured["n_rows"]
        broadcast_threshold = settings.max_broadcast_bytes(rows.sparkSession)
        self.fits_broadcast: bool = self.measured["n_bytes"] <= broadcast_threshold

    def by(self, keys: Sequence[str]) -> Self:
        """Return a copy of this lookup with different join keys."""
        rekeyed = copy(self)
        rekeyed.keys = list(keys)
        return rekeyed

    def join(
        self, large_df: DataFrame, how: str = "inner", like: DataFrame | None = None
    ) -> DataFrame:
        """Join `large_df` to this table. Supports `inner`, `left`, `left_semi` and `left_anti`.

        Hot keys cannot be counted on a stream, so pass a representative batch DataFrame as `like`.
        """
        if self.fits_broadcast:
            return large_df.join(F.broadcast(self.rows), self.keys, how)
        hot_keys = F.broadcast(
            _find_hot_keys(large_df if like is None else like, self.keys)
        )
        n_salts = F.expr("coalesce(n_salts, 1)")
        # Hash the partition ID too, to spread duplicate rows. The salt does not affect the result.
        row_hash = F.xxhash64(*large_df.columns, F.spark_partition_id())
        # Null join keys never match, so those rows can go to any partition.
        has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in self.keys))
        salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_salts))
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        left, right = (
            df.join(hot_keys, self.keys, "left")
            .withColumn("salt", salt_expr)
            .drop("n_salts")
            for df, salt_expr in ((large_df, salt), (self.rows, all_salts))
        )
        return left.join(right.hint("merge"), [*self.keys, "salt"], how).drop("salt")


def lookup_join(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `large_df` to `lookup_df` through a single-use `Lookup`."""
    return Lookup(lookup_df, keys).join(large_df, how)


def _table_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that estimates the byte size of the rows in a hash table."""
    sizes = (
        _value_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return f"coalesce(sum({' + '.join(['32L', *sizes])}), 0)"


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the byte size of any value, including nested data."""

    def array_size_sql(array: str, element_type: DataType) -> str:
        total = f"aggregate({array}, 16L, (total, item) -> total + {_value_size_sql('item', element_type)})"
        return f"coalesce({total}, 8)"

    if isinstance(data_type, ArrayType):
        return array_size_sql(value, data_type.elementType)
    if isinstance(data_type, MapType):
        keys = f"map_keys({value})"
        values = f"map_values({value})"
        return f"{array_size_sql(keys, data_type.keyType)} + {array_size_sql(values, data_type.valueType)}"
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, StringType | BinaryType | VariantType | UserDefinedType):
        return f"8 + coalesce(octet_length(string({value})), 0)"
    return "8"


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys and their salt counts. All other keys are joined unsalted.

    Uses a sample, since missing a hot key affects performance but not correctness. The result is
    capped at a few keys per task, so any other key holds only a fraction of one task's rows.
    """
    spark = rows.sparkSession
    max_group_rows = settings.max_group_rows(spark)
    n_tasks = settings.task_count(spark)
    samples_per_salt = min(max_group_rows, _SAMPLED_ROWS_PER_SALT)
    return materialize(
        rows.select(keys)
        .sample(samples_per_salt / max_group_rows)
        .groupBy(keys)
        .count()
        .filter(f"count > {samples_per_salt}")
        .orderBy(F.desc("count"))
        .limit(_HOT_KEYS_PER_TASK * n_tasks)
        .select(
            *keys,
            F.expr(f"least(ceil(count / {samples_per_salt}), {n_tasks}) AS n_salts"),
        )
    )
