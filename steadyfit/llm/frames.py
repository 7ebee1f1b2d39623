"""Shared DataFrame helpers for adding result columns and running Arrow kernels on blocks."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steadyfit import settings
from steadyfit.functions.naming import alias_columns
from steadyfit.llm.kernels.arrays import iter_sorted_groups, slice_by_bytes
from steadyfit.sources.workspace import materialize_and_measure, store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_TASK = 64 << 20
_SIEVE_WORD_BITS = 19

Columns = Mapping[str, Any]


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame with its row count and the metrics collected during the write."""

    rows: DataFrame
    n_rows: int
    measured: Mapping[str, Any]


def stash(rows: DataFrame, estimated_rows: int, **aggregates: str) -> MaterializedFrame:
    """Materialize a narrow DataFrame and compute SQL aggregates. A rough row estimate is enough."""
    materialized, metrics = materialize_and_measure(
        compact_for_write(rows, estimated_rows), store, n_rows="count(*)", **aggregates
    )
    return MaterializedFrame(materialized, metrics["n_rows"], metrics)


def compact_for_write(rows: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition before a write if the shuffle partition count would produce small files."""
    n_files = settings.task_count(rows.sparkSession, estimated_rows)
    return (
        rows.repartition(n_files)
        if n_files < settings.task_count(rows.sparkSession)
        else rows
    )


def null_to_empty(column: str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    temp_name = unique_column_name(rows, "result")
    with_struct = rows.withColumn(temp_name, struct_col)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def with_lookup_fields(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join to `lookup` and add the fields of `build_struct(match)` as columns.

    The match is null for unmatched rows. `keys` maps each join key column in `lookup` to an
    expression over `rows`. The join is null-safe, so null keys match each other.
    """
    match_col = unique_column_name(rows, "found")
    key_col = unique_column_name(rows, "keys")
    # Compute the keys before the join to avoid shuffling text that is only used to derive them.
    keyed = rows.withColumn(key_col, F.struct(*alias_columns(keys)))
    join_conditions = [
        F.col(key_col)[name].eqNullSafe(F.col(match_col)[name]) for name in keys
    ]
    joined = keyed.join(
        lookup.select(F.struct("*").alias(match_col)), join_conditions, "left"
    )
    return with_struct_fields(joined, build_struct(F.col(match_col))).drop(
        match_col, key_col
    )


def split_by_key_filter(
    rows: DataFrame, key: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the single column of `wanted`.

    Only the possible matches need to be shuffled for a join. The filter is a fixed-size broadcast
    bitmap (a single-hash Bloom filter), so its false positive rate grows with the number of keys.
    If there are more keys than bits, every row is returned as a possible match.
    """
    if wanted.count() > 64 << _SIEVE_WORD_BITS:
        return rows, rows.limit(0)

    def hash_to_word_and_bit(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(hashed, 64).cast("int")
        )
        return F.shiftrightunsigned(hashed, 64 - _SIEVE_WORD_BITS), bit

    word, bit = hash_to_word_and_bit(wanted[0])
    bitmap = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    word, bit = hash_to_word_and_bit(key)
    is_set = (bitmap["word"] == word) & (bitmap["bits"].bitwiseAND(bit) != 0)
    candidates, non_matches = (
        rows.join(F.broadcast(bitmap), is_set, how) for how in ("semi", "anti")
    )
    return candidates, non_matches


def apply_text_kernel(
    texts: Column,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    n_bytes: int = 1 << 19,
) -> Column:
    """Apply `kernel` to about `n_bytes` of whole texts at a time and return a struct column."""
    arrow_schema = _arrow_schema(schema)

    @F.arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, n_bytes):
                yield pa.record_batch(
                    kernel(batch[row_slice]), arrow_schema
                ).to_struct_array()
        _release_unused_memory()

    return apply_kernel(texts)


def map_text_batches(
    rows: DataFrame,
    text_col: str,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_bytes: int = 1 << 19,
) -> DataFrame:
    """Map `kernel` over record batches that each hold about `n_bytes` of text in `text_col`."""
    arrow_schema = _arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[text_col], n_bytes):
                yield pa.record_batch(kernel(batch[row_slice]), arrow_schema)
        _release_unused_memory()

    return rows.mapInArrow(apply_kernel, schema)


def per_block(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_tasks: int | None,
    min_batch_bytes: int = 0,
) -> DataFrame:
    """Group rows by `block` and apply `kernel` to each group. Blocks must be bounded in size.

    With `min_batch_bytes`, whole blocks are batched into one call until they reach that size. Pass
    `n_tasks=None` for rows from `dealt_once`, which are already partitioned and sorted.
    """
    arrow_schema = _arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for block in iter_sorted_groups(batches, "block"):
            if buffer and buffered_bytes >= min_batch_bytes:
                yield pa.record_batch(kernel(pa.concat_batches(buffer)), arrow_schema)
                buffer, buffered_bytes = [], 0
            buffer.append(block)
            buffered_bytes += block.get_total_buffer_size()
        if buffer:
            yield pa.record_batch(kernel(pa.concat_batches(buffer)), arrow_schema)
        _release_unused_memory()

    if n_tasks is not None:
        rows = rows.repartition(n_tasks, "block").sortWithinPartitions("block")
    return rows.mapInArrow(apply_kernel, schema)


@contextmanager
def dealt_once(rows: DataFrame, n_tasks: int) -> Iterator[DataFrame]:
    """Partition by `block` and persist to disk, so repeated `per_block` calls share one shuffle.

    Blocks are numbered from 0 and assigned to partitions round-robin, because hash partitioning a
    small number of blocks would cause skew.
    """
    partitioned = rows.repartitionById(
        n_tasks, F.col("block").cast("int")
    ).sortWithinPartitions("block")
    try:
        yield partitioned.persist(StorageLevel.DISK_ONLY)
    finally:
        partitioned.unpersist()


def estimate_num_partitions(spark: SparkSession, n_bytes: int | None) -> int:
    """Return the shuffle partition count, raised if needed to split `n_bytes` into small tasks."""
    return max(settings.task_count(spark), (n_bytes or 0) // _BYTES_PER_TASK)


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    Python workers are reused across tasks, and each allocator would otherwise keep its peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
