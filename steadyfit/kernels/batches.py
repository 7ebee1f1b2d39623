"""Adapters for running kernels (functions over NumPy arrays) on Arrow batches.

A kernel receives one packed row as a dict. Each list of structs, such as a block of points, is
converted to one array per field, with null doubles as NaN. The kernel yields dicts of result
columns, which are either equal-length arrays or scalars that are broadcast to that length.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa

Fields = dict[str, np.ndarray]
Kernel = Callable[[dict[str, Any]], Iterable[dict[str, Any]]]

# NumPy copies broadcast operands whose rows are shorter than its buffer, which halves throughput.
_UFUNC_BUFFER = 128

_RESULT_ROWS = 1 << 17


def run_kernel(
    batches: Iterable[pa.RecordBatch],
    kernel: Kernel,
    keys: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Apply `kernel` to each packed row and prepend the row's key columns to the results."""
    for batch in batches:
        input_cols = [name for name in batch.schema.names if name not in keys]
        output_cols, buffer, n_buffered_rows = schema.names, [], 0
        for row_index, values in enumerate(
            zip(*(_iter_column_values(batch[name]) for name in input_cols))
        ):
            with np.errstate(all="ignore"):
                np.setbufsize(_UFUNC_BUFFER)
                for result in kernel(dict(zip(input_cols, values))):
                    columns = [result[name] for name in output_cols]
                    buffer.append((row_index, np.broadcast(*columns).size, columns))
                    n_buffered_rows += buffer[-1][1]
            if n_buffered_rows >= _RESULT_ROWS:
                yield _to_record_batch(batch.select(keys), buffer, schema)
                buffer, n_buffered_rows = [], 0
        if buffer:
            yield _to_record_batch(batch.select(keys), buffer, schema)


def _to_record_batch(
    keys: pa.RecordBatch, buffer: list[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch from `(row_index, length, columns)` tuples, prepending the input rows' keys."""
    row_indices, lengths, results = zip(*buffer)
    columns = keys.take(np.repeat(row_indices, lengths)).columns
    for field, chunks in zip(schema, zip(*results)):
        values = (
            np.concatenate(chunks) if np.ndim(chunks[0]) else np.repeat(chunks, lengths)
        )
        columns.append(pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(columns, [*keys.schema.names, *schema.names])


def _iter_column_values(column: pa.Array) -> Iterator[Any]:
    if not pa.types.is_list(column.type):
        yield from column.to_pylist()
        return
    names = [field.name for field in column.type.value_type]
    arrays = [
        array.to_numpy(zero_copy_only=False) for array in column.flatten().flatten()
    ]
    end_offsets = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
    for start, end in pairwise([0, *end_offsets]):
        yield {name: array[start:end] for name, array in zip(names, arrays)}


def run_in_place(
    batches: Iterable[pa.RecordBatch],
    run: Callable[[list[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    models: pa.Table,
    keys: Sequence[str],
    block_rows: int,
    keep_all: bool,
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's points into blocks, map-side join `models` on `keys`, and apply `run`.

    Blocks with no matching models are skipped unless `keep_all` is set.
    """
    model_keys, model_lists = _group_rows_by_key(models, keys)
    index_by_key = {
        tuple(key.values()): i for i, key in enumerate(model_keys.to_pylist())
    }
    for table in _coalesce_batches(batches, block_rows):
        block_keys, points = _group_rows_by_key(table, keys)
        model_indices = [
            index_by_key.get(tuple(key.values())) for key in block_keys.to_pylist()
        ]
        matched_models = model_lists.take(pa.array(model_indices, pa.int64()))
        tiles = block_keys.append_column("points", points).append_column(
            "models", matched_models
        )
        yield from run((tiles if keep_all else tiles.drop_null()).to_batches())


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `min_rows` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _group_rows_by_key(
    table: pa.Table, keys: Sequence[str]
) -> tuple[pa.Table, pa.ListArray]:
    """Return the distinct keys and each group's non-key columns as a list of structs."""
    value_cols = [name for name in table.schema.names if name not in keys]
    grouped = table.group_by(keys, use_threads=False).aggregate(
        [(name, "list") for name in value_cols]
    )
    list_arrays = [grouped[f"{name}_list"].combine_chunks() for name in value_cols]
    structs = pa.StructArray.from_arrays(
        [column.values for column in list_arrays], value_cols
    )
    return grouped.select(keys), pa.ListArray.from_arrays(
        list_arrays[0].offsets, structs
    )


def stack_fields(fields: Fields, names: Sequence[str]) -> np.ndarray:
    """Stack the named fields into a matrix with one row per field."""
    return np.array([fields[name] for name in names], dtype=float)


def select_rows(fields: Fields, indexer: np.ndarray) -> Fields:
    """Select rows by boolean mask or integer indices."""
    return {name: values[indexer] for name, values in fields.items()}


def usable(points: Fields, coordinates: Sequence[str]) -> Fields:
    """Return the points whose coordinates are all finite."""
    return select_rows(
        points, np.isfinite(stack_fields(points, coordinates)).all(axis=0)
    )


def sort_valid_points(points: Fields, coordinates: Sequence[str]) -> Fields:
    """Return the valid points, sorted so the result does not depend on input order."""
    points = usable(points, coordinates)
    sort_keys = [*coordinates, *(name for name in points if name not in coordinates)]
    return select_rows(
        points, np.lexsort([points[name] for name in reversed(sort_keys)])
    )


def row_count(points: Fields) -> int:
    """Count the points, weighted by `copies` if present."""
    return points["copies"].sum() if "copies" in points else len(points["x"])
