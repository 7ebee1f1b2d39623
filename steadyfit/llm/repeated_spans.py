"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of `window` bytes within one text. Each has an *anchor*, a short substring
determined only by the window's bytes, so identical windows have the same anchor.

1. Count anchors across the corpus. A window whose anchor occurs once is unique.
2. Assign the remaining windows to a block keyed by one location of their anchor. This co-locates
   the windows of a duplicated passage, so its bytes are shuffled once rather than once per window.
3. Pack blocks into shards, and use each shard's suffix array to find identical windows.

A hot anchor is split across several blocks. Their shards emit one occurrence of each distinct
window, and the same steps are repeated on that output until no anchor is split.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit.functions.naming import alias_columns
from steadyfit.llm.frames import (
    MaterializedFrame,
    compact_for_write,
    let,
    null_to_empty,
    per_block,
    map_text_batches,
    split_by_key_filter,
    stash,
    estimate_num_partitions,
    with_struct_fields,
    with_lookup_fields,
)
from steadyfit.llm.kernels import windows
from steadyfit.operators.groups import union_by_name
from steadyfit.sources.workspace import (
    materialize_and_measure,
    store,
    store_and_clean_up,
)

WINDOW = 200

_ANCHOR_GROWTH = 12
_PIECE_WINDOWS = 1 << 17
_PLACE_BYTES = 4096
_SHARD_BYTES = 2 << 20


def mark_repeats(
    docs: DataFrame, window: int = WINDOW, block_copies: int = 256
) -> DataFrame:
    """Mark the UTF-8 byte ranges covered by windows that occur more than once in the corpus.

    Adds `spans`, the maximal marked ranges as `start` and exclusive `stop`, and `kept_bytes`, the
    remaining text. All occurrences are marked, including overlapping ones and those within a single
    text. Null texts and texts shorter than the window have no spans. Each row is a document, so
    duplicate rows count as repeats; the integer `doc_id` may be null. `block_copies` is the target
    number of occurrences of an anchor per block and does not affect the result.
    """

    def build_span_fields(spans: Column) -> Column:
        return F.struct(
            spans.alias("spans"),
            _text_outside_spans(spans).cast("binary").alias("kept_bytes"),
        )

    return _with_span_columns(docs, window, block_copies, build_span_fields)


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW, block_copies: int = 256
) -> DataFrame:
    """Remove the spans found by `mark_repeats` from each document's `text`.

    Partially covered characters are removed entirely to keep the UTF-8 valid. Nulls are preserved.
    """

    def remove_spans(spans: Column) -> Column:
        text = F.when(
            F.size(spans) > 0, _text_outside_spans(spans, whole_characters=True)
        )
        return F.struct(F.coalesce(text, F.col("text")).alias("text"))

    return _with_span_columns(docs, window, block_copies, remove_spans)


def _with_span_columns(
    docs: DataFrame,
    window: int,
    block_copies: int,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Add the struct fields that `build_fields` derives from each document's repeated spans."""
    if window < 1 or block_copies < 4:
        raise ValueError("window must be at least 1, and block_copies at least 4")
    keys = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "content": F.xxhash64(null_to_empty("text")),
    }
    # Split long texts into overlapping chunks so that each window falls in exactly one chunk.
    offsets_sql = (
        f"sequence(0L, greatest(length(data) - {window}, 0), {_PIECE_WINDOWS})"
    )
    chunk_sql = f"substring(data, int(first) + 1, {_PIECE_WINDOWS + window - 1})"
    chunks = (
        docs.select(
            *alias_columns(keys), null_to_empty("text").cast("binary").alias("data")
        )
        .selectExpr("*", f"explode({offsets_sql}) AS first")
        .selectExpr(*keys, "first", f"{chunk_sql} AS data")
    )
    spans = store_and_clean_up(
        docs.sparkSession, lambda: _find_spans(chunks, window, block_copies)
    )
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    candidates, unmatched = split_by_key_filter(
        docs, keys["content"], spans.select("content")
    )
    candidates = with_lookup_fields(
        candidates,
        spans,
        keys,
        lambda row: build_fields(F.coalesce(row["spans"], empty_spans)),
    )
    return candidates.union(with_struct_fields(unmatched, build_fields(empty_spans)))


def _find_spans(chunks: DataFrame, window: int, block_copies: int) -> DataFrame:
    """Return `spans` for each document with repeats, given its chunks at byte offset `first`."""
    passes: list[MaterializedFrame] = []
    while not passes or passes[-1].measured["n_open"]:
        passes.append(_run_search_pass(chunks, window, block_copies, len(passes)))
        chunks = passes[-1].rows.filter("data IS NOT NULL").drop("stop")
    boundaries = (
        union_by_name(result.rows.filter("data IS NULL") for result in passes)
        .groupBy("doc_id", "content")
        .agg(F.collect_set(F.struct("first", "stop")).alias("runs"))
        .withColumn("starts", F.expr("sort_array(runs.first)"))
        .withColumn(
            "stops",
            F.expr(f"sort_array(transform(runs.stop, at -> at + {window - 1}))"),
        )
    )
    # Merge intervals: with starts and stops sorted separately, a gap occurs exactly where a start
    # exceeds the previous stop.
    starts_sql = "filter(starts, (start, i) -> i = 0 OR start > stops[i - 1])"
    stops_sql = (
        "filter(stops, (stop, i) -> i = size(stops) - 1 OR stop < starts[i + 1])"
    )
    spans_sql = f"zip_with({starts_sql}, {stops_sql}, (a, b) -> named_struct('start', a, 'stop', b))"
    spans_by_doc = boundaries.selectExpr("doc_id", "content", f"{spans_sql} AS spans")
    return compact_for_write(spans_by_doc, passes[0].n_rows)


def _run_search_pass(
    chunks: DataFrame, window: int, block_copies: int, level: int
) -> MaterializedFrame:
    """Run the three search steps once. The `n_open` rows with non-null `data` need another pass."""
    spark = chunks.sparkSession
    chunks = chunks.withColumn("piece", F.xxhash64("doc_id", "content", "first"))
    assignments = store_and_clean_up(
        spark, lambda: _assign_runs_to_blocks(chunks, window, block_copies, level)
    )
    n_runs, n_windows = (
        assignments.select(F.inline("runs"))
        .selectExpr("count(*)", "sum(stop - first)")
        .first()
    )
    candidates, _ = split_by_key_filter(
        chunks, F.col("piece"), assignments.select("piece")
    )
    extract_regions = partial(windows.cut_regions, window=window)
    regions = map_text_batches(
        candidates.join(assignments, "piece"),
        "data",
        extract_regions,
        windows.REGIONS_SCHEMA,
        32 << 20,
    )
    find_repeats = partial(windows.find_repeats, window=window)
    matches = per_block(
        regions,
        find_repeats,
        windows.MATCHES_SCHEMA,
        estimate_num_partitions(spark, n_windows),
        _SHARD_BYTES,
    )
    return stash(matches, n_runs, n_open="count(data)")


def _assign_runs_to_blocks(
    chunks: DataFrame, window: int, block_copies: int, level: int
) -> DataFrame:
    """Assign a block to each run of windows with a repeated anchor, and collect `runs` by `piece`."""
    # Windows emitted for a split anchor would map to that anchor again, so the anchor length grows
    # each level, from a third of the window to the full window. Longer anchors produce more runs.
    anchor_bytes = window - 2 * window // 3 // _ANCHOR_GROWTH**level
    extract_runs = partial(
        windows.anchor_runs, window=window, anchor_bytes=anchor_bytes, seed=level
    )
    runs = map_text_batches(
        chunks.select("piece", "data"),
        "data",
        extract_runs,
        windows.RUNS_SCHEMA,
        1 << 16,
    )
    runs, metrics = materialize_and_measure(runs, store, n="count(*)")
    location_hash = F.expr(f"xxhash64(piece, first div {_PLACE_BYTES}, {level})")
    anchors = runs.groupBy("anchor").agg(
        F.sum("sightings").alias("n"), F.min(location_hash).alias("home")
    )
    # Materialize so that Spark can split skewed partitions when hot anchors are joined back.
    repeated_anchors = stash(anchors.filter("n > 1"), metrics["n"]).rows
    candidates, _ = split_by_key_filter(
        runs, F.col("anchor"), repeated_anchors.select("anchor")
    )
    # Round up to a power of two so that anchors in one passage almost always split the same way.
    n_splits = F.expr(
        f"shiftleft(1L, int(greatest(ceil(log2(n / {block_copies})), 0)))"
    )
    block = F.xxhash64("home", n_splits, F.pmod(location_hash, n_splits))
    assigned_run = F.struct(
        "first", "stop", block.alias("block"), (n_splits > 1).alias("is_split")
    )
    by_chunk = candidates.join(repeated_anchors, "anchor").groupBy("piece")
    assignments = by_chunk.agg(F.sort_array(F.collect_set(assigned_run)).alias("runs"))
    return compact_for_write(assignments, metrics["n"])


def _text_outside_spans(spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of `text` outside the spans, cast to a string."""
    text = null_to_empty("text")
    starts = F.array_prepend(spans["stop"], 0).cast("array<int>")
    stops = F.array_append(spans["start"], F.octet_length(text)).cast("array<int>")

    def slice_bytes(data: Column, start: Column, stop: Column) -> Column:
        if whole_characters:
            start = _find_char_boundary(data, start, 1)
            stop = _find_char_boundary(data, stop, -1)
        return F.substring(data, start + 1, stop - start).cast("string")

    def concat_slices(data: Column) -> Column:
        return F.array_join(
            F.zip_with(
                starts, stops, lambda start, stop: slice_bytes(data, start, stop)
            ),
            "",
        )

    return let(text.cast("binary"), concat_slices)


def _find_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary in direction `step`, at most three bytes away."""
    boundary = position + 3 * step
    for distance in (2, 1, 0):
        offset = position + distance * step
        is_continuation_byte = F.substring(data, offset + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation_byte, boundary).otherwise(offset)
    return boundary
