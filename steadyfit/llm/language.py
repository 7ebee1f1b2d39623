"""Compression-based language identification: pick the model with the shortest code length."""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steadyfit.llm.frames import (
    null_to_empty,
    map_text_batches,
    apply_text_kernel,
    stash,
    unique_column_name,
    with_struct_fields,
    with_lookup_fields,
)
from steadyfit.llm.kernels import context_trees
from steadyfit.llm.kernels.arrays import (
    flatten_strings,
    sizes_to_offsets,
    sizes_to_parent_indices,
)
from steadyfit.sources.workspace import materialize, scratch_scope, store

UNDETERMINED = "und"
ORDER = 3
MAX_NODES = 2_000_000

_MAX_LANGUAGES = 10_000
_SLICE_BYTES = 2 << 20
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
_DELTA_DTYPE = np.dtype([("language", "<i4"), ("bits", "<f8")])


class StoredTrees(NamedTuple):
    """Nodes of trees too large to send to the tasks at once, each tagged with a `part` number."""

    nodes: DataFrame
    n_parts: int
    order: int


class LanguageModels(NamedTuple):
    """The languages in sorted order, each with its context tree and training size in bytes.

    Trees too large to send to the tasks at once are kept in `stored` instead.
    """

    languages: list[str]
    trees: list[list[context_trees.Level]]
    n_bytes: np.ndarray
    stored: StoredTrees | None = None


def train_language_models(
    examples: DataFrame, order: int = ORDER, max_nodes: int = MAX_NODES
) -> LanguageModels:
    """Train one model per language by running `count_contexts`, then `build_language_models`."""
    return build_language_models(count_contexts(examples, order), max_nodes)


def count_contexts(examples: DataFrame, order: int = ORDER) -> DataFrame:
    """Count byte n-grams with up to `order` bytes of context, over every `text` that has a `lang`.

    Null and empty texts are ignored, and duplicate rows count each time. `n` is additive per
    `lang`, context `depth` and `gram`, so counts can be saved and unioned with later ones.
    """
    if not 0 <= order <= 5:
        raise ValueError(f"order must be from 0 to 5, got {order}")
    labelled = examples.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    count_batch = partial(context_trees.count_grams, order=order)
    batch_counts = map_text_batches(
        labelled,
        "text",
        count_batch,
        "lang STRING, gram BIGINT, n BIGINT",
        _SLICE_BYTES,
    )
    suffixes = [
        F.col("gram").bitwiseAND(context_trees.gram_mask(k)) for k in range(order + 1)
    ]
    totals = batch_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return totals.select(
        "lang", F.posexplode(F.array(*suffixes)).alias("depth", "gram"), "n"
    )


def build_language_models(
    counts: DataFrame, max_nodes: int = MAX_NODES
) -> LanguageModels:
    """Build one context tree per language from `count_contexts` output; none if it is empty.

    No n-grams are pruned. `max_nodes` only limits what is sent to the tasks at once: larger trees
    stay in shared storage, and the texts are scanned once for each part of that size.
    """
    if max_nodes < 1:
        raise ValueError(f"max_nodes must be at least 1, got {max_nodes}")
    with scratch_scope(counts.sparkSession):
        totals = counts.groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n"))
        nodes = stash(totals, MAX_NODES, deepest="max(depth)")
        roots = nodes.rows.filter("depth = 0").groupBy("lang").agg(F.sum("n"))
        bytes_by_language = dict(sorted(roots.limit(_MAX_LANGUAGES + 1).collect()))
        if len(bytes_by_language) > _MAX_LANGUAGES:
            raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
        languages = list(bytes_by_language)
        n_bytes = np.array(list(bytes_by_language.values()))
        order = nodes.measured["deepest"]
        n_parts = -(-nodes.n_rows // max_nodes)
        if n_parts > 1:
            parts = _partition_nodes(_with_context_counts(nodes.rows), max_nodes)
            return LanguageModels(
                languages, [], n_bytes, StoredTrees(parts, n_parts, order)
            )
        nodes_pdf = nodes.rows.toArrow().to_pandas()

    trees = []
    for _, language_nodes in nodes_pdf.sort_values("gram").groupby("lang"):
        levels = [
            language_nodes[language_nodes["depth"] == depth]
            for depth in range(order + 1)
        ]
        trees.append(
            context_trees.build_context_tree(
                [(level["gram"].values, level["n"].values) for level in levels]
            )
        )
    return LanguageModels(languages, trees, n_bytes)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` columns, computed from each document's full text.

    The score is the language's posterior probability, with its share of the training bytes as the
    prior. Ties go to the language that sorts first. A text that is null or has no letters gets
    `und` with score 0 and null bits, as does every text if the models contain no languages.
    """
    if models.stored:
        return _identify_in_passes(docs, models)
    prediction = apply_text_kernel(
        null_to_empty("text"),
        partial(_predict_languages, models=models),
        _PREDICTION_SCHEMA,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, prediction)


def _predict_languages(texts: pa.Array, models: LanguageModels) -> dict:
    predicted = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.full(len(texts), np.nan)
    valid_idx = _find_texts_with_letters(texts)
    if models.languages and len(valid_idx):
        texts = texts.take(valid_idx)
        bits = context_trees.code_lengths(texts, models.trees)
        sizes = pc.binary_length(texts).to_numpy()
        predicted[valid_idx], scores[valid_idx], bits_per_byte[valid_idx] = (
            _select_best_language(bits, sizes, models)
        )
    bits_per_byte = pa.array(bits_per_byte, from_pandas=True)
    return {"lang_pred": predicted, "score": scores, "bits_per_byte": bits_per_byte}


def _find_texts_with_letters(texts: pa.Array) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))


def _select_best_language(
    bits: np.ndarray, sizes: np.ndarray, models: LanguageModels
) -> tuple[np.ndarray, ...]:
    """Return the most probable language for each text, with its score and bits per byte."""
    costs = bits - np.log2(models.n_bytes)
    best = costs.argmin(axis=1)
    scores = 1 / np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
    bits_per_byte = bits[np.arange(len(best)), best] / sizes
    return np.array(models.languages, object)[best], scores, bits_per_byte


def _with_context_counts(nodes: DataFrame) -> DataFrame:
    """Add context and suffix counts to each node, so that it can be processed independently.

    No context or suffix has more than 256 nodes. The empty context backs off to uniform counts.
    """
    context_window = Window.partitionBy("lang", "depth", F.shiftright("gram", 8))
    n_distinct = F.count("*").over(context_window)
    nodes = nodes.withColumns(
        {"kinds": n_distinct, "total": F.sum("n").over(context_window) + n_distinct}
    )
    suffixes = nodes.selectExpr(
        "lang", "depth + 1 AS depth", "gram AS tail", "n AS tail_n", "total AS whole"
    )
    return (
        nodes.withColumn("tail", F.expr("gram & (shiftleft(1L, 8 * depth) - 1)"))
        .join(suffixes.hint("merge"), ["lang", "depth", "tail"], "left")
        .withColumn(
            "left_out",
            F.nvl(F.sum("tail_n").over(context_window), F.expr("least(kinds, 255)")),
        )
        .withColumn("is_first", F.col("gram") == F.min("gram").over(context_window))
        .fillna({"tail_n": 1, "whole": 256})
        .drop("tail")
    )


def _partition_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Add a `part` column that splits the nodes, sorted by language, into chunks of `max_nodes`."""
    # The generated id holds the partition index in its upper bits and the row index in the low 33.
    ordered = nodes.orderBy("lang", "depth", "gram")
    numbered = materialize(ordered.withColumn("id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("id", 33).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = sizes_to_offsets([sizes.get(idx, 0) for idx in range(max(sizes) + 1)])
    row_index = F.lit(offsets)[partition_id] + F.col("id") % (1 << 33)
    return numbered.withColumn("part", F.floor(row_index / max_nodes)).drop("id")


def _identify_in_passes(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Scan the texts once per model part, and predict from the summed code length deltas."""
    id_col = unique_column_name(docs, "id")
    docs_with_id = store(docs.withColumn(id_col, F.monotonically_increasing_id()))
    texts = docs_with_id.select(
        F.col(id_col).alias("id"), null_to_empty("text").alias("text")
    )
    part_deltas = (
        store(_compute_part_deltas(texts, models, part))
        for part in range(models.stored.n_parts)
    )
    concat_expr = F.expr(
        "aggregate(collect_list(changes), X'', (some, more) -> concat(some, more))"
    )
    deltas = (
        reduce(DataFrame.union, part_deltas)
        .groupBy("id", "size")
        .agg(concat_expr.alias("changes"))
    )
    predict = partial(_predict_from_deltas, models=models._replace(stored=None))
    predictions = map_text_batches(
        deltas, "changes", predict, f"id BIGINT, {_PREDICTION_SCHEMA}", _SLICE_BYTES
    )
    return with_lookup_fields(
        docs_with_id, predictions, {"id": F.col(id_col)}, _fill_undetermined
    ).drop(id_col)


def _fill_undetermined(found: Column) -> Column:
    return F.struct(
        F.coalesce(found["lang_pred"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(found["score"], F.lit(0.0)).alias("score"),
        found["bits_per_byte"].alias("bits_per_byte"),
    )


def _compute_part_deltas(
    texts: DataFrame, models: LanguageModels, part: int
) -> DataFrame:
    """Return `size` and this part's packed code length deltas for each text that has a letter."""
    nodes_pdf = (
        models.stored.nodes.filter(F.col("part") == part)
        .drop("part")
        .toArrow()
        .to_pandas()
    )
    language_ids = {language: idx for idx, language in enumerate(models.languages)}
    trees = {
        language_ids[language]: context_trees.build_partial_tree(
            language_nodes, models.stored.order
        )
        for language, language_nodes in nodes_pdf.sort_values("gram").groupby("lang")
    }
    schema = "id BIGINT, size BIGINT, changes BINARY"
    return map_text_batches(
        texts, "text", partial(_pack_deltas, trees=trees), schema, _SLICE_BYTES
    )


def _pack_deltas(
    rows: pa.RecordBatch, trees: dict[int, list[context_trees.Level]]
) -> dict:
    rows = rows.take(_find_texts_with_letters(rows["text"]))
    deltas = np.zeros((len(rows), len(trees)), _DELTA_DTYPE)
    if len(rows):
        deltas["language"] = list(trees)
        deltas["bits"] = context_trees.code_length_deltas(
            rows["text"], list(trees.values())
        )
    sizes = pc.binary_length(rows["text"]).cast(pa.int64())
    return {
        "id": rows["id"],
        "size": sizes,
        "changes": [row.tobytes() for row in deltas],
    }


def _predict_from_deltas(rows: pa.RecordBatch, models: LanguageModels) -> dict:
    data, offsets = flatten_strings(rows["changes"])
    deltas = data.view(_DELTA_DTYPE)
    row_indices = sizes_to_parent_indices(np.diff(offsets) // _DELTA_DTYPE.itemsize)
    sizes = rows["size"].to_numpy()
    bits = np.repeat(8.0 * sizes[:, None], len(models.languages), axis=1)
    np.add.at(bits, (row_indices, deltas["language"]), deltas["bits"])
    predicted, scores, bits_per_byte = _select_best_language(bits, sizes, models)
    return {
        "id": rows["id"],
        "lang_pred": predicted,
        "score": scores,
        "bits_per_byte": bits_per_byte,
    }
