"""Mix sources to target weights using balanced sampling of whole documents.

A source's sampling rate (target / size) is the expected number of copies of each of its documents.
The integer part is always included. The fractional part is sampled with the cube method, so word
and document counts both match their expected totals, which Bernoulli sampling only approximates.

Each source is hash-partitioned into blocks of bounded size. The flight phase resolves all but a few
units per block. Unresolved units are repartitioned until one block remains for the landing phase.
Block assignments and random seeds derive from row values, so the result does not depend on input
order or partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit import settings
from steadyfit.functions.naming import alias_columns
from steadyfit.llm.frames import (
    WORD_PATTERN,
    null_to_empty,
    per_block,
    with_lookup_fields,
)
from steadyfit.llm.kernels import cube
from steadyfit.operators.groups import (
    GLOBAL_GROUP_KEYS,
    with_global_group_key,
    apply_by_group_size,
    union_by_name,
)
from steadyfit.operators.lookup import Lookup, lookup_join
from steadyfit.operators.ordered import with_position
from steadyfit.sources.workspace import (
    materialize_and_measure,
    store,
    store_and_clean_up,
)

_SOURCE_KEYS = ["source"]
_UNIT_KEYS = ["source", "doc_id", "content"]


@dataclass(frozen=True)
class Mixture:
    """Configuration for how many words to sample from each source.

    weights: a mapping from source name to weight (0 for unlisted sources), or a sequence cycled
        over the sources in code point order, with the null source last.
    budget: total word budget across sources, as a multiple of the input word count.
    max_copies: caps each target at this multiple of the source's size. The excess is redistributed
        among the other sources by weight.
    block_units: approximate number of documents a task balances at a time.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = settings.SEED
    block_units: int = 1024

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_copies) < 0:
            raise ValueError(
                "give some weights; they, budget and max_copies cannot be negative"
            )
        if self.block_units < 4 * cube.LANDING_UNITS:
            raise ValueError(f"block_units must be at least {4 * cube.LANDING_UNITS}")


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add `size` (word count), `source_size`, the source's `target` and `copies` to each document.

    A null `source` is treated as its own source. Null or blank text has size 0 and is sampled
    normally, but a source with no words has target 0 and gets no copies. Rows with the same
    `source`, `doc_id` and `text` all count toward the totals and get the same number of copies.
    `doc_id` is a nullable integer.
    """
    join_keys = {
        "source": _source_key(F.col("source")),
        "doc_id": F.col("doc_id").cast("bigint"),
        "content": F.xxhash64("text"),
    }
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    doc_sizes = docs.select(*alias_columns(join_keys), word_count.alias("size"))
    plan = store_and_clean_up(
        docs.sparkSession, lambda: _plan_copies(doc_sizes, mixture)
    )
    return with_lookup_fields(
        docs, plan, join_keys, lambda match: match.dropFields(*_UNIT_KEYS)
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document unchanged, repeated by the number of copies `plan_mix` assigns it."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return plan_mix(packed, mixture).select(
        F.inline(F.array_repeat("row", F.col("copies")))
    )


def _plan_copies(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    units = store(
        doc_sizes.groupBy(*_UNIT_KEYS, "size").agg(F.count("*").alias("n_rows"))
    )
    source_sizes = units.groupBy("source").agg(
        F.expr("sum(size * n_rows) AS source_size")
    )
    targets = _compute_source_targets(store(source_sizes), mixture)
    units_with_rates = lookup_join(units, targets, _SOURCE_KEYS).selectExpr(
        "*", "rate - floor(rate) AS chance"
    )
    return _draw_balanced_sample(units_with_rates, units, mixture).selectExpr(
        *_UNIT_KEYS,
        "size",
        "source_size",
        "target",
        "int(floor(rate) + chance) AS copies",
    )


def _compute_source_targets(source_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's `source_size`, `target` word count and sampling `rate`.

    Uses water-filling: increase the words per unit of weight until no additional source reaches
    its cap. Each iteration is a single aggregation, so this scales to any number of sources.
    """
    sources, totals = materialize_and_measure(
        _with_source_weights(source_sizes, mixture.weights),
        store,
        n_words="coalesce(sum(source_size), 0)",
    )
    budget = mixture.budget * totals["n_words"]
    weight = F.col("weight")
    cap = F.col("source_size") * mixture.max_copies
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = F.least(weight * level, cap.cast("double"))
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(*(_source_key(F.lit(name)) for name in weights))
        position = F.array_position(source_keys, F.col("source"))
        return sources.withColumn(
            "weight", _double_array_literal([0, *weights.values()])[position]
        )
    ranked = apply_by_group_size(
        with_global_group_key(sources),
        GLOBAL_GROUP_KEYS,
        partial(with_position, order=_SOURCE_KEYS),
    )
    weight = _double_array_literal(weights)[F.col("position") % len(weights)]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _double_array_literal(values: Sequence[float]) -> Column:
    return F.lit([float(value) for value in values])


def _draw_balanced_sample(
    units: DataFrame, units_to_count: DataFrame, mixture: Mixture
) -> DataFrame:
    """Resolve each unit's inclusion probability (`chance`) to 0 or 1.

    `units_to_count` must have the same number of rows per source as `units`.
    """
    resolved_dfs = []
    for iteration in count():
        source_counts = Lookup(
            units_to_count.groupBy(_SOURCE_KEYS).count(),
            _SOURCE_KEYS,
            n="coalesce(sum(count), 0)",
        )
        n_blocks = F.ceil(F.col("count") / mixture.block_units)
        salt = [F.lit(mixture.seed), F.lit(iteration)]
        block_id = F.xxhash64(
            *salt, "source", F.pmod(F.xxhash64(*salt, *_UNIT_KEYS), n_blocks)
        )
        units_with_blocks = source_counts.join(units).withColumns(
            {"block": block_id, "lands": n_blocks == 1}
        )
        balanced = per_block(
            units_with_blocks,
            partial(_balance_block, columns=units.columns),
            ", ".join(f"{name} {dtype}" for name, dtype in units.dtypes),
            settings.task_count(units.sparkSession, source_counts.measured["n"]),
        )
        is_unresolved = "chance > 0 AND chance < 1"
        balanced, totals = materialize_and_measure(
            balanced, store, n_open=f"count_if({is_unresolved})"
        )
        resolved_dfs.append(balanced.filter(f"NOT ({is_unresolved})"))
        if not totals["n_open"]:
            return union_by_name(resolved_dfs)
        units = units_to_count = balanced.filter(is_unresolved)


def _balance_block(block: pa.RecordBatch, columns: list[str]) -> dict:
    block = block.sort_by([(name, "ascending") for name in _UNIT_KEYS])
    rng = np.random.default_rng(block["block"][0].as_py() % (1 << 64))
    n_rows = block["n_rows"].to_numpy().astype(float)
    balancing_vars = np.column_stack([block["size"].to_numpy() * n_rows, n_rows])
    probabilities = cube.run_flight_phase(
        block["chance"].to_numpy(), balancing_vars, rng
    )
    if block["lands"][0].as_py():
        probabilities = cube.run_landing_phase(probabilities, balancing_vars, rng)
    return {name: block[name] for name in columns} | {"chance": probabilities}


def _source_key(name: Column) -> Column:
    """Build a non-null source key that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), name.cast("string")), F.lit("1"))
