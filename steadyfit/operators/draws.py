"""Samples drawn with replacement from groups of any size, and the models through them.

A small group is drawn from within its task. From a large group Spark first takes a pool of the
rows with the lowest tickets, which are the only ones that the same draws can reach. Where valid
samples are too rare for a pool, proposals are joined to all the group's rows and tested in Spark.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import all_finite
from steadyfit.kernels.draws import PROPOSAL_BATCH_SIZE, pool_size
from steadyfit.kernels.search import (
    NEEDS_LARGER_POOL,
    NEEDS_SWEEP,
    draw_from_pool,
    draw_from_sweep,
    propose_run,
    enumerate_samples,
)
from steadyfit.kernels.shapes import COLLINEARITY_TOLERANCE, LINE, Shape
from steadyfit.operators.groups import Groups, union_by_name
from steadyfit.operators.lookup import Lookup
from steadyfit.operators.sampling import (
    lot,
    shuffled_samples,
    with_fingerprint,
    with_sampling_key,
)
from steadyfit.operators.tiles import map_packed, pack, with_seed
from steadyfit.settings import (
    CUTOFF,
    ITERATIONS,
    SEED,
    validate_fit_settings,
    task_count,
)
from steadyfit.sources.workspace import materialize, materialize_and_measure, store

# Approximate maximum number of proposal batches (runs) per task in one pass of a sweep.
_RUNS_PER_TASK = 32


@dataclass(frozen=True)
class Search:
    """RANSAC settings: the number of draws, per-point loss cap, random seed and model shape."""

    n_draws: int = ITERATIONS
    cutoff: float = CUTOFF
    seed: int = SEED
    shape: Shape = LINE

    def __post_init__(self):
        validate_fit_settings(self.n_draws, self.cutoff)

    @property
    def subsets(self) -> np.ndarray:
        """The samples for an exhaustive search of groups with at most `n_draws` possible samples."""
        return enumerate_samples(self.shape, self.n_draws)


def count_required_draws(top_fraction: float, risk: float = 1e-12) -> int:
    """Return the draws needed to cap the chance of missing the best `top_fraction` at `risk`."""
    return math.ceil(math.log(risk) / math.log1p(-top_fraction))


def id_columns(groups: Groups, shape: Shape) -> list[str]:
    """Return the id column names for a sample's points, or an empty list if points have no ids."""
    has_ids = "point_id" in groups.fields
    return [f"point_id_{j + 1}" for j in range(shape.sample_size) if has_ids]


def draw_schema(groups: Groups, shape: Shape, *coordinates: str) -> str:
    """Return a draw's DDL schema: slot, any point ids, model parameters and given coordinates."""
    bigint_fields = (f"{name} BIGINT" for name in ("slot", *id_columns(groups, shape)))
    return ", ".join(
        [
            *bigint_fields,
            *(f"{name} DOUBLE" for name in (*shape.parameters, *coordinates)),
        ]
    )


def draw_models(
    groups: Groups, search: Search, *coordinates: str, all_if_few: bool = False
) -> DataFrame:
    """Fit a model to an independent, uniformly drawn valid sample for each group and `slot`.

    `coordinates` lists sample coordinates to include, such as `x1` or `y2`. With `all_if_few`,
    groups with no more possible samples than draws use each sample once. Groups with no valid
    sample are omitted.
    """
    keys, shape = groups.keys, search.shape
    subsets = search.subsets if all_if_few else None
    kernel = partial(
        draw_from_pool, shape=shape, n_draws=search.n_draws, subsets=subsets
    )
    schema = draw_schema(groups, shape, *coordinates)
    if not groups.is_large:
        return map_packed(pack_for_draws(groups, search.seed), keys, kernel, schema)

    def sample_from_pool(source: Groups, n_pool_rows: int) -> tuple[DataFrame, dict]:
        pool = shuffled_samples(source.with_draws(0), n_pool_rows, [search.seed]).drop(
            "side"
        )
        return materialize_and_measure(
            map_packed(
                with_seed(pack(pool, keys), keys, search.seed), keys, kernel, schema
            ),
            n_served="count_if(slot = 1)",
            n_short=f"count_if(slot = {NEEDS_LARGER_POOL})",
            n_rare=f"count_if(slot = {NEEDS_SWEEP})",
        )

    finite_points, n_pool_rows = groups.where(
        all_finite(*shape.coordinates)
    ), pool_size(shape, search.n_draws)
    draws, metrics = sample_from_pool(finite_points, n_pool_rows)
    if metrics["n_served"] == groups.census.n_large:
        return draws
    # The remaining groups had too few valid samples, so resample their rows stratified by level.
    retry_groups = with_fingerprint(
        finite_points.attach(draws.filter("slot = 1").select(keys), "left_anti")
    )
    stratified = _with_level(retry_groups.collapsed().pinned(), shape, search.seed)
    results = [draws]
    while True:
        n_pool_rows *= 4
        draws, metrics = sample_from_pool(
            stratified.split_by("level", shape.sample_size), n_pool_rows
        )
        results.append(draws.filter("slot > 0"))
        if metrics["n_rare"]:
            sweep_groups = stratified.attach(
                draws.filter(f"slot = {NEEDS_SWEEP}").select(keys)
            )
            results.append(_draw_by_sweep(sweep_groups, search, schema))
        if not metrics["n_short"]:
            return union_by_name(results)
        stratified = stratified.attach(
            draws.filter(f"slot = {NEEDS_LARGER_POOL}").select(keys)
        )


def pack_for_draws(groups: Groups, seed: int) -> DataFrame:
    """Pack each small group into one row of `seed` and `points`, each with `lot` and `ticket`."""
    points = with_sampling_key(groups, seed).keeping(
        *groups.fields, lot(seed).alias("lot"), "ticket"
    )
    return with_seed(pack(points.rows, groups.keys), groups.keys, seed)


def _draw_by_sweep(groups: Groups, search: Search, schema: str) -> DataFrame:
    """Run the `steadyfit.kernels.draws` sweep in passes, gathering only valid samples in one task."""
    keys = groups.keys
    shape = search.shape
    n_rows = groups.census.rows_in_large
    by_level = groups.split_by("level", shape.sample_size).with_draws(n_rows)
    ranked = groups.holding(store(shuffled_samples(by_level, n_rows, [search.seed])))
    level_counts_sql = ", ".join(
        f"struct(count_if(level = {j}) AS n)" for j in range(shape.sample_size)
    )
    pending = Lookup(
        with_seed(
            ranked.aggregate(sizes=f"array({level_counts_sql})"), keys, search.seed
        ),
        keys,
    )
    position = F.expr(
        "aggregate(slice(sizes.n, 1, level), slot - 1, (a, b) -> a + b) AS position"
    )
    point = F.struct(*shape.coordinates, *({"point_id"} & set(groups.fields))).alias(
        "point"
    )
    points = Lookup(
        ranked.attach(pending.rows).keeping(position, point).rows, [*keys, "position"]
    )

    n_tasks = task_count(groups.rows.sparkSession)
    start = 0
    valid_proposals = []
    level_sizes = [f"sizes[{j}].n" for j in range(shape.sample_size)]
    candidate_counts = (
        f"double({' + '.join(level_sizes[j:])})" for j in range(shape.sample_size)
    )
    max_runs_sql = f"2 * ({' * '.join(candidate_counts)} / {PROPOSAL_BATCH_SIZE} + 1)"
    while pending.n_rows:
        stop = start + max(
            1, min(2 * start + 2, _RUNS_PER_TASK * n_tasks // pending.n_rows)
        )
        runs = pending.rows.withColumn(
            "run", F.expr(f"explode(sequence({start}L, {stop - 1}L))")
        )
        new_proposals = _get_valid_proposals(
            runs.repartition(n_tasks, *keys, "run"), points, keys, shape
        )
        start = stop
        valid_proposals = [
            materialize(union_by_name([*valid_proposals, new_proposals]))
        ]
        sample_counts = valid_proposals[0].filter("is_random").groupBy(keys).count()
        completed = sample_counts.filter(f"count >= {search.n_draws}")
        unfinished = pending.rows.filter(f"{start} < {max_runs_sql}")
        pending = Lookup(unfinished.join(completed, keys, "left_anti"), keys)
    sample_points = valid_proposals[0].selectExpr(
        "*", "posexplode(sample) AS (corner, point)"
    )
    packed = pack(
        sample_points.select(*keys, "run", "turn", "is_random", "corner", "point.*"),
        keys,
    )
    kernel = partial(draw_from_sweep, shape=shape, n_draws=search.n_draws)
    return materialize(
        map_packed(with_seed(packed, keys, search.seed), keys, kernel, schema)
    )


def _get_valid_proposals(
    runs: DataFrame, points: Lookup, keys: list[str], shape: Shape
) -> DataFrame:
    """Return the non-degenerate proposals of each run, with their points in `sample`."""
    suffixes = [*map(str, range(1, shape.sample_size)), ""]
    position_cols = [f"position{j + 1}" for j in range(shape.sample_size)]
    schema = ", ".join(f"{name} BIGINT" for name in ("run", "turn", *position_cols))
    proposals = map_packed(runs, keys, propose_run, f"{schema}, is_random BOOLEAN")
    for position_col, suffix in zip(position_cols, suffixes):
        proposals = points.join(
            proposals.withColumnRenamed(position_col, "position")
        ).drop("position")
        proposals = proposals.withColumns(
            {axis + suffix: F.col("point")[axis] for axis in shape.site}
        )
        proposals = proposals.withColumnRenamed("point", f"corner{suffix}")
    for p, q in combinations(suffixes, 2):
        proposals = proposals.filter(
            " OR ".join(f"{axis}{p} <> {axis}{q}" for axis in shape.site)
        )
    if shape.needs_triangle:
        proposals = proposals.filter(_is_non_collinear(shape.site))
    sample = F.array(*(f"corner{suffix}" for suffix in suffixes)).alias("sample")
    return proposals.select(*keys, "run", "turn", "is_random", sample)


def _with_level(groups: Groups, shape: Shape, seed: int) -> Groups:
    """Add the sampling `level` defined in `steadyfit.kernels.draws` to the deduplicated rows."""
    keys = groups.keys
    site_axes = shape.site
    ranks = range(1, shape.sample_size)
    by_frequency = Window.partitionBy(*keys).orderBy(F.desc("crowd"), "lot")
    anchor_coordinates = {
        f"{axis}{j}": f"max(if(rank = {j}, {axis}, NULL))"
        for j in ranks
        for axis in site_axes
    }
    anchors = (
        groups.rows.groupBy(*keys, *site_axes)
        .agg(F.expr("sum(copies) AS crowd"), F.min(lot(seed)).alias("lot"))
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(f"rank < {shape.sample_size}")
        .groupBy(keys)
        .agg(*alias_columns(anchor_coordinates))
    )
    separation_checks = [
        "(" + " OR ".join(f"{axis} <> {axis}{j}" for axis in site_axes) + ")"
        for j in ranks
    ]
    if shape.needs_triangle:
        separation_checks.append(_is_non_collinear(site_axes))
    level_sql = f"CASE WHEN {' AND '.join(separation_checks)} THEN {len(ranks)} ELSE int({separation_checks[0]}) END AS level"
    return groups.attach(anchors).keeping(*groups.fields, "copies", F.expr(level_sql))


def _is_non_collinear(axes: tuple[str, ...]) -> str:
    """Return a SQL predicate that checks a point is not collinear with the two anchors."""
    squared_cross_terms = (
        f"pow(({i}2 - {i}1) * ({j} - {j}1) - ({j}2 - {j}1) * ({i} - {i}1), 2)"
        for i, j in combinations(axes, 2)
    )
    squared_side_lengths = (
        " + ".join(f"pow({axis}{p} - {axis}{q}, 2)" for axis in axes)
        for p, q in combinations(["", "1", "2"], 2)
    )
    return f"sqrt({' + '.join(squared_cross_terms)}) > {COLLINEARITY_TOLERANCE} * greatest({', '.join(squared_side_lengths)})"
