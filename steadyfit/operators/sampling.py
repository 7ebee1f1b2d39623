"""Uniform sampling without replacement, and point pairs built by zipping two samples.

Each row gets a sampling key (`ticket`) derived from the seed and the data, and the rows with the
lowest keys are selected. A sample is therefore independent of row order, partitioning, retries and
whether its group counts as large, and a smaller sample is a prefix of a larger one. Each duplicate
of a row has the same selection probability as any other row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from steadyfit.functions.numeric import all_finite
from steadyfit.functions.seeded import uniform
from steadyfit.operators.groups import Groups, GroupAggregate
from steadyfit.operators.lookup import Lookup, lookup_join
from steadyfit.operators.ordered import with_position
from steadyfit.settings import SEED

# A row expected this many times in a probe sample appears at least twice, except with a
# probability of 3e-12.
_MIN_EXPECTED_HITS = 30

# Pre-filtering with a probe sample pays off when it keeps less than this fraction of the rows.
WORTHWHILE_REACH = 1 / 8

_RANDOM_STREAM = "ticket"
_PAIR_COLUMNS = {"point_id": "point_id_{}", "x": "x{}", "y": "y{}"}


def sample_point_pairs(groups: Groups, size: int | str, seed: int = SEED) -> DataFrame:
    """Sample up to `size` pairs of usable points per group by zipping two samples on `slot`.

    The point columns are returned as `x1`, `y1`, `point_id_1`, `x2` and so on.
    """
    pair_columns = [
        f"picks[{side}].{field} AS {template.format(side + 1)}"
        for side in (0, 1)
        for field, template in _PAIR_COLUMNS.items()
        if field in groups.fields
    ]
    samples = _draw_aligned_samples(
        groups, size, [seed, seed + 1], all_finite("x", "y")
    )
    return samples.selectExpr(*groups.keys, "slot", *pair_columns)


def shuffled_samples(
    groups: Groups, size: int | str, seeds: Sequence[int]
) -> DataFrame:
    """Sample up to `size` rows per group for each seed.

    `side` is the seed's index, `slot` the row's random position and `population` the group's size.
    """
    samples = _draw_aligned_samples(groups, size, seeds, F.lit(True))
    samples = samples.selectExpr("*", "posexplode(picks) AS (side, pick)")
    return samples.select(*groups.keys, "pick.*", "side", "slot", "population")


def population_aggregates(*coordinates: str) -> dict[str, GroupAggregate]:
    """Return the aggregate that counts usable rows, for use with `apply_by_group_size`.

    This saves a pass over large groups whose usable rows are sampled unchanged.
    """
    is_usable = all_finite(*(f"try_cast({axis} AS DOUBLE)" for axis in coordinates))
    return {"population": GroupAggregate(F.count_if, is_usable)}


def with_fingerprint(groups: Groups, ignoring: int | str | None = None) -> Groups:
    """Add `fingerprint`, the row hash that sampling keys derive from, unless it already exists."""
    if "fingerprint" in groups.fields:
        return groups
    fingerprint = F.xxhash64(*groups.keys, *sorted(set(groups.fields) - {ignoring}))
    return groups.holding(groups.rows.withColumn("fingerprint", fingerprint))


def lot(seed: int) -> Column:
    """Return the base hash of a row's sampling keys. It omits `copy_no`, so duplicates share it."""
    return F.expr(f"xxhash64({seed}L, '{_RANDOM_STREAM}', fingerprint)")


def with_sampling_key(groups: Groups, seed: int) -> Groups:
    """Add to each row of small groups, duplicates included, its `ticket` from `shuffled_samples`."""
    groups = with_fingerprint(groups)
    duplicate_window = Window.partitionBy(*groups.keys, *groups.fields).orderBy(
        "fingerprint"
    )
    running_window = duplicate_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = duplicate_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "copies": F.count("*").over(full_window),
        "copy_no": F.count("*").over(running_window) - 1,
    }
    keyed_rows = groups.rows.withColumns(counts).withColumn(
        "ticket", _sampling_key(seed, running_window)
    )
    return groups.holding(keyed_rows.drop(*counts))


def _draw_aligned_samples(
    groups: Groups, size: int | str, seeds: Sequence[int], condition: Column
) -> DataFrame:
    """Return `picks` per group and `slot`: one sampled row matching `condition` for each seed.

    `size` is a number, or the name of a column that is constant within a group.

    Sampling keys are exponentially distributed. Duplicates of a row generate theirs in ascending
    order as cumulative spacings (Renyi's representation), so keys too large to be selected are never
    generated. A large group's candidates are ranked in one task, or in range partitions if the group
    has many partner rows.
    """
    keys, fields = groups.keys, sorted(groups.fields)
    if not groups.is_large:
        candidates = _get_small_group_candidates(groups, size, condition)
    else:
        to_groups = groups.holding if groups.has_many_partners else groups.summarised_by
        candidates = to_groups(
            _get_large_group_candidates(groups.where(condition), size, seeds)
        )

    n_sampling_keys = (
        f"least(copies, wanted, ceil({_count_upper_bound_sql('copies * share')}))"
    )
    running_window = Window.partitionBy(*keys, *fields).orderBy("copy_no")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sampling_keys = F.array(*(_sampling_key(seed, running_window) for seed in seeds))
    keyed_rows = (
        candidates.rows.withColumn(
            "copy_no", F.expr(f"explode(sequence(0L, {n_sampling_keys} - 1))")
        )
        .withColumn("tickets", sampling_keys)
        .selectExpr(
            *keys,
            *fields,
            "population",
            "wanted",
            "posexplode(tickets) AS (side, ticket)",
        )
    )
    groups_by_seed = candidates.holding(keyed_rows).split_by("side", len(seeds))
    picks_sql = f"sort_array(collect_list(struct(side, struct({', '.join(fields)}) AS row))).row"
    return (
        with_position(groups_by_seed, ["ticket", *fields])
        .filter("position < wanted")
        .groupBy(*keys, F.expr("position + 1 AS slot"), "population")
        .agg(F.expr(f"{picks_sql} AS picks"))
    )


def _get_small_group_candidates(
    groups: Groups, size: int | str, condition: Column
) -> Groups:
    """Return the distinct rows of small groups, with the columns of `_get_large_group_candidates`."""
    # A filter would be pushed below the shuffle, so scoring all rows could not reuse the exchange.
    row_counts = groups.rows.groupBy(groups.rows.columns).agg(
        F.count_if(condition).alias("copies")
    )
    deduplicated = with_fingerprint(
        groups.holding(row_counts.filter("copies > 0")), ignoring=size
    )
    population = (
        f"sum(copies) OVER (PARTITION BY {', '.join(groups.keys)}) AS population"
    )
    limits = population, f"bigint({size}) AS wanted", "1d AS share"
    return groups.holding(deduplicated.rows.selectExpr("*", *limits))


def _get_large_group_candidates(
    groups: Groups, size: int | str, seeds: Sequence[int]
) -> DataFrame:
    """Return the distinct rows of large groups whose first sampling key is in the lowest `share`.

    A row's first key is an exponential variate divided by its `copies`, and must not exceed the
    `horizon` threshold. Counting duplicates requires a shuffle, which most rows of a very large
    group skip: a row whose variate exceeds `reach` qualifies only with so many duplicates that a
    probe sample is practically certain to detect it.
    """
    if "copies" in groups.rows.columns:
        limits = groups.aggregate(
            population="sum(copies)", wanted=f"bigint(max({size}))"
        )
    elif "population" in groups.census.tallies:
        limits = groups.tallied("population").withColumn(
            "wanted", F.expr(f"bigint({size})")
        )
    else:
        limits = groups.aggregate(population="count(*)", wanted=f"bigint(max({size}))")
    limits = limits.filter("population > 0").selectExpr(
        "*",
        f"{_count_upper_bound_sql('wanted')} / population AS share",
        "if(share < 1, -log1p(-share), double('inf')) AS horizon",
        f"sqrt({_MIN_EXPECTED_HITS} * horizon) AS reach",
    )
    mean_reach = "coalesce(sum(population * least(reach, 1)) / sum(population), 1)"
    limits = Lookup(limits, groups.keys, mean_reach=mean_reach)
    min_variate = F.array_min(F.array(*map(_random_exponential, seeds)))

    def with_sampling_columns(source: Groups) -> DataFrame:
        rows = with_fingerprint(source, ignoring=size).rows
        return limits.join(rows).selectExpr("*", "0L AS copy_no")

    if not groups.are_distinct and limits.measured["mean_reach"] < WORTHWHILE_REACH:
        is_candidate = (min_variate <= F.col("reach")) | F.expr(
            "reach >= 1 OR is_frequent"
        )
        candidates = _flag_frequent_rows(with_sampling_columns(groups)).filter(
            is_candidate
        )
        groups = groups.holding(candidates).keeping(*groups.fields)
    return with_sampling_columns(groups.collapsed()).filter(
        min_variate <= F.expr("horizon * copies")
    )


def _flag_frequent_rows(rows: DataFrame) -> DataFrame:
    """Set `is_frequent` on rows that appear at least twice in a probe sample of fraction `reach`."""
    probe = rows.filter("reach < 1 AND rand() < reach").groupBy("fingerprint").count()
    frequent = probe.filter("count > 1").selectExpr(
        "fingerprint", "true AS is_frequent"
    )
    return lookup_join(rows, frequent, ["fingerprint"], "left")


def _sampling_key(seed: int, running_window: WindowSpec) -> Column:
    return F.sum(_random_exponential(seed) / F.expr("copies - copy_no")).over(
        running_window
    )


def _random_exponential(seed: int) -> Column:
    """Return a standard exponential variate for the row's `copy_no`."""
    return -F.ln(uniform(seed, _RANDOM_STREAM, "fingerprint", "copy_no"))


def _count_upper_bound_sql(expected: str) -> str:
    """Return SQL for a high-probability upper bound on a count with the given expected value."""
    return f"({expected} + 8 * sqrt({expected}) + 40)"
