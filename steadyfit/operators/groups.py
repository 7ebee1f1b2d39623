"""Skew-aware group processing that keeps any one task from holding an entire large group.

Small groups are shuffled once by key, and all later steps reuse that partitioning.
Large groups stay distributed, and each operator has a distributed implementation for them.
`apply_by_group_size` splits groups by size and passes each subset to one function as a `Groups`.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce, wraps
from inspect import signature
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from steadyfit import settings
from steadyfit.functions.naming import alias_columns
from steadyfit.operators.lookup import Lookup, lookup_join
from steadyfit.sources.workspace import store

GLOBAL_GROUP_KEYS = ["whole_table"]

# Maximum number of large groups to list in an IN filter, which enables file skipping.
_MAX_FILTER_GROUPS = 64


class GroupAggregate(NamedTuple):
    """A per-group aggregate computed in the same pass as the group sizes."""

    aggregate: Callable[[Column], Column]
    value: Column


@dataclass(frozen=True)
class GroupStats:
    """Group statistics collected in a single pass over a table's keys.

    A group's partner rows are its matching rows in a second table, such as its candidate lines.

    large_groups: the key, `group_rows` and `group_partners` of each large group.
    rows_in_large: total row count across all large groups.
    most_partners: maximum partner row count of any large group.
    n_tasks: number of tasks to use for an expensive stage over this table.
    tallies: additional per-group aggregates, stored in `large_groups` as `group_<name>`.
    """

    large_groups: Lookup
    n_groups: int
    n_large: int
    rows_in_large: int
    most_partners: int
    n_tasks: int
    tallies: Mapping[str, GroupAggregate]


@dataclass(frozen=True)
class Groups:
    """The rows of either the small or the large groups of a table. Keys are never null.

    An optional `copies` column gives each row's multiplicity. Methods choose a strategy based on
    group size, so most callers do not need to check `is_large`.
    """

    rows: DataFrame
    keys: list[str]
    is_large: bool
    census: GroupStats
    unique: str | None = None  # column that is unique within each group
    stored: DataFrame | None = (
        None  # rows known to be persisted in the shared directory
    )

    @property
    def fields(self) -> list[str]:
        """The column names, excluding the grouping keys and `copies`."""
        return [
            name for name in self.rows.columns if name not in (*self.keys, "copies")
        ]

    @property
    def are_distinct(self) -> bool:
        """Whether the rows are known to be distinct, making deduplication free."""
        return not {self.unique, "copies"}.isdisjoint(self.rows.columns)

    @property
    def has_many_partners(self) -> bool:
        """Whether any group's partner row count exceeds the per-task limit."""
        max_group_rows = settings.max_group_rows(self.rows.sparkSession)
        return self.is_large and self.census.most_partners > max_group_rows

    def holding(self, df: DataFrame) -> Self:
        """Return a copy with its rows replaced by `df`, which must not increase the row count."""
        return replace(self, rows=df)

    def where(self, condition: Column | str) -> Self:
        """Filter the rows by the given condition."""
        return self.holding(self.rows.filter(condition))

    def keeping(self, *columns: Column | str) -> Self:
        """Select the grouping keys and the given columns."""
        return self.holding(self.rows.select(*self.keys, *columns))

    def with_count(self, n_large: int) -> Self:
        """Return a copy with `n_large` as the upper bound on the number of large groups."""
        return replace(self, census=replace(self.census, n_large=n_large))

    def with_draws(self, n_models: int) -> Self:
        """Return a copy that expects up to `n_models` sampled models as partner rows per group."""
        return replace(self, census=replace(self.census, most_partners=n_models))

    def split_by(self, column: str, n_subgroups: int) -> Self:
        """Add a grouping key with up to `n_subgroups` distinct values, without shuffling."""
        return replace(self, keys=[*self.keys, column]).with_count(
            self.census.n_large * n_subgroups
        )

    def summarised_by(self, summary_df: DataFrame) -> Self:
        """Repartition a summary with a bounded row count per group and wrap it as small groups."""
        partitioned = summary_df.repartition(
            min(self.census.n_tasks, self.census.n_large + 1), *self.keys
        )
        return replace(self, rows=partitioned, is_large=False)

    def of_partners(self, df: DataFrame) -> Self:
        """Wrap rows bounded by the partner counts as groups, large only if `has_many_partners`."""
        return replace(self, rows=df, is_large=self.has_many_partners)

    def share_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these groups and apply the same partitioning strategy."""
        if self.is_large:
            return self.census.large_groups.join(df, "left_semi")
        if self.census.n_large:
            df = self.census.large_groups.join(df, "left_anti")
        return df.repartition(self.census.n_tasks, *self.keys)

    def attach(self, lookup_df: DataFrame, how: str = "inner") -> Self:
        """Join each row to its group's row in `lookup_df`, avoiding a reshuffle where possible."""
        if self.is_large:
            return self.holding(lookup_join(self.rows, lookup_df, self.keys, how))
        return self.holding(
            self.rows.join(lookup_df.hint("shuffle_hash"), self.keys, how)
        )

    def look_up(self, lookup_df: DataFrame, how: str = "inner") -> Self:
        """Filter `lookup_df` to these groups, then join it using `attach`."""
        return self.attach(self.share_of(lookup_df), how)

    def aggregate(self, *columns: Column, **aggregates: Column | str) -> DataFrame:
        """Return one row per group with the given aggregates."""
        return self.rows.groupBy(self.keys).agg(*columns, *alias_columns(aggregates))

    def tallied(self, *names: str) -> DataFrame:
        """Return one row per group with the named aggregates from `GroupStats.tallies`.

        The rows must not have changed since the statistics were computed.
        """
        if self.is_large:
            precomputed = (f"group_{name} AS {name}" for name in names)
            return self.census.large_groups.rows.selectExpr(*self.keys, *precomputed)
        aggregates = {name: self.census.tallies[name] for name in names}
        return self.aggregate(
            **{name: agg_func(value) for name, (agg_func, value) in aggregates.items()}
        )

    def with_aggregates(self, **aggregates: Column) -> Self:
        """Add the named per-group aggregates as columns on every row."""
        if self.is_large:
            return self.attach(self.aggregate(**aggregates))
        window = Window.partitionBy(*self.keys)
        window_columns = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return self.holding(self.rows.withColumns(window_columns))

    def collapsed(self) -> Self:
        """Deduplicate rows with a `copies` count, as hash partitioning cannot spread duplicates."""
        if "copies" in self.rows.columns:
            return self
        if self.are_distinct:
            return self.holding(self.rows.selectExpr("*", "1L AS copies"))
        return self.holding(
            self.rows.groupBy(self.rows.columns).agg(F.expr("count(*) AS copies"))
        )

    def pinned(self) -> Self:
        """Persist large groups for repeated reads. Small groups already reuse shuffle files."""
        if not self.is_large or self.rows is self.stored:
            return self
        stored = store(self.rows)
        return replace(self, rows=stored, stored=stored)


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Groups], DataFrame],
    *,
    unique: str | None = None,
    partners: DataFrame | None = None,
    tallies: Mapping[str, GroupAggregate] | None = None,
    reads_once: bool = False,
) -> DataFrame:
    """Apply `func` separately to the small and large groups, and union the results.

    If `unique` is given, each group is deduplicated on that column. A group is also large if it has
    too many rows in `partners`, weighted by `copies` if present. Both inputs are read more than
    once, so persist them first if they are expensive to compute.

    Unless `reads_once` is set, large groups are first persisted separately from the small ones.
    Later passes over them read only their own rows, and the input is scanned three times.
    """
    keys = list(keys)
    stats = _compute_group_stats(df, partners, keys, tallies or {})
    has_large = stats.n_large > 0
    has_small = stats.n_groups > stats.n_large or not has_large
    # Filter up front: joins would add this filter only to their own branch, blocking shuffle reuse.
    df = df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))

    def process_groups(is_large: bool) -> DataFrame:
        groups = Groups(df, keys, is_large, stats, unique)
        should_isolate = is_large and has_small
        subset = _prefilter_large_groups(df, stats) if should_isolate else df
        subset = groups.share_of(subset) if has_small else subset
        groups = groups.holding(
            subset.dropDuplicates([*keys, unique]) if unique else subset
        )
        return func(groups.pinned() if should_isolate and not reads_once else groups)

    return (
        union_by_name([process_groups(False), process_groups(True)])
        if has_small and has_large
        else process_groups(has_large)
    )


def _prefilter_large_groups(df: DataFrame, stats: GroupStats) -> DataFrame:
    """Filter on the first key if there are few large groups. Small-group rows may remain."""
    key = stats.large_groups.keys[0]
    if stats.n_large > _MAX_FILTER_GROUPS or dict(df.dtypes)[key] not in (
        "int",
        "bigint",
        "string",
    ):
        return df
    values = [value for (value,) in stats.large_groups.rows.select(key).collect()]
    return df.filter(F.col(key).isin(values))


def _compute_group_stats(
    df: DataFrame,
    partners: DataFrame | None,
    keys: list[str],
    tallies: Mapping[str, GroupAggregate],
) -> GroupStats:
    spark = df.sparkSession
    max_group_rows = settings.max_group_rows(spark)
    values = {name: spec.value for name, spec in tallies.items()}
    weighted = df.select(
        *keys, *alias_columns({"n_rows": "1L", "n_partners": "0L"} | values)
    )
    if partners is not None:
        weight = "copies" if "copies" in partners.columns else "1L"
        weighted = weighted.union(
            partners.selectExpr(*keys, "0L", weight, *["NULL"] * len(values))
        )
    group_aggs = {"group_rows": "sum(n_rows)", "group_partners": "sum(n_partners)"}
    group_aggs |= {
        f"group_{name}": spec.aggregate(F.col(name)) for name, spec in tallies.items()
    }
    metric_aggs = {
        "n_groups": "count(*)",
        "n_rows": "coalesce(sum(group_rows + group_partners), 0)",
        "n_keyless": f"count_if({' OR '.join(f'`{key}` IS NULL' for key in keys)})",
    }
    observation = Observation()
    sizes = (
        weighted.groupBy(keys)
        .agg(*alias_columns(group_aggs))
        .observe(observation, *alias_columns(metric_aggs))
    )
    large_groups = Lookup(
        sizes.filter(f"greatest(group_rows, group_partners) > {max_group_rows}"),
        keys,
        rows_in_large="coalesce(sum(group_rows), 0)",
        most_partners="coalesce(max(group_partners), 0)",
    )
    metrics = observation.get
    if metrics["n_keyless"]:
        raise ValueError(
            f"some rows have a null key among {keys}; fill it in or leave them out"
        )
    n_tasks = settings.task_count(spark, metrics["n_rows"])
    return GroupStats(
        large_groups=large_groups,
        n_groups=metrics["n_groups"],
        n_large=large_groups.n_rows,
        rows_in_large=large_groups.measured["rows_in_large"],
        most_partners=large_groups.measured["most_partners"],
        n_tasks=(
            n_tasks if large_groups.n_rows else min(n_tasks, metrics["n_groups"] + 1)
        ),
        tallies=tallies,
    )


def with_global_group_key(df: DataFrame) -> DataFrame:
    """Add the constant `GLOBAL_GROUP_KEYS` column, placing all rows in one group.

    Uses a generator because a literal would be constant-folded, causing nested loop joins.
    """
    return df.withColumn(GLOBAL_GROUP_KEYS[0], F.expr("explode(array(0))"))


def on_any_keys(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to accept arbitrary `keys`, or none for a single global group.

    Keys are temporarily renamed to avoid collisions with columns that the operator adds.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        arguments = signature(operator).bind(*args, **kwargs).arguments
        aliases = {
            key: f"group_key_{i}" for i, key in enumerate(arguments.get("keys", ()))
        }
        for name, value in arguments.items():
            if isinstance(value, DataFrame):
                arguments[name] = (
                    value.withColumnsRenamed(aliases)
                    if aliases
                    else with_global_group_key(value)
                )
        result = operator(
            **{**arguments, "keys": list(aliases.values()) or GLOBAL_GROUP_KEYS}
        )
        if not aliases:
            return result.drop(*GLOBAL_GROUP_KEYS)
        return result.withColumnsRenamed({name: key for key, name in aliases.items()})

    return wrapper


def lowest(
    df: DataFrame, keys: Sequence[str], *order: str | Column, **aggregates: str
) -> DataFrame:
    """Return each group's first row by `order`, along with any per-group SQL aggregates."""
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    first_row = F.min_by(F.expr(f"struct({value_columns})"), F.struct(*order)).alias(
        "first"
    )
    return (
        df.groupBy(*keys)
        .agg(first_row, *alias_columns(aggregates))
        .select(*keys, "first.*", *aggregates)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def repeat_rows(df: DataFrame, count_expr: str, index_col: str) -> DataFrame:
    """Repeat each row `count_expr` times, with a zero-based index in `index_col`.

    Large repeat counts are split into chunks and distributed across tasks.
    """
    spark = df.sparkSession
    chunk_size = settings.max_group_rows(spark)
    chunk_starts = F.expr(f"explode(sequence(0L, {count_expr} - 1, {chunk_size}))")
    indices = F.expr(
        f"explode(sequence(run_start, least(run_start + {chunk_size}, {count_expr}) - 1))"
    )
    chunks = df.filter(f"{count_expr} > 0").withColumn("run_start", chunk_starts)
    chunks = chunks.repartition(settings.task_count(spark), *chunks.columns)
    return chunks.withColumn(index_col, indices).drop("run_start")
