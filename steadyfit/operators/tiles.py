"""Build tiles, each pairing a bounded block of a group's points with a bounded chunk of its models.

Comparing N points with K models is N*K work, but the cross join is never materialised. A kernel
reduces each tile in one call. Tiles are built in one of three ways:

- A small group is a single tile.
- If large groups have few models, the models are broadcast and the points are not shuffled.
- Otherwise a large group is split into a grid of tiles, assembled by an equi-join.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steadyfit import settings
from steadyfit.kernels.batches import Kernel, run_in_place, run_kernel
from steadyfit.operators.groups import Groups
from steadyfit.operators.lookup import Lookup

# Above this many models per group, scoring a point costs more than shuffling it to an idle core.
MAX_IN_PLACE_MODELS = 1024

# Above this many groups, a task's input rows split into blocks that are too small.
_GROUP_COUNT_THRESHOLD = 256


class Measure(NamedTuple):
    """The SQL type of a per-model kernel result, and the function that aggregates it over tiles."""

    sql_type: str
    add_up: Callable[[str], Column] = F.sum


def block_rows(rows: DataFrame) -> int:
    """Return the mean block size: half the group row limit, to leave headroom for hash skew."""
    return max(1, settings.max_group_rows(rows.sparkSession) // 2)


def pack(rows: DataFrame, keys: Sequence[str], name: str = "points") -> DataFrame:
    """Collect each group's non-key columns into one array of structs. Group size must be bounded."""
    fields = ", ".join(f"`{column}`" for column in rows.columns if column not in keys)
    return rows.groupBy(*keys).agg(F.expr(f"collect_list(struct({fields})) AS {name}"))


def with_seed(packed: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add a non-negative `seed` column derived only from the given seed and the row's keys."""
    return packed.withColumn(
        "seed", F.shiftrightunsigned(F.xxhash64(F.expr(f"{seed}L"), *keys), 1)
    )


def map_packed(
    packed: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Run a kernel on every packed row. The result has the keys and the columns of `schema`."""
    mapper, result_schema = _make_arrow_mapper(kernel, packed, keys, schema)
    return packed.mapInArrow(mapper, result_schema)


class Tiling:
    """A set of tiles that covers each point-model pair within a group exactly once.

    Large groups are processed in place, without shuffling their points, if they average at most
    `few_models` models.
    """

    def __init__(
        self, groups: Groups, models: DataFrame, few_models: int = MAX_IN_PLACE_MODELS
    ):
        self.groups = groups
        self.models = models
        self.is_in_place = False
        n_large = groups.census.n_large
        if groups.is_large and few_models and n_large <= _GROUP_COUNT_THRESHOLD:
            lookup = Lookup(models, groups.keys)
            self.models = lookup.rows
            self.is_in_place = (
                lookup.fits_broadcast and lookup.n_rows <= few_models * n_large
            )

    @property
    def splits_models(self) -> bool:
        """Whether the models compared with a point may be split across multiple tiles."""
        return self.groups.has_many_partners and not self.is_in_place

    def map(self, kernel: Kernel, schema: str, how: str = "inner") -> DataFrame:
        """Run a kernel on each tile, as in `map_packed`. `how="left"` keeps points without models."""
        points, keys = self.groups.rows, self.groups.keys
        if not self.is_in_place:
            return map_packed(
                pack_tiles(self.groups, self.models, how), keys, kernel, schema
            )
        mapper, result_schema = _make_arrow_mapper(kernel, points, keys, schema)
        # The models are known to fit in a broadcast, and are broadcast with the function's closure.
        in_place_mapper = partial(
            run_in_place,
            run=mapper,
            models=self.models.toArrow(),
            keys=keys,
            block_rows=4 * block_rows(points),
            keep_all=how == "left",
        )
        return points.mapInArrow(in_place_mapper, result_schema)

    def sum_per_model(
        self, kernel: Kernel, measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Aggregate the measures of each model the kernel returns over all its group's points.

        Models must be distinct rows without nulls. The measures are 0 for a group with no points.
        """
        keys = self.groups.keys
        columns = [
            f"`{name}` {dtype}"
            for name, dtype in self.models.dtypes
            if name not in keys
        ]
        columns += [f"{name} {measure.sql_type}" for name, measure in measures.items()]
        per_tile = self.map(kernel, ", ".join(columns), "right")
        if not self.groups.is_large:
            return per_tile
        if self.is_in_place:
            zeros = (f"0 AS {name}" for name in measures)
            per_tile = per_tile.unionByName(self.models.selectExpr("*", *zeros))
        sums = (measure.add_up(name).alias(name) for name, measure in measures.items())
        return per_tile.groupBy(self.models.columns).agg(*sums)


def pack_tiles(groups: Groups, models: DataFrame, how: str = "inner") -> DataFrame:
    """Build rows of keys, `points` and `models` that cover each point-model pair in a group once.

    `how` is `left` to keep points without models, or `right` to keep models without points.
    """
    keys = groups.keys
    if not groups.is_large:
        return pack(groups.rows, keys).join(
            pack(models, keys, "models").hint("merge"), keys, how
        )
    # A group's tasks form a grid. Replicate each block along a row and each chunk along a column.
    row_cells = "sequence(block % height * width, block % height * width + width - 1)"
    column_cells = "sequence(block % width, height * width - 1, width)"
    blocks = _hash_into_blocks(
        groups, groups.collapsed().rows, "points", "n_blocks", row_cells
    )
    chunks = _hash_into_blocks(groups, models, "models", "n_chunks", column_cells)
    tiles = blocks.drop("block").join(
        chunks.drop("block").hint("merge"), ["task", *keys], how
    )
    return tiles.drop("task")


def _hash_into_blocks(
    groups: Groups, rows: DataFrame, name: str, n_buckets: str, cells: str
) -> DataFrame:
    """Hash each group's rows into `n_buckets` blocks, and pack each in the tasks of its `cells`.

    `n_buckets` and `cells` are SQL expressions over the group's layout: `n_blocks` point blocks and
    `n_chunks` model chunks, joined in a `height` by `width` grid. Cells are assigned to consecutive
    tasks, because hashing a few tiles would often put several in one task and leave others idle.
    """
    keys = groups.keys
    n_tasks = groups.census.n_tasks
    block_size = block_rows(rows)
    # This grid shape minimises the replication of blocks and chunks.
    best_width = f"greatest(1, floor(sqrt({n_tasks} * n_chunks / n_blocks)))"
    first_task = F.pmod(F.xxhash64(*keys), F.lit(n_tasks))
    repartitioned = (
        groups.census.large_groups.join(rows)
        .selectExpr(
            "*",
            f"greatest(1, ceil(group_rows / {block_size})) AS n_blocks",
            f"greatest(1, ceil(group_partners / {block_size})) AS n_chunks",
            f"least(n_chunks, {n_tasks}, {best_width}) AS width",
            f"least(n_blocks, {n_tasks} div width) AS height",
        )
        .withColumn("block", F.pmod(F.xxhash64(*rows.columns), n_buckets))
        .withColumn("cell", F.expr(f"explode({cells})"))
        .withColumn("task", ((first_task + F.col("cell")) % n_tasks).cast("int"))
        .select("task", "block", *rows.columns)
        .repartitionById(n_tasks, "task")
    )
    return pack(repartitioned, ["task", *keys, "block"], name)


def _make_arrow_mapper(
    kernel: Kernel, rows: DataFrame, keys: Sequence[str], schema: str
) -> tuple[Callable, StructType]:
    """Wrap the kernel as a function over Arrow batches, and return it with its output schema."""
    kernel_schema = StructType.fromDDL(schema)
    mapper = partial(
        run_kernel,
        kernel=kernel,
        keys=list(keys),
        schema=to_arrow_schema(kernel_schema),
    )
    return mapper, StructType([rows.schema[key] for key in keys] + kernel_schema.fields)
