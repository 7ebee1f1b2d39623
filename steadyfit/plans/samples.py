"""Jobs that index and sample the measured points."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.seeded import sample_fraction, uniform
from steadyfit.operators.consensus import pairs_with_replacement
from steadyfit.operators.draws import Search
from steadyfit.operators.groups import (
    GLOBAL_GROUP_KEYS,
    with_global_group_key,
    apply_by_group_size,
)
from steadyfit.operators.line_fit import draw_pairs
from steadyfit.operators.ordered import with_position
from steadyfit.settings import ITERATIONS, SEED
from steadyfit.sources.tables import SET_KEYS, read_usable_points

PAIR_COLUMNS = ["slot", "point_id_1", "x1", "y1", "point_id_2", "x2", "y2"]


def point_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable point a per-set and a global row index for positional lookups.

    Both indexes are zero-based, contiguous and ordered by `received_at`, then `point_id`. Points
    are deduplicated by `point_id`.
    """
    points = read_usable_points(spark, data_dir, "point_id", "received_at").drop(
        "x", "y"
    )
    add_table_index = partial(
        with_position, order=["received_at", "point_id"], position="table_index"
    )
    add_set_index = partial(with_position, order=["table_index"], position="set_index")
    indexed_points = apply_by_group_size(
        with_global_group_key(points),
        GLOBAL_GROUP_KEYS,
        add_table_index,
        unique="point_id",
    )
    indexed_points = indexed_points.select("point_id", "set_id", "table_index")
    indexed_points = apply_by_group_size(indexed_points, SET_KEYS, add_set_index)
    return indexed_points.select("point_id", "set_id", "set_index", "table_index")


def bernoulli_sample(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS, seed: int = SEED
) -> DataFrame:
    """Take two independent samples of the usable points, each sized for `iterations` draws.

    Returns one row per `side` and sampled point. Each side includes a point with probability
    `fraction`. Sampling is keyed on `point_id`, so duplicates count once and the result is
    independent of row order.
    """
    points = read_usable_points(spark, data_dir, "point_id")
    count_df = points.agg(F.expr("count(DISTINCT point_id) AS n_points"))
    fraction = F.lit(
        count_df.select(sample_fraction(f"{iterations}", "n_points")).first()[0]
    )
    draws = F.array(
        *(uniform(side_seed, "keep", "point_id") for side_seed in (seed, seed + 1))
    )
    return (
        points.select("*", F.posexplode(draws).alias("side", "draw"))
        .withColumn("fraction", fraction.cast("double"))
        .filter("draw < fraction")
        .selectExpr("side + 1 AS side", "point_id", "x", "y", "fraction")
        .dropDuplicates(["side", "point_id"])
    )


def sample_pairs_zipped(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS, seed: int = SEED
) -> DataFrame:
    """Sample pairs for each set by zipping two samples drawn without replacement.

    These are the pairs used by the main fit: `iterations` per set, capped at its usable row count.
    Duplicates are retained, and the points in a pair may have the same x.
    """
    pairs = draw_pairs(
        read_usable_points(spark, data_dir, "point_id"), SET_KEYS, iterations, seed
    )
    return pairs.select("set_id", *PAIR_COLUMNS)


def sample_pairs_with_replacement(
    spark: SparkSession, data_dir: str, iterations: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Draw pairs of points with different x from the whole table, with replacement.

    One row per `slot`, each an independent and uniform pick among all such pairs. Repeats count.
    """
    points = read_usable_points(spark, data_dir, "point_id")
    pairs = pairs_with_replacement(
        points, keys=(), search=Search(iterations, seed=seed)
    )
    return pairs.select(PAIR_COLUMNS)
