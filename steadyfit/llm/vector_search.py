"""Exact maximum inner product search over quantised vectors.

Vectors are hash-partitioned into blocks of bounded size. Each pass replicates one bounded batch of
queries to every block, so it shuffles about twice the vector data regardless of the query count.
Nothing is broadcast, and each block returns only its top k results per query.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyfit import settings
from steadyfit.llm.frames import per_block
from steadyfit.llm.kernels import segments
from steadyfit.operators.groups import union_by_name
from steadyfit.sources.workspace import store_and_clean_up


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`, whose components x are quantised to
    `floor(scale * x)`; other columns are ignored. The score is the integer inner product, with ties
    broken by the lower id. A query never matches its own id. Rows with a null id, a null vector, or
    a null or non-finite component are dropped, and an empty input produces no rows. Shorter vectors
    are zero-padded, and values are clamped to the 64-bit range. Duplicate vector rows are each
    returned as a match; query rows with the same id share one ranking. `block_components` sets the
    block size and does not affect the result.
    """
    if min(k, block_components) < 1:
        raise ValueError("k and block_components must be at least 1")
    spark = vectors.sparkSession
    queries, vectors = _quantise_embeddings(queries, scale), _quantise_embeddings(
        vectors, scale
    )
    combined = queries.withColumn("is_query", F.lit(True)).unionByName(vectors, True)
    n_queries, n_rows, max_dim = combined.selectExpr(
        "count(is_query)", "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    n_passes, n_blocks = (
        math.ceil(n * max_dim / block_components)
        for n in (n_queries, n_rows - n_queries)
    )
    n_passes, n_blocks = max(n_passes, 1), max(n_blocks, settings.task_count(spark))

    def run_search_pass(pass_index: int) -> DataFrame:
        query_batch = queries.filter(
            F.pmod(F.xxhash64("vec_id", "vector"), n_passes) == pass_index
        )
        kernel = partial(segments.search_tile, k=k)
        hits = per_block(
            _build_tiles(query_batch, vectors, n_blocks),
            kernel,
            segments.HITS_SCHEMA,
            n_blocks,
        )
        return _select_top_k(hits, k)

    pass_results = (
        store_and_clean_up(spark, partial(run_search_pass, pass_index))
        for pass_index in range(n_passes)
    )
    return _select_top_k(union_by_name(pass_results), k)


def _build_tiles(queries: DataFrame, vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each vector to one `block` and replicate each distinct query to all blocks."""
    partitioned_queries = queries.repartition(
        settings.task_count(queries.sparkSession), "vec_id", "vector"
    )
    all_blocks_sql = f"explode(sequence(0L, {n_blocks - 1})) AS block"
    # Salt with the partition id to spread identical rows; scores do not depend on the block.
    salted_block_sql = (
        f"pmod(xxhash64(vec_id, spark_partition_id()), {n_blocks}) AS block"
    )
    replicated_queries = partitioned_queries.distinct().selectExpr(
        "*", "true AS is_query", all_blocks_sql
    )
    return replicated_queries.union(
        vectors.selectExpr("*", "false AS is_query", salted_block_sql)
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _quantise_embeddings(df: DataFrame, scale: int) -> DataFrame:
    is_finite = "coalesce(abs(double(x)) < double('inf'), false)"
    valid_df = df.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite})"
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )
