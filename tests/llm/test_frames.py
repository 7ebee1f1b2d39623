"""Tests for the shared key-filtering and block-partitioning helpers."""

import pytest
from pyspark.sql import functions as F

from steadyfit.llm import frames


@pytest.mark.parametrize("word_bits, most_passing", [(19, 310), (4, 1500), (1, 3000)])
def test_key_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, word_bits, most_passing
):
    monkeypatch.setattr(frames, "_SIEVE_WORD_BITS", word_bits)
    splits = frames.split_by_key_filter(
        spark.range(3000), F.col("id"), spark.range(0, 3000, 10)
    )
    candidate_ids, rejected_ids = (
        [row_id for (row_id,) in split.collect()] for split in splits
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(3000))
    assert (
        set(range(0, 3000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )


def test_kernel_receives_complete_blocks_across_arrow_batches(spark):
    def count_rows(block):
        return {"block": [block["block"][0].as_py()], "n": [len(block)]}

    df = spark.range(75_000).selectExpr("id % 5 AS block")
    block_sizes = frames.per_block(df, count_rows, "block BIGINT, n BIGINT", n_tasks=2)
    assert sorted(block_sizes.collect()) == [(block, 15_000) for block in range(5)]


def test_prepartitioned_blocks_stay_intact_and_evenly_distributed(spark):
    def count_rows(block):
        return {"block": [block["block"][0].as_py()], "n": [len(block)]}

    with frames.dealt_once(
        spark.range(72_000).selectExpr("id % 6 AS block"), 3
    ) as partitioned:
        block_sizes = frames.per_block(
            partitioned, count_rows, "block BIGINT, n BIGINT", n_tasks=None
        )
        for _ in range(2):
            assignments = block_sizes.withColumn(
                "task", F.spark_partition_id()
            ).collect()
            assert sorted(assignments) == [
                (block, 12_000, block % 3) for block in range(6)
            ]
