"""Test top-k maximum inner product search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from steadyfit.llm.kernels import segments
from steadyfit.llm.kernels.segments import search_tile, segment_statistics
from steadyfit.llm.vector_search import top_inner_products
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns


def search(spark, vectors, query_ids, k, **options):
    df = with_conflicting_columns(
        spark.createDataFrame(vectors, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )
    hits = top_inner_products(df.filter(df.vec_id.isin(query_ids)), df, k, **options)
    return sorted(map(tuple, hits.collect()))


def test_finer_segments_give_tighter_upper_bounds():
    vectors = np.random.default_rng(0).integers(-500, 500, (40, 64)).cumsum(axis=1)
    bounds = [level @ level.T for level in segment_statistics(vectors)] + [
        vectors @ vectors.T
    ]
    assert len(bounds) == 4
    assert all(
        (coarse >= fine - 1e-3).all() for coarse, fine in zip(bounds, bounds[1:])
    )


@pytest.mark.parametrize("width, block_rows", [(64, 2048), (37, 16), (1, 30)])
def test_handles_random_smooth_and_identical_vectors(spark, width, block_rows):
    values = np.random.default_rng(width).normal(size=(400, width))
    values[100:250] = values[100:250].cumsum(axis=1)
    values[250:] = values[250]
    vectors = list(enumerate(values.tolist()))
    query_ids = set(range(0, 400, 10))
    actual = search(spark, vectors, query_ids, 10, block_components=width * block_rows)
    assert actual == brute_force.top_inner_products(vectors, query_ids, 10)


def test_search_tile_handles_many_batches_and_duplicate_vectors():
    vectors = np.random.default_rng(0).integers(-9, 9, (7000, 16))
    vectors[::3] = 9
    ids = np.arange(7000)
    rows = [*range(7000), *range(300)]
    is_query = np.arange(len(rows)) >= len(ids)
    tile = pa.record_batch(
        {"vec_id": rows, "vector": list(vectors[rows]), "is_query": is_query}
    )
    scores = vectors[:300] @ vectors.T
    np.fill_diagonal(scores, -9999)
    expected_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert search_tile(tile, 5)["vec_id"].tolist() == expected_ids.ravel().tolist()


def make_tile_batch(vectors: np.ndarray, n_queries: int) -> pa.RecordBatch:
    """Build a batch with all vectors as candidates and the first `n_queries` repeated as queries."""
    rows = [*range(len(vectors)), *range(n_queries)]
    is_query = np.arange(len(rows)) >= len(vectors)
    return pa.record_batch(
        {"vec_id": rows, "vector": list(vectors[rows]), "is_query": is_query}
    )


def test_bounds_prune_most_pairs_even_for_random_vectors(monkeypatch):
    original_exact, pair_counts = segments._exact, []

    def count_and_score(rows, left, right):
        pair_counts.append(len(left))
        return original_exact(rows, left, right)

    monkeypatch.setattr(segments, "_exact", count_and_score)
    search_tile(
        make_tile_batch(np.random.default_rng(0).integers(-500, 500, (4000, 64)), 50),
        10,
    )
    assert 50 * 10 <= sum(pair_counts) < 0.05 * 50 * 4000


def test_ranks_scores_exactly_beyond_double_precision():
    vectors = np.array([[2**30, 1], *([2**30, n] for n in range(1, 100))])
    hits = search_tile(make_tile_batch(vectors, 1), 3)
    assert hits["vec_id"].tolist() == [99, 98, 97]
    assert hits["score"].tolist() == [2**60 + 99, 2**60 + 98, 2**60 + 97]


@pytest.mark.parametrize("kind", ["FLOAT", "DOUBLE"])
def test_drops_rows_with_any_null_or_non_finite_component(spark, kind):
    invalid_values = [None, float("nan"), float("inf"), float("-inf")]
    invalid_vectors = [
        vector
        for x in invalid_values
        for vector in ([x], [x, 1.0], [1.0, x], [None, x])
    ]
    valid_rows = [(0, [1.0, -0.0]), (1, [0.5]), (1, [0.5]), (2, [])]
    vectors = [*valid_rows, (None, [1.0]), (3, None), *enumerate(invalid_vectors, 4)]
    df = spark.createDataFrame(vectors, f"vec_id INT, embedding ARRAY<{kind}>")
    hits = top_inner_products(df.filter("vec_id = 0 OR vec_id > 2"), df)
    assert sorted(map(tuple, hits.collect())) == [
        (0, 1, 1, 2**19),
        (0, 2, 1, 2**19),
        (0, 3, 2, 0),
    ]


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    valid_vectors = [
        [],
        [0.0, 0.0],
        [-0.0001],
        [1.0, 2.0, 3.0],
        [3e6, -1.0],
        [-1.0, 0.5],
    ]
    vectors = [
        *enumerate(invalid_vectors + valid_vectors),
        (9, [-1.0, 0.5]),
        (None, [5.0, 5.0]),
    ]
    query_ids = set(range(10))
    expected = brute_force.top_inner_products(vectors, query_ids, 10)
    assert search(spark, vectors, query_ids, 10) == expected
    assert search(spark, [], {0}, 10) == search(spark, [(0, [1.0])], {0}, 10) == []


def test_clamps_overflowing_scores_to_int64_range(spark):
    vectors = [(0, [1e30, 0.0]), (1, [1e30, 1.0]), (2, [-1e30, 0.0]), (3, [0.0, 1.0])]
    assert [hit[3] for hit in search(spark, vectors, {0}, 3)] == [
        2**63 - 1,
        0,
        -(2**63),
    ]
