"""Test similarity sketches, connected components and near-duplicate groups against brute force."""

import random

import numpy as np
import pytest

from steadyfit.llm.components import connected_components
from steadyfit.llm.kernels.sketches import fill_sketches
from steadyfit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    generate_text,
)


def test_single_element_fills_every_sketch_bin():
    sketch = fill_sketches(np.array([7], np.uint64), np.array([1]), 192)
    assert len(np.unique(sketch)) == 192 and sketch.max() < np.iinfo(np.uint64).max


@pytest.mark.parametrize("size", [10, 1000])
def test_sketch_match_rate_estimates_jaccard_similarity(size):
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(300, size), dtype=np.uint64
    )
    sizes = np.full(300, size * 9 // 10)
    first, second = (
        fill_sketches(subset.ravel(), sizes, 128)
        for subset in (hashes[:, size // 10 :], hashes[:, : -size // 10])
    )
    match_rates = (first == second).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() <= 1.1 * np.sqrt(0.8 * 0.2 / 128)


@pytest.mark.parametrize("tail_links", [0, 30, 1000])
def test_connected_components_of_path_star_and_random_graphs(spark, tail_links):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(-10, 20)] + [(199, n) for n in range(100, 199)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    actual = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"), tail_links
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(actual.collect()) == brute_force.components(nodes, edges)


def assert_matches_brute_force(spark, texts, similarity, **options):
    actual = collect_sorted(
        near_duplicate_groups(documents(spark, texts), similarity, **options)
    )
    shingle_size = similarity.shingle_words
    percent = similarity.percent
    assert actual == brute_force.near_duplicates(
        dict(enumerate(texts)), shingle_size, percent
    )


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(3, 85)])
def test_handles_clusters_transitive_chains_and_edge_case_texts(spark, similarity):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "two words",
        "TWO\twords",
        "École",
        "école",
    ]
    texts += [
        apply_random_edits(generate_text(200, cluster), n, n)
        for cluster in range(8)
        for n in range(0, 12, 2)
    ]
    chain = [generate_text(300, 50)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], 5, step))
    texts += [
        *chain,
        generate_text(20_000, 60),
        apply_random_edits(generate_text(20_000, 60), 100, 1),
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, similarity)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    actual = collect_sorted(
        near_duplicate_groups(documents(spark, texts), SimilarityConfig(3, 85))
    )
    assert [row["component_id"] for row in actual] == [0, 0, 2, 3]


def test_large_candidate_groups_preserve_all_matches(spark):
    near_duplicates = [
        apply_random_edits(generate_text(200, 1), 1 + seed % 9, seed)
        for seed in range(80)
    ]
    templated_texts = [
        f"{generate_text(100, 2)} {generate_text(5 + seed % 20, 100 + seed)}"
        for seed in range(70)
    ]
    variants = [f"{text} end" for text in templated_texts[::3]]
    texts = near_duplicates + templated_texts + variants
    assert_matches_brute_force(spark, texts, SimilarityConfig(3, 85), block_docs=2)


def test_keeps_null_ids_and_deduplicates_identical_rows(spark):
    text = generate_text(50, 1)
    docs = documents(spark, [text, text, text, text, None], ids=[3, 3, 9, None, 5])
    rows = collect_sorted(near_duplicate_groups(docs))
    groups = [(row["doc_id"], row["component_id"], row["kept"]) for row in rows]
    assert groups == [
        (3, 3, True),
        (3, 3, True),
        (5, 5, True),
        (9, 3, False),
        (None, None, True),
    ]
    assert [row["doc_id"] for row in collect_sorted(drop_near_duplicates(docs))] == [
        3,
        5,
        None,
    ]
