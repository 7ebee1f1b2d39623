"""Test source mixing against hand-computed targets, and for balanced, unbiased sampling."""

import random

import numpy as np
import pytest

from steadyfit.llm.kernels import cube
from steadyfit.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm.corpus import collect_sorted, documents


def make_sized_documents(spark, sizes, sources, **columns):
    return documents(spark, ["w " * size for size in sizes], sources=sources, **columns)


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.uniform(0.05, 0.95, 60)
    balancing_vars = np.column_stack(
        [rng.choice([0, 5, 5, 5, 80, 9000], 60), np.ones(60)]
    )
    samples = np.array(
        [
            cube.run_flight_phase(inclusion_probs, balancing_vars, rng)
            for _ in range(1500)
        ]
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= cube.LANDING_UNITS
    np.testing.assert_allclose(
        samples @ balancing_vars - inclusion_probs @ balancing_vars, 0, atol=1e-4
    )
    np.testing.assert_allclose(samples.mean(axis=0), inclusion_probs, atol=0.05)


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # In code point order the sources are B, a, é and null, with weights 5, 2, 1 and 5. With a budget of
    # 1,500 words, B is capped at 20 and the others split the rest. With 1,700, only é is below its cap.
    docs = make_sized_documents(spark, [10, 190, 300, 500], ["B", "a", "é", None])
    rows = collect_sorted(plan_mix(docs, Mixture((5, 2, 1), budget=1.5)))
    assert [row["target"] for row in rows] == pytest.approx([20, 370, 185, 925])
    rows = collect_sorted(plan_mix(docs, Mixture((5, 2, 1), budget=1.7)))
    assert [row["target"] for row in rows] == pytest.approx([20, 380, 300, 1000])
    assert [row["copies"] for row in rows] == [2, 2, 1, 2]


def test_applies_weights_by_source_name(spark):
    docs = make_sized_documents(spark, [100] * 3, ["web", None, "unnamed"])
    mixed = mix_sources(docs, Mixture({"web": 2, None: 1}))
    assert mixed.columns == docs.columns
    assert [row["source"] for row in collect_sorted(mixed)] == ["web", "web", None]


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(4, 1)) for _ in range(1500)]
    docs = make_sized_documents(spark, sizes, rng.choices("abc", [6, 1, 3], k=1500))
    mixture = Mixture((5, 1, 1), budget=1.1, block_units=100)
    plan = plan_mix(docs, mixture)
    assert collect_sorted(plan) == collect_sorted(
        plan_mix(docs.repartition(7), mixture)
    )
    for _, rows in plan.toPandas().groupby("source"):
        target, source_size = rows[["target", "source_size"]].iloc[0]
        assert source_size == rows["size"].sum()
        assert rows["size"] @ rows["copies"] == pytest.approx(target, rel=0.002)
        assert rows["copies"].sum() == pytest.approx(
            len(rows) * target / source_size, abs=3
        )
        assert (abs(rows["copies"] - target / source_size) < 1).all()


def test_handles_null_texts_null_ids_and_duplicate_rows(spark):
    texts = [None, "", "a b", "a b", "c d e f"]
    docs = documents(spark, texts, ids=[1, 2, 3, 3, None], sources=["blank", *"ssss"])
    rows = collect_sorted(plan_mix(docs, Mixture([1])))
    planned = [
        (row["size"], row["source_size"], row["target"], row["copies"]) for row in rows
    ]
    assert planned == [
        (0, 0, 0, 0),
        (0, 8, 8, 1),
        (2, 8, 8, 1),
        (2, 8, 8, 1),
        (4, 8, 8, 1),
    ]
