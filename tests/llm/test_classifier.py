"""Tests for the quality classifier, including evaluation on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from steadyfit.llm import frames
from steadyfit.llm.classifier import (
    Classifier,
    TrainingConfig,
    score_quality,
    train_classifier,
)
from steadyfit.llm.kernels import logistic
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text


def example(seed: int) -> tuple[str, int]:
    """Generate synthetic prose (label 1) or one of three kinds of low-quality text (label 0)."""
    text = generate_text(40 + seed % 90, seed)
    low_quality = {
        0: text.replace(" ", "$$$ "),
        1: text.upper(),
        2: " ".join([generate_text(6, seed)] * 12),
    }
    return low_quality.get(seed % 8, text), int(seed % 8 not in low_quality)


def make_labelled_documents(spark, seeds):
    texts, labels = zip(*map(example, seeds))
    rows = list(zip(seeds, labels))
    docs = documents(spark, texts, ids=seeds)
    return docs, spark.createDataFrame(rows, "doc_id BIGINT, label INT")


def test_classifies_held_out_documents(spark):
    classifier = train_classifier(
        *make_labelled_documents(spark, range(300)), TrainingConfig(max_examples=200)
    )
    rows = collect_sorted(
        score_quality(make_labelled_documents(spark, range(1000, 1200))[0], classifier)
    )
    assert [int(row["score"] >= 0.5) for row in rows] == [
        example(n)[1] for n in range(1000, 1200)
    ]
    edge_cases = collect_sorted(
        score_quality(documents(spark, EDGE_CASE_TEXTS), classifier)
    )
    assert (
        all(0 <= row["score"] <= 1 for row in edge_cases)
        and edge_cases[0]["score"] == edge_cases[1]["score"]
    )


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark):
    docs, labels = make_labelled_documents(spark, range(60))
    invalid_labels = spark.createDataFrame(
        [(1, None), (2, 7), (None, 1), (999, 0)], labels.schema
    )
    baseline_model = train_classifier(docs, labels)
    labels = labels.union(labels).union(invalid_labels)
    shuffled_model = train_classifier(docs.union(docs).repartition(5), labels)
    np.testing.assert_array_equal(baseline_model.weights, shuffled_model.weights)


def test_merge_rounds_read_cached_shards_without_shuffle(spark, monkeypatch):
    plans, partition_counts = [], []

    def spy_per_block(*args, **kwargs):
        deltas = frames.per_block(*args, **kwargs)
        plan = deltas._jdf.queryExecution().executedPlan().toString()
        plans.append(plan.partition("InMemoryRelation")[0])
        partition_counts.append(deltas.rdd.getNumPartitions())
        return deltas

    docs, labels = make_labelled_documents(spark, range(60))
    n_bytes = docs.selectExpr("sum(octet_length(text))").first()[0]
    monkeypatch.setattr("steadyfit.llm.classifier._SHARD_BYTES", n_bytes // 6 + 1)
    monkeypatch.setattr("steadyfit.llm.classifier.per_block", spy_per_block)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    train_classifier(docs, labels, TrainingConfig(hash_bits=10, n_merges=2))
    assert not any("Exchange" in plan or "Sort" in plan for plan in plans)
    assert partition_counts == [2, 2]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(
    "repeats",
    [[], [(0, None), (0, ""), (1, generate_text(9, 1)), (1, generate_text(50, 2))]],
)
def test_shard_averaging_matches_local_reference_on_edge_cases(
    spark, monkeypatch, repeats
):
    monkeypatch.setattr("steadyfit.llm.classifier._SHARD_BYTES", 200)
    config = TrainingConfig(hash_bits=10, n_merges=2)
    doc_rows = [
        (0, None),
        (None, generate_text(9, 0)),
        *((n, generate_text(9, n)) for n in range(1, 20)),
        *repeats,
    ]
    label_rows = [(n, float(n % 2)) for n in range(20)] + [
        (2, 1.0),
        (3, 1.0),
        (None, 1.0),
        (4, None),
    ]
    docs = spark.createDataFrame(doc_rows, "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame(label_rows, "doc_id BIGINT, label DOUBLE")

    examples = docs.fillna("").join(labels.dropna(), "doc_id").distinct()
    examples_pdf = examples.withColumn(
        "ticket", F.xxhash64("doc_id", "text", "label")
    ).toPandas()
    shard_ids = examples_pdf.ticket % (
        len("".join(examples_pdf.text).encode()) // 200 + 1
    )
    shards = [
        pa.record_batch(shard.to_dict("list"))
        for _, shard in examples_pdf.groupby(shard_ids)
    ]
    state = np.zeros((2, 1 << config.hash_bits))
    for merge_round in range(config.n_merges):
        for delta in [
            logistic.learn_shard(shard, state, config, merge_round) for shard in shards
        ]:
            state[:, delta["column"]] += np.array([delta["z"], delta["n"]]) / len(
                shards
            )

    weights = train_classifier(docs, labels, config).weights
    np.testing.assert_allclose(
        weights, logistic.compute_ftrl_weights(*state, config), atol=1e-9
    )


def test_empty_training_set_scores_all_documents_one_half(spark):
    docs, labels = make_labelled_documents(spark, range(3))
    scored = score_quality(docs, train_classifier(docs, labels.limit(0)))
    assert [row["score"] for row in scored.collect()] == [0.5] * 3


def test_model_save_load_round_trip(spark, tmp_path):
    model = Classifier(
        np.random.default_rng(0).normal(size=32), TrainingConfig(hash_bits=5, l1=0.5)
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = Classifier.load(spark, f"{tmp_path}/model")
    assert loaded.training == model.training and (loaded.weights == model.weights).all()


def test_updates_match_ftrl_formula():
    config = TrainingConfig(n_passes=3)
    shard = pa.record_batch({"text": [""], "label": [1.0], "ticket": [0]})
    deltas = logistic.learn_shard(
        shard, np.zeros((2, 1 << config.hash_bits)), config, 0
    )
    z = n = 0.0
    for _ in range(3):
        learning_rate = config.alpha / (config.beta + n**0.5)
        weight = max(-z - config.l1, 0) / (1 / learning_rate + config.l2)
        gradient = 1 / (1 + np.exp(-2 * weight)) - 1
        z += gradient - ((n + gradient**2) ** 0.5 - n**0.5) / config.alpha * weight
        n += gradient**2
    assert [*deltas["z"], *deltas["n"]] == pytest.approx([z, z, n, n])
