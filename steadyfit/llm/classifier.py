"""A quality classifier: logistic regression on hashed word n-grams.

Shards are trained in parallel with follow-the-regularised-leader (FTRL) updates, and their states
are averaged after each round. The examples are partitioned once; after that, only the fixed-size
optimiser state is exchanged between tasks.
"""

import math
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.seeded import uniform
from steadyfit.llm.frames import (
    dealt_once,
    null_to_empty,
    per_block,
    apply_text_kernel,
    estimate_num_partitions,
    with_struct_fields,
)
from steadyfit.llm.kernels import logistic
from steadyfit.llm.kernels.logistic import TrainingConfig
from steadyfit.sources.workspace import materialize_and_measure, scratch_scope, store

_SHARD_BYTES = 6 << 20
# Each task pre-aggregates its shards' updates, so it shuffles at most one row per weight.
_SHARDS_PER_TASK = 3


class Classifier(NamedTuple):
    """A trained model: one weight per hashed feature, and the config that defines the features."""

    weights: np.ndarray
    training: TrainingConfig

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so later jobs can score without retraining."""
        model = pa.table(
            {"weights": [self.weights], "training": [asdict(self.training)]}
        )
        spark.createDataFrame(model).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a model written by `save`."""
        (model,) = spark.read.parquet(path).toArrow().to_pylist()
        return cls(np.array(model["weights"]), TrainingConfig(**model["training"]))


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train on the full `text` of the documents whose `doc_id` has a `label` of 0 or 1.

    Other labels and null ids are ignored, null text is treated as empty, and rows are deduplicated.
    With no examples, all weights are 0 and every score is 0.5. A sample of up to
    `training.max_examples` labels is broadcast to avoid shuffling the documents. Training is
    deterministic for a given seed.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    state = np.zeros((2, 1 << training.hash_bits))
    with scratch_scope(spark):
        sampled_labels = _sample_labels(docs, labels, training)
        examples, n_bytes = _deduplicate_examples(
            texts.join(F.broadcast(sampled_labels), "doc_id")
        )
        n_blocks = n_bytes // _SHARD_BYTES + 1
        row_hash = F.xxhash64("doc_id", "text", "label")
        block = F.pmod(row_hash, n_blocks)
        shards = examples.select(
            "text", "label", row_hash.alias("ticket"), block.alias("block")
        )
        n_tasks = min(
            estimate_num_partitions(spark, n_bytes),
            math.ceil(n_blocks / _SHARDS_PER_TASK),
        )
        with dealt_once(shards, n_tasks) as partitioned:
            n_shards = partitioned.select("block").distinct().count()
            for merge_round in range(training.n_merges if n_shards else 0):
                train_shard = partial(
                    logistic.learn_shard,
                    state=state,
                    training=training,
                    merge=merge_round,
                )
                updates = per_block(
                    partitioned,
                    train_shard,
                    "column INT, z DOUBLE, n DOUBLE",
                    n_tasks=None,
                )
                state = state + _sum_shard_updates(updates, state.shape) / n_shards
    return Classifier(logistic.compute_ftrl_weights(*state, training), training)


def score_quality(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a `score` column with the probability of label 1 given each document's full text.

    Null or blank text has no n-grams and is scored by its length alone.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": logistic.predict_probabilities(texts, *classifier)}

    return with_struct_fields(
        docs,
        apply_text_kernel(null_to_empty("text"), score_batch, "score DOUBLE", 1 << 18),
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample the valid labels with the lowest seeded random keys, pre-filtering before the sort."""
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels, totals = materialize_and_measure(
        valid_labels, store, n_rows="count(*)"
    )
    sample_key = uniform(training.seed, "example", "doc_id")
    oversample_fraction = (2 * training.max_examples + 100) / max(totals["n_rows"], 1)
    candidates = valid_labels.filter(sample_key < oversample_fraction)
    return candidates.orderBy(sample_key, "doc_id", "label").limit(
        training.max_examples
    )


def _deduplicate_examples(labelled_docs: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct examples and return them with their total text size in bytes.

    Texts are shuffled only if a (`doc_id`, `label`) pair is duplicated.
    """
    aggregates = {
        "n_rows": "count(*)",
        "n_bytes": "coalesce(sum(octet_length(text)), 0)",
    }
    examples, totals = materialize_and_measure(labelled_docs, store, **aggregates)
    if examples.select("doc_id", "label").distinct().count() < totals["n_rows"]:
        examples, totals = materialize_and_measure(
            examples.distinct(), store, **aggregates
        )
    return examples, totals["n_bytes"]


def _sum_shard_updates(updates: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the shard updates, using decimals so the result does not depend on row order."""
    sums = (
        F.sum(F.col(name).cast("decimal(28, 15)")).cast("double") for name in ("z", "n")
    )
    feature_indices, *totals = updates.groupBy("column").agg(*sums).toArrow().columns
    summed = np.zeros(shape)
    summed[:, feature_indices.to_numpy()] = [total.to_numpy() for total in totals]
    return summed
