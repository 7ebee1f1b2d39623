"""Logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013)."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from steadyfit.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_parent_indices,
    run_starts,
    slice_by_bytes,
)
from steadyfit.llm.kernels.words import Words, find_words, hash_words

_SLICE_BYTES = 1 << 19
_REPEAT_PHRASE_WORDS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    hash_bits: the model has `2 ** hash_bits` weights.
    ngram_words: maximum n-gram length in words.
    alpha, beta: a weight's learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    l1, l2: regularisation strengths. L1 keeps the weights of rare n-grams at exactly 0.
    n_merges: number of times the shard states are averaged.
    n_passes: number of epochs each shard runs between merges.
    max_examples: maximum number of labelled training documents, sampled by a hash of the ID.
    """

    hash_bits: int = 18
    ngram_words: int = 2
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 1e-3
    n_merges: int = 3
    n_passes: int = 4
    max_examples: int = 30_000
    seed: int = 42


class Features(NamedTuple):
    """A sparse matrix in COO format with one row per text. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def extract_features(texts: pa.Array, training: TrainingConfig) -> Features:
    """Compute the relative frequencies of hashed word n-grams and word-shape n-grams.

    Word shapes generalise to unseen words. Each text also gets a length-bucket feature and a
    constant bias feature.
    """
    words = find_words(texts)
    rows = sizes_to_parent_indices(words.counts)
    hashes = hash_words(words)
    text_starts = run_starts(rows)
    ngrams = []
    for tokens in (hashes, _word_shapes(words, hashes, rows, text_starts)):
        ngrams += _hash_ngrams(tokens, text_starts, training.ngram_words)
    all_rows = np.arange(len(texts))
    length_bucket = np.frexp(words.counts)[1].astype(np.uint64)
    text_features = [~length_bucket * GOLDEN_RATIO_64, np.zeros(len(texts), np.uint64)]
    return Features(
        np.concatenate([rows] * len(ngrams) + [all_rows] * 2),
        (np.concatenate(ngrams + text_features) >> (64 - training.hash_bits)).view(
            np.int64
        ),
        np.concatenate(
            [1 / words.counts[rows]] * len(ngrams) + [np.ones(len(texts))] * 2
        ),
    )


def predict_probabilities(
    texts: pa.Array, weights: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the sigmoid of the dot product of each text's sparse features with the weights."""
    rows, columns, values = extract_features(texts, training)
    return (1 + np.tanh(np.bincount(rows, weights.take(columns) * values) / 2)) / 2


def compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the weights minimising the regularised cumulative loss from accumulators `z` and `n`."""
    numerator = np.clip(z, -training.l1, training.l1) - z
    return numerator / ((training.beta + np.sqrt(n)) / training.alpha + training.l2)


def learn_shard(
    shard: pa.RecordBatch, state: np.ndarray, training: TrainingConfig, merge: int
) -> dict:
    """Run online FTRL updates on a shard and return the per-feature deltas of `z` and `n`."""
    shard = shard.sort_by("ticket")
    examples = [
        example
        for chunk in slice_by_bytes(shard["text"], _SLICE_BYTES)
        for example in _sparse_rows(extract_features(shard["text"][chunk], training))
    ]
    labels, (z, n) = shard["label"].to_pylist(), state.copy()
    rng = np.random.default_rng([training.seed, merge])
    for _ in range(training.n_passes):
        for example_idx in rng.permutation(len(examples)):
            columns, values = examples[example_idx]
            prev_z, prev_n = z.take(columns), n.take(columns)
            weights = compute_ftrl_weights(prev_z, prev_n, training)
            gradient = (
                (1 + math.tanh(weights @ values / 2)) / 2 - labels[example_idx]
            ) * values
            n[columns] = new_n = prev_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(prev_n)) / training.alpha
            z[columns] = prev_z + gradient - sigma * weights
    changed = np.flatnonzero(z != state[0])
    return {
        "column": changed,
        "z": (z - state[0])[changed],
        "n": (n - state[1])[changed],
    }


def _sparse_rows(features: Features) -> list[tuple[np.ndarray, np.ndarray]]:
    cell_keys, inverse_idx = np.unique(
        features.rows << 32 | features.columns, return_inverse=True
    )
    row_splits = run_starts(cell_keys >> 32)[1:]
    values = np.bincount(inverse_idx, features.values)
    return list(
        zip(np.split(cell_keys & 0xFFFFFFFF, row_splits), np.split(values, row_splits))
    )


def _hash_ngrams(
    tokens: np.ndarray, text_starts: np.ndarray, max_n: int
) -> list[np.ndarray]:
    """Hash the n-grams of length 1 to `max_n` ending at each token, truncated at the text's start."""
    ngrams = [tokens]
    for _ in range(1, max_n):
        prefix_hashes = np.roll(ngrams[-1], 1)
        prefix_hashes[text_starts] = 0
        ngrams.append(mix64(prefix_hashes * GOLDEN_RATIO_64 + tokens))
    return ngrams


def _word_shapes(
    words: Words, hashes: np.ndarray, rows: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Hash each word's character classes and whether it ends a phrase seen earlier in its text."""
    char_classes = np.bitwise_or.reduceat(
        _BYTE_CHAR_CLASSES.take(words.data), words.starts
    )
    phrase_hashes = _hash_ngrams(hashes, text_starts, _REPEAT_PHRASE_WORDS)[
        -1
    ] + rows.view(np.uint64)
    is_repeat = pd.Index(phrase_hashes).duplicated()
    return mix64((char_classes.astype(np.uint64) << 1 | is_repeat) + GOLDEN_RATIO_64)


def _char_class(character: str) -> int:
    if not character.isascii() or character in " \t\n\v\f\r":
        return 0
    class_matches = [character.islower(), character.isupper(), character.isdigit()]
    class_matches += [character in ".,;:'\"()-", character in "!?", True]
    return 1 << class_matches.index(True)


_BYTE_CHAR_CLASSES = np.array([_char_class(chr(byte)) for byte in range(256)], np.uint8)
