"""Byte-level prediction by partial matching (PPM) with escape method C and exclusion (Moffat, 1990).

A *gram* is a byte n-gram: a byte and its preceding context, packed into one integer with the most
recent byte in the least significant position.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from steadyfit.llm.kernels.arrays import (
    flatten_strings,
    sizes_to_parent_indices,
    run_starts,
)

_SPACES = int.from_bytes(b" " * 7)

# Costs are quantized to this many steps per bit, so sums below 2^21 bits are exact in any order.
_BIT_COST_SCALE = 2.0**32


class Level(NamedTuple):
    """A tree's contexts of one order, with the bit costs of their observed symbols and escapes."""

    grams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def gram_mask(order: int) -> int:
    """Return the bitmask that selects a gram's last byte and `order` bytes of context."""
    return (1 << 8 * (order + 1)) - 1


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram ending at each byte and the text offsets. Texts are left-padded with spaces."""
    data, offsets = flatten_strings(texts)
    grams = data.astype(np.int64)
    gram_bytes = grams.view(np.uint8).reshape(-1, 8)
    for lag in range(1, order + 1):
        gram_bytes[lag:, lag] = data[:-lag]
    for position in range(order):
        pad_idx = (offsets[:-1] + position)[np.diff(offsets) > position]
        text_mask = gram_mask(position)
        grams[pad_idx] = (
            grams[pad_idx] & text_mask | _SPACES & gram_mask(order) & ~text_mask
        )
    return grams, offsets


def count_grams(examples: pa.RecordBatch, order: int) -> dict:
    """Count the occurrences of each full-order gram per language."""
    grams, offsets = extract_ngrams(examples["text"], order)
    languages = examples["lang"].dictionary_encode()
    shift = 8 * (order + 1)
    grams |= np.repeat(
        languages.indices.to_numpy().astype(np.int64) << shift, np.diff(offsets)
    )
    codes, unique_keys = pd.factorize(grams, size_hint=1 << 15)
    return {
        "lang": languages.dictionary.take(unique_keys >> shift),
        "gram": unique_keys & gram_mask(order),
        "n": np.bincount(codes),
    }


def build_context_tree(
    counts_by_order: list[tuple[np.ndarray, np.ndarray]],
) -> list[Level]:
    """Build a context tree from the sorted grams and their counts at each order.

    Each gram's suffix must be present at the next lower order.

    A context with d distinct bytes and n total observations assigns probability count / (n + d) to
    a byte and d / (n + d) to an escape. After an escape, the lower-order context excludes those d
    bytes. This scales its remaining probabilities equally, so the factor is included in the escape
    cost.
    """
    levels: list[Level] = []
    prev_counts = prev_totals = None
    for order, (grams, counts) in enumerate(counts_by_order):
        starts = run_starts(grams >> 8)
        contexts = grams[starts] >> 8
        n_distinct = np.diff(starts, append=len(grams))
        totals = np.add.reduceat(counts, starts) + n_distinct
        if order:
            suffixes = grams & gram_mask(order - 1)
            excluded_counts = np.add.reduceat(
                prev_counts[levels[-1].grams.searchsorted(suffixes)], starts
            )
            suffix_totals = prev_totals[
                levels[-1].contexts.searchsorted(suffixes[starts] >> 8)
            ]
        else:
            excluded_counts = np.minimum(n_distinct, 255)
            suffix_totals = 256
        escape_bits = _escape_bits(totals, n_distinct, suffix_totals, excluded_counts)
        levels.append(
            Level(
                grams,
                _quantized_log2(totals[sizes_to_parent_indices(n_distinct)] / counts),
                contexts,
                escape_bits,
            )
        )
        prev_counts, prev_totals = counts, totals
    return levels


def build_partial_tree(nodes: pd.DataFrame, order: int) -> list[Level]:
    """Convert any subset of a tree's nodes, sorted by gram, into additive code-length terms.

    A byte costs 8 bits plus the escape cost of every known context, which is stored on the
    context's first node. A node that matches the byte subtracts that escape cost and its suffix's
    symbol cost, and adds its own symbol cost.
    """
    levels = []
    for depth in range(order + 1):
        cols = {
            name: column.to_numpy()
            for name, column in nodes[nodes["depth"] == depth].items()
        }
        escape_bits = _escape_bits(
            cols["total"], cols["kinds"], cols["whole"], cols["left_out"]
        )
        deltas = (
            _quantized_log2(cols["total"] / cols["n"])
            - _quantized_log2(cols["whole"] / cols["tail_n"])
            - escape_bits
        )
        is_first = cols["is_first"]
        levels.append(
            Level(
                cols["gram"], deltas, cols["gram"][is_first] >> 8, escape_bits[is_first]
            )
        )
    return levels


def _escape_bits(totals, n_distinct, suffix_totals, excluded_counts) -> np.ndarray:
    return _quantized_log2(
        totals / n_distinct * (suffix_totals - excluded_counts) / suffix_totals
    )


def _quantized_log2(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log2(values) * _BIT_COST_SCALE) / _BIT_COST_SCALE


def code_lengths(texts: pa.Array, trees: list[list[Level]]) -> np.ndarray:
    """Return the code length of each full text in bits, with one column per tree."""
    return _sum_over_grams(texts, trees, _gram_bits)


def code_length_deltas(texts: pa.Array, partial_trees: list[list[Level]]) -> np.ndarray:
    """Return each text's code-length deltas relative to a baseline of 8 bits per byte.

    The result has one column per partial tree from `build_partial_tree`.
    """
    return _sum_over_grams(texts, partial_trees, _gram_bit_deltas)


def _sum_over_grams(
    texts: pa.Array, trees: list[list[Level]], cost_fn: Callable
) -> np.ndarray:
    grams, offsets = extract_ngrams(texts, len(trees[0]) - 1)
    codes, unique_grams = pd.factorize(grams, size_hint=1 << 15)
    sort_idx = np.argsort(unique_grams)
    is_nonempty = np.diff(offsets) > 0
    lengths = np.zeros((len(texts), len(trees)))
    bits = np.empty(len(unique_grams))
    for tree_idx, tree in enumerate(trees):
        bits[sort_idx] = cost_fn(unique_grams[sort_idx], tree)
        lengths[is_nonempty, tree_idx] = np.add.reduceat(
            bits.take(codes), offsets[:-1][is_nonempty]
        )
    return lengths


def _gram_bits(grams: np.ndarray, tree: list[Level]) -> np.ndarray:
    """Compute each gram's bit cost, backing off to shorter contexts until the byte is found."""
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for order, level in reversed(list(enumerate(tree))):
        if not len(level.grams):
            continue
        suffixes = grams[pending] & gram_mask(order)
        idx, has_gram = _search_sorted_keys(level.grams, suffixes)
        bits[pending[has_gram]] += level.symbol_bits[idx[has_gram]]
        pending = pending[~has_gram]
        idx, has_context = _search_sorted_keys(level.contexts, suffixes[~has_gram] >> 8)
        bits[pending[has_context]] += level.escape_bits[idx[has_context]]
    bits[pending] += 8
    return bits


def _gram_bit_deltas(grams: np.ndarray, part: list[Level]) -> np.ndarray:
    bits = np.zeros(len(grams))
    for order, level in enumerate(part):
        suffixes = grams & gram_mask(order)
        if len(level.grams):
            idx, has_gram = _search_sorted_keys(level.grams, suffixes)
            bits += level.symbol_bits[idx] * has_gram
        if len(level.contexts):
            idx, has_context = _search_sorted_keys(level.contexts, suffixes >> 8)
            bits += level.escape_bits[idx] * has_context
    return bits


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = keys.searchsorted(queries).clip(max=len(keys) - 1)
    return idx, keys[idx] == queries
