"""Test suffix arrays and repeated span removal against brute force."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from steadyfit.llm.kernels.suffix_array import permuted_lcp, suffix_array
from steadyfit.llm.repeated_spans import mark_repeats, remove_repeated_spans
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    generate_text,
)


def assert_valid_suffix_and_lcp_arrays(data: bytes):
    symbols = np.frombuffer(data, np.uint8)
    order = suffix_array(symbols)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert permuted_lcp(symbols, order)[order].tolist() == [0, *expected_lcp]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=60), st.integers(1, 5)
)
def test_suffix_array_of_short_and_periodic_strings(symbols, n_periods):
    assert_valid_suffix_and_lcp_arrays(bytes(symbols) * n_periods)


def test_suffix_array_of_long_strings():
    assert_valid_suffix_and_lcp_arrays(
        (generate_text(900, 1) + "z" * 700 + generate_text(100, 1)).encode()
    )
    assert_valid_suffix_and_lcp_arrays(random.Random(0).randbytes(9000))


def assert_matches_brute_force(spark, texts, window, ids=None, **options):
    rows = collect_sorted(
        mark_repeats(documents(spark, texts, ids=ids), window, **options)
    )
    assert sorted(str(row["text"]) for row in rows) == sorted(map(str, texts))
    expected = brute_force.repeated_spans([row["text"] for row in rows], window)
    assert [(row["spans"], row["kept_bytes"]) for row in rows] == expected


def test_handles_shared_passages_duplicates_and_edge_case_texts(spark):
    passage = generate_text(80, 1)
    original = generate_text(3000, 2, "fr")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(40, seed)} {passage} {generate_text(30, -seed - 99)}"
            for seed in range(10, 15)
        ),
        *(original, original, apply_random_edits(original, 9, 3)),
        f"{generate_text(50, 4)} between {generate_text(50, 4)}",
        *(generate_text(45_000, 5), generate_text(45_000, 5)[130_000:132_000]),
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_window_is_minimum_repeat_length_and_never_crosses_documents(spark):
    long_enough = generate_text(99, 1)[:200]
    too_short = generate_text(99, 2)[:199]
    split_text = generate_text(99, 3)[:300]
    texts = [f"1{long_enough}2", f"3{long_enough}4", f"5{too_short}6", f"7{too_short}8"]
    texts += [split_text, split_text[:150], split_text[150:]]
    spans = [
        row["spans"] for row in collect_sorted(mark_repeats(documents(spark, texts)))
    ]
    assert spans == [[{"start": 1, "stop": 201}]] * 2 + [[]] * 5


@pytest.mark.parametrize("window", [1, 12, 200])
def test_splitting_skewed_anchors_preserves_all_spans(spark, window):
    rng = random.Random(window)
    passage = generate_text(60, 1)
    padding = ("".join(rng.choices("ab", k=30)) for _ in range(120))
    texts = [next(padding) + passage + next(padding) for _ in range(60)] + ["ab" * 3000]
    assert_matches_brute_force(spark, texts, window, block_copies=8)


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    duplicated = generate_text(60, 1)
    shared = generate_text(60, 2)
    unique = generate_text(60, 3)
    texts = [
        duplicated,
        duplicated,
        shared,
        shared + " more",
        unique,
        generate_text(60, 4),
    ]
    assert_matches_brute_force(spark, texts, 200, ids=[1, 1, None, None, None, 1])


def test_removes_partially_covered_multibyte_characters(spark):
    passage = generate_text(60, 1)
    texts = [f"ké{passage}🙂 one", f"mĩ{passage}🙁 two", None, "untouched é"]
    rows = collect_sorted(remove_repeated_spans(documents(spark, texts)))
    assert [row["text"] for row in rows] == ["k one", "m two", None, "untouched é"]
