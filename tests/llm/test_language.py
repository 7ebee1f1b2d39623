"""Test PPM code lengths against a reference coder, and language ID accuracy on unseen texts."""

import pytest

from steadyfit.llm.language import (
    count_contexts,
    build_language_models,
    identify_language,
    train_language_models,
)
from tests.llm.brute_force import ppm_code_length
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_multilingual_documents(spark, n_words: int, seeds: range):
    langs = [lang for lang in SYLLABLES for _ in seeds]
    texts = [generate_text(n_words, seed, lang) for lang in SYLLABLES for seed in seeds]
    return documents(spark, texts, langs=langs)


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_brute_force(spark, order):
    train_texts = [
        generate_text(80, 1),
        generate_text(30, 2),
        "a",
        "",
        generate_text(30, 2),
    ]
    models = train_language_models(
        documents(spark, train_texts, langs=["en"] * 5), order
    )
    texts = [
        generate_text(60, 3),
        generate_text(20, 4, "fr"),
        "t",
        "th",
        *EDGE_CASE_TEXTS[3:],
    ]
    for text, row in zip(
        texts, collect_sorted(identify_language(documents(spark, texts), models))
    ):
        expected = ppm_code_length(train_texts, text, order)
        assert row["bits_per_byte"] * len(text.encode()) == pytest.approx(expected)


@pytest.mark.parametrize("max_nodes", [2_000_000, 600])
def test_identifies_language_of_unseen_texts(spark, max_nodes):
    models = train_language_models(
        make_multilingual_documents(spark, 300, range(10)), max_nodes=max_nodes
    )
    assert sum(len(level.grams) for tree in models.trees for level in tree) <= max_nodes
    rows = collect_sorted(
        identify_language(
            make_multilingual_documents(spark, 6, range(100, 130)), models
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.9 < row["score"] <= 1 for row in rows
    )


@pytest.mark.parametrize("order, max_nodes", [(0, 25), (3, 600), (5, 2500)])
def test_max_nodes_does_not_change_results(spark, order, max_nodes):
    train_docs = make_multilingual_documents(spark, 60, range(2))
    texts = [
        *(generate_text(40, 9, lang) for lang in SYLLABLES),
        *EDGE_CASE_TEXTS,
        "one",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    sharded, unsharded = (
        train_language_models(train_docs, order, n) for n in (max_nodes, 2_000_000)
    )
    assert collect_sorted(identify_language(docs, sharded)) == collect_sorted(
        identify_language(docs, unsharded)
    )
    sizes = [size for _, size in sharded.stored.nodes.groupBy("part").count().collect()]
    assert len(sizes) == sharded.stored.n_parts > 1 and max(sizes) <= max_nodes


def test_rare_labels_do_not_affect_common_language_model(spark):
    train_text = generate_text(300, 1)
    text = generate_text(60, 2)
    langs = ["en", *(f"rare{n}" for n in range(60))]
    models = train_language_models(
        documents(spark, [train_text, *"q" * 60], langs=langs), max_nodes=5000
    )
    row = identify_language(documents(spark, [text]), models).first()
    expected = ppm_code_length([train_text], text, 3)
    assert row["bits_per_byte"] * len(text) == pytest.approx(expected)


def test_context_counts_are_additive_across_batches(spark):
    first, second = (
        make_multilingual_documents(spark, 50, range(seed, seed + 2)) for seed in (0, 5)
    )
    incremental = build_language_models(
        count_contexts(first).union(count_contexts(second))
    )
    single_batch = train_language_models(first.union(second))
    assert collect_sorted(identify_language(first, incremental)) == collect_sorted(
        identify_language(first, single_batch)
    )


def test_prediction_uses_full_text(spark):
    models = train_language_models(make_multilingual_documents(spark, 300, range(3)))
    mostly_german = documents(
        spark, [f"{generate_text(20_000, 1)} {generate_text(60_000, 2, 'de')}"]
    )
    assert identify_language(mostly_german, models).first()["lang_pred"] == "de"


def test_handles_texts_without_letters_ties_and_null_labels(spark):
    train_docs = documents(
        spark, ["same", "same", "other", None], langs=["yy", "xx", None, "zz"]
    )
    docs = documents(spark, [None, "", "12 + 3 🙂", "same"])
    rows = collect_sorted(identify_language(docs, train_language_models(train_docs)))
    predictions = [(row["lang_pred"], row["score"]) for row in rows]
    assert predictions == [("und", 0)] * 3 + [("xx", 0.5)]
    untrained_predictions = identify_language(docs, train_language_models(docs))
    assert {row["lang_pred"] for row in untrained_predictions.collect()} == {"und"}
