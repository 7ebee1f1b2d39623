"""Contract tests for all document operators: pass-through columns and empty input."""

import os

import numpy as np
import pytest

from steadyfit.llm import bpe, jobs
from steadyfit.llm.classifier import Classifier, TrainingConfig, score_quality
from steadyfit.llm.html_text import extract_main_text
from steadyfit.llm.language import identify_language, train_language_models
from steadyfit.llm.licenses import scan_licenses
from steadyfit.llm.mixing import plan_mix
from steadyfit.llm.near_duplicates import drop_near_duplicates
from steadyfit.llm.quality_rules import apply_policy, evaluate_quality_rules
from steadyfit.llm.repeated_spans import mark_repeats
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    with_conflicting_columns,
)


def round_trip(docs):
    return bpe.round_trip(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


OPERATORS = {
    "licenses": (scan_licenses, set()),
    "quality": (
        lambda docs: score_quality(docs, Classifier(np.zeros(4), TrainingConfig(2))),
        {"score"},
    ),
    "mixing": (lambda docs: plan_mix(docs, jobs.MIXTURE), {"size"}),
    "html": (lambda docs: extract_main_text(docs.withColumn("html", docs.text)), set()),
    "rules": (lambda docs: apply_policy(evaluate_quality_rules(docs)), set()),
    "bpe": (round_trip, set()),
    "language": (
        lambda docs: identify_language(docs, train_language_models(docs)),
        {"score"},
    ),
    "near copies": (drop_near_duplicates, set()),
    "repeats": (mark_repeats, set()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_columns_on_edge_case_and_empty_input(spark, name):
    operator, overwritten_columns = OPERATORS[name]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], "no id"], ids=ids)
    )
    result = operator(docs)
    rows = collect_sorted(result)
    assert len(rows) == len(ids) - (operator is drop_near_duplicates)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert len(set(result.columns)) == len(result.columns)
    assert {
        key
        for row in rows
        for key in [*CONFLICTING_COLUMNS, "a.b"]
        if row[key] != "mine"
    } == overwritten_columns

    empty_result = operator(docs.filter("doc_id < 0"))
    assert empty_result.columns == result.columns and empty_result.collect() == []


def test_chained_per_document_operators_evaluate_each_udf_once(spark, capsys):
    scored = OPERATORS["quality"][0](
        scan_licenses(round_trip(documents(spark, ["CC BY-NC"])))
    )
    row = scored.first()
    assert (row["n_words"], row["score"]) == (3, 0.5) and row["decoded"].startswith(
        "cc"
    )
    scored.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 3
