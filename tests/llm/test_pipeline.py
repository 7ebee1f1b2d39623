"""Test the pipeline on a synthetic corpus seeded with known duplicates and invalid documents."""

import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from steadyfit.sources.workspace import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_document_table,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Stopped, stop_before_write

CLEAN_TEXTS = [
    generate_text(200, seed, lang) for seed, lang in enumerate(["en", "de", "fr"] * 8)
]
PASSAGE = generate_text(60, 100)
PLANTED_DOCS = {
    "exact copy": CLEAN_TEXTS[0],
    "near copy": apply_random_edits(CLEAN_TEXTS[1], 2, 0),
    "first quote": f"{generate_text(150, 101)}.\n{PASSAGE}",
    "second quote": f"{PASSAGE}\n{generate_text(150, 102)}",
    "no letter": "12 + 30 = 42",
    "unknown language": "это совсем другой язык",
}
PLANTED_DOC_IDS = {
    name: doc_id for doc_id, name in enumerate(PLANTED_DOCS, len(CLEAN_TEXTS))
}


def corpus():
    texts = [*CLEAN_TEXTS, *PLANTED_DOCS.values(), *EDGE_CASE_TEXTS, CLEAN_TEXTS[2]]
    langs = (["en", "de", "fr"] * 8 + [None] * len(texts))[: len(texts)]
    sources = (["web", "web", "books", None] * len(texts))[: len(texts)]
    return make_document_table(texts, [*range(len(texts) - 1), 2], langs, sources)


def test_stages_produce_expected_output_and_preserve_clean_documents(spark):
    docs = with_conflicting_columns(spark.createDataFrame(corpus()))
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert not outputs or list(outputs[-1][0]) == list(outputs[0][0])
        docs = store(stage(spark, docs, "unused"))
        outputs.append(collect_sorted(docs))
    identified, deduplicated, spans_removed, _ = (
        {r["doc_id"]: r for r in rows} for rows in outputs[:4]
    )

    assert PLANTED_DOC_IDS["no letter"] not in identified and None not in [
        r["text"] for r in outputs[0]
    ]
    assert PLANTED_DOC_IDS["unknown language"] not in identified
    assert set(identified) - set(deduplicated) == {
        PLANTED_DOC_IDS["exact copy"],
        PLANTED_DOC_IDS["near copy"],
    }
    assert len(deduplicated) == len(outputs[1])
    assert (
        spans_removed[PLANTED_DOC_IDS["first quote"]]["text"]
        == f"{generate_text(150, 101)}.\n"
    )
    assert (
        spans_removed[PLANTED_DOC_IDS["second quote"]]["text"]
        == f"\n{generate_text(150, 102)}"
    )
    assert [
        spans_removed[doc_id]["text"] for doc_id in range(len(CLEAN_TEXTS))
    ] == CLEAN_TEXTS
    assert all(row["n_chars"] == len(row["text"]) > 0 for row in outputs[2])

    n_words, n_mixed_words = (
        sum(len(row["text"].split()) for row in rows) for rows in outputs[2:4]
    )
    assert abs(n_mixed_words - 1.5 * n_words) < 300
    assert all(row == spans_removed[row["doc_id"]] for row in outputs[3])
    assert [row["doc_id"] for row in outputs[4]] == [
        row["doc_id"] for row in outputs[3]
    ]
    assert all(4 * row["n_tokens"] == len(row["packed_ids"]) > 0 for row in outputs[4])


def test_trains_on_single_document_language_regardless_of_doc_id(spark):
    # The sentences are synthetic. Their IDs cover every value of CRC-32 modulo 3.
    rare_texts = {
        "ru": "это совсем другой язык",
        "ja": "これはべつのことばです",
        "ka": "ეს სხვა ენაა",
    }
    ids = {
        zlib.crc32(b"%d" % doc_id) % 3: doc_id for doc_id in range(100, 130)
    }.values()
    ids = [*range(len(CLEAN_TEXTS)), *sorted(ids)]
    langs = ["en", "de", "fr"] * 8 + list(rare_texts)
    docs = spark.createDataFrame(
        make_document_table([*CLEAN_TEXTS, *rare_texts.values()], ids, langs)
    )
    identified = collect_sorted(corpus_pipeline.keep_identified(spark, docs, "unused"))
    assert [row["doc_id"] for row in identified] == ids


def test_empty_input_produces_empty_output(spark, tmp_path):
    pq.write_table(corpus()[:0], tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    input_counts = []

    def drop_first(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs.orderBy("doc_id").offset(1)

    def run_pipeline() -> int:
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first), ("two", drop_first)]
    )
    pq.write_table(corpus()[:5], tmp_path / "documents.parquet")
    with stop_before_write("two"), pytest.raises(Stopped):
        run_pipeline()
    assert run_pipeline() == 3 and input_counts == [5, 4, 4]
    pq.write_table(corpus()[:9], tmp_path / "documents.parquet")
    assert run_pipeline() == 7 and input_counts[3:] == [9, 8]
