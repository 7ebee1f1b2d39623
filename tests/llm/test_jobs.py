"""Test the jobs on the sample tables against plain SQL, brute force and held-out labels."""

import html
import os
import re
import struct
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from steadyfit import read_output
from steadyfit.llm import cli, jobs
from steadyfit.plain_sql import load_plain_sql
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted
from tests.support import Tables


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def table(folder: str, name: str, sort_key: str = "doc_id") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").sort_by(sort_key).to_pylist()


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table(folder, "documents")}


@pytest.mark.parametrize(
    "job", [job for job in cli.JOBS.values() if load_plain_sql(job)]
)
def test_exact_jobs_match_their_sql(spark, job):
    Tables(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01").assert_matches_sql(job)


def test_cli_writes_job_result_and_auxiliary_tables(spark, folder, texts, tmp_path):
    cli.main(["quality_verdicts", folder, str(tmp_path)])
    result = read_output(spark, f"{tmp_path}/result")
    ablations = read_output(spark, f"{tmp_path}/ablations")
    assert result.count() == len(texts)
    assert (
        ablations.filter("policy = 'standard-1'").first().n_kept
        == result.filter("kept").count()
    )


def test_license_report(spark, folder, texts):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    for text, row in zip(
        texts.values(), collect_sorted(jobs.license_report(spark, folder)), strict=True
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = (
            (i, " ".join(words[i : i + n])) for i in range(len(words)) for n in (3, 4)
        )
        matches = {i: phrases[ngram] for i, ngram in ngrams if ngram in phrases}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(matches, default=None)
        assert row["last_word"] == max(matches, default=None)
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))
        assert (0 < row["score"] <= 1) == bool(row["labels"])


def test_quality_scores(spark, folder, texts):
    labels = {row["doc_id"]: row["quality"] for row in table(folder, "labels")}
    rows = collect_sorted(jobs.quality_scores(spark, folder))
    assert [row["held_out"] for row in rows] == [
        crc32(b"%d" % n) % 5 == 0 for n in texts
    ]
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        sum(row["predicted"] == labels[row["doc_id"]] for row in held_out)
        >= 0.9 * len(held_out)
        > 0
    )


def test_source_mix(spark, folder, texts):
    mix = jobs.source_mix(spark, folder).toPandas().sort_values("doc_id")
    assert list(mix["size"]) == [
        len(brute_force.WORD_PATTERN.findall(text)) for text in texts.values()
    ]
    sources = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (abs(sources["taken"] - sources["target"]) <= sources["size"] / 2).all()
    assert (mix["taken"] <= 2 * mix["size"]).all()


def test_page_texts(spark, folder):
    rows = collect_sorted(jobs.page_texts(spark, folder), "page_id")
    for page, row in zip(table(folder, "pages", "page_id"), rows, strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row["text"] == "\n\n".join(filter(None, blocks))


def test_quality_verdicts(spark, folder, texts):
    labels = {row["doc_id"]: row["quality"] for row in table(folder, "labels")}
    for text, row in zip(
        texts.values(),
        collect_sorted(jobs.quality_verdicts(spark, folder)),
        strict=True,
    ):
        assert brute_force.compute_text_metrics(text).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < max(10, 5 * row["n_repeat_words"])
        )
        assert row["kept"] == (
            not row["base_failed"] and labels.get(row["doc_id"], row["kept"])
        )


def test_token_digests(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    for text, row in zip(
        texts.values(), collect_sorted(jobs.token_digests(spark, folder)), strict=True
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (
            row["ids_sha256"]
            == sha256(struct.pack(f"<{row['n_tokens']}I", *ids)).hexdigest()
        )
        assert row["decoded_sha256"] == sha256(decoded.encode()).hexdigest()


def test_document_languages(spark, folder, texts):
    rows = collect_sorted(jobs.document_languages(spark, folder))
    assert [row["held_out"] for row in rows] == [
        crc32(b"%d" % n) % 3 == 1 for n in texts
    ]
    pairs = zip(rows, table(folder, "documents"))
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_near_duplicate_report(spark, folder, texts):
    expected = brute_force.near_duplicates(texts, 3, 85)
    assert collect_sorted(jobs.near_duplicate_report(spark, folder)) == expected


def test_nearest_embeddings(spark, folder):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in table(folder, "embeddings", "vec_id")
    ]
    expected = brute_force.top_inner_products(
        vectors, {n for n, _ in vectors if n % 100 == 0}, 10
    )
    assert (
        sorted(map(tuple, jobs.nearest_embeddings(spark, folder).collect())) == expected
    )


def test_repeated_span_report(spark, folder, texts):
    expected = brute_force.repeated_spans(list(texts.values()), 200)
    rows = collect_sorted(jobs.repeated_span_report(spark, folder))
    for text, (spans, kept_bytes), row in zip(
        texts.values(), expected, rows, strict=True
    ):
        assert (
            row["n_bytes"] == len(text.encode()) == row["n_removed"] + len(kept_bytes)
        )
        assert (row["n_spans"], row["kept_sha256"]) == (
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
