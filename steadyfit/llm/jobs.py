"""Jobs that run the operators with production settings on the full tables in a data directory.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Each job reports on every row,
with digests in place of large outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.llm import bpe, quality_rules
from steadyfit.llm.classifier import score_quality, train_classifier
from steadyfit.llm.html_text import extract_main_text
from steadyfit.llm.language import (
    LanguageModels,
    identify_language,
    train_language_models,
)
from steadyfit.llm.licenses import scan_licenses
from steadyfit.llm.mixing import Mixture, plan_mix
from steadyfit.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from steadyfit.llm.repeated_spans import mark_repeats
from steadyfit.llm.vector_search import top_inner_products
from steadyfit.sources.commits import publish
from steadyfit.sources.workspace import resolve_output_dir

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_copies=2)
VOCABULARY_FILE = "word_bpe_49k.json"


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, to determine its eligibility for training.

    `n_base`, `first_word`, `last_word` and `base_labels` cover the pinned phrases, while `labels`
    covers all matches. `score` is the highest match priority divided by 100, or 0 with no matches.
    """
    scanned_df = scan_licenses(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned_df.withColumn(
        "base", F.expr("filter(licenses, hit -> hit.is_pinned)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.priority), 0) / 100 AS score",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of good quality.

    One fifth of the IDs are `held_out` from training. `predicted` is 1 if `score >= threshold`.
    """
    docs_df = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _assign_fold(5) == 0
    train_labels_df = _read_table(spark, data_dir, "labels").filter(~is_held_out)
    classifier = train_classifier(
        docs_df, train_labels_df.selectExpr("doc_id", "quality AS label")
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored_df = score_quality(docs_df, classifier)
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `copies` in the training mix and their total word count, `taken`."""
    plan_df = plan_mix(_read_table(spark, data_dir, "documents"), MIXTURE)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(_read_table(spark, data_dir, "pages"))
    return pages_df.select("page_id", "url", "text", "n_chars")


def quality_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each document's quality metrics and whether it passes the standard policy.

    `base_failed` flags documents that fail even the minimal policy. Also publishes two tables:
    `ledger`, which other policies can reuse, and `ablations`, which shows what each rule of each
    policy alone removes.
    """
    docs_df = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    out_dir = resolve_output_dir(spark, "quality-rules", out_dir)
    ledger_df = publish(
        quality_rules.evaluate_quality_rules(docs_df).drop("text"), f"{out_dir}/ledger"
    )
    publish(quality_rules.ablate(ledger_df), f"{out_dir}/ablations")
    return quality_rules.apply_policy(ledger_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.MINIMAL.keeps()).alias("base_failed"),
        *("kept", "failed_rules", "policy"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token IDs and decoded text."""
    docs_df = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = tokenized(docs_df, tokenizer_dir)
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the IDs are `held_out` from training."""
    docs_df = _read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs_df.select("doc_id", "text"), train_job_language_models(docs_df)
    )
    return predictions_df.select(
        "doc_id",
        (_assign_fold(3) == 1).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on 3-word shingles."""
    docs_df = _read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs_df, SimilarityConfig(shingle_words=3, percent=85))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector with an ID divisible by 100."""
    vectors_df = _read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's coverage by repeated 200-byte substrings and a digest of the rest."""
    marked_df = mark_repeats(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return marked_df.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def train_job_language_models(docs_df: DataFrame) -> LanguageModels:
    """Train language models on two thirds of the documents, holding out one third for testing."""
    return train_language_models(docs_df.filter(~_assign_fold(3).eqNullSafe(1)))


def tokenized(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `bpe.round_trip` and add digests of the token IDs and decoded text.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return bpe.round_trip(docs_df, vocab_path).withColumns(digests)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
