"""From raw documents to a deduplicated, mixed and tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves the input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.llm import jobs
from steadyfit.llm.language import identify_language, train_language_models
from steadyfit.llm.mixing import mix_sources
from steadyfit.llm.near_duplicates import drop_near_duplicates
from steadyfit.llm.repeated_spans import remove_repeated_spans
from steadyfit.session import build_session
from steadyfit.sources.commits import CommitFolder, read_output
from steadyfit.sources.workspace import resolve_output_dir, scratch_scope

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no confidently identified language.

    The top language must be more likely than all others combined, and its model must encode the
    text in under 8 bits per byte. Models are trained on all documents with a `lang` label. If
    training yields no languages, every document containing a letter is kept.
    """
    models = train_language_models(docs)
    if not models.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(
        docs.select("text", F.struct("*").alias("row")), models
    )
    return scored_df.filter(
        f"score >= {MIN_LANGUAGE_SCORE} AND bits_per_byte < 8"
    ).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (80% overlap of 5-word shingles), keeping each cluster's lowest ID.

    Duplicate rows are kept once. Documents with no words or no ID are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and recompute `n_chars`.

    Documents whose resulting text is blank are dropped.
    """
    deduped_df = remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return deduped_df.filter(F.col("text").rlike(r"\S"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights.

    Each document appears at most twice and keeps its ID. Null is treated as a separate source.
    """
    return mix_sources(docs, jobs.MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, with hashes of the IDs and the decoded text.

    Null text is treated as empty.
    """
    return jobs.tokenized(docs).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "packed_ids",
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_to_weights),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`, and return the last one's rows.

    Each stage's output is written under `out_dir`, by default a new part of the shared folder, and
    is read back for the next. A run that was stopped goes on after its last finished stage if it is
    given the same `out_dir`. Once the input files have changed, it starts over in a new subfolder.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out_dir = f"{resolve_output_dir(spark, 'corpus', out_dir)}/input-{_hash_file_listing(docs)}"
    for name, stage in STAGES:
        output = CommitFolder(spark, f"{out_dir}/{name}")
        if not output.exists():
            with scratch_scope(spark):
                output.commit(stage(spark, docs, sf_dir).write.parquet, full=True)
        docs = read_output(spark, output.path)
    return docs


def _hash_file_listing(df: DataFrame) -> str:
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    return df.selectExpr(f"hex(coalesce(bit_xor(DISTINCT {file_hash}), 0))").first()[0]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sf_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="where each stage's output goes")
    print(
        f"wrote {run(build_session(), **vars(parser.parse_args())).count()} tokenized documents"
    )
