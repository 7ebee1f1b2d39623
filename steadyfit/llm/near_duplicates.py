"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Sketch each set and split the sketch into LSH bands. Identical sets share one representative.
2. Bucket documents that match on a band. Merge buckets with the same minimum id into a candidate
   cluster (`circle`), so each text is shuffled once per cluster rather than once per band or pair.
3. Compare the full sets exactly within each cluster; see `circles` for how this scales.
4. Take the connected components of the matching pairs as the duplicate groups.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyfit.llm.circles import MEMBER_KEY_EXPR, ComparisonContext
from steadyfit.llm.components import relabel
from steadyfit.llm.frames import (
    compact_for_write,
    null_to_empty,
    apply_text_kernel,
    split_by_key_filter,
    stash,
    with_struct_fields,
)
from steadyfit.llm.kernels import sketches
from steadyfit.sources.workspace import (
    materialize_and_measure,
    store,
    store_and_clean_up,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Shingles are sequences of `shingle_words` words, with ASCII letters lowercased. A shorter
    document is a single shingle, and one with no words has an empty set. Two sets match if their
    Jaccard similarity is at least `percent` / 100. The number of bands, each with `band_rows` bins,
    is chosen so that a pair at the threshold shares no band with probability about `miss_chance`.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_rows, self.percent) < 1
            or self.percent > 100
        ):
            raise ValueError("sizes must be at least 1, and percent from 1 to 100")
        if self.n_bands * self.band_rows >= sketches.MAX_BINS:
            raise ValueError("this threshold needs too many bands; lower band_rows")

    @property
    def n_bands(self) -> int:
        """Number of LSH bands per sketch."""
        band_match_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if band_match_prob == 1
            else math.ceil(math.log(self.miss_chance, 1 - band_match_prob))
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = 128,
) -> DataFrame:
    """Return one row per document with only `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum integer `doc_id` in the connected component, and that document is
    kept. An empty shingle set (e.g. from null text) matches nothing. Rows with the same id form one
    node. Rows with a null id are never compared, have a null component and are kept. `block_docs`
    is the number of documents per block; blocks hold fewer when documents are long.
    """
    input_docs = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return store_and_clean_up(
        docs.sparkSession,
        lambda: _build_duplicate_groups(input_docs, similarity, block_docs),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`, deduplicated on id and text."""
    groups = near_duplicate_groups(docs, similarity)
    ids_to_drop = groups.filter("NOT kept").select("doc_id")
    repeated_ids = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    candidates, unique_docs = split_by_key_filter(
        docs, F.col("doc_id").cast("bigint"), ids_to_drop.union(repeated_ids)
    )
    deduplicated = candidates.join(ids_to_drop, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.unionByName(deduplicated)


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_docs: int
) -> DataFrame:
    summaries, totals = materialize_and_measure(
        _compute_summaries(docs, similarity), store, n="count(*)"
    )
    n_docs = totals["n"]
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    representative = F.min(F.struct("doc_id", "member", "n_shingles", "bands")).alias(
        "speaker"
    )
    distinct_sets = (
        summaries.filter(is_eligible)
        .groupBy("digest")
        .agg(representative)
        .select("digest", "speaker.*")
    )
    distinct_sets = stash(distinct_sets, n_docs).rows

    comparison = ComparisonContext(
        docs, similarity.shingle_words, similarity.percent, block_docs
    )
    labels = comparison.components(
        _find_candidate_clusters(distinct_sets, n_docs), n_docs
    )
    components_by_digest = relabel(
        distinct_sets.selectExpr("digest", "doc_id AS lowest"), "lowest", labels
    )
    component_id = F.when(is_eligible, F.col("lowest")).otherwise(F.col("doc_id"))
    groups = summaries.join(components_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
    return compact_for_write(groups, n_docs)


def _compute_summaries(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    summarise = partial(
        sketches.summarise,
        size=similarity.shingle_words,
        n_bands=similarity.n_bands,
        band_rows=similarity.band_rows,
    )
    summary = apply_text_kernel(F.col("text"), summarise, sketches.SUMMARY_SCHEMA)
    return with_struct_fields(docs.selectExpr("*", MEMBER_KEY_EXPR), summary).drop(
        "text"
    )


def _find_candidate_clusters(distinct_sets: DataFrame, n_docs: int) -> DataFrame:
    """Return documents that share an LSH bucket, with their candidate cluster id in `circle`."""
    entries = distinct_sets.select(
        "doc_id", "member", "n_shingles", F.explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.expr("min(doc_id) circle"), F.expr("count(*) n")
    )
    # Materialize so that Spark can split skewed buckets in the join below.
    shared_buckets = stash(buckets.filter("n > 1"), n_docs).rows
    candidates, _ = split_by_key_filter(
        entries, F.col("bucket"), shared_buckets.select("bucket")
    )
    return candidates.join(shared_buckets, "bucket").drop("bucket", "n").distinct()
