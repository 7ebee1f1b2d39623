"""Exact comparison within near-duplicate candidate groups, identified by the `circle` column.

Full shingle sets are compared in tiles, each of which returns only a spanning forest. Groups too
large for one tile are processed in three steps, so no group is capped and no match is missed:

1. Hash the group into blocks twice, independently. This connects large clusters of near-duplicates
   at linear cost.
2. Prune members with too many shingles that occur in no other component, such as pages that only
   share a template.
3. Compare the *unmatched* members, those still outside the group's largest component, with all
   other members. If there are many, this runs in several passes, each of which replicates a text
   only a few times.

Aggregates are materialized before being joined back, so Spark can split skewed keys in the join.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyfit.llm.components import connected_components, relabel
from steadyfit.llm.frames import (
    MaterializedFrame,
    compact_for_write,
    per_block,
    map_text_batches,
    split_by_key_filter,
    stash,
    estimate_num_partitions,
)
from steadyfit.llm.kernels import sketches
from steadyfit.operators.groups import union_by_name
from steadyfit.sources.workspace import (
    materialize_and_measure,
    store,
    store_and_clean_up,
)

# Row key within a candidate group. Includes the text because one id can have several texts.
MEMBER_KEY_EXPR = "xxhash64(doc_id, text) AS member"

_SHINGLES_PER_SLOT = 4096
_SLOT_COUNT_EXPR = f"ceil(n_shingles / {_SHINGLES_PER_SLOT})"
_SHINGLES_PER_COUNT = 1 << 19
_BYTES_PER_SHINGLE = 8
# An unmatched member's text is replicated once per block in its group, so use larger blocks.
_UNMATCHED_BLOCK_FACTOR = 2
_COPIES_PER_PASS = 8


@dataclass(frozen=True)
class ComparisonContext:
    """All documents (`doc_id`, `text`), with the similarity settings and block size to use."""

    docs: DataFrame
    shingle_words: int
    percent: int
    block_docs: int

    def components(self, candidates: DataFrame, estimated_rows: int) -> DataFrame:
        """Return the `connected_components` of the near-duplicate edges within each `circle`.

        Each input row holds the `doc_id`, `member` and `n_shingles` of one document.
        """
        members = stash(candidates, estimated_rows, size="coalesce(sum(n_shingles), 0)")
        n_blocks = F.expr(
            f"ceil(sum({_SLOT_COUNT_EXPR}) / {self.block_docs}) AS n_blocks"
        )
        group_sizes = members.rows.groupBy("circle").agg(n_blocks)
        large_groups = stash(group_sizes.filter("n_blocks > 1"), members.n_rows)
        texts = self._texts_of(members.rows).withColumnRenamed("doc_id", "label")
        edges = self._links(
            _assign_initial_blocks(members.rows, large_groups.rows),
            texts,
            members.measured["size"],
        )
        labels = connected_components(store(edges))
        if not large_groups.n_rows:
            return labels

        large_group_members = members.rows.join(
            large_groups.rows, "circle", "left_semi"
        )
        large_group_members = relabel(
            large_group_members.selectExpr("*", "doc_id AS label"), "label", labels
        )
        edges = self._links_of_strays(stash(large_group_members, members.n_rows))
        return labels if edges.isEmpty() else connected_components(edges.union(labels))

    def _texts_of(self, members: DataFrame) -> DataFrame:
        """Return a deduplicated superset of the members' documents."""
        candidate_docs, _ = split_by_key_filter(
            self.docs, F.col("doc_id"), members.select("doc_id")
        )
        return candidate_docs.selectExpr("*", MEMBER_KEY_EXPR).dropDuplicates(
            ["member"]
        )

    def _links(
        self, assignments: DataFrame, texts: DataFrame, n_shingles: int
    ) -> DataFrame:
        """Return edges between the `label`s of near-duplicate texts assigned to the same block."""
        compare = partial(
            sketches.link_tile, size=self.shingle_words, percent=self.percent
        )
        tiles = assignments.join(texts, "member").select(
            "block", "side", "label", "text"
        )
        edges = per_block(
            tiles, compare, sketches.EDGES_SCHEMA, self._tasks_for(n_shingles)
        )
        return compact_for_write(edges, n_shingles // _SHINGLES_PER_SLOT)

    def _links_of_strays(self, members: MaterializedFrame) -> DataFrame:
        labels = members.rows.select("member", "label", "n_shingles").dropDuplicates(
            ["member"]
        )
        texts, totals = materialize_and_measure(
            self._texts_of(members.rows).join(labels, "member"),
            store,
            size="sum(n_shingles)",
        )
        candidates = self._able_to_link(
            members, self._own_shingles(texts, totals["size"])
        )
        slots_per_block = self.block_docs * _UNMATCHED_BLOCK_FACTOR
        layouts, _, block_counts = stash(
            _plan_unmatched_blocks(candidates, slots_per_block),
            members.n_rows,
            different="coalesce(sum(n_stray + n_rest), 1)",
            seated="coalesce(sum(n_stray * (n_stray + 2 * n_rest)), 0)",
        )
        n_passes = (
            block_counts["seated"] // (block_counts["different"] * _COPIES_PER_PASS) + 1
        )
        shingles_per_pass = (
            block_counts["seated"] * slots_per_block * _SHINGLES_PER_SLOT // n_passes
        )

        def run_pass(pass_index: int) -> DataFrame:
            assignments = _assign_unmatched_blocks(candidates, layouts).filter(
                F.pmod("block", n_passes) == pass_index
            )
            return self._links(assignments, texts, shingles_per_pass)

        spark = self.docs.sparkSession
        return union_by_name(
            store_and_clean_up(spark, partial(run_pass, n)) for n in range(n_passes)
        )

    def _own_shingles(self, texts: DataFrame, n_shingles: int) -> DataFrame:
        """Conservatively count each member's shingles that occur under no other label (`n_own`).

        Members with no such shingles are omitted.
        """
        n_blocks = n_shingles // _SHINGLES_PER_COUNT + 1
        build_postings = partial(
            sketches.list_holders, size=self.shingle_words, n_blocks=n_blocks
        )
        postings = map_text_batches(
            texts, "text", build_postings, sketches.POSTINGS_SCHEMA, 4 << 20
        )
        counts = per_block(
            postings,
            sketches.count_own,
            sketches.OWN_COUNTS_SCHEMA,
            self._tasks_for(n_shingles),
        )
        return counts.groupBy("member").agg(F.sum("n_own").alias("n_own"))

    def _able_to_link(
        self, members: MaterializedFrame, exclusive_counts: DataFrame
    ) -> DataFrame:
        """Keep the members that share enough shingles with other labels to possibly match one.

        The required overlap depends on the member's shingle count and the minimum in its group.
        """
        percent = self.percent
        n_shared = "(n_shingles - coalesce(n_own, 0))"
        has_min_overlap = f"100 * {n_shared} >= {percent} * n_shingles"
        candidates = stash(
            members.rows.join(exclusive_counts, "member", "left").filter(
                has_min_overlap
            ),
            members.n_rows,
        )
        min_sizes = candidates.rows.groupBy("circle").agg(
            F.min("n_shingles").alias("least")
        )
        return candidates.rows.join(
            stash(min_sizes, candidates.n_rows).rows, "circle"
        ).filter(f"{100 + percent} * {n_shared} >= {percent} * (n_shingles + least)")

    def _tasks_for(self, n_shingles: int) -> int:
        return estimate_num_partitions(
            self.docs.sparkSession, n_shingles * _BYTES_PER_SHINGLE
        )


def _assign_initial_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each member its group's only `block`, or two independently hashed ones if large."""
    replicated = members.join(large_groups, "circle", "left").selectExpr(
        "*", "explode(sequence(0, nvl2(n_blocks, 1, 0))) AS deal"
    )
    block_expr = (
        "xxhash64(circle, deal, pmod(xxhash64(circle, deal, member), nvl(n_blocks, 1)))"
    )
    return replicated.selectExpr("member", f"{block_expr} AS block", "0 AS side")


def _plan_unmatched_blocks(members: DataFrame, slots_per_block: int) -> DataFrame:
    """Compute the block layout of each group that has unmatched members.

    `commonest` is the label of the largest component, which needs `n_rest` blocks. The unmatched
    members need `n_stray` blocks.
    """
    by_label = members.groupBy("circle", "label").agg(
        F.expr(f"sum({_SLOT_COUNT_EXPR}) AS places")
    )
    layouts = by_label.groupBy("circle").agg(
        F.max(F.struct("places", "label"))["label"].alias("commonest"),
        F.ceil((F.sum("places") - F.max("places")) / slots_per_block).alias("n_stray"),
        F.ceil(F.max("places") / slots_per_block).alias("n_rest"),
    )
    return layouts.filter("n_stray > 0")


def _assign_unmatched_blocks(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign members to block pairs for comparison.

    Unmatched members fill a group's first blocks, each paired with itself and every later block.
    """
    own_block = (
        "if(label = commonest, n_stray + pmod(member, n_rest), pmod(member, n_stray))"
    )
    paired_blocks = "sequence(0, n_stray + if(label = commonest, 0, n_rest) - 1)"
    return (
        members.join(layouts, "circle")
        .selectExpr(
            "circle",
            "member",
            f"{own_block} AS own",
            f"explode({paired_blocks}) AS met",
        )
        .selectExpr(
            "member",
            "xxhash64(circle, least(own, met), greatest(own, met)) AS block",
            "int(own > met) AS side",
        )
    )
