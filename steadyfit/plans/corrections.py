"""Jobs that apply late-arriving corrections to the stored points and their derived results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.naming import alias_columns
from steadyfit.functions.numeric import finite_or_null
from steadyfit.operators.lookup import Lookup, lookup_join
from steadyfit.operators.scoring import score_lines
from steadyfit.settings import CUTOFF
from steadyfit.sources.commits import UpsertTable
from steadyfit.sources.tables import (
    SCHEMAS,
    SET_KEYS,
    read_candidate_lines,
    read_table,
    read_set_points,
)
from steadyfit.sources.workspace import resolve_output_dir, store

_STORED_POINTS_SCHEMA = (
    "point_id BIGINT, set_id BIGINT, x DOUBLE, y DOUBLE, was_delivered BOOLEAN,"
    " is_deleted BOOLEAN, fixed_at TIMESTAMP_NTZ, fix_id BIGINT"
)
_UNCORRECTED_DEFAULTS = {
    "was_delivered": "true",
    "is_deleted": "false",
    "fixed_at": "CAST(NULL AS TIMESTAMP_NTZ)",
    "fix_id": "CAST(NULL AS BIGINT)",
}
_SCORES_SCHEMA = (
    "set_id BIGINT, model_id BIGINT, unfixed_score DOUBLE, total_score DOUBLE,"
    " input_digest BIGINT, fixes_digest BIGINT"
)
_POINT_KEYS = ["point_id"]
_FIX_KIND_SQL = "lower(trim(fix_kind))"
_IS_VALID_FIX_SQL = f"coalesce({_FIX_KIND_SQL} IN ('put', 'delete'), false)"


class PointStore:
    """Current state of the points, stored in a directory. Merges atomically upsert changed points.

    Each point records the latest fix applied to it, and deletes are kept as tombstones. Merges are
    therefore idempotent and independent of the order and batching of fixes.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = UpsertTable(
            spark, f"{base_dir}/points", _STORED_POINTS_SCHEMA, _POINT_KEYS
        )
        fixes_schema = SCHEMAS["point_fixes"]
        self.quarantine = UpsertTable(
            spark, f"{base_dir}/quarantine", fixes_schema, ["fix_id"]
        )

    def merge(self, source_points: DataFrame, fixes: DataFrame) -> None:
        """Ingest new source points and apply the valid fixes in a single write.

        Invalid fixes are quarantined. An empty store is first initialized with the source points.
        """
        incoming = source_points.dropDuplicates(_POINT_KEYS).select(
            "*", *alias_columns(_UNCORRECTED_DEFAULTS)
        )
        changes = get_latest_valid_fixes(fixes).withColumn(
            "was_delivered", F.lit(False)
        )
        if self.table.exists():
            ingested = self.table.read(lambda points: points.filter("was_delivered"))
            changes = changes.unionByName(
                incoming.join(ingested, _POINT_KEYS, "left_anti")
            )
        else:
            self.table.replace(incoming)
        self.quarantine.append(
            fixes.filter(f"NOT {_IS_VALID_FIX_SQL}").dropDuplicates(["fix_id"])
        )

        changes = store(changes)
        affected_ids = Lookup(changes.select(_POINT_KEYS), _POINT_KEYS)
        stored = self.table.read(lambda points: affected_ids.join(points, "left_semi"))
        versions = changes.unionByName(
            stored.withColumn("is_stored", F.lit(True)), True
        )
        # Nulls sort first, so any fix takes precedence over the original source row.
        merge_aggs = {
            "latest": "max(struct(fixed_at, fix_id, set_id, x, y, is_deleted))",
            "was_delivered": "bool_or(was_delivered)",
            "as_stored": "max(if(is_stored, struct(fix_id, was_delivered), NULL))",
        }
        merged = (
            versions.groupBy(_POINT_KEYS)
            .agg(*alias_columns(merge_aggs))
            .select("*", "latest.*")
        )
        self.table.append(
            merged.filter("NOT as_stored <=> struct(fix_id, was_delivered)")
        )

    def read(self) -> DataFrame:
        """Return the non-deleted points, each with its `origin`."""
        origin = (
            F.when(F.col("fix_id").isNull(), "original")
            .when(F.col("was_delivered"), "updated")
            .otherwise("inserted")
        )
        active = self.table.read().filter("NOT is_deleted").withColumn("origin", origin)
        return active.select(
            "point_id", "set_id", finite_or_null("x"), finite_or_null("y"), "origin"
        )


def get_latest_valid_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest valid fix for each point, by `fixed_at` and then `fix_id`."""
    fix_struct = f"struct(fixed_at, fix_id, set_id, x, y, {_FIX_KIND_SQL} = 'delete' AS is_deleted)"
    latest = (
        fixes.filter(_IS_VALID_FIX_SQL)
        .groupBy("point_id")
        .agg(F.expr(f"max({fix_struct}) AS fix"))
    )
    return latest.select("point_id", "fix.*")


def merge_point_fixes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the stored points, and return the current state.

    Each point's latest valid fix takes precedence. Returns one row per non-deleted point, with an
    `origin` of `original`, `updated` or `inserted`. Fixes of an unknown kind are written to the
    `quarantine` table. Subsequent runs also ingest newly delivered points.
    """
    point_store = PointStore(spark, resolve_output_dir(spark, "points", out_dir))
    fixes = read_table(spark, data_dir, "point_fixes")
    point_store.merge(read_set_points(spark, data_dir, "point_id"), fixes)
    return point_store.read()


def refresh_best_after_fixes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Incrementally refresh the `scores` table after fixes, and report changes to the best lines.

    Returns one row per set with a candidate line: its best line before and after the fixes, and
    whether it `changed`. Each score is stored with digests of its line, points and fixes, and is
    recomputed only if a digest differs, so fixes only rescore sets that lose or gain a point.
    """
    path = f"{resolve_output_dir(spark, 'scores', out_dir)}/scores"
    scores = UpsertTable(spark, path, _SCORES_SCHEMA, ["model_id"])
    points = read_set_points(spark, data_dir, "point_id")

    def score_and_upsert(
        pending_lines: DataFrame, current_points: DataFrame, **extra_cols: Column
    ) -> None:
        pending_lines = store(pending_lines)
        sets = Lookup(pending_lines.select(SET_KEYS).distinct(), SET_KEYS)
        if sets.n_rows:
            scored = score_lines(
                sets.join(current_points),
                pending_lines,
                SET_KEYS,
                cutoff,
                unique="point_id",
            )
            scores.append(scored.withColumns(extra_cols))

    lines = lookup_join(
        read_candidate_lines(spark, data_dir),
        _compute_set_digests(points),
        SET_KEYS,
        "left",
    )
    lines = lines.withColumn("input_digest", F.xxhash64(*lines.columns)).drop("digest")
    new_lines = lines.join(scores.read(), ["model_id", "input_digest"], "left_anti")
    score_and_upsert(
        new_lines, points, unfixed_score=F.col("total_score"), fixes_digest=F.expr("0L")
    )

    fixes = Lookup(
        get_latest_valid_fixes(read_table(spark, data_dir, "point_fixes")), _POINT_KEYS
    )
    upserts = fixes.rows.filter("NOT is_deleted")
    superseded = fixes.join(points.selectExpr("point_id", "set_id AS was_in")).select(
        "was_in", "fix_id"
    )
    fix_digests = _compute_set_digests(
        upserts.select("set_id", "fix_id").union(superseded)
    )
    stored = scores.read().selectExpr(
        "model_id", "unfixed_score", "fixes_digest AS applied"
    )
    stale = lookup_join(lines.join(stored, "model_id"), fix_digests, SET_KEYS, "left")
    stale = stale.withColumn("fixes_digest", F.expr("coalesce(digest, 0)"))
    corrected_points = fixes.join(points, "left_anti").unionByName(
        upserts.select(points.columns)
    )
    score_and_upsert(
        stale.filter("fixes_digest <> applied").drop("digest", "applied"),
        corrected_points,
    )

    best_line_aggs = {
        "old": "min(struct(unfixed_score AS score, model_id))",
        "new": "min(struct(total_score AS score, model_id))",
    }
    candidate_scores = scores.read().join(
        read_candidate_lines(spark, data_dir), "model_id", "left_semi"
    )
    output_cols = (
        f"{version}.{name} AS {version}_{name}"
        for version in best_line_aggs
        for name in ("model_id", "score")
    )
    best = candidate_scores.groupBy(SET_KEYS).agg(*alias_columns(best_line_aggs))
    return best.selectExpr(
        "set_id", *output_cols, "old.model_id <> new.model_id AS changed"
    )


def _compute_set_digests(df: DataFrame) -> DataFrame:
    """Compute an order-independent `digest` of each set's rows."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(20, 0)"))
    return df.groupBy(SET_KEYS).agg(F.xxhash64(hash_sum).alias("digest"))
