"""Jobs that process the `fit_requests` queue, using only the latest revision of each request."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyfit.functions.lines import line_through_pair
from steadyfit.functions.numeric import all_finite
from steadyfit.functions.seeded import sample_fraction
from steadyfit.operators.backlog import ITEMS_PER_COMMIT, process_in_batches
from steadyfit.operators.groups import Groups, apply_by_group_size, lowest
from steadyfit.operators.lookup import Lookup, lookup_join
from steadyfit.operators.ordered import running_min, with_totals
from steadyfit.operators.sampling import sample_point_pairs
from steadyfit.operators.scoring import quantised_score, score_models
from steadyfit.operators.shortlist import SelectionCriteria
from steadyfit.settings import CUTOFF, SEED, max_group_rows
from steadyfit.sources.commits import UpsertTable
from steadyfit.sources.tables import SET_KEYS, read_table, read_set_points
from steadyfit.sources.workspace import resolve_output_dir, materialize

_RESULTS_SCHEMA = (
    "request_id BIGINT, revision INT, set_id BIGINT, status STRING, n_drawn BIGINT,"
    " a DOUBLE, b DOUBLE, total_score DOUBLE"
)
_FIT_CONFIG_KEYS = ["set_id", "cutoff", "iterations"]


def _read_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each request, with the default `cutoff` where none is set."""
    cutoff = F.coalesce("cutoff_dist", F.lit(CUTOFF)).alias("cutoff")
    requests = read_table(spark, data_dir, "fit_requests")
    requests = requests.select("request_id", "revision", "set_id", "iterations", cutoff)
    return lowest(requests, ["request_id"], F.expr("-bigint(revision)"))


def sample_fraction_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count, sampling fraction and estimated cost of each queued fit.

    `n_evaluations` is an upper bound on the number of point-line comparisons. Both it and
    `fraction` are null for requests without points or without a positive number of iterations.
    """
    sizes = (
        read_set_points(spark, data_dir)
        .groupBy("set_id")
        .agg(F.expr("count(*) AS n_points"))
    )
    requests = lookup_join(
        _read_latest_requests(spark, data_dir), sizes, SET_KEYS, "left"
    )
    has_iterations = F.expr("iterations >= 1")
    return requests.select(
        "request_id",
        F.expr("coalesce(n_points, 0) AS n_points"),
        F.when(has_iterations, sample_fraction("iterations", "n_points")).alias(
            "fraction"
        ),
        F.when(has_iterations, F.expr("n_points * least(iterations, n_points)")).alias(
            "n_evaluations"
        ),
    )


def fit_request_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    requests_per_commit: int = ITEMS_PER_COMMIT,
) -> DataFrame:
    """Process requests without an up-to-date result and upsert into the `results` table.

    Each request runs the main fit on its set with its own iterations and cutoff. A higher revision
    replaces a lower one. Requests that cannot be run get a `status` of `invalid` or `no_points`
    instead of `fitted`, and do not fail the batch.
    """
    path = f"{resolve_output_dir(spark, 'requests', out_dir)}/results"
    results = UpsertTable(
        spark, path, _RESULTS_SCHEMA, ["request_id"], version="revision"
    )
    is_valid = F.expr("coalesce(iterations >= 1, false) AND cutoff > 0") & all_finite(
        "cutoff"
    )
    status = F.when(~is_valid, "invalid").when(F.col("n_drawn").isNull(), "no_points")

    def process_batch(requests: DataFrame, batch_filter: Column) -> DataFrame:
        configs = requests.filter(is_valid).select(_FIT_CONFIG_KEYS).dropna().distinct()
        fits = _fit_per_config(
            read_set_points(spark, data_dir).filter(batch_filter), configs, seed
        )
        batch_results = lookup_join(requests, fits, _FIT_CONFIG_KEYS, "left")
        return batch_results.withColumn("status", status.otherwise("fitted"))

    processed = results.read().selectExpr("request_id", "revision AS answered")
    pending = _read_latest_requests(spark, data_dir).join(
        processed, "request_id", "left"
    )
    pending = pending.filter("answered IS NULL OR answered < revision")
    process_in_batches(pending, "set_id", process_batch, results, requests_per_commit)
    return results.read()


def _fit_per_config(points: DataFrame, configs: DataFrame, seed: int) -> DataFrame:
    """Run the main fit for each distinct combination of set, cutoff and iterations.

    Any prefix of a randomly ordered sample is itself a random sample. Each set is therefore sampled
    once, its lines are scored once per cutoff, and each config takes the best line among the first
    `iterations` draws. Draws that are too many for one task are ranked and compared in ranges.
    """
    sizes = points.filter(all_finite("x", "y")).groupBy("set_id").count()
    cutoffs = configs.groupBy("set_id", "cutoff").agg(F.expr("max(iterations) AS most"))
    cutoffs = lookup_join(cutoffs, sizes, SET_KEYS)
    # `copies` is the number of lines to score for each set and cutoff.
    cutoffs = materialize(
        cutoffs.selectExpr("set_id", "cutoff", "least(most, count) AS copies")
    )
    pair_counts = cutoffs.groupBy("set_id").agg(F.expr("max(copies) AS n_pairs"))
    pair_counts = Lookup(pair_counts, SET_KEYS, most="coalesce(max(n_pairs), 0)")
    max_pairs = pair_counts.measured["most"]
    row_limit = max_group_rows(points.sparkSession)
    candidate = F.struct(
        quantised_score("cutoff"), "a", "b", "total_score", "n_usable"
    ).alias("entry")

    def sample_and_score(sets: Groups) -> DataFrame:
        lines = sample_point_pairs(sets, "n_pairs", seed).withColumns(
            line_through_pair()
        )
        lines = lines.select("set_id", "slot", "a", "b", "x1")
        # A large set can have any number of cutoffs, so keep them as the distributed side of the
        # join unless the lines exceed the row limit and must be distributed instead.
        set_cutoffs = sets.share_of(cutoffs)
        attach_lines = sets.is_large and max_pairs <= row_limit
        distributed, attached = (
            (set_cutoffs, lines) if attach_lines else (lines, set_cutoffs)
        )
        lines = sets.holding(distributed).attach(attached).where("slot <= copies").rows
        criteria = SelectionCriteria(heat=F.col("cutoff"), so_far=True)
        draws = score_models(sets, lines.drop("copies"), contest=criteria)
        # Sort each config row just after its last slot so that it picks up the running best line.
        interleaved = draws.select(
            "set_id", "cutoff", F.expr("2 * slot AS turn"), candidate
        ).unionByName(
            sets.share_of(configs).selectExpr("*", "2L * iterations + 1 AS turn"),
            allowMissingColumns=True,
        )
        by_cutoff = sets.of_partners(interleaved).split_by(
            "cutoff", sets.census.most_partners
        )
        return with_totals(by_cutoff, ["turn"], best=running_min(F.col("entry")))

    workload = cutoffs.select("set_id", "copies").union(
        configs.selectExpr("set_id", "1L")
    )
    return (
        apply_by_group_size(
            pair_counts.join(points), SET_KEYS, sample_and_score, partners=workload
        )
        .filter("entry IS NULL AND best IS NOT NULL")
        .selectExpr("*", "least(iterations, best.n_usable) AS n_drawn")
        .select(*_FIT_CONFIG_KEYS, "n_drawn", "best.a", "best.b", "best.total_score")
    )
