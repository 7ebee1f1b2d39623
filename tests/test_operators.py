"""Test the skew-handling operators against pandas and check their query plans."""

from functools import partial
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from steadyfit import fit_line, score_lines
from steadyfit.functions.numeric import stable_sum
from steadyfit.functions.seeded import sample_fraction
from steadyfit.operators import ordered
from steadyfit.operators.groups import apply_by_group_size, repeat_rows
from steadyfit.operators.lookup import Lookup
from steadyfit.operators.medians import exact_median
from steadyfit.operators.tiles import pack_tiles
from steadyfit.plans import candidates, diagnostics
from steadyfit.settings import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from steadyfit.sources.workspace import CHECKPOINT_DIR_KEY, get_checkpoint_dir, store
from steadyfit.streaming import monitoring
from tests.support import assert_same_rows, create_df, session_settings

NO_BROADCAST_CONF = {GROUP_ROWS_KEY: "50", BROADCAST_BYTES_KEY: "-1"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has half the rows and a third of all rows are identical."""
    rng = np.random.default_rng(4)
    keys = np.r_[np.zeros(1500, int), rng.integers(1, 60, 1500)]
    x, y = np.c_[np.ones((2, 1000)), rng.normal(0, 10, (2, 2000)).round(1)]
    return create_df(spark, set_id=keys, x=x, y=y).repartition(8)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_task_share(df, work_expr="1") -> float:
    task_work = df.selectExpr(
        "spark_partition_id() AS task", f"{work_expr} AS work"
    ).toPandas()
    return task_work.groupby("task").work.sum().max() / task_work.work.sum()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = create_df(spark, set_id=[0, 0, *range(5, 99)], tag=range(96))
    with session_settings(spark, NO_BROADCAST_CONF):
        lookup = Lookup(lookup_df, ["set_id"])
        assert not lookup.fits_broadcast
        salted = lookup.join(skewed, how).toArrow()
    assert_same_rows(salted, skewed.join(lookup_df, "set_id", how).toArrow())


@pytest.mark.parametrize("hot_key", [0, None])
def test_salting_distributes_hot_key_with_duplicate_rows(spark, skewed, hot_key):
    df = skewed.replace(0, hot_key, "set_id")
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = Lookup(create_df(spark, set_id=range(60)), ["set_id"]).join(df, "left")
        assert get_max_task_share(joined) < 1 / 3


@pytest.mark.parametrize(
    "job",
    [
        candidates.candidate_scores,
        diagnostics.residuals_by_x_band,
        monitoring.stream_outlier_alerts,
    ],
)
def test_jobs_match_sql_with_broadcast_disabled(awkward, job):
    with session_settings(awkward.spark, NO_BROADCAST_CONF):
        awkward.assert_matches_sql(job)


@pytest.mark.parametrize("n_lines", [3, 400, 5000])
def test_tiles_are_bounded_and_balanced_with_skew_on_either_side(
    spark, skewed, n_lines
):
    lines = create_df(spark, set_id=[0] * n_lines, a=np.arange(n_lines, dtype=float))

    def get_tile_sizes(groups):
        packed = pack_tiles(groups, groups.share_of(lines))
        return packed.selectExpr("size(points) AS n", "size(models) AS k")

    with session_settings(spark, {GROUP_ROWS_KEY: "100"}):
        tiles = apply_by_group_size(skewed, ["set_id"], get_tile_sizes, partners=lines)
    sizes = tiles.toPandas()
    assert sizes.to_numpy().max() <= 100
    assert (sizes.n * sizes.k).sum() == n_lines * skewed.filter(
        "set_id = 0"
    ).distinct().count()
    assert get_max_task_share(tiles, "n * k") < 1 / 3


def test_scores_increase_with_cutoff_and_are_capped(spark, skewed, either_size):
    lines = create_df(spark, set_id=[0, 1], a=[0.5, -2.0], b=[1.0, 0.0])
    low, high = (
        score_lines(skewed, lines, ["set_id"], cutoff).toPandas() for cutoff in (2, 9)
    )
    merged = low.merge(high, on=["set_id", "n_rows"], suffixes=("_low", "_high"))
    assert (
        len(merged.query("0 < total_score_low < total_score_high <= 9 * n_rows")) == 2
    )


def test_large_group_with_few_lines_is_not_shuffled_before_scoring(
    spark, skewed, capsys
):
    points = store(skewed.filter("set_id = 0"))
    lines = create_df(spark, set_id=[0], a=[1.0], b=[0.0])
    with session_settings(spark, {GROUP_ROWS_KEY: "100"}):
        score_lines(points, lines, ["set_id"]).explain()
    _, upstream_plan = capsys.readouterr().out.split("MapInArrow")
    assert "Exchange" not in upstream_plan


def test_scores_are_bitwise_identical_across_execution_paths(spark, skewed):
    slopes = np.random.default_rng(7).normal(size=9)
    lines = create_df(spark, set_id=[0] * 9, a=slopes, b=slopes / 3)
    results = set()
    for conf in ({}, {GROUP_ROWS_KEY: "100"}, NO_BROADCAST_CONF):
        with session_settings(spark, conf):
            results.add(
                frozenset(
                    score_lines(skewed, lines, ["set_id"], decimals=None).collect()
                )
            )
    assert len(results) == 1


def test_scores_every_duplicate_line(spark, skewed):
    slopes = np.arange(3000) % 7 / 2
    cutoffs = 1.0 + np.arange(3000) % 2
    line_columns = {"a": slopes, "b": 0 * slopes, "cutoff": cutoffs}
    lines = create_df(spark, set_id=[0] * 3000, model_id=range(3000), **line_columns)
    scored = score_lines(skewed, lines, ["set_id"]).toPandas().sort_values("model_id")
    x, y = skewed.filter("set_id = 0").select("x", "y").toPandas().to_numpy().T
    expected = np.minimum(abs(y - np.outer(slopes, x)), cutoffs[:, None]).sum(axis=1)
    assert list(scored.total_score) == pytest.approx(expected)


def test_null_key_raises_instead_of_being_dropped(spark):
    points = create_df(spark, rig=["a", None], x=[1.0, 2.0], y=[1.0, 2.0])
    with pytest.raises(ValueError, match="null key"):
        fit_line(points, keys=["rig"])


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)


def test_store_writes_to_configured_checkpoint_dir(spark, tmp_path):
    get_checkpoint_dir(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert store(spark.range(5)).count() == 5
    assert any(tmp_path.glob("*/*.parquet"))


def test_window_aggregates_match_pandas(skewed, either_size):
    aggregates = {
        "place": ordered.running_sum(F.lit(1)),
        "size": ordered.group_sum(F.lit(1)),
        "low": ordered.running_min(F.col("y")),
        "top": ordered.running_max(F.col("y")).over_group(),
    }
    actual = apply_by_group_size(
        skewed, ["set_id"], partial(ordered.with_totals, order=["x", "y"], **aggregates)
    )
    expected = skewed.toPandas().sort_values(["set_id", "x", "y"])
    y = expected.groupby("set_id").y
    expected = expected.assign(
        place=y.cumcount() + 1,
        size=y.transform("size"),
        low=y.cummin(),
        top=y.transform("max"),
    )
    np.testing.assert_array_equal(
        actual.toPandas().sort_values(["set_id", "place"]), expected
    )


@pytest.mark.parametrize(("lower", "rule"), [(False, "midpoint"), (True, "lower")])
def test_medians_of_large_groups_are_exact(spark, lower, rule):
    rng = np.random.default_rng(6)
    two_values = np.repeat([1.0, 9.0], 20_000)
    groups = [rng.normal(size=90_000), rng.normal(size=50_001), two_values, [4.0]]
    rows = pd.concat(
        pd.DataFrame({"set_id": i, "v": values}) for i, values in enumerate(groups)
    )
    compute_median = partial(exact_median, value=F.col("v"), lower=lower)
    actual = apply_by_group_size(
        create_df(spark, **rows).repartition(7), ["set_id"], compute_median
    ).toPandas()
    expected = rows.groupby("set_id").v.quantile(interpolation=rule)
    assert actual.set_index("set_id")["median"].to_dict() == expected.to_dict()


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    with session_settings(spark, {GROUP_ROWS_KEY: "100"}):
        repeated_df = repeat_rows(create_df(spark, n=[10_001, 0, -1]), "n", "i")
    assert sorted(repeated_df.toPandas().i) == list(range(10_001))
    assert get_max_task_share(repeated_df) < 1 / 3


def test_stable_sum_is_order_independent(spark):
    values = np.random.default_rng(8).lognormal(0, 5, 5000)
    df = create_df(spark, v=values)
    (total,) = {df.repartition(n).agg(stable_sum("v")).first()[0] for n in (1, 3, 8)}
    assert total == pytest.approx(values.sum(), rel=1e-14)


def test_sample_fraction_rounds_half_to_even(spark):
    sizes = create_df(
        spark, k=[5, 15, 25, 26, 945, 955, 2**31 - 1, 7], n=[1000] * 7 + [0]
    )
    fractions = [row[0] for row in sizes.select(sample_fraction("k", "n")).collect()]
    assert fractions == pytest.approx([0.05, 0.07, 0.07, 0.08, 0.99, 1, 1, None])


def test_fit_plan_avoids_cross_joins_and_prunes_columns(awkward, either_size, capsys):
    points = awkward.spark.read.parquet(f"{awkward.folder}/sample_points.parquet")
    plan = get_query_plan(fit_line(points.filter("sensor_id = 2")), capsys)
    forbidden_terms = (
        "Cartesian",
        "NestedLoop",
        "BatchEvalPython",
        "SinglePartition",
        "observed_at",
    )
    assert [term for term in forbidden_terms if term in plan] == []


def test_filters_are_pushed_down_to_scan(awkward, capsys):
    points = awkward.spark.read.parquet(f"{awkward.folder}/sample_points.parquet")
    assert "EqualTo(sensor_id,2)" in get_query_plan(
        fit_line(points.filter("sensor_id = 2")), capsys
    )


def test_top_outlier_limit_is_applied_before_shuffle(awkward, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        awkward.frame(diagnostics.worst_outliers), capsys
    )
