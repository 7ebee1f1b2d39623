"""Regression estimators other than the consensus fit, with one result per group of usable points.

Small groups run all iterations within a single task, so their points are read once. Large groups
run one aggregation per iteration, without shuffling their points.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit.functions.lines import signed_residual
from steadyfit.functions.naming import alias_columns
from steadyfit.kernels import regression as kernels
from steadyfit.kernels.search import median_line_in_group
from steadyfit.operators.draws import Search, draw_models, pack_for_draws
from steadyfit.operators.groups import Groups, union_by_name
from steadyfit.operators.lookup import Lookup
from steadyfit.operators.medians import exact_median
from steadyfit.operators.ordered import with_position
from steadyfit.operators.tiles import map_packed, pack, with_seed
from steadyfit.settings import CUTOFF, SCORE_DECIMALS, SEED
from steadyfit.sources.workspace import materialize, materialize_and_measure

_INITIAL_INLIER_SHARE = 0.95


def least_squares(condition: str = "true") -> list[Column]:
    """Return the OLS aggregates `ols_a` and `ols_b` over the rows matching `condition`.

    Both are null unless there are at least two distinct x values.
    """
    x = f"if({condition}, x, NULL)"
    return [
        F.expr(f"if(min({x}) < max({x}), {aggregate}(y, {x}), NULL) AS {name}")
        for name, aggregate in (("ols_a", "regr_slope"), ("ols_b", "regr_intercept"))
    ]


def refit_repeatedly(
    groups: Groups, lines: DataFrame, cutoff: float = CUTOFF, max_refits: int = 10
) -> DataFrame:
    """Refit each group's line to its inliers by least squares until the inlier set converges.

    `status` is `stable` on convergence, `stuck` if the inliers have fewer than two distinct x
    values, or `limit` if `max_refits` is reached.
    """
    # A residual counts as below the cutoff only if it is still below it after rounding.
    bound = round(cutoff - 0.5 / 10**SCORE_DECIMALS, SCORE_DECIMALS + 1)
    if groups.is_large:
        return _refit_in_passes(groups.pinned(), lines, bound, max_refits)
    packed = pack(groups.rows, groups.keys).join(
        lines.hint("shuffle_hash"), groups.keys
    )
    kernel = partial(kernels.refit_group, bound=bound, max_refits=max_refits)
    schema = "status STRING, n_refits INT, a DOUBLE, b DOUBLE, n_inliers BIGINT"
    return map_packed(packed, groups.keys, kernel, schema)


def _refit_in_passes(
    groups: Groups, lines: DataFrame, bound: float, max_refits: int
) -> DataFrame:
    """Refit large groups. Each pass checks whether the inliers changed and fits the next line."""
    keys, finished = groups.keys, []
    is_inlier = f"(abs(y - (a * x + b)) < {bound}d)"
    was_inlier = f"(abs(y - (last_a * x + last_b)) < {bound}d)"
    aggregates = {
        "last_a": "first(a)",
        "last_b": "first(b)",
        "n_inliers": f"count_if({is_inlier})",
        "is_same": f"bool_and({is_inlier} = {was_inlier})",
    }
    initial_state = {
        "status": "string(NULL)",
        "last_a": "double(NULL)",
        "last_b": "double(NULL)",
    }
    state = Lookup(lines.select("*", *alias_columns(initial_state)), keys)
    for n_refits in range(max_refits + 1):
        updates = {
            "status": f"""CASE WHEN is_same THEN 'stable' WHEN {n_refits == max_refits} THEN 'limit'
                WHEN ols_a IS NULL THEN 'stuck' END""",
            "n_refits": F.lit(n_refits),
            "a": "ols_a",
            "b": "ols_b",
        }
        active = groups.holding(state.join(groups.rows)).where("status IS NULL")
        step = active.aggregate(*least_squares(is_inlier), **aggregates).select(
            "*", *alias_columns(updates)
        )
        state = Lookup(step, keys, n_moving="count_if(status IS NULL)")
        finished.append(state.rows.filter("status IS NOT NULL"))
        if not state.measured["n_moving"]:
            break
    result_columns = "last_a AS a", "last_b AS b", "n_inliers"
    return union_by_name(finished).selectExpr(
        *keys, "status", "n_refits", *result_columns
    )


def fit_inlier_mixture(
    groups: Groups, n_steps: int = 10, cutoff: float = CUTOFF
) -> DataFrame:
    """Fit a mixture of normal inliers and uniform outliers to the residuals `r`.

    Estimates `inlier_share` and `sigma` by expectation-maximisation, with `sigma` initialised to
    half the cutoff. The uniform component spans the residual range, and at least twice the cutoff.
    """
    keys = groups.keys
    share = _INITIAL_INLIER_SHARE
    sigma = cutoff / 2
    min_width = 2.0 * cutoff
    if not groups.is_large:
        initial_params = {"share": share, "sigma": sigma, "min_width": min_width}
        kernel = partial(kernels.mixture_of_group, n_steps=n_steps, **initial_params)
        schema = "n_usable BIGINT, inlier_share DOUBLE, sigma DOUBLE"
        return map_packed(pack(groups.rows, keys), keys, kernel, schema)

    groups = groups.pinned()
    width = f"greatest(max(r) - min(r), {min_width}d)"
    state = groups.aggregate(width=width, inlier_share=F.lit(share), sigma=F.lit(sigma))
    weights = {
        "density": "inlier_share * exp(-r * r / (2 * sigma * sigma)) / (sigma * sqrt(2 * pi()))",
        "p": "nanvl(try_divide(density, density + (1 - inlier_share) / width), 0)",
    }
    sigma_sql = f"greatest(sqrt(sum(p * r * r) / sum(p)), {kernels.MIN_SIGMA}d)"
    for _ in range(n_steps):
        weighted = groups.attach(state).keeping(
            "r", "width", "sigma", *alias_columns(weights)
        )
        state = weighted.aggregate(
            n_usable="count(*)",
            width="first(width)",
            inlier_share=f"least(greatest(avg(p), {kernels.MIN_SHARE}d), {kernels.MAX_SHARE}d)",
            sigma=f"if(sum(p) >= {kernels.MIN_WEIGHT}, {sigma_sql}, first(sigma))",
        )
    return state.drop("width")


def fit_median_slope(groups: Groups, search: Search) -> DataFrame:
    """Fit a Theil-Sen line to each group.

    The slope `a` uses sampled pairs when there are many pairs. The intercept `b` is an exact median.
    """
    keys = groups.keys
    if not groups.is_large:
        options = {
            "shape": search.shape,
            "n_draws": search.n_draws,
            "subsets": search.subsets,
        }
        packed = pack_for_draws(groups, search.seed)
        schema = "n_usable BIGINT, a DOUBLE, b DOUBLE"
        return map_packed(
            packed, keys, partial(median_line_in_group, **options), schema
        )
    sampled_lines = draw_models(groups, search, all_if_few=True)
    slopes = sampled_lines.groupBy(keys).agg(F.median("a").alias("a"))
    medians = exact_median(groups.attach(slopes), F.expr("y - a * x"))
    return slopes.join(medians, keys).selectExpr(
        *keys, "n_values AS n_usable", "a", "median AS b"
    )


def fit_least_absolute(groups: Groups) -> DataFrame:
    """Fit a least absolute deviations line whose `abs_error` is within 0.05% of the minimum.

    Each pass bins a large group into cells around its current line and fits the cell centroids
    exactly. Averaging can only reduce absolute error, so that fit gives both a better line and a
    lower bound. Iteration stops once the line's true error is close to the bound.
    """
    keys = groups.keys
    schema = "n_usable BIGINT, a DOUBLE, b DOUBLE, abs_error DOUBLE"
    if not groups.is_large:
        return map_packed(
            pack(groups.rows, keys), keys, kernels.least_absolute_in_group, schema
        )
    scales = {"x_mean": "avg(x)", "x_unit": "stddev_pop(x)", "y_unit": "stddev_pop(y)"}
    lines = groups.aggregate(*least_squares(), **scales).filter("ols_a IS NOT NULL")
    lines = lines.withColumnsRenamed({"ols_a": "a", "ols_b": "b"})
    excess_error = f"abs_error - bound - {kernels.GAP_TOLERANCE} * (bound + n_usable)"
    totals = alias_columns({"n_usable": "sum(copies)", "abs_error": "sum(abs_error)"})
    finished = []
    for resolution in map(kernels.cells_per_unit, count()):
        current = Lookup(lines, keys)
        cells = materialize(
            _compute_cell_centres(current.join(groups.rows), keys, resolution)
        )
        centroids = pack(cells.select(*keys, "x", "y", "copies"), keys)
        next_lines = map_packed(
            centroids, keys, kernels.least_absolute_in_block, schema
        )
        next_lines = next_lines.drop("n_usable").toDF(
            *keys, "next_a", "next_b", "bound"
        )
        step = current.rows.join(cells.groupBy(keys).agg(*totals), keys).join(
            next_lines, keys, "left"
        )
        step = step.selectExpr(
            "*", f"coalesce(nanvl({excess_error}, 0), 0) <= 0 AS is_done"
        )
        step, metrics = materialize_and_measure(step, n_left="count_if(NOT is_done)")
        finished.append(
            step.filter("is_done").select(*keys, "n_usable", "a", "b", "abs_error")
        )
        if not metrics["n_left"]:
            return union_by_name(finished)
        lines = step.filter("NOT is_done").selectExpr(
            *keys,
            "next_a AS a",
            "next_b AS b",
            "x_mean",
            "x_unit",
            "bound / n_usable AS y_unit",
        )


def _compute_cell_centres(
    rows: DataFrame, keys: list[str], resolution: int
) -> DataFrame:
    """Bin rows by x and residual, and return each cell's centroid.

    Cell widths grow geometrically to keep the number of cells small.
    """
    cell_keys = {
        "x_cell": f"rint({resolution} * asinh(try_divide(x - x_mean, x_unit)))",
        "r_cell": f"rint({resolution} * asinh(r / (y_unit / 16 + 1e-4)))",
    }
    aggregates = {
        axis: f"least(greatest(avg({axis}), min({axis})), max({axis}))" for axis in "xy"
    }
    aggregates |= {"copies": "count(*)", "abs_error": "sum(abs(r))"}
    residuals = rows.withColumn("r", signed_residual())
    return residuals.groupBy(*keys, *alias_columns(cell_keys)).agg(
        *alias_columns(aggregates)
    )


def bootstrap_slope(
    groups: Groups, confidence: float = 0.95, n_resamples: int = 1200, seed: int = SEED
) -> DataFrame:
    """Compute a bootstrap confidence interval for each group's least-squares slope.

    Returns `n_points`, `slope`, `slope_low` and `slope_high`. Each resample has exactly `n_points`
    draws, allocated across strata of the sorted rows. The strata of a large group are resampled in
    separate tasks.
    """
    keys = groups.keys
    quantiles = ((1 - confidence) / 2, (1 + confidence) / 2)
    if not groups.is_large:
        kernel = partial(
            kernels.slope_interval_in_group, n_resamples=n_resamples, shares=quantiles
        )
        schema = "n_points BIGINT, slope DOUBLE, slope_low DOUBLE, slope_high DOUBLE"
        return map_packed(
            with_seed(pack(groups.rows, keys), keys, seed), keys, kernel, schema
        )
    fits = groups.aggregate(
        *least_squares(), n_points="count(*)", x0="avg(x)", y0="avg(y)"
    )
    fits = Lookup(fits.filter("ols_a IS NOT NULL"), keys)
    # Centring the points leaves slopes unchanged and avoids precision loss in the sums of squares.
    centred = fits.join(with_position(groups, ["x", "y"])).selectExpr(
        *keys,
        f"position div {kernels.STRATUM_ROWS} AS stratum",
        "n_points",
        "x - x0 x",
        "y - y0 y",
    )
    repartitioned = centred.repartition(groups.census.n_tasks, *keys, "stratum")
    strata = with_seed(pack(repartitioned, [*keys, "stratum", "n_points"]), keys, seed)
    intervals = _intervals_from_strata(strata, keys, n_resamples, quantiles)
    return fits.rows.selectExpr(*keys, "n_points", "ols_a AS slope").join(
        intervals, keys
    )


def _intervals_from_strata(
    strata: DataFrame, keys: list[str], n_resamples: int, shares: tuple[float, float]
) -> DataFrame:
    def sum_of_products_sql(axis: str) -> str:
        """Return SQL for the centred sum of products with x, within plus between strata."""
        between = f"sum(n * x_mean * {axis}_mean) - sum(n * x_mean) * sum(n * {axis}_mean) / sum(n)"
        return f"sum(sx{axis}) + if(count(*) > 1, {between}, 0)"

    schema = ", ".join(
        ["resample INT", *(f"{name} DOUBLE" for name in kernels.MOMENTS)]
    )
    kernel = partial(kernels.resampled_moments, n_resamples=n_resamples)
    aggregates = {
        "is_spread": "min(x_min) < max(x_max)",
        "slope": f"try_divide({sum_of_products_sql('y')}, {sum_of_products_sql('x')})",
    }
    bounds = {
        name: f"get(slopes, int(ceil({quantile}d * size(slopes))) - 1)"
        for name, quantile in zip(("slope_low", "slope_high"), shares)
    }
    return (
        map_packed(strata, keys, kernel, schema)
        .groupBy(*keys, "resample")
        .agg(*alias_columns(aggregates))
        .filter("is_spread")
        .groupBy(keys)
        .agg(F.expr("sort_array(collect_list(slope)) AS slopes"))
        .select(*keys, *alias_columns(bounds))
    )
