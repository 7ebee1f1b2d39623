"""Scalable SVG scatter plots that bin points into a density grid.

A chart has at most one marker per cell, so its size is bounded regardless of the point count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyfit.functions.naming import alias_columns
from steadyfit.operators.groups import Groups

_EXTENT_AGGREGATES = {
    "x_min": "min(x)",
    "x_max": "max(x)",
    "y_min": "min(y)",
    "y_max": "max(y)",
}

# The nested SVG uses cell coordinates with y pointing up, and clips the line to the data extent.
_CHART_TEMPLATE = """<svg xmlns="http://www.w3.org/2000/svg" width="1000" height="560" font-size="14">
<pattern id="grid" x="90" y="40" width="89" height="48" patternUnits="userSpaceOnUse">
<path d="M0 0H89V48H0Z" fill="white" stroke="gainsboro"/></pattern>
<rect x="90" y="40" width="890" height="480" fill="url(#grid)" stroke="gray"/>
<svg x="90" y="40" width="890" height="480" viewBox="0 -%1$d %1$d %1$d" preserveAspectRatio="none">
<g transform="scale(1 -1)" fill="steelblue">%2$s
<line x2="%1$d" y1="%3$s" y2="%4$s"
 stroke="red" stroke-width="2" vector-effect="non-scaling-stroke"/>
</g></svg>
<text x="90" y="26">y = %5$.6g * x %6$+.6g, over %7$d points</text>
<text x="90" y="542">%8$.4g</text><text x="980" y="542" text-anchor="end">%9$.4g</text>
<text x="84" y="520" text-anchor="end">%10$.4g</text>
<text x="84" y="52" text-anchor="end">%11$.4g</text>
</svg>
"""
_CELL_TEMPLATE = '<rect x="%d" y="%d" width="1" height="1" opacity="%.2f"/>'


def density_grid(groups: Groups, n_cells: int, **aggregates: Column | str) -> DataFrame:
    """Bin each group's finite points into an `n_cells` by `n_cells` grid over their extent.

    Returns one row per non-empty (`x_cell`, `y_cell`), with `n_points`, any additional aggregates,
    and the group's extent as `x_min`, `x_max`, `y_min` and `y_max`.
    """

    def build_cell_index_sql(axis: str) -> str:
        fraction = f"try_divide({axis} - {axis}_min, {axis}_max - {axis}_min)"
        return f"int(least(coalesce(floor({fraction} * {n_cells}), 0), {n_cells - 1}))"

    cell_indices = {
        "x_cell": build_cell_index_sql("x"),
        "y_cell": build_cell_index_sql("y"),
    }
    cell_aggregates = {"n_points": "count(*)", **aggregates} | {
        bound: f"first({bound})" for bound in _EXTENT_AGGREGATES
    }
    with_extent = groups.attach(groups.aggregate(**_EXTENT_AGGREGATES))
    return with_extent.rows.groupBy(*groups.keys, *alias_columns(cell_indices)).agg(
        *alias_columns(cell_aggregates)
    )


def draw_charts(groups: Groups, lines: DataFrame, n_cells: int = 120) -> DataFrame:
    """Render an `svg` chart of the finite points and line for each group present in `lines`.

    Cells with more points are darker.
    """
    opacity = F.expr("least(0.35d + 0.2 * log10(n_points), 1)")
    cell_svg = F.format_string(_CELL_TEMPLATE, "x_cell", "y_cell", opacity)
    chart_aggregates = {
        "n_points": "sum(n_points)",
        "marks": F.sort_array(F.collect_list(cell_svg)),
    }
    chart_aggregates |= {bound: f"first({bound})" for bound in _EXTENT_AGGREGATES}
    charts = groups.holding(density_grid(groups, n_cells)).aggregate(**chart_aggregates)

    def compute_line_y(x: str) -> Column:
        return F.expr(
            f"coalesce(try_divide(a * {x} + b - y_min, y_max - y_min) * {n_cells}, 0.5d)"
        )

    template_args = (
        F.lit(n_cells),
        F.array_join("marks", ""),
        compute_line_y("x_min"),
        compute_line_y("x_max"),
    )
    svg = F.format_string(
        _CHART_TEMPLATE, *template_args, "a", "b", "n_points", *_EXTENT_AGGREGATES
    ).alias("svg")
    return charts.join(lines, groups.keys).select(
        *groups.keys, "n_points", "a", "b", svg
    )
