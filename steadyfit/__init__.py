"""Fit lines and other shapes to points that contain outliers, on Spark."""

from steadyfit.api import (
    draw_chart,
    fit_file,
    fit_samples,
    generate_samples,
    load_points,
    score_samples,
)
from steadyfit.kernels.shapes import CIRCLE, FREE_LINE, LINE, PARABOLA, PLANE
from steadyfit.operators.consensus import best_models, first_best_draw, improvements
from steadyfit.operators.draws import Search
from steadyfit.operators.line_fit import FitRules, as_points, fit_line
from steadyfit.operators.scoring import score_lines
from steadyfit.session import build_session
from steadyfit.sources.commits import read_output
from steadyfit.sources.workspace import scratch_scope

__all__ = [
    "CIRCLE",
    "FREE_LINE",
    "LINE",
    "PARABOLA",
    "PLANE",
    "FitRules",
    "Search",
    "as_points",
    "best_models",
    "build_session",
    "draw_chart",
    "first_best_draw",
    "fit_file",
    "fit_line",
    "fit_samples",
    "generate_samples",
    "improvements",
    "load_points",
    "read_output",
    "score_lines",
    "score_samples",
    "scratch_scope",
]
