"""Supported geometric models, each with a minimal-sample solver and a residual function."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Three points are collinear if their triangle's height is below this fraction of its longest side.
COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Shape:
    """A family of models.

    coordinates: column names of a point's coordinates.
    site: the leading coordinates, on which the points of a sample must be distinct.
    parameters: column names of a model's parameters.
    sample_size: number of points needed to determine a model.
    solve: takes one array per sample point and returns one array per parameter.
    offset: takes broadcastable parameters and coordinates and returns signed residuals in a new
        array.
    linear_form: for residuals that are a dot product plus a constant, returns the coefficients,
        the features and the constant.
    needs_triangle: whether the points of a sample must be non-collinear.
    """

    coordinates: tuple[str, ...]
    site: tuple[str, ...]
    parameters: tuple[str, ...]
    sample_size: int
    solve: Callable[..., tuple[np.ndarray, ...]]
    offset: Callable[..., np.ndarray]
    linear_form: Callable[..., tuple[list, list, np.ndarray]] | None = None
    needs_triangle: bool = False

    def is_spread(self, *sample: np.ndarray) -> np.ndarray:
        """Check element-wise that points have distinct sites and, if required, are non-collinear."""
        n_site_dims = len(self.site)
        is_valid = True
        for p, q in combinations(sample, 2):
            is_valid = is_valid & (p[:n_site_dims] != q[:n_site_dims]).any(axis=0)
        if self.needs_triangle and len(sample) == 3:
            is_valid = is_valid & _is_triangle(*sample)
        return is_valid


def _is_triangle(p, q, r):
    u, v, w = np.broadcast_arrays(q - p, r - p, r - q)
    area = (
        sum((u[i] * v[j] - u[j] * v[i]) ** 2 for i, j in combinations(range(len(u)), 2))
        ** 0.5
    )
    return area > COLLINEARITY_TOLERANCE * np.max(
        [(side * side).sum(axis=0) for side in (u, v, w)], axis=0
    )


def _unit_normal(normal):
    """Normalise vectors to unit length, with the first non-zero component positive."""
    first_nonzero = np.take_along_axis(
        normal, (normal != 0).argmax(axis=0)[None], axis=0
    )
    return normal / np.copysign(np.hypot.reduce(normal, axis=0), first_nonzero)


def _solve_line(p, q):
    a = (p[1] - q[1]) / (p[0] - q[0])
    return a, p[1] - p[0] * a


def _line_residual(a, b, x, y):
    residual = a * x
    residual += b
    residual -= y
    return residual


# y = a*x + b, with vertical distances.
LINE = Shape(
    coordinates=("x", "y"),
    site=("x",),
    parameters=("a", "b"),
    sample_size=2,
    solve=_solve_line,
    offset=_line_residual,
    linear_form=lambda a, b, x, y: ([a, -np.ones_like(a)], [x, y], b),
)


def _solve_parabola(p, q, r):
    slope, intercept = _solve_line(p, q)
    c2 = (_solve_line(p, r)[0] - slope) / (r[0] - q[0])
    return c2, slope - c2 * (p[0] + q[0]), intercept + c2 * p[0] * q[0]


def _parabola_residual(c2, c1, c0, x, y):
    residual = c2 * x
    residual *= x
    residual += c1 * x
    residual += c0
    residual -= y
    return residual


# y = c2*x*x + c1*x + c0, with vertical distances.
PARABOLA = Shape(
    coordinates=("x", "y"),
    site=("x",),
    parameters=("c2", "c1", "c0"),
    sample_size=3,
    solve=_solve_parabola,
    offset=_parabola_residual,
    linear_form=lambda c2, c1, c0, x, y: (
        [c2, c1, -np.ones_like(c1)],
        [x * x, x, y],
        c0,
    ),
)


def _solve_implicit_line(p, q):
    normal = _unit_normal(np.array([q[1] - p[1], p[0] - q[0]]))
    return *normal, -(normal * p).sum(axis=0)


def _implicit_line_residual(nx, ny, d, x, y):
    residual = nx * x
    residual += ny * y
    residual += d
    return residual


# nx*x + ny*y + d = 0, at any angle, with perpendicular distances.
FREE_LINE = Shape(
    coordinates=("x", "y"),
    site=("x", "y"),
    parameters=("nx", "ny", "d"),
    sample_size=2,
    solve=_solve_implicit_line,
    offset=_implicit_line_residual,
    linear_form=lambda nx, ny, d, x, y: ([nx, ny], [x, y], d),
)


def _solve_circle(p, q, r):
    (ux, uy), (vx, vy) = q - p, r - p
    u_norm_sq = ux * ux + uy * uy
    v_norm_sq = vx * vx + vy * vy
    denominator = 2 * (ux * vy - uy * vx)
    dx = (u_norm_sq * vy - v_norm_sq * uy) / denominator
    dy = (v_norm_sq * ux - u_norm_sq * vx) / denominator
    return p[0] + dx, p[1] + dy, np.hypot(dx, dy)


def _circle_residual(centre_x, centre_y, radius, x, y):
    residual = np.square(x - centre_x)
    residual += np.square(y - centre_y)
    np.sqrt(residual, out=residual)
    residual -= radius
    return residual


# Distances are measured from the circumference.
CIRCLE = Shape(
    coordinates=("x", "y"),
    site=("x", "y"),
    parameters=("centre_x", "centre_y", "radius"),
    sample_size=3,
    solve=_solve_circle,
    offset=_circle_residual,
    needs_triangle=True,
)


def _solve_plane(p, q, r):
    normal = _unit_normal(np.cross(q - p, r - p, axis=0)[::-1])[::-1]
    return *normal, -(normal * p).sum(axis=0)


def _plane_residual(nx, ny, nz, d, x, y, z):
    residual = nx * x
    residual += ny * y
    residual += nz * z
    residual += d
    return residual


# nx*x + ny*y + nz*z + d = 0, with perpendicular distances.
PLANE = Shape(
    coordinates=("x", "y", "z"),
    site=("x", "y", "z"),
    parameters=("nx", "ny", "nz", "d"),
    sample_size=3,
    solve=_solve_plane,
    offset=_plane_residual,
    linear_form=lambda nx, ny, nz, d, x, y, z: ([nx, ny, nz], [x, y, z], d),
    needs_triangle=True,
)
