"""Column expressions for points `(x, y)`, pairs `(x1, y1, x2, y2)` and lines `y = a*x + b`.

The expressions reference these columns by name and evaluate in double precision exactly as written.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from steadyfit.settings import CUTOFF

# Replaces x1 - x2 when both points have the same x, to avoid division by zero.
FALLBACK_DX = 0.0001


def safe_dx() -> Column:
    """Return `x1 - x2`, or `FALLBACK_DX` if the difference is zero."""
    return F.expr(f"if(x1 - x2 = 0, {FALLBACK_DX}d, x1 - x2)")


def line_through_pair() -> dict[str, Column]:
    """Compute slope `a` and intercept `b` from a point pair, normalizing -0.0 to 0.0."""
    slope = F.expr("y1 - y2") / safe_dx()
    return {"a": slope + 0.0, "b": F.col("y1") - F.col("x1") * slope + 0.0}


def predicted_y(x_col: str = "x") -> Column:
    """Evaluate the line at `x_col`."""
    return F.expr(f"a * {x_col} + b")


def signed_residual() -> Column:
    """Return the signed residual, which is positive for points above the line."""
    return F.expr("y - (a * x + b)")


def residual() -> Column:
    """Return the absolute vertical distance between the point and the line."""
    return F.abs(signed_residual())


def is_inlier(cutoff: float = CUTOFF) -> Column:
    """Check whether the residual is below the cutoff. False for non-finite points."""
    return F.coalesce(residual() < cutoff, F.lit(False))


def capped_loss(cutoff: float = CUTOFF) -> Column:
    """Return the residual capped at `cutoff`. Non-finite points get a loss of `cutoff`."""
    return F.least(residual(), F.lit(float(cutoff)))


def segment_endpoints() -> list[Column]:
    """Return the endpoints of the line segment between columns `x_min` and `x_max`."""
    return [
        F.col("x_min"),
        predicted_y("x_min").alias("y_at_min"),
        F.col("x_max"),
        predicted_y("x_max").alias("y_at_max"),
    ]
