"""Expressions for doubles that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def all_finite(*names: str) -> Column:
    """Check that none of the named columns is null, NaN or infinite. The result is never null."""
    conditions = (
        f"{name} IS NOT NULL AND abs({name}) < double('inf')" for name in names
    )
    return F.expr(" AND ".join(conditions))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return F.when(all_finite(name), F.col(name)).alias(name)


def snap_to_zero(value: Column | str) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0 to suppress rounding noise."""
    value = F.expr(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def stable_sum(name: str) -> Column:
    """Sum doubles deterministically, regardless of row order.

    Each value is split into an integer part and two 26-bit fractional parts. Each part is summed
    separately without rounding error. Unlike a decimal sum, this cannot overflow.
    """
    scale = f"{2**26}d"
    frac_high = f"(nanvl({name} - rint({name}), 0d) * {scale})"
    frac_low = f"(({frac_high} - rint({frac_high})) * {scale})"
    frac_sum = f"(sum(rint({frac_high})) + sum(rint({frac_low})) / {scale}) / {scale}"
    return F.expr(f"sum(rint({name})) + {frac_sum}")
