"""Deterministic pseudorandom numbers generated by hashing row values.

Unlike `rand` and `sample`, results do not depend on partitioning, row order or task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the required sampling fraction so that a Bernoulli sample rarely has too few rows.
FRACTION_MARGIN = 0.05


def uniform(seed: int, salt: str, *names: str) -> Column:
    """Generate a uniform value in (0, 1). Each seed and salt gives an independent stream."""
    hash_args = ", ".join([f"{seed}L", f"'{salt}'", *(f"`{name}`" for name in names)])
    return F.expr(f"(shiftrightunsigned(xxhash64({hash_args}), 12) + 0.5d) / {2**52}d")


def standard_normal(seed: int, salt: str, *names: str) -> Column:
    """Generate a standard normal value using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.ln(uniform(seed, f"{salt} radius", *names)))
    return radius * F.cos(math.tau * uniform(seed, f"{salt} angle", *names))


def sample_fraction(iterations: str, n_points: str) -> Column:
    """Compute the fraction of `n_points` to sample for `iterations` draws, or null if no points.

    The ratio is rounded half-to-even to two decimals, using integer arithmetic to keep ties exact.
    """
    numerator = f"(100L * {iterations})"
    denominator = f"nullif({n_points}, 0)"
    quotient = f"({numerator} div {denominator})"
    twice_remainder = f"2 * ({numerator} % {denominator})"
    percent = f"{quotient} + int({twice_remainder} + {quotient} % 2 > {denominator})"
    fraction = F.expr(f"({percent}) / 100d") + FRACTION_MARGIN
    return F.when(fraction > 1, 1.0).otherwise(fraction)
