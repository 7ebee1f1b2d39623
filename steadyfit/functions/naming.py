"""Helpers for aliasing column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(expressions: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression with its key, preserving the mapping's order."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]
