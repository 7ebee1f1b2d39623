"""Column expressions for converting DataFrame rows to points."""

from pyspark.sql import Column, DataFrame

from steadyfit.functions.naming import alias_columns


def point_columns(df: DataFrame, **coordinates: str) -> list[Column]:
    """Cast each coordinate's source column to double. Non-numeric text becomes null.

    An integer `point_id` column, if present, is kept to identify sampled points and must not
    contain nulls.
    """
    has_ids = dict(df.dtypes).get("point_id") in ("int", "bigint")
    id_exprs = {"point_id": "bigint(point_id)"} if has_ids else {}
    coord_exprs = {
        axis: f"try_cast(`{column}` AS DOUBLE)" for axis, column in coordinates.items()
    }
    return alias_columns(id_exprs | coord_exprs)
