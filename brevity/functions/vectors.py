"""Conversions between ML vectors and plain array columns, inside the JVM."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_parts(vec: Column | str) -> Column:
    """A vector column as ``struct<size, indices, values>`` (0-based, stored entries only).

    Reads the fields that a vector is stored as, so sparse vectors stay sparse;
    dense vectors list every position.
    """
    fields = F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)
    dense = fields.getField("type") == 1
    size = fields.getField("size")
    values = fields.getField("values")
    indices = F.when(dense, F.sequence(F.lit(0), F.size(values) - 1)).otherwise(fields.getField("indices"))
    indices = F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(indices)
    return F.struct(size.alias("size"), indices.alias("indices"), values.alias("values"))


def dense_from_entries(indices: Column, values: Column, size: int, base: int = 1) -> Column:
    """A dense vector of ``size`` from ``base``-based indices and aligned values (absent means 0)."""
    lookup = F.map_from_arrays(indices, values)
    dense = F.transform(
        F.sequence(F.lit(base), F.lit(base + size - 1)),
        lambda i: F.coalesce(F.try_element_at(lookup, i), F.lit(0.0)),
    )
    return array_to_vector(dense)
