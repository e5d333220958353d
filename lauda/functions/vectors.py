"""Arithmetic on dense vectors stored as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauda.functions.numbers import share


def difference(left: Column, right: Column) -> Column:
    """Compute ``left - right`` element-wise."""
    return F.zip_with(left, right, lambda a, b: a - b)


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length. A zero vector is left unchanged."""
    return F.zip_with(vector, F.array_repeat(l2_norm(vector), F.size(vector)), share)


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a struct with the schema of an MLlib sparse vector."""
    fields = {"type": F.lit(0).cast("byte"), "size": size, "indices": indices}
    values_field = values.cast("array<double>").alias("values")
    return F.struct(
        *(field.alias(name) for name, field in fields.items()), values_field
    )


def distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance."""
    return l2_norm(difference(left, right))


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the first maximum, ignoring null elements."""
    return F.array_position(scores, F.array_max(scores)) - 1
