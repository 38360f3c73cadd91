"""Arithmetic on short numeric vectors stored in array columns, and deterministic sums."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 2.0**36


def array_literal(values: np.ndarray) -> Column:
    """Convert a NumPy array of any rank to a nested array literal of doubles."""
    # JSON needs one JVM call instead of one per element, and Spark constant-folds the parse.
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.astype(float).tolist())), schema)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return _array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def argmin(vector: Column) -> Column:
    """Return the zero-based index of a vector's smallest element, taking the first on ties."""
    indexed = F.transform(
        vector,
        lambda value, index: F.struct(value.alias("value"), index.alias("index")),
    )
    return F.array_min(indexed)["index"]


def to_fixed_point(value: Column) -> Column:
    """Convert a double with magnitude below 1e8 to fixed point, accurate to about 11 decimal places.

    Floating-point sums depend on task completion order. Fixed-point sums don't, so a model fitted
    from them is reproducible, and a partial sum can be subtracted from a total without rounding error.
    """
    return F.rint(value * _FIXED_POINT_SCALE).cast("long").cast("decimal(20,0)")


def from_fixed_point(value: Column) -> Column:
    """Convert a sum or difference of :func:`to_fixed_point` values back to a double."""
    return value.cast("double") / _FIXED_POINT_SCALE


def deterministic_sum(value: Column) -> Column:
    """Return an aggregate sum that is independent of row order."""
    return from_fixed_point(F.sum(to_fixed_point(value)))


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)
