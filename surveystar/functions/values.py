"""Predicates and filters for reported values, which may be null, NaN, infinite or out of range."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def row_sum(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``terms``, or 0 if there are none."""
    return reduce(operator.add, terms, F.lit(0))


def none_null(columns: Iterable[str]) -> Column:
    """Return true where all ``columns`` are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def is_reported(value: Column | str) -> Column:
    """Return true unless the value is null or NaN. The result is never null."""
    return as_column(value).isNotNull() & ~F.isnan(value)


def any_reported(values: Iterable[Column | str]) -> Column:
    """Return true for rows with at least one reported value, which excludes footers and empty series."""
    return any_of(map(is_reported, values))


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so the upper bound excludes it too.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_percentage(value: Column | str) -> Column:
    """Return true where the value is between 0 and 100 inclusive."""
    return as_column(value).between(0, 100)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def percentage_or_null(value: Column | str) -> Column:
    """Return the value if it is between 0 and 100 inclusive, otherwise null."""
    return F.when(is_percentage(value), as_column(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``, preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def zero_if_negligible(value: Column) -> Column:
    """Replace values smaller in magnitude than :data:`EPSILON` with exactly 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)
