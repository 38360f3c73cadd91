"""Array expressions that process each document within its row to avoid shuffling text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines an expression wherever it is referenced, which would re-evaluate it for every
    array element. Binding it to a lambda variable prevents that.
    """
    return F.transform(F.array(value), lambda variable: body(variable))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters and projections don't re-evaluate it."""
    return F.inline(F.array(struct))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"\s"), "")


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. The identity of ``combine`` must be 0.

    The stride doubles at each step (Hillis and Steele, 1986). Appending to an accumulator instead
    would copy it for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        values,
        lambda arr: F.aggregate(
            index_range(F.ceil(F.log2(F.size(arr))).cast("int")), arr, scan_step
        ),
    )


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = let(
        spans, lambda arr: span(F.sort_array(arr["start"]), F.sort_array(arr["end"]))
    )
    return let(sorted_bounds, lambda bounds: merge(bounds["start"], bounds["end"]))
