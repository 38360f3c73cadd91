"""Test footer trimming, empty-row removal and required-column validation."""

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from surveystar.operators.cleaning import (
    drop_empty_rows,
    require_non_null,
    split_incomplete,
    trim_smallest,
)
from tests.helpers import INF, NAN, assert_same_rows, frame

EXPORT_SCHEMA = "file_name string, country_name string, series_name string, y2017 double, y2022 double"


def sort_and_trim(rows, count):
    def sort_key(value):
        return (
            (0,)
            if value is None
            else (2,) if isinstance(value, float) and math.isnan(value) else (1, value)
        )

    sorted_rows = sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in (2, 1, 3, 4)]
    )
    return sorted_rows[count:] if len(rows) > count else sorted_rows


def tied_rows(file_name, size):
    rng = random.Random(size)
    column_values = (
        [None, "X", "x"],
        [None, "", "A", "～", "\U0001f600"],
        [None, NAN, 1.0],
        [-INF, 2.0],
    )
    return [(file_name, *map(rng.choice, column_values)) for _ in range(size)]


@pytest.mark.parametrize(
    ("size", "count"), [(0, 5), (4, 5), (5, 5), (6, 5), (300, 5), (300, 37), (9, 0)]
)
def test_trim_matches_full_sort_for_single_export(spark, size, count):
    rows = tied_rows("only", size)
    assert_same_rows(
        trim_smallest(frame(spark, EXPORT_SCHEMA, rows), count=count),
        sort_and_trim(rows, count),
    )


@pytest.mark.parametrize("count", [1, 5, 60])
def test_trim_matches_per_export_sort_with_skewed_sizes(spark, at_scale, count):
    exports = [tied_rows(f"size {size}", size) for size in (1, 5, 6, 7, 60, 300)]
    exports += [[("copies", "X", "A", 1.0, 2.0)] * 100, tied_rows(None, 80)]
    panel_df = frame(spark, EXPORT_SCHEMA, [row for rows in exports for row in rows])
    expected = [row for rows in exports for row in sort_and_trim(rows, count)]
    assert_same_rows(trim_smallest(panel_df, ["file_name"], count), expected)


def test_drops_row_only_if_all_values_are_null_or_nan(spark):
    non_empty_rows = [("a", NAN, 1.0), ("b", None, 0.0), (None, INF, None)]
    empty_rows = [("c", NAN, None), ("d", None, None), ("e", NAN, NAN)]
    assert_same_rows(
        drop_empty_rows(frame(spark, "staged_rows", non_empty_rows + empty_rows)),
        non_empty_rows,
    )


def test_rejection_reason_names_first_null_column(spark):
    df = frame(
        spark, "a string, b string", [("", " "), (None, "x"), ("x", None), (None, None)]
    )
    accepted_df, rejected_df = split_incomplete(df, ["a", "b"])
    assert_same_rows(accepted_df, [("", " ")])
    assert_same_rows(
        rejected_df,
        [(None, "x", "null a"), ("x", None, "null b"), (None, None, "null a")],
    )


def test_null_in_required_column_fails_job(spark):
    df = frame(spark, "a bigint, b bigint", [(1, 2), (3, None)])
    assert_same_rows(require_non_null(df, ["a"]), [(1, 2), (3, None)])
    with pytest.raises(SparkRuntimeException, match="null in required column b"):
        require_non_null(df, ["a", "b"]).collect()
