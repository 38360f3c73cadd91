"""Map CSV and JSON records to the declared panel schema, for both files and line tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from surveystar.functions.text import number
from surveystar.schema import SERIES_KEY, column_to_header, panel_schema

TEXT_FORMATS = ("csv", "json")

# Holds the raw text of a JSON line that is malformed or has a type mismatch.
CORRUPT_RECORD_COLUMN = "_faulty_line"

PARSER_OPTIONS = {
    "csv": {"mode": "PERMISSIVE", "escape": '"'},
    "json": {
        "mode": "PERMISSIVE",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    },
}


class UnsupportedFormatError(ValueError):
    """Raised when a source file is in an unsupported format."""


def record_schema(file_format: str, years: Sequence[int]) -> StructType:
    """Build the parser schema for ``file_format``, using the export headers as field names.

    CSV year fields stay strings until :func:`to_panel_row`. Missing-value placeholders are common,
    and the parser would raise and catch an exception for each one.
    """
    if file_format == "csv":
        return StructType(
            [
                StructField(column_to_header(name), StringType())
                for name in panel_schema(years).names
            ]
        )
    fields = [
        StructField(column_to_header(field.name), field.dataType)
        for field in panel_schema(years)
    ]
    return StructType([*fields, StructField(CORRUPT_RECORD_COLUMN, StringType())])


def to_panel_row(record: Column, file_format: str, years: Sequence[int]) -> Column:
    """Convert a :func:`record_schema` struct to a struct with the panel schema, or null for malformed JSON."""
    cols = {name: record[column_to_header(name)] for name in panel_schema(years).names}
    if file_format == "csv":
        return F.struct(
            *(
                (col if name in SERIES_KEY else number(col)).alias(name)
                for name, col in cols.items()
            )
        )
    # The parser returns partial results for any corrupt record. Keep them only if the line is valid JSON.
    is_valid = (
        record[CORRUPT_RECORD_COLUMN].isNull()
        | F.try_parse_json(record[CORRUPT_RECORD_COLUMN]).isNotNull()
    )
    return F.when(is_valid, F.struct(*(col.alias(name) for name, col in cols.items())))
