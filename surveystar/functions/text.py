"""Column expressions for parsing raw text: file names, blank lines, CSV cells and numbers."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveystar.functions.values import as_column

# Placeholder that exports write in a year cell when the series wasn't measured.
MISSING_VALUE_MARKER = ".."

_NUMBER_PATTERN = (
    r"\A *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *+\z"
)
_CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def string_array_literal(values: Sequence[str]) -> Column:
    """Return ``values`` as an ``array<string>`` literal, preserving the type even when empty."""
    # JSON needs one JVM call instead of one per element, and Spark constant-folds the parse.
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extension(file_name: Column | str) -> Column:
    """Return the last file extension, lowercased and without the dot, or an empty string if there is none."""
    return ascii_lower(F.regexp_extract(file_name, r"\.([^./]*)\z", 1))


def is_blank(line: Column | str) -> Column:
    """Return true for text that is empty or contains only ASCII whitespace."""
    return as_column(line).rlike(r"\A\s*+\z")


def is_number(cell: Column) -> Column:
    """Return true for a decimal number or ``NaN``, allowing surrounding spaces."""
    return cell.rlike(_NUMBER_PATTERN)


def number(cell: Column) -> Column:
    """Parse a cell as a double, returning null for non-numeric values such as ``..``, ``n/a`` or ``7.5%``."""
    return F.when(is_number(cell), cell.try_cast("double"))


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into an array of unquoted cells, with empty cells as null.

    Spark's CSV parser coerces every line to a schema. This preserves each line's field count, for
    validation and for files whose schema is only known from the header.
    """

    def unquote(cell: Column) -> Column:
        is_quoted = (F.length(cell) > 1) & cell.startswith('"') & cell.endswith('"')
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(cell.isin("", '""'), None).when(is_quoted, unescaped).otherwise(cell)
        )

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_CELL_PATTERN)),
        unquote,
    )
