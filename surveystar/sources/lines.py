"""Parse exports stored as a *line table*: ``file_name``, 1-based ``line_no`` and ``line_text``.

Landing zones store millions of small text files this way. Lines are parsed in their existing
partitions, so a large file causes no task skew, and the same code works for streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.text import (
    ascii_lower,
    split_csv_line,
    extension,
    is_blank,
    number,
)
from surveystar.functions.values import is_finite
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join
from surveystar.schema import DEFAULT_YEARS, SERIES_KEY, column_to_header
from surveystar.sources.formats import (
    PARSER_OPTIONS,
    TEXT_FORMATS,
    to_panel_row,
    record_schema,
)

_PARSERS = {"csv": F.from_csv, "json": F.from_json}


def line_format(formats: Sequence[str] = TEXT_FORMATS) -> Column:
    """Return the entry in ``formats`` that matches a line's file extension (case-insensitive), or null."""
    file_name = F.lower("file_name")
    return F.coalesce(*(F.when(file_name.endswith(f".{fmt}"), fmt) for fmt in formats))


def is_record(formats: Sequence[str] = TEXT_FORMATS) -> Column:
    """Return a predicate for data lines: in one of ``formats``, not blank and not a CSV header."""
    is_header = (F.col("line_no") == 1) & line_format(["csv"]).isNotNull()
    return line_format(formats).isNotNull() & ~is_header & ~is_blank("line_text")


def with_panel_columns(
    lines_df: DataFrame,
    formats: Sequence[str] = TEXT_FORMATS,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Add ``file_format`` and the parsed panel columns to every line.

    Unparseable and missing fields become null, extra fields are dropped, and a malformed JSON line
    gets nulls in all panel columns. Use :func:`is_record` to filter to data lines.
    """

    def parse_record(fmt: str) -> Column:
        record = _PARSERS[fmt](
            "line_text", record_schema(fmt, years).toDDL(), PARSER_OPTIONS[fmt]
        )
        return F.when(F.col("file_format") == fmt, record)

    parsed_df = lines_df.withColumn("file_format", line_format(formats))
    parsed_df = parsed_df.withColumns({f"_{fmt}": parse_record(fmt) for fmt in formats})
    panel_struct = F.coalesce(
        *(
            F.when(
                F.col("file_format") == fmt, to_panel_row(F.col(f"_{fmt}"), fmt, years)
            )
            for fmt in formats
        )
    )
    # The generator blocks predicate pushdown, which could otherwise make Spark parse a line several times.
    return parsed_df.select(
        *lines_df.columns, "file_format", F.inline(F.array(panel_struct))
    )


def parse_lines(
    lines_df: DataFrame,
    formats: Sequence[str] = TEXT_FORMATS,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Parse all files in ``formats`` into panel rows with ``file_name``, ``line_no`` and ``file_format``."""
    return with_panel_columns(lines_df.where(is_record(formats)), formats, years).drop(
        "line_text"
    )


def refused_files(
    files_df: DataFrame, formats: Sequence[str] = TEXT_FORMATS
) -> DataFrame:
    """Return each distinct ``file_name`` that matches none of ``formats``, with its ``extension``."""
    unsupported_df = (
        files_df.where(line_format(formats).isNull()).select("file_name").distinct()
    )
    return unsupported_df.withColumn("extension", extension("file_name"))


def csv_headers(lines_df: DataFrame) -> DataFrame:
    """Return each CSV file's first line as ``header_text`` and its trimmed, lowercased fields as ``headings``."""
    headers = F.transform(
        split_csv_line("line_text"), lambda header: ascii_lower(F.trim(header))
    )
    return lines_df.where(
        (F.col("line_no") == 1) & line_format(["csv"]).isNotNull()
    ).select(
        "file_name", F.col("line_text").alias("header_text"), headers.alias("headings")
    )


def csv_records(lines_df: DataFrame) -> DataFrame:
    """Return the CSV data lines with their fields split into a ``cells`` array."""
    # As in with_panel_columns, the generator ensures each line is split only once.
    return lines_df.where(is_record(["csv"])).withColumn(
        "cells", F.explode(F.array(split_csv_line("line_text")))
    )


def unpivot_by_header(lines_df: DataFrame) -> DataFrame:
    """Unpivot CSV files with any column order and any years to long format, keeping only finite values.

    The country, series label and year columns are located from each file's header. A column whose
    name starts with four digits is a year. Rows with no label are dropped, so a file with no label
    column produces no rows.
    """

    def parse_year_header(header: Column, index: Column) -> Column:
        year = F.regexp_extract(header, "^[0-9]{4}", 0).try_cast("int")
        return F.struct(year.alias("year"), index.alias("index"))

    def get_column_index(name: str) -> Column:
        return (F.array_position("headings", column_to_header(name).lower()) - 1).cast(
            "int"
        )

    layouts_df = csv_headers(lines_df).select(
        "file_name",
        *(get_column_index(name).alias(f"{name}_index") for name in SERIES_KEY),
        F.filter(
            F.transform("headings", parse_year_header),
            lambda header: header["year"].isNotNull(),
        ).alias("years"),
    )
    records_df = csv_records(lines_df).select("file_name", "cells")
    return (
        lookup_join(
            records_df, materialize(layouts_df), ["file_name"], keys_from=lines_df
        )
        .select("*", F.inline("years"))
        .select(
            "file_name",
            *(F.get("cells", f"{name}_index").alias(name) for name in SERIES_KEY),
            "year",
            number(F.get("cells", "index")).alias("value"),
        )
        .where(F.col("series_name").isNotNull() & is_finite("value"))
    )
