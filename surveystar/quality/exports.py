"""Data quality checks for delivered export files, represented as a table of raw lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.text import MISSING_VALUE_MARKER, is_number, number
from surveystar.functions.values import any_of, any_reported, is_reported, row_sum
from surveystar.operators.cleaning import drop_empty_rows, smallest_rows
from surveystar.operators.concurrency import map_concurrently
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join
from surveystar.operators.reshape import largest_values
from surveystar.schema import (
    DEFAULT_YEARS,
    SERIES_KEY,
    Table,
    column_to_header,
    year_column,
    year_columns,
    panel_years,
)
from surveystar.sources.lines import (
    csv_headers,
    csv_records,
    is_record,
    parse_lines,
    with_panel_columns,
)
from surveystar.sources.warehouse import Warehouse

ACCEPTED_LINES = Table("stg", "accepted_lines")
QUARANTINED_LINES = Table("stg", "quarantined_lines")


def build_load_report(
    lines: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Report each file's format, line count, and row and column counts after loading.

    Also counts rows with no label and rows with no values. For files in an unsupported format,
    only the line count is populated.
    """
    parsed = with_panel_columns(lines.withColumn("is_record", is_record()), years=years)
    is_data_row = F.col("is_record")
    is_supported = F.col("file_format").isNotNull()
    metrics = {
        "row_count": F.count_if(is_data_row),
        "column_count": F.lit(len(SERIES_KEY) + len(years)),
        "unlabelled_rows": F.count_if(is_data_row & F.col("series_name").isNull()),
        "empty_rows": F.count_if(is_data_row & ~any_reported(year_columns(parsed))),
    }
    return (
        parsed.groupBy("file_name", "file_format")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.when(is_supported, metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
        .fillna({"file_format": "unsupported"})
    )


def detect_header_drift(
    lines: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Find CSV files whose header has drifted from the schema, so a positional read would misalign values.

    ``first_mismatch`` is the 1-based position of the first incorrect, missing or extra cell. A year
    header may have a note after the year.
    """
    checks = [
        F.get("headings", index) == column_to_header(name).lower()
        for index, name in enumerate(SERIES_KEY)
    ]
    checks += [
        F.get("headings", index).startswith(str(year))
        for index, year in enumerate(years, len(checks))
    ]
    checks.append(F.size("headings") <= len(checks))
    mismatches = [
        F.when(~check.eqNullSafe(True), position)
        for position, check in enumerate(checks, 1)
    ]

    headers = csv_headers(lines).select(
        "file_name",
        "header_text",
        F.size("headings").alias("cell_count"),
        F.coalesce(*mismatches).alias("first_mismatch"),
    )
    row_counts = (
        lines.where(is_record(["csv"]))
        .groupBy("file_name")
        .agg(F.count("*").alias("rows_affected"))
    )
    drifted = headers.dropna(subset="first_mismatch")
    return drifted.join(row_counts, "file_name", "left").fillna({"rows_affected": 0})


def quarantine_invalid_lines(
    lines: DataFrame, warehouse: Warehouse, years: Sequence[int] = DEFAULT_YEARS
) -> None:
    """Validate CSV lines strictly, catching malformed values that a permissive read would turn into nulls.

    Valid data lines are cast and written to :data:`ACCEPTED_LINES`. Invalid ones are written
    unchanged to :data:`QUARANTINED_LINES` with the first rejection reason that applies.
    """
    country, label, *values = (
        F.get("cells", index) for index in range(len(SERIES_KEY) + len(years))
    )
    reason = (
        F.when(F.size("cells") != len(SERIES_KEY) + len(years), "cell_count")
        .when(label.isNull(), "no_label")
        .when(country.isNull(), "no_country")
        .when(
            any_of(
                (cell != MISSING_VALUE_MARKER) & ~is_number(cell) for cell in values
            ),
            "bad_number",
        )
    )
    validated = csv_records(lines).withColumn("reason", reason)
    typed_columns = [country.alias("country_name"), label.alias("series_name")]
    typed_columns += [
        number(cell).alias(year_column(year)) for year, cell in zip(years, values)
    ]
    outputs = {
        ACCEPTED_LINES: validated.where(F.col("reason").isNull()).select(
            "file_name", "line_no", *typed_columns
        ),
        QUARANTINED_LINES: validated.dropna(subset="reason").select(
            "file_name", "line_no", "reason", "line_text"
        ),
    }
    map_concurrently(
        warehouse.spark,
        outputs,
        lambda table: warehouse.overwrite(table, outputs[table]),
    )


def find_footer_trim_losses(
    lines: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Find rows with a label and a value that ingestion trims because the CSV footer is shorter than expected."""
    trimmed = smallest_rows(parse_lines(lines, ["csv"], years), ["file_name"])
    lost_rows = drop_empty_rows(trimmed).dropna(subset="series_name")
    return lost_rows.select(
        "file_name", "trim_position", *SERIES_KEY, *year_columns(lost_rows)
    )


def reconcile_layers(
    lines: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Count the rows per CSV file that a full pipeline run trims, drops as empty, rejects and loads."""
    value_columns = [year_column(year) for year in years]
    has_value = any_reported(value_columns)
    has_label = F.col("series_name").isNotNull()

    def count_by_file(df: DataFrame, condition: Column, alias: str) -> DataFrame:
        is_loaded = condition & has_value & has_label
        counts = F.struct(
            F.count_if(condition).alias("rows"),
            F.count_if(condition & ~has_value).alias("empty"),
            F.count_if(condition & has_value & ~has_label).alias("rejected"),
            F.count_if(is_loaded).alias("loaded"),
            row_sum(
                F.count_if(is_loaded & ~is_reported(column)) for column in value_columns
            ).alias("gaps"),
        )
        return df.groupBy("file_name").agg(counts.alias(alias))

    def count_after_trim(metric: str) -> Column:
        return F.col("read")[metric] - F.zeroifnull(F.col("trimmed")[metric])

    # Count all rows and subtract the few trimmed ones to avoid a row-level join.
    parsed = with_panel_columns(
        lines.withColumn("is_record", is_record(["csv"])), ["csv"], years
    )
    read_counts = count_by_file(
        parsed.dropna(subset="file_format"), F.col("is_record"), "read"
    )
    trimmed_counts = count_by_file(
        smallest_rows(parsed.where("is_record"), ["file_name"]), F.lit(True), "trimmed"
    )
    return read_counts.join(trimmed_counts, "file_name", "left").select(
        "file_name",
        F.col("read.rows").alias("rows_read"),
        F.zeroifnull("trimmed.rows").alias("rows_trimmed"),
        count_after_trim("empty").alias("rows_empty"),
        count_after_trim("rejected").alias("rows_rejected"),
        count_after_trim("loaded").alias("rows_loaded"),
        (count_after_trim("loaded") * len(years)).alias("fact_rows"),
        count_after_trim("gaps").alias("facts_without_value"),
    )


def compare_releases(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the series added, removed or changed in the ``incoming`` panel relative to ``current``.

    A release may be partial, so only countries with data in ``incoming`` are compared.
    """
    years = panel_years(incoming)

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*SERIES_KEY, F.struct(*map(year_column, years)).alias(alias))

    new = materialize(largest_values(incoming))
    old = lookup_join(
        current, new.select("country_name").distinct(), ["country_name"], "left_semi"
    )
    joined = pack_values(largest_values(old), "old").join(
        pack_values(new, "new"), list(SERIES_KEY), "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *SERIES_KEY,
        change_type.alias("difference"),
        *(
            F.col(name)[year_column(year)].alias(f"{name}_{year}")
            for name in ("old", "new")
            for year in years
        ),
    )
