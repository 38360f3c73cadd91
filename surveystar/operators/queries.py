"""Named queries that apply one operator. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveystar.functions.labels import normalised_label_parts
from surveystar.functions.values import is_reported
from surveystar.operators.cleaning import drop_empty_rows, trim_smallest
from surveystar.operators.dimensions import build_dimension
from surveystar.operators.keywords import tag_labels
from surveystar.operators.lineage import with_parquet_row_ids
from surveystar.operators.numbering import with_row_numbers
from surveystar.operators.reshape import unpivot_years
from surveystar.operators.star import parse_distinct_labels
from surveystar.schema import DEMOGRAPHICS, INDICATORS, RESPONSE_TYPES, TIME
from surveystar.sources.dataset import read_table


def trim_bottom_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the five lowest-sorting rows of the raw panel, since footer rows sort lowest."""
    return trim_smallest(
        with_parquet_row_ids(read_table(spark, data_dir, "panel_rows"))
    )


def drop_all_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows of the multi-year panel that have no value for any year."""
    return drop_empty_rows(read_table(spark, data_dir, "panel_history"))


def ordered_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to the staged rows, ordered by label and values."""
    staged = read_table(spark, data_dir, "staged_rows")
    return with_row_numbers(staged, staged.columns, "row_position").select(
        "row_position", *staged.columns
    )


def unpivot_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the multi-year panel to long format, keeping null values."""
    return unpivot_years(read_table(spark, data_dir, "panel_history"))


def parse_series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct label, including null, into its nine attributes."""
    return parse_distinct_labels(read_table(spark, data_dir, "panel_rows"))


def parse_labels_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct label into a normalized indicator, response and unit."""
    return (
        _read_labels(spark, data_dir).distinct().withColumns(normalised_label_parts())
    )


def apply_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each distinct label with the best matching user-defined rule per attribute."""
    return tag_labels(
        _read_labels(spark, data_dir), read_table(spark, data_dir, "label_rules")
    )


def build_indicator_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator dimension, with ids assigned from 1 in name order."""
    return build_dimension(
        parse_distinct_labels(_read_labels(spark, data_dir)), INDICATORS
    )


def build_response_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response type dimension, with ids assigned from 1 in name order."""
    return build_dimension(
        parse_distinct_labels(_read_labels(spark, data_dir)), RESPONSE_TYPES
    )


def build_demographic_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demographic dimension, with ids assigned from 1 in the order of its six attributes."""
    return build_dimension(
        parse_distinct_labels(_read_labels(spark, data_dir)), DEMOGRAPHICS
    )


def build_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from years with a reported value in the multi-year panel, using the year as the id."""
    return build_dimension(
        unpivot_year_columns(spark, data_dir).where(is_reported("value")), TIME
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_rows").select("series_name").dropna()
