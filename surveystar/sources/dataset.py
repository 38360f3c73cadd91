"""Input tables for the named queries, each stored as a Parquet file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveystar.operators.star import StarSchema
from surveystar.schema import DEMOGRAPHICS, INDICATORS, RESPONSE_TYPES, TIME

SCHEMAS = {
    "panel_rows": "country_name string, series_name string, y2017 double, y2022 double",
    "staged_rows": "series_name string, y2017 double, y2022 double",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "panel_revisions": (
        "revision_id bigint, country_name string, series_name string, y2017 double, y2022 double,"
        " change_kind string, revised_at timestamp_ntz, published_at timestamp_ntz"
    ),
    "countries": (
        "country_name string, parent_name string, region_name string, income_group string, adults bigint"
    ),
    "label_rules": (
        "rule_id bigint, attribute_name string, priority int, needle string, attribute_value string"
    ),
    "wh_time": "time_id bigint, year int",
    "wh_indicators": "indicator_id bigint, indicator_name string",
    "wh_response_types": "response_type_id bigint, response_type_name string",
    "wh_demographics": (
        "demographic_id bigint, age_category string, gender string, income_level string,"
        " geography string, employment_status string, education_level string"
    ),
    "wh_facts": (
        "fact_id bigint, indicator_id bigint, response_type_id bigint, demographic_id bigint,"
        " time_id bigint, value double, measurement_description string"
    ),
}

_DIMENSION_TABLES = {
    TIME: "wh_time",
    INDICATORS: "wh_indicators",
    RESPONSE_TYPES: "wh_response_types",
    DEMOGRAPHICS: "wh_demographics",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema.

    ``panel_history`` gains a column every year, so its schema is inferred from the Parquet files.
    """
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def read_published_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the star schema published by a previous load from the five ``wh_`` tables."""
    dimension_dfs = {
        dimension: read_table(spark, data_dir, name)
        for dimension, name in _DIMENSION_TABLES.items()
    }
    return StarSchema(read_table(spark, data_dir, "wh_facts"), dimension_dfs)
