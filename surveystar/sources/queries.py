"""Named queries that read source files. Each takes a Spark session and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.sources.dataset import read_table, table_path
from surveystar.sources.lines import unpivot_by_header


def unpivot_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all CSV exports into one long-format table, locating columns from each file's header."""
    return unpivot_by_header(read_table(spark, data_dir, "export_lines"))
