"""Named queries over the revision feed. Each takes a SparkSession and the directory containing the input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from surveystar.revisions.history import quarter_starts, build_scd2_history, vintages
from surveystar.revisions.merge import RevisedPanel
from surveystar.sources.dataset import read_table
from surveystar.sources.warehouse import FileWarehouse


def merge_revisions_into_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the entire revision feed into a stored copy of the panel and return the result."""
    panel = RevisedPanel(FileWarehouse.in_scratch(spark))
    panel.create(read_table(spark, data_dir, "panel_rows"))
    panel.apply(read_table(spark, data_dir, "panel_revisions"))
    return panel.read().drop("revised_at")


def revision_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each revised series with its validity interval."""
    return build_scd2_history(read_table(spark, data_dir, "panel_revisions"))


def revision_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revised values as of the end of each quarter of 2023 and 2024."""
    cutoff_dates = quarter_starts(date(2023, 4, 1), date(2025, 1, 1))
    return vintages(read_table(spark, data_dir, "panel_revisions"), cutoff_dates)
