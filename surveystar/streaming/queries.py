"""Named queries that run a streaming job over all available input and return its output table.

Each takes a Spark session and the input data directory, and uses a new warehouse under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from surveystar.revisions.merge import RevisedPanel
from surveystar.schema import SERIES_KEY, year_columns
from surveystar.sources.dataset import SCHEMAS, read_table, table_path
from surveystar.sources.warehouse import FileWarehouse
from surveystar.streaming import monitoring, staging, star
from surveystar.streaming.batches import SLOT, read_parquet_stream


def stream_exports_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV and JSON export lines that contain data, each staged exactly once."""
    warehouse = FileWarehouse.in_scratch(spark)
    staging.stage_lines(
        _read_stream(spark, data_dir, "export_lines"), warehouse
    ).awaitTermination()
    return warehouse.read(staging.STAGED_LINES).drop(SLOT)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values of every revised series that hasn't been deleted."""
    warehouse = FileWarehouse.in_scratch(spark)
    staging.track_latest_values(
        _read_stream(spark, data_dir, "panel_revisions"), warehouse
    ).awaitTermination()
    latest = RevisedPanel(warehouse).read()
    return latest.select(
        *SERIES_KEY, "revision_id", "revised_at", *year_columns(latest)
    )


def stream_daily_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions, deletes and late publications by day and region."""
    warehouse = FileWarehouse.in_scratch(spark)
    revisions = _read_stream(spark, data_dir, "panel_revisions")
    register = read_table(spark, data_dir, "countries")
    monitoring.count_daily(revisions, register, warehouse).awaitTermination()
    return warehouse.read(monitoring.DAILY_COUNTS).drop("month")


def stream_revision_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each country's revisions, splitting at gaps longer than 30 minutes."""
    warehouse = FileWarehouse.in_scratch(spark)
    monitoring.track_sittings(
        _read_stream(spark, data_dir, "panel_revisions"), warehouse
    ).awaitTermination()
    return monitoring.read_revision_sessions(warehouse)


def stream_revision_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that change a published percentage by more than ten points."""
    warehouse = FileWarehouse.in_scratch(spark)
    revisions = _read_stream(spark, data_dir, "panel_revisions")
    panel = read_table(spark, data_dir, "panel_rows")
    monitoring.alert_on_jumps(revisions, panel, warehouse).awaitTermination()
    return warehouse.read(monitoring.JUMP_ALERTS).drop(SLOT)


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )
