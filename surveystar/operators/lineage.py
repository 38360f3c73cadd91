"""Truncate lineage by writing tables that survive executor loss, and collect metrics during writes."""

from __future__ import annotations

from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from surveystar.storage import ScratchFolder

# A row id is either globally unique or unique within its source file.
ROW_ID, ROW_FILE = "_row_id", "_row_file"

_scratch_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def materialize(rows: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once, into Parquet under ``spark.checkpoint.dir``, and read them back.

    Unlike ``DataFrame.checkpoint`` the result has a measured size and prunable columns, so a
    lookup can tell whether it is small enough to broadcast. ``into`` reads it in another session.
    """
    spark = into or rows.sparkSession
    folder = ScratchFolder(spark, "rows")
    rows.write.parquet(folder.path)
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    _scratch_folders[materialized] = folder
    return materialized


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so that later joins on it don't shuffle these rows."""
    spark = rows.sparkSession
    name = f"bucketed_{uuid4().hex}"
    folder = ScratchFolder(spark, "rows")
    rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).saveAsTable(
        name, "parquet", path=folder.path
    )
    # Bucketing requires a catalog table. After the drop, the DataFrame keeps the bucket spec and the files remain.
    materialized = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    _scratch_folders[materialized] = folder
    return materialized


def release(*tables: DataFrame) -> None:
    """Free the scratch files of tables returned by :func:`materialize`. They must not be read again.

    Iterative jobs call this on the previous iteration's state. Other DataFrames are ignored.
    """
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            folder.free()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


class RowCounter:
    """Counts rows during a write, avoiding a separate pass over the data.

    The count is exact even if tasks are retried, provided that no shuffle follows :meth:`watch`.
    """

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with an observation attached that counts them on the first write."""
        return rows.observe(self._observation, F.count("*").alias("rows"))

    @property
    def total(self) -> int:
        """The observed row count. Only available after the write."""
        return self._observation.get["rows"]


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a :data:`ROW_ID` column that distinguishes duplicate rows and is stable across actions.

    Input that already has the column is returned unchanged. Generated ids depend on partitioning
    and row order, so they are materialized before use.
    """
    if ROW_ID in rows.columns:
        return rows
    return materialize(rows.withColumn(ROW_ID, F.monotonically_increasing_id()))


def with_parquet_row_ids(scan: DataFrame) -> DataFrame:
    """Identify each row of a Parquet scan by its file path and row index, without materializing it."""
    return scan.withColumns(
        {ROW_ID: F.col("_metadata.row_index"), ROW_FILE: F.col("_metadata.file_path")}
    )


def drop_row_ids(rows: DataFrame) -> DataFrame:
    """Drop the row id columns."""
    return rows.drop(ROW_ID, ROW_FILE)
