"""Shared streaming helpers for reading sources, starting queries and appending micro-batches idempotently."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from surveystar.operators.lineage import materialize
from surveystar.schema import Table, empty_dataframe
from surveystar.sources.partitions import (
    PartitionRewrite,
    get_partition_values,
    overwrite_partitions_once,
)
from surveystar.sources.warehouse import Warehouse
from surveystar.storage import is_file, scratch_scope

# Partition column of the tables that micro-batches are appended to.
SLOT = "slot"
# Compaction fan-in: the number of partitions at one level that are merged into one at the next.
MERGED_AT_ONCE = 16

BatchHandler = Callable[[DataFrame, int], None]
Merge = Callable[[DataFrame], DataFrame]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, which is a directory or a single file."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(path)
    )


def start_appending(
    stream_df: DataFrame, warehouse: Warehouse, table: Table, every: str | None
) -> StreamingQuery:
    """Start a query that appends ``stream_df`` to ``table``. See :func:`start_processing` for ``every``."""
    warehouse.create_if_absent(table, with_slot(empty_batch_like(stream_df), 0))
    return _start_query(
        stream_df,
        warehouse,
        table,
        every,
        lambda rows, batch_id: append_batch(warehouse, table, rows, batch_id),
    )


def start_processing(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None,
    batch_handler: BatchHandler,
    *,
    distinct: bool = False,
) -> StreamingQuery:
    """Start a query that maintains ``table`` by calling ``batch_handler`` with each micro-batch and its ID.

    ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query processes the
    available data and stops. Each batch is deduplicated if ``distinct`` is set, then materialized so
    that ``batch_handler`` can read it several times, with a known size, in the warehouse's session.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(
                materialize(
                    rows.distinct() if distinct else rows, into=warehouse.spark
                ),
                batch_id,
            )

    return _start_query(stream_df, warehouse, table, every, process_batch)


def empty_batch_like(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch with the schema of ``stream_df``, for creating tables before any data arrives."""
    return empty_dataframe(stream_df.sparkSession, stream_df.schema)


def append_batch(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    batch_id: int,
    merge: Merge = lambda rows: rows,
) -> None:
    """Write a micro-batch to its own partition, which a retry of the batch overwrites.

    Partitions use tiered compaction: when a level is full, its rows are passed through ``merge``
    and written to one partition at the next level. Both the partition count and the number of
    times a row is rewritten therefore grow logarithmically with the number of batches.
    """
    rows = with_slot(rows, batch_id % MERGED_AT_ONCE)
    if not warehouse.exists(table):
        warehouse.overwrite(table, rows)
        return
    if batch_id and batch_id % MERGED_AT_ONCE == 0:
        overwrite_partitions_once(
            warehouse,
            table,
            batch_id,
            lambda: _plan_compaction(warehouse, table, batch_id, merge),
        )
    warehouse.replace_partitions(table, rows)


def with_slot(rows: DataFrame, slot: int) -> DataFrame:
    """Add the ``slot`` partition column used by tables that micro-batches are appended to."""
    return rows.withColumn(SLOT, F.lit(slot).cast("long"))


def _plan_compaction(
    warehouse: Warehouse, table: Table, batch_id: int, merge: Merge
) -> PartitionRewrite:
    level, count = 0, batch_id
    while count % MERGED_AT_ONCE == 0:
        level, count = level + 1, count // MERGED_AT_ONCE
    full_levels_df = warehouse.read(table).where(F.col(SLOT) < level * MERGED_AT_ONCE)
    return get_partition_values(table, full_levels_df), with_slot(
        merge(full_levels_df.drop(SLOT)),
        level * MERGED_AT_ONCE + count % MERGED_AT_ONCE,
    )


def _start_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None,
    batch_handler: BatchHandler,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = f"{warehouse.state_folder}/streams/{table}"
    return (
        stream_df.writeStream.foreachBatch(batch_handler)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )
