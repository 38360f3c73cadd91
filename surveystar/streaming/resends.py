"""Deduplicate revisions that the feed may redeliver any number of times and arbitrarily late.

No watermark could bound the state of ``dropDuplicates`` here, and it would send all duplicates of a
revision to one task. Instead, each job records the ids it has seen in a table. Duplicates share
their original publication time, so a batch only reads the partitions for its own months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveystar.operators.concurrency import run_concurrently
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join
from surveystar.revisions.feed import month_key
from surveystar.schema import Table
from surveystar.sources.partitions import (
    cluster_for_write,
    get_partition_values,
    read_partitions,
    overwrite_partitions_once,
)
from surveystar.sources.warehouse import Warehouse
from surveystar.streaming.batches import BatchHandler, start_processing

BATCH_ID = "batch_id"

# Every batch adds small files of ids. Compact the current batch's month partitions once per this many batches.
COMPACT_EVERY = 100


def start_deduplicated_processing(
    revisions: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None,
    handler: BatchHandler,
) -> StreamingQuery:
    """Like :func:`start_processing`, but ``handler`` only receives revisions not seen in an earlier batch.

    A retried batch ignores the ids recorded by its first attempt, so it passes on the same revisions.
    """
    seen_table = Table(table.namespace, f"{table.name}_seen", partitioned_by="month")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_first_batch = not warehouse.exists(seen_table)
        new_revisions = (
            batch
            if is_first_batch
            else _drop_seen_revisions(warehouse, seen_table, batch, batch_id)
        )
        ids = cluster_for_write(seen_table, _ids(new_revisions, batch_id))
        write = warehouse.overwrite if is_first_batch else warehouse.append
        run_concurrently(
            warehouse.spark,
            lambda: write(seen_table, ids),
            lambda: handler(new_revisions, batch_id),
        )

    return start_processing(
        revisions, warehouse, table, every, process_batch, distinct=True
    )


def _drop_seen_revisions(
    warehouse: Warehouse, seen_table: Table, batch: DataFrame, batch_id: int
) -> DataFrame:
    months = get_partition_values(seen_table, _ids(batch, batch_id))
    if batch_id % COMPACT_EVERY == 0:
        overwrite_partitions_once(
            warehouse,
            seen_table,
            batch_id,
            lambda: (months, read_partitions(warehouse, seen_table, months)),
        )
    seen_ids = read_partitions(warehouse, seen_table, months).where(
        F.col(BATCH_ID) < batch_id
    )
    # Semi-join first to avoid shuffling the large set of seen ids when the batch is small.
    duplicate_ids = lookup_join(
        seen_ids, batch.select("revision_id"), ["revision_id"], "left_semi"
    )
    return materialize(batch.join(duplicate_ids, "revision_id", "left_anti"))


def _ids(revisions: DataFrame, batch_id: int) -> DataFrame:
    month = month_key("published_at").alias("month")
    return revisions.select(
        "revision_id", F.lit(batch_id).cast("long").alias(BATCH_ID), month
    )
