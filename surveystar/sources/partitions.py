"""Read and overwrite only the table partitions affected by a change."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.operators.concurrency import run_concurrently
from surveystar.schema import Table
from surveystar.sources.warehouse import Warehouse

# The partition values to overwrite and their replacement rows.
PartitionRewrite = tuple[Collection[int], DataFrame]


def get_partition_values(table: Table, df: DataFrame) -> set[int]:
    """Return the distinct values of the table's partition column in ``df``."""
    return {value for (value,) in df.select(table.partitioned_by).distinct().collect()}


def read_partitions(
    warehouse: Warehouse, table: Table, partitions: Collection[int]
) -> DataFrame:
    """Read the given partitions of ``table``, pruning the rest."""
    return warehouse.read(table).where(
        F.col(table.partitioned_by).isin(sorted(partitions))
    )


def cluster_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance ``df`` so that a small partition is written as one file and a large one as several."""
    return df.hint("rebalance", table.partitioned_by)


def overwrite_partitions_once(
    warehouse: Warehouse,
    table: Table,
    change_id: int,
    plan_rewrite: Callable[[], PartitionRewrite],
) -> None:
    """Overwrite partitions idempotently, so that a change is applied exactly once across retries.

    ``plan_rewrite`` usually derives the new rows from the existing ones. The new rows are saved to
    a write-ahead journal table before ``table`` is modified. A retry that finds a journal for its
    ``change_id`` only replays it, so a failure at any point neither loses the existing rows nor
    applies the change twice.
    """
    journal = Table(table.namespace, f"{table.name}_journal")
    journal_entry = warehouse.markers.report(str(journal))
    if journal_entry is None or journal_entry["change_id"] != change_id:
        partitions, replacement_df = plan_rewrite()
        warehouse.markers.clear(str(journal))
        warehouse.overwrite(journal, replacement_df)
        journal_entry = {"change_id": change_id, "partitions": sorted(partitions)}
        warehouse.markers.complete(str(journal), journal_entry)

    replacement_df = warehouse.read(journal)
    written_partitions, _ = run_concurrently(
        warehouse.spark,
        lambda: get_partition_values(table, replacement_df),
        lambda: warehouse.replace_partitions(
            table, cluster_for_write(table, replacement_df)
        ),
    )
    for stale_partition in set(journal_entry["partitions"]) - written_partitions:
        warehouse.clear_partition(table, stale_partition)
