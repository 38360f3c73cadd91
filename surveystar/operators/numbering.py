"""Number rows in a global sort order without moving them to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.operators.lineage import materialize
from surveystar.operators.skew import salt_column


def with_order_key(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    tasks: int | None = None,
) -> DataFrame:
    """Add a unique bigint column ``output_col`` that increases in sort order but is not consecutive.

    Rows are range-partitioned, with a salt that spreads large groups of ties across partitions. Boundaries vary
    between runs, so materialize the result before relying on it. ``tasks`` overrides Spark's partition count.
    """
    salted = df.withColumn("_salt", salt_column(df))
    keys = [*order_by, "_salt"]
    partitioned = (
        salted.repartitionByRange(tasks, *keys)
        if tasks
        else salted.repartitionByRange(*keys)
    )
    return (
        partitioned.drop("_salt")
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Add a bigint column ``output_col`` of consecutive row numbers in sort order, beginning at ``start``.

    This is a distributed ``row_number()``: only per-partition statistics are collected, to close
    the gaps left by :func:`with_order_key`. Tied rows get consecutive numbers.
    """
    partitioned = materialize(
        with_order_key(df, order_by, "_counter", tasks).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_counter"), F.count("*")).collect()
    )

    offsets = np.zeros(
        partition_stats[-1]["_range"] + 1 if partition_stats else 1, dtype=np.int64
    )
    for partition_id, min_counter, row_count in partition_stats:
        offsets[partition_id] = start - min_counter
        start += row_count
    row_number = F.col("_counter") + F.get(F.lit(offsets), "_range")
    return partitioned.withColumn(output_col, row_number).drop("_range", "_counter")
