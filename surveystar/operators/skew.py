"""Detect data skew: hot keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from surveystar.operators.top import collect_top_n

# Session config for the row count a key must exceed before it can be treated as hot.
MIN_HOT_ROWS_SETTING = "spark.surveystar.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 25_000

# Session config for the target number of rows a task groups and sorts in memory.
ROWS_PER_TASK_SETTING = "spark.surveystar.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Expected number of sampled rows for the smallest hot key, which estimates its size to within about 10%.
_SAMPLED_ROWS = 100


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a DataFrame's hot keys, with estimated row counts for hot and other keys. Falsy if no key is hot.

    Classifying a key as hot only affects how its rows are distributed across tasks, never the result.
    """

    hashes: tuple[int, ...]
    hot_rows: float
    other_rows: float

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], weight: Column | None = None
    ) -> HotKeys:
        """Find keys that would each fill half a shuffle partition, or half a task (see :func:`required_task_count`).

        Only the key columns are read, and counts are estimated from a sample. If each row represents
        many records, such as a file and its lines, pass that count as ``weight``. There are at most two
        hot keys per partition or task.
        """
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
        if weight is None:
            fraction = _SAMPLED_ROWS / max(min_rows, _SAMPLED_ROWS)
            df = df.sample(fraction, seed=0)
            weight = F.lit(1 / fraction)

        max_hot_keys = 2 * shuffle_partitions(spark)
        hashes = df.select(F.xxhash64(*keys).alias("hash"), weight.alias("size"))
        key_sizes = (
            hashes.rollup("hash")
            .agg(F.sum("size").alias("size"))
            .where(F.col("size") > min_rows)
        )
        top_sizes = dict(collect_top_n(key_sizes, [F.desc("size")], max_hot_keys + 1))
        total_rows = top_sizes.pop(None, 0)
        is_truncated = len(top_sizes) == max_hot_keys
        if (
            task_based_limit := 2 * required_task_count(spark, total_rows)
        ) > max_hot_keys:
            max_hot_keys = task_based_limit
            if is_truncated and min(top_sizes.values()) * max_hot_keys > total_rows:
                top_sizes = dict(
                    collect_top_n(
                        key_sizes.dropna(subset="hash"), [F.desc("size")], max_hot_keys
                    )
                )
        hot_sizes = {
            key_hash: size
            for key_hash, size in top_sizes.items()
            if size * max_hot_keys > total_rows
        }
        return cls(
            tuple(hot_sizes),
            sum(hot_sizes.values()),
            total_rows - sum(hot_sizes.values()),
        )

    def match(self, keys: Sequence[Column | str]) -> Column:
        """Return a predicate for hot keys. ``keys`` must have the same types as the columns passed to :meth:`find`."""
        return F.xxhash64(*keys).isin(list(self.hashes))

    def __bool__(self) -> bool:
        return bool(self.hashes)


def salt_column(df: DataFrame) -> Column:
    """Return a salt for hot keys: a hash of the row's content, plus the partition id to spread duplicate rows.

    The salt must be deterministic across task retries, or downstream tasks that fetched the original
    output would lose some rows and duplicate others. That rules out random numbers and row counters,
    as well as doubles, whose rounding can depend on summation order.
    """
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    return F.spark_partition_id() + (
        F.hash(*hash_cols).cast("long") if hash_cols else 0
    )


def required_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks needed for ``row_count`` rows, based on :data:`ROWS_PER_TASK_SETTING`."""
    return math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
