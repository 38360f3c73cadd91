"""Select the top N rows, per group or overall, without shuffling the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in the int column ``rank_col``.

    Spark also applies a small rank limit before the shuffle, so each task emits at most
    ``n`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def collect_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> list[Row]:
    """Collect the top ``n`` rows in sort order.

    ``take`` would fetch ``n`` rows from every task and merge them on the driver. This merges them on an executor.
    """
    return df.orderBy(*order_by).limit(n).coalesce(1).collect()
