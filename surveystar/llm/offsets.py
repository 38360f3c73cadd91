"""Compute global token offsets for independently produced partitions of a token stream."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_token_offset(
    df: DataFrame, partition_col: str, token_count_col: str
) -> Column:
    """Return the total token count of all preceding partitions for each row of a materialised ``df``.

    Each partition is the output of one task, so only one total per task is collected to the driver.
    """
    totals = dict(df.groupBy(partition_col).agg(F.sum(token_count_col)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_col
    )
