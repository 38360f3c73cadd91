"""Definitions and helpers shared by all consumers of the revision feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.schema import SERIES_KEY

REVISION_ORDER = ("revised_at", "revision_id")


def is_delete() -> Column:
    """Return a condition that is true for revisions that delete their series."""
    return F.col("change_kind") == "delete"


def month_key(timestamp: Column | str) -> Column:
    """Convert a timestamp to the ``yyyyMM`` integer (e.g. 202403) used to partition the feed's tables."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def latest_per_series(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each series.

    Uses an aggregation rather than a ranking window, so frequently revised series are reduced
    map-side before the shuffle and redelivered revisions need no separate deduplication pass.
    """
    payload_columns = [
        name for name in revisions.columns if name not in (*SERIES_KEY, *REVISION_ORDER)
    ]
    latest = F.max(F.struct(*REVISION_ORDER, *payload_columns)).alias("latest")
    return revisions.groupBy(*SERIES_KEY).agg(latest).select(*SERIES_KEY, "latest.*")
