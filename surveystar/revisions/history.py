"""Version history and point-in-time snapshots of revised series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.operators.groups import SkewAwareGrouping, GroupOperations
from surveystar.revisions.feed import REVISION_ORDER, is_delete
from surveystar.schema import SERIES_KEY, year_columns


def build_scd2_history(revisions: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) with every version of each revised series.

    A version is valid from its revision until the next one (exclusive). A delete closes a version
    without opening a new one, and versions superseded at the same timestamp are dropped.
    """

    def add_valid_to(df: DataFrame, series_groups: GroupOperations) -> DataFrame:
        return series_groups.with_next(
            series_groups.gather(df).distinct(),
            REVISION_ORDER,
            "revised_at",
            "valid_to",
        )

    keyed = revisions.dropna(subset=SERIES_KEY).drop("published_at")
    intervals = SkewAwareGrouping.measure(keyed, SERIES_KEY).compute(
        keyed, add_valid_to
    )
    versions = intervals.where(
        ~is_delete() & ~F.col("valid_to").eqNullSafe(F.col("revised_at"))
    )
    return versions.select(
        "revision_id",
        *SERIES_KEY,
        *year_columns(revisions),
        F.col("revised_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def vintages(revisions: DataFrame, cutoff_dates: Sequence[date]) -> DataFrame:
    """Return each series as of the start of each cutoff date, using only revisions published before it."""
    value_columns = year_columns(revisions)
    version = F.struct(*REVISION_ORDER, is_delete().alias("is_deleted"), *value_columns)

    def get_version_as_of(cutoff: date) -> Column:
        is_published = F.to_date("published_at") < F.lit(cutoff)
        return F.struct(
            F.lit(cutoff).alias("known_on"),
            F.max(F.when(is_published, version)).alias("version"),
        )

    # Compute all cutoffs in one aggregation to avoid replicating the feed before the shuffle.
    return (
        revisions.dropna(subset=SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(F.array(*map(get_version_as_of, cutoff_dates)).alias("vintages"))
        .select(*SERIES_KEY, F.inline("vintages"))
        .where(~F.col("version.is_deleted"))
        .select(
            "known_on",
            *SERIES_KEY,
            *(f"version.{name}" for name in ("revision_id", *value_columns)),
        )
    )


def quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return all quarter start dates from ``start_date`` to ``end_date``, inclusive."""
    starts = (
        date(year, month, 1)
        for year in range(start_date.year, end_date.year + 1)
        for month in (1, 4, 7, 10)
    )
    return [day for day in starts if start_date <= day <= end_date]
