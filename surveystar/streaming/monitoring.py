"""Revision feed monitoring: daily counts, sessions and alerts.

Late revisions are never dropped, so a watermark can't finalize the aggregates. They are stored in
tables instead of streaming state, and shuffle and write volumes are proportional to the batch size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveystar.functions.labels import is_percentage_label
from surveystar.functions.values import is_finite
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join
from surveystar.operators.register import with_region
from surveystar.operators.reshape import largest_values
from surveystar.revisions.feed import is_delete, month_key
from surveystar.schema import SERIES_KEY, Table, year_column, year_columns, panel_years
from surveystar.sources.partitions import (
    PartitionRewrite,
    get_partition_values,
    read_partitions,
    overwrite_partitions_once,
)
from surveystar.sources.warehouse import Warehouse
from surveystar.streaming.batches import SLOT, append_batch, with_slot, empty_batch_like
from surveystar.streaming.resends import start_deduplicated_processing

DAILY_COUNTS = Table("monitor", "daily_revision_counts", partitioned_by="month")
REVISION_SESSIONS = Table("monitor", "revision_sittings", partitioned_by=SLOT)
JUMP_ALERTS = Table("monitor", "jump_alerts", partitioned_by=SLOT)
PUBLISHED_VALUES = Table("monitor", "published_values")

SESSION_GAP_MINUTES = 30

# Maximum number of series keys per batch to push down to the published values scan.
_MAX_PUSHDOWN_KEYS = 200

# Event metadata only. Labels and values are excluded to reduce shuffle size.
_EVENT_COLUMNS = (
    "revision_id",
    "country_name",
    "change_kind",
    "revised_at",
    "published_at",
)


def count_daily(
    revisions: DataFrame,
    register: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    late_hours: int = 24,
) -> StreamingQuery:
    """Maintain :data:`DAILY_COUNTS`: revisions, deletes and late publications by revision date and region."""
    is_late = F.col("published_at") > F.col("revised_at") + F.make_dt_interval(
        hours=F.lit(late_hours)
    )
    counts = {**_revision_counts(), "late_count": F.count_if(is_late)}
    keys = ["revised_on", "region_name", "month"]

    def aggregate_counts(batch: DataFrame) -> DataFrame:
        dated = batch.withColumns(
            {"revised_on": F.to_date("revised_at"), "month": month_key("revised_at")}
        )
        return (
            with_region(dated, register)
            .groupBy(*keys)
            .agg(*(count.alias(name) for name, count in counts.items()))
        )

    def merge_counts(batch: DataFrame) -> PartitionRewrite:
        months = get_partition_values(
            DAILY_COUNTS, batch.withColumn("month", month_key("revised_at"))
        )
        combined = read_partitions(warehouse, DAILY_COUNTS, months).unionByName(
            aggregate_counts(batch)
        )
        return months, combined.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in counts)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions_once(
            warehouse, DAILY_COUNTS, batch_id, lambda: merge_counts(batch)
        )

    events = revisions.select(*_EVENT_COLUMNS)
    warehouse.create_if_absent(DAILY_COUNTS, aggregate_counts(empty_batch_like(events)))
    return start_deduplicated_processing(
        events, warehouse, DAILY_COUNTS, every, process_batch
    )


def track_sittings(
    revisions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Maintain :data:`REVISION_SESSIONS`: each country's revisions, split at gaps longer than ``gap_minutes``.

    Each batch appends only its own sessions. A late revision may extend an earlier session or bridge two.
    These are merged on read by :func:`read_revision_sessions`, and whenever the table is compacted.

    Spark's session window would send all of a country's revisions to one task. To avoid this skew,
    each batch is pre-aggregated to one row per country and tumbling window, so the row count is
    bounded by the time range regardless of the country's volume.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def aggregate_windows(batch: DataFrame) -> DataFrame:
        # The window is no longer than the gap, so its revisions always belong to the same session.
        return (
            batch.groupBy(
                "country_name", F.window("revised_at", f"{gap_minutes} minutes")
            )
            .agg(
                F.min("revised_at").alias("started_at"),
                F.max("revised_at").alias("ended_at"),
                *(count.alias(name) for name, count in _revision_counts().items()),
            )
            .drop("window")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(
            warehouse,
            REVISION_SESSIONS,
            _merge_intervals(aggregate_windows(batch), gap),
            batch_id,
            partial(_merge_intervals, gap=gap),
        )

    events = revisions.dropna(subset="country_name").select(*_EVENT_COLUMNS)
    warehouse.create_if_absent(
        REVISION_SESSIONS,
        with_slot(
            _merge_intervals(aggregate_windows(empty_batch_like(events)), gap), 0
        ),
    )
    return start_deduplicated_processing(
        events, warehouse, REVISION_SESSIONS, every, process_batch
    )


def read_revision_sessions(
    warehouse: Warehouse, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the merged sessions. ``gap_minutes`` must match the tracking job's. Country filters are pushed down."""
    return _merge_intervals(
        warehouse.read(REVISION_SESSIONS).drop(SLOT),
        F.make_dt_interval(mins=F.lit(gap_minutes)),
    )


def alert_on_jumps(
    revisions: DataFrame,
    panel: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    points: float = 10.0,
) -> StreamingQuery:
    """Append to :data:`JUMP_ALERTS` when an upsert changes a percentage in ``panel`` by more than ``points``.

    The panel is snapshotted to :data:`PUBLISHED_VALUES` on the first run only, sorted by a hash of the
    series key. Each batch can then skip unrelated data in the scan and shuffle only its own series.
    """
    key_hash = F.xxhash64(*SERIES_KEY).alias("series_key")
    if not warehouse.markers.is_complete(str(PUBLISHED_VALUES)):
        values = (
            largest_values(panel.where(is_percentage_label()))
            .select("*", key_hash)
            .orderBy("series_key")
        )
        warehouse.markers.complete(
            str(PUBLISHED_VALUES),
            {"rows": warehouse.overwrite(PUBLISHED_VALUES, values)},
        )

    def read_published_values(batch: DataFrame) -> DataFrame:
        published = warehouse.read(PUBLISHED_VALUES)
        keys = batch.select(key_hash).distinct()
        if len(key_rows := keys.take(_MAX_PUSHDOWN_KEYS + 1)) <= _MAX_PUSHDOWN_KEYS:
            return materialize(
                published.where(F.col("series_key").isin([key for (key,) in key_rows]))
            )
        return materialize(lookup_join(published, keys, ["series_key"], "left_semi"))

    def compare_year(year: int) -> Column:
        before = F.col(f"published_{year_column(year)}")
        after = F.col(year_column(year))
        return F.struct(
            F.lit(year).alias("year"),
            before.alias("published_value"),
            after.alias("revised_value"),
            (after - before).alias("point_change"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        published = read_published_values(batch)
        baseline = published.select(
            *SERIES_KEY,
            *(F.col(name).alias(f"published_{name}") for name in year_columns(batch)),
        )
        jumps = (
            lookup_join(batch, baseline, SERIES_KEY, "inner")
            .select(
                "revision_id",
                *SERIES_KEY,
                F.inline(F.array(*map(compare_year, panel_years(batch)))),
            )
            .where(is_finite("revised_value") & (F.abs("point_change") > points))
            .select(
                "revision_id",
                "year",
                *SERIES_KEY,
                "published_value",
                "revised_value",
                "point_change",
            )
        )
        append_batch(warehouse, JUMP_ALERTS, jumps, batch_id)

    percentage_upserts = revisions.where(
        ~is_delete() & F.isnotnull("country_name") & is_percentage_label()
    )
    return start_deduplicated_processing(
        percentage_upserts, warehouse, JUMP_ALERTS, every, process_batch
    )


def _revision_counts() -> dict[str, Column]:
    return {"revision_count": F.count("*"), "delete_count": F.count_if(is_delete())}


def _merge_intervals(spans: DataFrame, gap: Column) -> DataFrame:
    """Merge each country's time intervals that overlap or are at most ``gap`` apart."""
    country_window = Window.partitionBy("country_name").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        country_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("follows_pause", F.col("started_at") > max_previous_end + gap)
        .withColumn("sitting", F.count_if("follows_pause").over(country_window))
        .groupBy("country_name", "sitting")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in _revision_counts()),
        )
        .drop("sitting")
    )
