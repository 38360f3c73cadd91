"""Test that streaming jobs produce correct tables regardless of micro-batch boundaries or interruptions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from surveystar.revisions.merge import REVISED_PANEL, RevisedPanel
from surveystar.sources.dataset import SCHEMAS, read_table
from surveystar.sources.warehouse import FileWarehouse
from surveystar.streaming import batches, monitoring, staging, star
from surveystar.streaming.batches import read_parquet_stream
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    frame,
    revision,
    as_tuples,
    stages_run,
)


class FailingWarehouse(FileWarehouse):
    """A warehouse that, while ``stops`` is set, raises after a batch is written but before it is committed."""

    stops = False

    def replace_partitions(self, table, df):
        super().replace_partitions(table, df)
        if self.stops and table != star.REVISION_REJECTS:
            raise InterruptedError("stopped after a write")

    def append(self, table, df):
        super().append(table, df)
        if self.stops and table == RevisedPanel(self).changes:
            raise InterruptedError("stopped after a write")


class LandingFolder:
    """A landing directory for an input table's Parquet files, read as a streaming source."""

    def __init__(self, spark, base_dir, table_name):
        self._folder = Path(base_dir, "inbox")
        self._table = table_name
        self._folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self._folder), SCHEMAS[table_name], max_files_per_batch=1
        )

    def deliver(self, rows):
        pq.write_table(
            arrow_table(self._table, rows),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )


# Maps each reference SQL statement to (streaming job that must match it, output table, lookup tables).
JOBS = {
    "stream_exports_to_staging": (staging.stage_lines, staging.STAGED_LINES, []),
    "stream_latest_values": (staging.track_latest_values, REVISED_PANEL, []),
    "facts_of_upserts": (star.load_star, star.REVISION_FACTS, []),
    "stream_daily_revision_counts": (
        monitoring.count_daily,
        monitoring.DAILY_COUNTS,
        ["countries"],
    ),
    "stream_revision_sessions": (
        monitoring.track_sittings,
        monitoring.REVISION_SESSIONS,
        [],
    ),
    "stream_revision_jump_alerts": (
        monitoring.alert_on_jumps,
        monitoring.JUMP_ALERTS,
        ["panel_rows"],
    ),
}


def test_late_revision_merges_sessions_across_month_boundary(
    spark, tmp_path, warehouse
):
    source = LandingFolder(spark, tmp_path, "panel_revisions")
    first, late, last = map(
        revision,
        [1, 2, 3],
        ["2024-01-31 23:20", "2024-01-31 23:50", "2024-02-01 00:20"],
    )
    for batch, expected_counts in (
        ([first, last], [(1,), (1,)]),
        ([late], [(3,)]),
        ([late, first], [(3,)]),
    ):
        source.deliver(batch)
        monitoring.track_sittings(source.stream, warehouse).awaitTermination()
        assert_same_rows(
            monitoring.read_revision_sessions(warehouse).select("revision_count"),
            expected_counts,
        )


def test_late_revision_does_not_restore_deleted_series(spark, tmp_path, warehouse):
    source = LandingFolder(spark, tmp_path, "panel_revisions")
    query = staging.track_latest_values(
        source.stream, warehouse, every="100 milliseconds"
    )
    try:
        for change, expected_ids in (
            (revision(2, "2024-02-01", kind="delete"), []),
            (revision(1, "2024-01-01"), []),
            (revision(3, "2024-02-01"), [(3,)]),
        ):
            source.deliver([change])
            query.processAllAvailable()
            assert (
                as_tuples(RevisedPanel(warehouse).read().select("revision_id"))
                == expected_ids
            )
    finally:
        query.stop()


def test_delete_with_null_label_is_rejected(spark, tmp_path, warehouse):
    source = LandingFolder(spark, tmp_path, "panel_revisions")
    source.deliver(
        [
            revision(1, "2024-01-01", None, "delete"),
            revision(2, "2024-01-01", kind="delete"),
        ]
    )
    star.load_star(source.stream, warehouse).awaitTermination()
    assert as_tuples(warehouse.read(star.REVISION_REJECTS).select("revision_id")) == [
        (1,)
    ]
    assert warehouse.count(star.REVISION_FACTS) == 0


def test_append_batch_is_idempotent_and_compacts_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "MERGED_AT_ONCE", 2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 6):
        batches.append_batch(
            warehouse,
            staging.STAGED_LINES,
            spark.range(batch_id, batch_id + 1),
            batch_id,
        )
    assert sorted(as_tuples(warehouse.read(staging.STAGED_LINES))) == list(
        enumerate([5, 5, 5, 5, 3, 3, 0])
    )


@pytest.mark.parametrize(
    "job", [star.load_star, monitoring.track_sittings, monitoring.alert_on_jumps]
)
def test_small_batch_shuffles_and_writes_few_rows_regardless_of_table_size(
    spark, tmp_path, warehouse, job
):
    def make_revision(revision_id, series_id):
        return (
            revision_id,
            f"Land {series_id}",
            f"Series {series_id} (%)",
            *revision(revision_id, "2024-01-01")[3:],
        )

    panel_df = frame(
        spark,
        "panel_rows",
        [(f"Land {n}", f"Series {n} (%)", 50.0, 50.0) for n in range(3_000)],
    )
    source = LandingFolder(spark, tmp_path, "panel_revisions")
    lookup_dfs = [panel_df] if job == monitoring.alert_on_jumps else []
    source.deliver([make_revision(n, n) for n in range(3_000)])
    job(source.stream, *lookup_dfs, warehouse).awaitTermination()

    source.deliver([make_revision(5_000, 7), make_revision(5_001, 5_001)])
    with stages_run(spark) as stages:
        job(source.stream, *lookup_dfs, warehouse).awaitTermination()
    assert (
        0
        < sum(stage.outputRecords() + stage.shuffleWriteRecords() for stage in stages)
        < 200
    )
