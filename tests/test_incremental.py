"""Check that incremental loads preserve existing data and are idempotent."""

from datetime import datetime

import pytest
from surveystar.plans.incremental import extend_dimension
from surveystar.revisions import merge
from surveystar.revisions.merge import REVISED_PANEL, RevisedPanel
from surveystar.schema import TIME
from surveystar.sources.dataset import read_table
from surveystar.statements import load_statement
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    stages_run,
)


@pytest.mark.parametrize(("orphan_id", "new_id"), [(7, 2030), (2030, 2031)])
def test_new_time_id_equals_year_unless_used_by_orphan_fact(
    spark, warehouse, orphan_id, new_id
):
    warehouse.overwrite(TIME.table, frame(spark, "wh_time", [(1, 2017)]))
    years_df = frame(spark, "year int", [(2017,), (2030,)])
    facts_df = frame(spark, "time_id bigint", [(orphan_id,)])
    extend_dimension(warehouse, TIME, years_df, facts_df)
    assert_same_rows(warehouse.read(TIME.table), [(1, 2017), (new_id, 2030)])


@pytest.mark.parametrize(
    "limits",
    [{}, {"FOLDED_SHARE": 0, "MIN_FOLDED_ROWS": 0}, {"MAX_APPENDS": 2}],
    ids=["layered", "folded", "merged"],
)
def test_revision_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, warehouse, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(merge, name, limit)
    panel = RevisedPanel(warehouse)
    feed_df = read_table(spark, awkward_dir, "panel_revisions")
    panel.create(read_table(spark, awkward_dir, "panel_rows"))
    for batch_df in (
        feed_df.where("year(revised_at) > 2023"),
        feed_df.where("year(revised_at) = 2023"),
        feed_df,
    ):
        panel.apply(batch_df)
    assert_matches_sql(
        panel.read().drop("revised_at"),
        awkward_dir,
        load_statement("revisions/merge_revisions_into_panel"),
    )


def test_merge_writes_only_changed_rows(spark, warehouse):
    panel = RevisedPanel(warehouse)
    now = datetime(2024, 1, 1)
    columns = (
        "'Land' AS country_name",
        "'Series ' || id AS series_name",
        "1D AS y2017",
        "2D AS y2022",
    )
    panel.create(spark.range(300_000).selectExpr(*columns))
    files_before = set(warehouse.read(REVISED_PANEL).inputFiles())
    deletes = [
        (n, "Land", f"Series {599 * n}", None, None, "delete", now, now)
        for n in range(500)
    ]
    with stages_run(spark) as stages:
        panel.apply(frame(spark, "panel_revisions", deletes))
    assert (
        sum(
            stage.outputRecords() + stage.shuffleWriteRecords() + stage.inputRecords()
            for stage in stages
        )
        <= 2_000
    )
    assert set(warehouse.read(REVISED_PANEL).inputFiles()) == files_before
    assert panel.read().count() == 299_500
