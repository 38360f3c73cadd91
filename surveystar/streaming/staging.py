"""Streaming jobs that stage incoming export lines and maintain the latest values of each series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from surveystar.operators.cleaning import drop_empty_rows
from surveystar.revisions.merge import REVISED_PANEL, RevisedPanel
from surveystar.schema import DEFAULT_YEARS, Table
from surveystar.sources.lines import parse_lines
from surveystar.sources.warehouse import Warehouse
from surveystar.streaming.batches import (
    SLOT,
    empty_batch_like,
    start_appending,
    start_processing,
)

STAGED_LINES = Table("stg", "staged_lines", partitioned_by=SLOT)


def stage_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> StreamingQuery:
    """Append the CSV and JSON lines that have a label and a value to :data:`STAGED_LINES`.

    A file may span batches, so footers and malformed lines are filtered by content, not by position.
    """
    staged = drop_empty_rows(parse_lines(lines, years=years)).dropna(
        subset="series_name"
    )
    return start_appending(staged.drop("file_format"), warehouse, STAGED_LINES, every)


def track_latest_values(
    revisions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge revisions into the warehouse's :class:`RevisedPanel`, creating an empty one if needed.

    The table stores each series' latest revision, so the stream is stateless, and neither
    late nor redelivered revisions can overwrite a newer one.
    """
    panel = RevisedPanel(warehouse)
    if not panel.exists():
        panel.create(empty_batch_like(revisions))
    return start_processing(
        revisions, warehouse, REVISED_PANEL, every, lambda batch, _: panel.apply(batch)
    )
