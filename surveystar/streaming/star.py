"""Load streaming revisions into a star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from surveystar.functions.labels import DEFAULT_RULES, Rule
from surveystar.operators.cleaning import split_incomplete
from surveystar.operators.concurrency import run_concurrently
from surveystar.operators.star import MEASURES, ParsedPanel
from surveystar.plans.incremental import extend_dimensions
from surveystar.plans.transform import require_ids
from surveystar.revisions.feed import is_delete
from surveystar.schema import LABEL_DIMENSIONS, TIME, Table
from surveystar.sources.warehouse import Warehouse
from surveystar.streaming.batches import SLOT, append_batch
from surveystar.streaming.resends import start_deduplicated_processing

REVISION_FACTS = Table("fact", "revision_values", partitioned_by=SLOT)
REVISION_REJECTS = Table("fact", "revision_rejects", partitioned_by=SLOT)


def load_star(
    revisions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> StreamingQuery:
    """Insert new dimension members, then append one fact per upsert and year to :data:`REVISION_FACTS`.

    The first batch creates the tables. Dimensions are append-only, so surrogate keys are stable
    and a retried batch reuses the members written by its first attempt. Revisions without a label go
    to :data:`REVISION_REJECTS`. The transform job overwrites dimensions, so don't run it in the same
    warehouse.
    """
    id_columns = [dimension.id_column for dimension in (TIME, *LABEL_DIMENSIONS)]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = split_incomplete(batch, ["series_name"])
        panel, _ = run_concurrently(
            warehouse.spark,
            lambda: ParsedPanel.of(
                accepted.where(~is_delete()).drop("country_name"), rules
            ),
            lambda: append_batch(warehouse, REVISION_REJECTS, rejected, batch_id),
        )
        facts = panel.resolve(extend_dimensions(warehouse, panel)).select(
            "revision_id", *id_columns, *MEASURES
        )
        append_batch(warehouse, REVISION_FACTS, require_ids(facts), batch_id)

    upserts_or_unlabelled = revisions.where(
        ~is_delete() | revisions["series_name"].isNull()
    )
    return start_deduplicated_processing(
        upserts_or_unlabelled, warehouse, REVISION_FACTS, every, process_batch
    )
