"""Merge revisions into a stored panel incrementally, without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.operators.lineage import materialize_with_metrics
from surveystar.operators.lookup import lookup_join
from surveystar.revisions.feed import REVISION_ORDER, is_delete, latest_per_series
from surveystar.schema import SERIES_KEY, Table, year_columns
from surveystar.sources.warehouse import Warehouse
from surveystar.storage import scratch_scope

REVISED_PANEL = Table("stg", "revised_panel")

# Compact changes into the base table once they reach both this fraction of its size and this row count.
FOLDED_SHARE, MIN_FOLDED_ROWS = 0.25, 100_000
# Until then, compact the change table's small files after this many appends.
MAX_APPENDS = 100


class RevisedPanel:
    """A merge-on-read panel table in which the latest revision of each series replaces that series' rows.

    Revised rows store their revision metadata and deleted series leave a hidden tombstone, so
    applying revisions is idempotent and order-independent.

    Each batch only appends to the ``changes`` table, which :meth:`read` merges with ``base``. The
    base table is rewritten once the changes reach a fixed fraction of its size, so the amortized
    cost per revision is independent of the panel's size.
    """

    def __init__(self, warehouse: Warehouse, table: Table = REVISED_PANEL) -> None:
        self._warehouse = warehouse
        self.base = table
        self.changes = table.renamed(f"{table}_changes")

    def exists(self) -> bool:
        """Return whether :meth:`create` has completed."""
        return self._warehouse.exists(self.changes)

    def create(self, panel: DataFrame) -> None:
        """Store ``panel`` as the initial base table, with no revisions applied."""
        unrevised = panel.select(
            *SERIES_KEY,
            *year_columns(panel),
            F.lit(None).cast("timestamp_ntz").alias("revised_at"),
            F.lit(None).cast("long").alias("revision_id"),
            F.lit(False).alias("is_deleted"),
        )
        self._replace_base(unrevised)

    def apply(self, revisions: DataFrame) -> None:
        """Merge ``revisions`` as upserts and deletes, ignoring those with a null in the series key.

        Safe to retry after an interruption at any point.
        """
        keyed = revisions.dropna(subset=SERIES_KEY).select(
            *SERIES_KEY,
            *year_columns(revisions),
            *REVISION_ORDER,
            is_delete().alias("is_deleted"),
        )
        with scratch_scope(self._warehouse.spark):
            latest, metrics = materialize_with_metrics(
                latest_per_series(keyed), changes=F.count("*")
            )
            self._warehouse.append(self.changes, latest)
            self._compact_if_due(metrics["changes"])

    def read(self) -> DataFrame:
        """Return the current rows. ``revision_id`` and ``revised_at`` are null for rows that were never revised."""
        return self._resolved().where(~F.col("is_deleted")).drop("is_deleted")

    def _resolved(self) -> DataFrame:
        """Merge the base and change tables. The base isn't shuffled as long as the change table is small."""
        warehouse = self._warehouse.pinned()
        base = warehouse.snapshot(self.base)
        changes = warehouse.snapshot(self.changes)
        changed_keys = changes.select(*SERIES_KEY)
        prior_revisions = lookup_join(
            base.dropna(subset="revision_id"), changed_keys, SERIES_KEY, "left_semi"
        )
        return lookup_join(base, changed_keys, SERIES_KEY, "left_anti").unionByName(
            latest_per_series(prior_revisions.unionByName(changes))
        )

    def _compact_if_due(self, appended_count: int) -> None:
        # These stats only trigger compaction, so a count lost or repeated after an interruption is harmless.
        stats = self._warehouse.markers.report(str(self.base)) or {
            "base": 0,
            "changes": 0,
            "appends": 0,
        }
        stats |= {
            "changes": stats["changes"] + appended_count,
            "appends": stats["appends"] + 1,
        }
        if stats["changes"] >= max(FOLDED_SHARE * stats["base"], MIN_FOLDED_ROWS):
            self._replace_base(self._resolved())
            return
        if stats["appends"] >= MAX_APPENDS:
            compacted = latest_per_series(self._warehouse.read(self.changes))
            with self._warehouse.release(self.base.name) as transaction:
                stats |= {
                    "changes": transaction.overwrite(self.changes, compacted),
                    "appends": 0,
                }
        self._warehouse.markers.complete(str(self.base), stats)

    def _replace_base(self, rows: DataFrame) -> None:
        with self._warehouse.release(self.base.name) as transaction:
            row_count = transaction.overwrite(self.base, rows)
            transaction.overwrite(self.changes, rows.limit(0))
            transaction.markers.complete(
                str(self.base), {"base": row_count, "changes": 0, "appends": 0}
            )
