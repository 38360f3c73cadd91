"""Remove footers and empty rows from raw panels, and validate required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveystar.functions.values import any_reported, none_null
from surveystar.operators.groups import SkewAwareGrouping
from surveystar.operators.lineage import (
    ROW_FILE,
    ROW_ID,
    materialize,
    with_row_ids,
    drop_row_ids,
)
from surveystar.operators.lookup import lookup_join
from surveystar.operators.top import top_n_per_group
from surveystar.schema import year_columns

# Number of rows in an export's standard footer.
FOOTER_ROWS = 5

IS_TRIMMED = "is_trimmed"


def trim_smallest(
    panel: DataFrame, export_keys: Sequence[str] = (), count: int = FOOTER_ROWS
) -> DataFrame:
    """Remove exactly the ``count`` smallest rows from each export that has more than ``count`` rows.

    ``export_keys`` identifies an export; if empty, the whole panel is one export. Rows are sorted by
    label, country and values, nulls first, so unlabelled footer rows are removed first. If the footer
    is shorter than ``count``, real data is removed too; :func:`drop_empty_rows` alone avoids that risk.
    """
    flagged = mark_smallest(
        panel,
        SkewAwareGrouping.measure(panel, export_keys) if export_keys else None,
        count,
    )
    return flagged.where(~F.col(IS_TRIMMED)).drop(IS_TRIMMED)


def mark_smallest(
    panel: DataFrame, grouping: SkewAwareGrouping | None, count: int = FOOTER_ROWS
) -> DataFrame:
    """Add an :data:`IS_TRIMMED` flag that is true for the rows :func:`trim_smallest` removes.

    Ordinary exports are ranked with a window function. Very large ones avoid a full shuffle: each task
    emits only its smallest rows, and the smallest of those are then flagged by row id.
    """
    if count < 0:
        raise ValueError(f"can't trim {count} rows")
    if count == 0:
        return drop_row_ids(panel).withColumn(IS_TRIMMED, F.lit(False))
    order_by = _trim_order(panel)

    if grouping is None:
        indexed = with_row_ids(panel)
        has_enough_rows = len(indexed.select(ROW_ID).take(count + 1)) > count
        return _mark_by_row_id(
            indexed, indexed.orderBy(*order_by).limit(count if has_enough_rows else 0)
        )

    def mark_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*grouping.keys).orderBy(*order_by)
        group_size = F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return drop_row_ids(df).withColumn(
            IS_TRIMMED, (F.row_number().over(window) <= count) & (group_size > count)
        )

    def mark_with_join(df: DataFrame) -> DataFrame:
        indexed = with_row_ids(df)
        return _mark_by_row_id(indexed, smallest_rows(indexed, grouping.keys, count))

    return grouping.apply(panel, mark_with_window, mark_with_join)


def smallest_rows(
    panel: DataFrame, export_keys: Sequence[str], count: int = FOOTER_ROWS
) -> DataFrame:
    """Return the rows :func:`trim_smallest` removes from each export, numbered from 1 in ``trim_position``."""
    # Take one extra row to check whether the export has enough rows to be trimmed.
    candidates = top_n_per_group(
        panel, export_keys, _trim_order(panel), count + 1, "trim_position"
    )
    return (
        candidates.withColumn(
            "_found", F.count("*").over(Window.partitionBy(*export_keys))
        )
        .where((F.col("_found") > count) & (F.col("trim_position") <= count))
        .drop("_found")
    )


def drop_empty_rows(panel: DataFrame) -> DataFrame:
    """Remove the rows whose values are all null or NaN: footers and series that weren't measured."""
    return panel.where(any_reported(year_columns(panel)))


def split_incomplete(
    df: DataFrame, required_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with no nulls in ``required_cols`` and rejected rows with a ``reject_reason``."""
    reason = F.coalesce(
        *(F.when(F.isnull(name), f"null {name}") for name in required_cols)
    )
    is_complete = none_null(required_cols)
    return df.where(is_complete), drop_row_ids(df).where(~is_complete).withColumn(
        "reject_reason", reason
    )


def require_non_null(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return ``df`` with a check that fails the write if any of ``required_cols`` contains a null.

    The check is evaluated lazily during the write, so it needs no extra pass over the data.
    """
    return df.withColumns(
        {
            name: F.coalesce(
                name, F.raise_error(F.lit(f"null in required column {name}"))
            )
            for name in required_cols
        }
    )


def _trim_order(panel: DataFrame) -> list[str]:
    return [
        *(name for name in ("series_name", "country_name") if name in panel.columns),
        *year_columns(panel),
    ]


def _mark_by_row_id(df: DataFrame, rows_to_trim: DataFrame) -> DataFrame:
    id_cols = [name for name in (ROW_ID, ROW_FILE) if name in df.columns]
    flags = materialize(rows_to_trim.select(*id_cols, F.lit(True).alias(IS_TRIMMED)))
    return drop_row_ids(lookup_join(df, flags, id_cols)).fillna({IS_TRIMMED: False})
