"""Reshape wide-format panels."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import (
    is_percentage_label,
    may_have_qualifier,
    subgroup_sides,
)
from surveystar.functions.values import (
    any_of,
    finite_or_null,
    is_finite,
    is_percentage,
    none_null,
)
from surveystar.schema import SERIES_KEY, year_column, year_columns, panel_years


def select_years(panel: DataFrame, *years: int) -> DataFrame:
    """Select the country and label columns, plus the value columns for ``years``."""
    return panel.select(*SERIES_KEY, *map(year_column, years))


def yearly_values(panel: DataFrame) -> Column:
    """Return the year columns as an array of ``(year, value)`` structs, in ascending year order."""
    years = panel_years(panel)
    if not years:
        raise ValueError(f"no year column among {panel.columns}")
    structs = [
        F.struct(F.lit(year).alias("year"), F.col(year_column(year)).alias("value"))
        for year in years
    ]
    return F.array(*structs)


def unpivot_years(panel: DataFrame) -> DataFrame:
    """Unpivot the year columns into ``year`` and ``value``, keeping rows with null values.

    A generator is used instead of ``DataFrame.unpivot`` because it preserves the input
    partitioning and emits the year as a number, avoiding per-row parsing.
    """
    value_cols = year_columns(panel)
    id_cols = [name for name in panel.columns if name not in value_cols]
    return panel.select(*id_cols, F.inline(yearly_values(panel)))


def largest_values(
    panel: DataFrame,
    is_usable: Callable[[str], Column] = is_finite,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by country and label, taking the maximum usable value per year, or null if there is none.

    Analyses use this to resolve duplicate and conflicting records. Rows with a null key and
    series with no usable value are dropped. List any country or label attribute columns
    to retain in ``keep``.
    """
    value_cols = year_columns(panel)
    return (
        panel.where(none_null(SERIES_KEY) & any_of(map(is_usable, value_cols)))
        .groupBy(*SERIES_KEY, *keep)
        .agg(
            *(
                F.max(F.when(is_usable(name), F.col(name))).alias(name)
                for name in value_cols
            )
        )
    )


def largest_percentages(panel: DataFrame) -> DataFrame:
    """Apply :func:`largest_values` to the percentage series, considering only values from 0 to 100."""
    return largest_values(panel.where(is_percentage_label()), is_percentage)


def pivot_subgroups(panel: DataFrame) -> DataFrame:
    """Pivot each pair of demographic subgroups, such as men and women, into columns.

    Returns one row per ``country_name``, ``base_label`` and ``attribute_name``, with each subgroup's
    maximum finite value per year in ``first_NNNN`` and ``second_NNNN``.
    """
    agg_exprs = [
        F.max(F.when(F.col("side") == side, finite_or_null(year_column(year)))).alias(
            f"{prefix}_{year}"
        )
        for year in panel_years(panel)
        for side, prefix in ((1, "first"), (2, "second"))
    ]
    return (
        panel.where(
            none_null(SERIES_KEY)
            & may_have_qualifier()
            & any_of(map(is_finite, year_columns(panel)))
        )
        .select("*", F.inline(subgroup_sides()))
        .dropna(subset="side")
        .groupBy("country_name", "base_label", "attribute_name")
        .agg(*agg_exprs)
    )
