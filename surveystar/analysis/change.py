"""Changes between the two latest survey years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.values import EPSILON
from surveystar.operators.groups import SkewAwareGrouping, GroupOperations
from surveystar.operators.reshape import (
    largest_percentages,
    largest_values,
    select_years,
    pivot_subgroups,
)
from surveystar.operators.top import top_n_per_group
from surveystar.schema import SERIES_KEY, last_two_years, year_column


def subgroup_gaps(panel: DataFrame) -> DataFrame:
    """Compute the gap for each pair of demographic subgroups (e.g. men minus women) and flag whether it narrowed."""
    years = last_two_years(panel)
    gaps = {
        f"gap_{year}": F.col(f"first_{year}") - F.col(f"second_{year}")
        for year in years
    }
    previous_gap_col, latest_gap_col = gaps
    return (
        pivot_subgroups(select_years(panel, *years))
        .withColumns(gaps)
        .select("country_name", "base_label", "attribute_name", *gaps)
        .where(F.isnotnull(previous_gap_col) | F.isnotnull(latest_gap_col))
        .withColumn(
            "narrowed", F.abs(previous_gap_col) - F.abs(latest_gap_col) > EPSILON
        )
    )


def largest_changes(panel: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each country's ``top_n`` largest increases and largest decreases, in percentage points."""
    years = last_two_years(panel)
    previous_col, latest_col = map(year_column, years)
    change = F.col("point_change")

    def select_top_changes(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        deltas = (
            group_ops.reduce(df, SERIES_KEY, largest_percentages)
            .withColumn("point_change", F.col(latest_col) - F.col(previous_col))
            .where(change != 0)
            .withColumn("direction", F.when(change > 0, "rise").otherwise("fall"))
        )
        return top_n_per_group(
            deltas,
            ["country_name", "direction"],
            [F.abs(change).desc(), "series_name"],
            top_n,
            "place",
        )

    valid_df = select_years(panel, *years).dropna(subset="country_name")
    top_df = SkewAwareGrouping.measure(valid_df, ["country_name"]).compute(
        valid_df, select_top_changes
    )
    return top_df.select(
        "country_name",
        "direction",
        "place",
        "series_name",
        previous_col,
        latest_col,
        "point_change",
    )


def rankings(panel: DataFrame) -> DataFrame:
    """Rank countries by descending value for each series in both years. Ties share a rank."""
    previous_year, latest_year = years = last_two_years(panel)

    def add_ranks(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        series_df = group_ops.reduce(df, SERIES_KEY, largest_values)
        for year in years:
            year_ranks = group_ops.with_places(
                series_df, -F.col(year_column(year)), share_ties=True
            )
            series_df = year_ranks.withColumnsRenamed(
                {"place": f"rank_{year}", "value_count": f"ranked_{year}"}
            )
        return series_df

    grouping = SkewAwareGrouping.measure(
        panel.dropna(subset="series_name"), ["series_name"]
    )
    ranked_df = grouping.compute(select_years(panel, *years), add_ranks)
    return ranked_df.select(
        "series_name",
        "country_name",
        *map(year_column, years),
        f"rank_{previous_year}",
        f"rank_{latest_year}",
        f"ranked_{latest_year}",
        (F.col(f"rank_{previous_year}") - F.col(f"rank_{latest_year}")).alias(
            "places_gained"
        ),
    )
