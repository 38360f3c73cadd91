"""Regional aggregations of country data, weighted by adult population."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.analysis.headlines import Headlines
from surveystar.functions.values import is_finite
from surveystar.operators.groups import SkewAwareGrouping, GroupOperations
from surveystar.operators.hierarchy import roll_up
from surveystar.operators.lookup import lookup_join
from surveystar.operators.register import UNKNOWN
from surveystar.operators.reshape import largest_values, select_years, unpivot_years
from surveystar.schema import SERIES_KEY, year_column, panel_years


def weighted_means(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the population-weighted mean of each series and year by region, by income group and worldwide."""
    attribute_cols = ["region_name", "income_group", "adults"]
    country_lookup = (
        countries.where(F.col("adults") > 0)
        .select("country_name", *attribute_cols)
        .fillna(UNKNOWN)
    )
    memberships = F.create_map(
        F.lit("region"),
        "region_name",
        F.lit("income"),
        "income_group",
        F.lit("world"),
        F.lit("world"),
    )

    def summarise_year(year: int) -> Column:
        value = F.col(year_column(year))
        adults = F.sum(F.when(value.isNotNull(), F.col("adults")))
        mean = F.sum(value * F.col("adults")) / adults
        return F.struct(
            F.count(value).alias("country_count"),
            adults.alias("adults_covered"),
            mean.alias("weighted_mean"),
        ).alias(year_column(year))

    def compute_group_means(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        joined_df = lookup_join(
            df,
            country_lookup,
            ["country_name"],
            "inner",
            tasks=group_ops.task_count(df),
        )
        return (
            group_ops.reduce(
                joined_df,
                SERIES_KEY,
                partial(largest_values, keep=attribute_cols),
                keys_from=df,
            )
            .select("*", F.explode(memberships).alias("group_kind", "group_name"))
            .groupBy("series_name", "group_kind", "group_name")
            .agg(*map(summarise_year, panel_years(panel)))
        )

    valid_df = panel.dropna(subset=SERIES_KEY)
    group_means = SkewAwareGrouping.measure(valid_df, ["series_name"]).compute(
        valid_df, compute_group_means
    )
    yearly_means = unpivot_years(group_means).select(
        "group_kind", "group_name", "series_name", "year", "value.*"
    )
    return yearly_means.where(F.col("country_count") > 0)


def roll_up_territories(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate the latest value of the most widely reported series over each territory and its descendants."""
    latest_year = panel_years(panel)[-1]
    headline_values = Headlines.of(
        select_years(panel, latest_year), 1, is_finite
    ).values

    value = F.col(year_column(latest_year))
    is_covered = value.isNotNull() & (F.col("adults") > 0)
    nodes = countries.join(headline_values, "country_name", "left").select(
        F.col("country_name").alias("node"),
        F.col("parent_name").alias("parent"),
        F.lit(1).cast("long").alias("member_count"),
        F.when(is_covered, F.col("adults")).otherwise(0).alias("adults_covered"),
        F.when(is_covered, value * F.col("adults"))
        .otherwise(0.0)
        .alias("weighted_sum"),
    )
    return roll_up(nodes, ["member_count", "adults_covered", "weighted_sum"]).select(
        F.col("node").alias("country_name"),
        "member_count",
        "levels_below",
        "adults_covered",
        F.try_divide("weighted_sum", "adults_covered").alias("weighted_mean"),
    )
