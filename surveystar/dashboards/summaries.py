"""Fact table summaries by indicator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveystar.functions.labels import RESPONSE, is_percentage_unit
from surveystar.functions.values import EPSILON, finite_or_null, is_percentage
from surveystar.operators.groups import (
    SkewAwareGrouping,
    GroupOperations,
    median_from_positions,
)
from surveystar.operators.lookup import lookup_join
from surveystar.operators.star import StarSchema
from surveystar.operators.top import top_n_per_group
from surveystar.schema import (
    INDICATORS,
    LABEL_DIMENSIONS,
    RESPONSE_TYPES,
    TIME,
    Dimension,
    year_column,
)


def indicator_summary(star: StarSchema) -> DataFrame:
    """Compute the count, mean, exact median and range of finite values per indicator, response and year."""
    dimensions = INDICATORS, RESPONSE_TYPES, TIME
    keys = [dimension.id_column for dimension in dimensions]
    value = F.col("value")

    def summarise(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        ranked_df = group_ops.with_places(df, value)
        return ranked_df.groupBy(*keys).agg(
            F.count("*").alias("fact_count"),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean_value"),
            median_from_positions(value).alias("median_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    facts = star.facts_by_name(*dimensions).select(
        *keys, finite_or_null(value).alias("value")
    )
    return _named(
        SkewAwareGrouping.measure(facts, keys).compute(facts, summarise),
        star,
        dimensions,
    )


def top_indicators(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` indicators by lower median percentage for each year and demographic group."""
    keys = ["time_id", "demographic_id", "indicator_id"]

    def get_lower_medians(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        ranked_df = group_ops.with_places(df, F.col("value"))
        median_rows = ranked_df.where(
            F.col("place") == F.ceil(F.col("value_count") / 2)
        )
        return median_rows.select(
            *keys, F.col("value").alias("median_value"), "value_count"
        )

    percentages = star.where(is_percentage_unit() & is_percentage("value"))
    facts = percentages.facts_by_name(INDICATORS, TIME, how="inner").select(
        *keys, "value"
    )
    medians = _named(
        SkewAwareGrouping.measure(facts, keys).compute(facts, get_lower_medians),
        star,
        [INDICATORS, TIME],
    )
    order_by = [F.desc("median_value"), "indicator_name"]
    top_df = top_n_per_group(
        medians, ["year", "demographic_id"], order_by, top_n, "place"
    )
    return top_df.select(
        "year",
        "demographic_id",
        "place",
        "indicator_name",
        "median_value",
        "value_count",
    )


def pivot_by_year(star: StarSchema, years: Sequence[int]) -> DataFrame:
    """Pivot each series' mean value to one column per year and add the growth factor between the last two ``years``."""
    id_cols = [dimension.id_column for dimension in LABEL_DIMENSIONS]
    means = [
        F.avg(F.when(F.col("year") == year, finite_or_null("value"))).alias(
            year_column(year)
        )
        for year in years
    ]
    previous_mean, latest_mean = (F.col(year_column(year)) for year in years[-2:])
    growth = F.when(previous_mean >= EPSILON, latest_mean / previous_mean)
    return (
        star.facts_with(TIME)
        .groupBy(*id_cols)
        .agg(*means)
        .withColumn("growth_factor", growth)
    )


def response_shares(star: StarSchema) -> DataFrame:
    """Compute each response's share of its question's total, by demographic group and year."""
    question_keys = ["indicator_id", "demographic_id", "year"]
    means = (
        star.where(is_percentage("value"))
        .facts_with(RESPONSE_TYPES, TIME, how="inner")
        .withColumn("response", F.trim("response_type_name"))
        .where(~F.col("response").isin("", RESPONSE.otherwise))
        .groupBy(*question_keys, "response")
        .agg(F.avg("value").alias("mean_value"))
    )
    # After aggregation, each window partition has one row per response, regardless of the fact count.
    total = F.sum("mean_value").over(Window.partitionBy(*question_keys))
    return means.withColumn("share", F.try_divide("mean_value", total))


def _named(
    agg_df: DataFrame, star: StarSchema, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Replace the dimension ids in ``agg_df`` with the attributes of ``dimensions`` as the leading columns."""
    other_cols = agg_df.drop(*(dimension.id_column for dimension in dimensions)).columns
    for dimension in dimensions:
        agg_df = lookup_join(
            agg_df, star.members[dimension], [dimension.id_column], keys_from=star.facts
        )
    return agg_df.select(
        *(name for dimension in dimensions for name in dimension.attributes),
        *other_cols,
    )
