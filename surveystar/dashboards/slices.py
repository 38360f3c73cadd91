"""Precomputed fact table aggregates: subtotals, filter values and histograms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import UNIT, is_percentage_unit
from surveystar.functions.values import is_finite
from surveystar.operators.star import StarSchema
from surveystar.schema import DEMOGRAPHICS, TIME

CUBE_AXES = ("year", "age_category", "gender", "income_level", "geography")


def demographic_cube(star: StarSchema, axes: Sequence[str] = CUBE_AXES) -> DataFrame:
    """Compute the value count, distinct indicator count and mean percentage for every grouping set of ``axes``.

    ``rolled_up`` is the grouping id: one bit set per rolled-up axis, with the first axis most significant.

    ``DataFrame.cube`` with a distinct count would shuffle one row per grouping set, cell and indicator.
    Instead, the cells (at most years times demographic groups per indicator) are repartitioned by
    indicator first, so the grouping sets are expanded and aggregated within each partition.
    """
    sum_exprs = [
        F.sum("value_count").alias("value_count"),
        F.sum("value_sum").alias("value_sum"),
    ]
    cells = (
        star.where(is_finite("value") & is_percentage_unit())
        .facts_with(DEMOGRAPHICS, TIME)
        .groupBy("indicator_id", *axes)
        .agg(F.count("*").alias("value_count"), F.sum("value").alias("value_sum"))
        .repartition("indicator_id")
    )
    masked_axes = {
        axis: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(axis))
        for bit, axis in enumerate(reversed(axes))
    }
    return (
        cells.withColumn(
            "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(axes) - 1)))
        )
        .withColumns(masked_axes)
        .groupBy("indicator_id", "rolled_up", *axes)
        .agg(*sum_exprs)
        .groupBy("rolled_up", *axes)
        .agg(*sum_exprs, F.count("*").alias("indicator_count"))
        .withColumn("mean_value", F.col("value_sum") / F.col("value_count"))
        .drop("value_sum")
    )


def filter_values(star: StarSchema) -> DataFrame:
    """List the distinct values of each dashboard filter, including null, with their fact counts.

    Facts are pre-aggregated by dimension id, so only the counts are joined, never the full fact table.
    """

    def unpivot_filters(counts: DataFrame, filter_cols: Sequence[str]) -> DataFrame:
        string_df = counts.withColumns(
            {name: F.col(name).cast("string") for name in filter_cols}
        )
        return string_df.unpivot(
            "count", list(filter_cols), "filter_name", "filter_value"
        )

    filter_dfs = [unpivot_filters(star.facts.groupBy(UNIT.name).count(), [UNIT.name])]
    for dimension, dim_df in star.members.items():
        counts = star.facts.groupBy(dimension.id_column).count()
        filter_dfs.append(
            unpivot_filters(
                counts.join(dim_df, dimension.id_column, "left"), dimension.attributes
            )
        )
    combined_df = reduce(DataFrame.unionByName, filter_dfs)
    return combined_df.groupBy("filter_name", "filter_value").agg(
        F.sum("count").alias("fact_count")
    )


def value_histogram(star: StarSchema, num_bins: int = 20) -> DataFrame:
    """Build a histogram of percentages per unit and year, with ``num_bins`` equal-width bins from 0 to 100.

    Bin -1 holds negative values and bin ``num_bins`` holds values above 100. Empty bins are included.
    """
    value = F.col("value")
    in_range_bin = F.least(F.floor(value / (100 / num_bins)), F.lit(num_bins - 1)).cast(
        "int"
    )
    bin_no = F.when(value < 0, -1).when(value > 100, num_bins).otherwise(in_range_bin)
    # Computing all cumulative counts in one aggregation needs a single shuffle and no window function.
    cumulative_counts = F.array(
        *(
            F.count_if(F.col("bin_no") <= bin_index)
            for bin_index in range(-1, num_bins + 1)
        )
    )
    return (
        star.where(is_finite(value) & is_percentage_unit())
        .facts_with(TIME, how="inner")
        .withColumn("bin_no", bin_no)
        .groupBy(UNIT.name, "year")
        .agg(cumulative_counts.alias("up_to_bin"), F.count("*").alias("total"))
        .select("*", F.posexplode("up_to_bin").alias("index", "so_far"))
        .select(
            UNIT.name,
            "year",
            (F.col("index") - 1).alias("bin_no"),
            (
                F.col("so_far") - F.zeroifnull(F.get("up_to_bin", F.col("index") - 1))
            ).alias("fact_count"),
            (F.col("so_far") / F.col("total")).alias("cumulative_share"),
        )
    )
