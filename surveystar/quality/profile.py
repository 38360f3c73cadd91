"""Single-pass panel profiling with fixed-size sketches, used to size a load before running it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import INDICATOR
from surveystar.functions.values import finite_or_null, none_null
from surveystar.operators.register import with_region
from surveystar.schema import SERIES_KEY, year_column, panel_years

# 2**14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1/500.
_QUANTILE_ACCURACY = 500

# Tracking this many keys keeps the frequent-items sketch's count error below 0.035% of the rows.
_TRACKED_KEYS = 10_000

# Per-task frequent-items sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_cardinalities(panel: DataFrame, register: DataFrame) -> DataFrame:
    """Count rows and estimate distinct labels, indicators and series per region and overall (null region)."""
    key_hashes = {
        "label_estimate": F.xxhash64("series_name"),
        "indicator_estimate": F.xxhash64(INDICATOR.apply("series_name")),
        "series_estimate": F.xxhash64(*SERIES_KEY),
    }
    sketches = [
        F.hll_sketch_agg(key, _DISTINCT_SKETCH_BITS).alias(name)
        for name, key in key_hashes.items()
    ]
    by_region = (
        with_region(panel.where(none_null(SERIES_KEY)).select(*SERIES_KEY), register)
        .groupBy("region_name")
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    overall = by_region.agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in key_hashes),
    )
    combined = by_region.unionByName(overall, allowMissingColumns=True)
    return combined.withColumns(
        {name: F.hll_sketch_estimate(name) for name in key_hashes}
    )


def estimate_value_quantiles(panel: DataFrame) -> DataFrame:
    """Return the value count and approximate 10th, 50th and 90th percentiles per label and year."""

    def summarize_year(year: int) -> Column:
        value = finite_or_null(year_column(year))
        quantiles = F.percentile_approx(value, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
        return F.struct(
            F.lit(year).alias("year"),
            F.count(value).alias("value_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )

    return (
        panel.dropna(subset="series_name")
        .groupBy("series_name")
        .agg(F.array(*map(summarize_year, panel_years(panel))).alias("years"))
        .select("series_name", F.inline("years"))
        .where(F.col("value_count") > 0)
    )


def find_heavy_hitters(panel: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Find countries and labels that account for at least ``min_fraction`` of the rows, with estimated counts.

    Keys slightly below that fraction are included so that sketch error doesn't cause false negatives.
    """
    threshold = 0.9 * min_fraction
    top_k = math.ceil(1 / threshold) + 1
    capacity = max(_TRACKED_KEYS, 40 * top_k)

    def estimate_top_keys(name: str) -> Column:
        merged = F.call_function("approx_top_k_combine", F.col(name), F.lit(capacity))
        keys = F.call_function("approx_top_k_estimate", merged, F.lit(top_k))
        return F.struct(F.lit(name).alias("column_name"), keys.alias("keys"))

    partial_sketches = panel.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(name), F.lit(capacity)
            ).alias(name)
            for name in SERIES_KEY
        ),
    )
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            F.array(*map(estimate_top_keys, SERIES_KEY)).alias("columns"),
        )
        .select("rows", F.inline("columns"))
        .select("rows", "column_name", F.inline("keys"))
        .where(
            F.col("item").isNotNull() & (F.col("count") >= threshold * F.col("rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("row_estimate"),
        )
    )
