"""Data quality checks for the values in a raw panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import is_percentage_label
from surveystar.functions.values import (
    EPSILON,
    all_of,
    any_of,
    finite_or_null,
    is_finite,
    none_null,
)
from surveystar.operators.groups import SkewAwareGrouping, GroupOperations
from surveystar.operators.reshape import largest_values, pivot_subgroups, unpivot_years
from surveystar.schema import SERIES_KEY, year_column, year_columns, panel_years

# Scale factor and outlier threshold for the Iglewicz-Hoaglin modified z-score.
_MODIFIED_Z_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def profile_coverage(panel: DataFrame) -> DataFrame:
    """Count each label's rows, empty rows, countries that list it, and countries with a value in each year."""
    has_value_by_year = {
        year: is_finite(year_column(year)) for year in panel_years(panel)
    }
    filters = {
        "listed": F.lit(True),
        **{year: F.col(f"has_{year}") for year in has_value_by_year},
    }
    filters["both"] = all_of(filters.values())
    has_country = F.isnotnull("country_name")

    def aggregate_by_series(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("row_count"),
            F.count_if(~any_of(has_value_by_year.values())).alias("empty_rows"),
            *(
                F.bool_or(has_value).alias(f"has_{year}")
                for year, has_value in has_value_by_year.items()
            ),
        )

    def aggregate_by_label(df: DataFrame, label_groups: GroupOperations) -> DataFrame:
        return (
            label_groups.reduce(df, SERIES_KEY, aggregate_by_series)
            .groupBy("series_name")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("empty_rows").alias("empty_rows"),
                *(
                    F.count_if(has_country & condition).alias(f"countries_{name}")
                    for name, condition in filters.items()
                ),
            )
        )

    return SkewAwareGrouping.measure(panel, ["series_name"]).compute(
        panel, aggregate_by_label
    )


def find_duplicate_series(panel: DataFrame) -> DataFrame:
    """Find series that a country reports more than once. A ``version_count`` of 1 means harmless exact duplicates."""
    values = [F.nanvl(name, F.lit(None)).alias(name) for name in year_columns(panel)]
    spreads = [
        (
            F.max(finite_or_null(year_column(year)))
            - F.min(finite_or_null(year_column(year)))
        ).alias(f"spread_{year}")
        for year in panel_years(panel)
    ]

    def summarize_versions(df: DataFrame, series_groups: GroupOperations) -> DataFrame:
        records = df.select(*SERIES_KEY, *values)
        versions = series_groups.reduce(
            records,
            records.columns,
            lambda part: part.groupBy(*records.columns).count(),
        )
        counts = F.sum("count").alias("row_count"), F.count("*").alias("version_count")
        return versions.groupBy(*SERIES_KEY).agg(*counts, *spreads)

    keyed = panel.where(none_null(SERIES_KEY))
    return (
        SkewAwareGrouping.measure(keyed, SERIES_KEY)
        .compute(keyed, summarize_versions)
        .where(F.col("row_count") > 1)
    )


def find_inconsistent_totals(panel: DataFrame) -> DataFrame:
    """Find total percentages outside the range of their two subgroups, which is impossible for valid data."""
    percentages = panel.where(is_percentage_label())
    subgroup_columns = {
        year: (f"first_{year}", f"second_{year}") for year in panel_years(panel)
    }
    subgroups = pivot_subgroups(percentages).where(
        any_of(map(none_null, subgroup_columns.values()))
    )
    totals = largest_values(percentages).withColumnRenamed("series_name", "base_label")
    year_structs = [
        F.struct(
            F.lit(year).alias("year"),
            F.col(first).alias("first_side"),
            F.col(second).alias("second_side"),
            F.col(year_column(year)).alias("total_value"),
        )
        for year, (first, second) in subgroup_columns.items()
    ]
    first = F.col("first_side")
    second = F.col("second_side")
    total = F.col("total_value")
    return (
        subgroups.join(totals, ["country_name", "base_label"])
        .select(
            "country_name",
            "base_label",
            "attribute_name",
            F.inline(F.array(*year_structs)),
        )
        .where(
            ((total < first) & (total < second)) | ((total > first) & (total > second))
        )
    )


def find_outliers(panel: DataFrame, min_observations: int = 10) -> DataFrame:
    """Find outliers per label and year using the median and the median absolute deviation (MAD).

    Unlike the mean and standard deviation, both are robust to the unit errors and sentinel values
    that this check is meant to detect.
    """
    value = F.col("value")
    residual = F.col("value") - F.col("median_value")

    def compute_scores(df: DataFrame, label_groups: GroupOperations) -> DataFrame:
        observations = label_groups.reduce(
            df,
            SERIES_KEY,
            lambda part: unpivot_years(part).where(is_finite(value)).distinct(),
        )
        groups = label_groups.split_by("year")
        with_median = groups.with_median(observations, value, "median_value").where(
            F.col("value_count") >= min_observations
        )
        with_mad = groups.with_median(with_median, F.abs(residual), "deviation")
        score = F.when(
            F.col("deviation") >= EPSILON,
            _MODIFIED_Z_SCALE * residual / F.col("deviation"),
        )
        return with_mad.select(
            *SERIES_KEY, "year", "value", "median_value", score.alias("score")
        )

    keyed = panel.where(none_null(SERIES_KEY))
    return (
        SkewAwareGrouping.measure(keyed, ["series_name"])
        .compute(keyed, compute_scores)
        .where(F.abs("score") > OUTLIER_THRESHOLD)
    )
