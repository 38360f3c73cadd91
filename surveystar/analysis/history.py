"""Time series analysis across survey years. Each series is one wide row, so no window functions are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.values import zero_if_negligible
from surveystar.operators.reshape import largest_values, unpivot_years, yearly_values
from surveystar.schema import SERIES_KEY, panel_years


def fill_missing_years(panel: DataFrame) -> DataFrame:
    """Return a value for every year from a series' first survey to the panel's last year.

    Years between two surveys are linearly interpolated, and years after the last survey are
    forward-filled. ``origin`` marks each value as ``observed``, ``interpolated`` or ``carried``.
    """
    observations = F.filter(
        yearly_values(panel), lambda entry: entry["value"].isNotNull()
    )
    year = F.col("year")
    start = F.col("start")
    end = F.col("end")
    year_range = F.sequence(
        start["year"], F.coalesce(end["year"] - 1, F.lit(panel_years(panel)[-1]))
    )
    origin = (
        F.when(year == start["year"], "observed")
        .when(end.isNull(), "carried")
        .otherwise("interpolated")
    )
    delta = (
        (end["value"] - start["value"])
        * (year - start["year"])
        / (end["year"] - start["year"])
    )
    value = F.when(origin == "interpolated", start["value"] + delta).otherwise(
        start["value"]
    )
    return (
        largest_values(panel)
        .select(*SERIES_KEY, observations.alias("surveys"))
        .select("*", F.posexplode("surveys").alias("index", "start"))
        .select(*SERIES_KEY, "start", F.get("surveys", F.col("index") + 1).alias("end"))
        .withColumn("year", F.explode(year_range))
        .select(*SERIES_KEY, "year", value.alias("value"), origin.alias("origin"))
    )


def trend_lines(panel: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute the least-squares slope (change per year) of each series with at least ``min_years`` observations."""
    return (
        unpivot_years(largest_values(panel))
        .dropna(subset="value")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.avg("value").alias("mean_value"),
            zero_if_negligible(F.regr_slope("value", "year")).alias("slope"),
        )
        .where(F.col("year_count") >= min_years)
    )
