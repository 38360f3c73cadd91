"""Named analysis queries. Each takes a SparkSession and the directory of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveystar.analysis import change, headlines, history, regions
from surveystar.sources.dataset import read_table


def demographic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender, age, income, rural, employment and education gaps for each country and series."""
    return change.subgroup_gaps(read_table(spark, data_dir, "panel_rows"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's three largest increases and three largest decreases between the survey years."""
    return change.largest_changes(read_table(spark, data_dir, "panel_rows"))


def country_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries on each series in both years and report the change in rank."""
    return change.rankings(read_table(spark, data_dir, "panel_rows"))


def regional_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each series by region, by income group and worldwide, weighted by adult population."""
    countries = read_table(spark, data_dir, "countries")
    return regions.weighted_means(read_table(spark, data_dir, "panel_rows"), countries)


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the most widely reported series through the territory hierarchy."""
    countries = read_table(spark, data_dir, "countries")
    return regions.roll_up_territories(
        read_table(spark, data_dir, "panel_rows"), countries
    )


def composite_country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equally weighted index of the headline series for each country and year."""
    return headlines.composite_index(read_table(spark, data_dir, "panel_rows"))


def headline_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-country correlation of every series with each headline series."""
    return headlines.correlations(read_table(spark, data_dir, "panel_rows"))


def interpolate_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build annual series by interpolating between irregular surveys and forward-filling after the last one."""
    return history.fill_missing_years(read_table(spark, data_dir, "panel_history"))


def series_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend (change per year) for each country and series."""
    return history.trend_lines(read_table(spark, data_dir, "panel_history"))
