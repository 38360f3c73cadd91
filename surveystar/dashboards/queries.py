"""Named dashboard queries. Each takes a SparkSession and the directory of the published star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveystar.dashboards import sampling, slices, summaries
from surveystar.sources.dataset import read_published_star, read_table


def mart_indicator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median and range of values per indicator, response and year."""
    return summaries.indicator_summary(read_published_star(spark, data_dir))


def mart_top_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten indicators by lower median percentage for each demographic group and year."""
    return summaries.top_indicators(read_published_star(spark, data_dir))


def mart_pivot_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the facts to one column per year and add the growth factor from 2017 to 2022."""
    return summaries.pivot_by_year(
        read_published_star(spark, data_dir), years=(2007, 2012, 2017, 2022)
    )


def mart_response_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each response's share of its question's total, by demographic group and year."""
    return summaries.response_shares(read_published_star(spark, data_dir))


def mart_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate percentages by year, age, gender, income and geography, with all subtotals."""
    return slices.demographic_cube(read_published_star(spark, data_dir))


def mart_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each dashboard filter with their fact counts."""
    return slices.filter_values(read_published_star(spark, data_dir))


def mart_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of percentages per unit and year, including out-of-range values."""
    return slices.value_histogram(read_published_star(spark, data_dir))


def stratified_fact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample of the facts, stratified to cover every demographic group and year."""
    return sampling.stratified_sample(read_table(spark, data_dir, "wh_facts"))
