"""Named model queries. Each takes a SparkSession and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveystar.models import clustering, effects, linear, peers, projection, themes
from surveystar.sources.dataset import read_table


def principal_country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score countries by the first principal component of the headline series."""
    return linear.principal_index(read_table(spark, data_dir, "panel_rows"))


def complete_headline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each of a country's headline series, reported or missing, from its other headline series."""
    return linear.complete_headlines(read_table(spark, data_dir, "panel_rows"))


def classify_income_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's income group and return it alongside the one in the countries table."""
    countries = read_table(spark, data_dir, "countries")
    return linear.predict_income_groups(
        read_table(spark, data_dir, "panel_rows"), countries
    )


def cluster_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into five clusters by their headline values."""
    return clustering.cluster_profiles(read_table(spark, data_dir, "panel_rows"))


def approx_peer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbours by headline values."""
    return peers.nearest_peers(read_table(spark, data_dir, "panel_rows"))


def country_series_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's level, controlling for which series it reports."""
    return effects.adjusted_levels(read_table(spark, data_dir, "panel_rows"))


def impute_missing_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 2022 value of every percentage series that has a 2017 value."""
    return projection.estimate_later_year(read_table(spark, data_dir, "panel_rows"))


def forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every percentage series one year ahead, with a backtest on the latest year."""
    return projection.forecast(read_table(spark, data_dir, "panel_history"))


def group_indicators_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign published indicators to themes learned from all indicator names."""
    return themes.indicator_themes(read_table(spark, data_dir, "wh_indicators"))
