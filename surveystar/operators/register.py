"""Lookups against the register, the reference table of countries and territories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from surveystar.operators.lookup import lookup_join

# Default value for countries with no region or income group in the register.
UNKNOWN = "unknown"


def with_region(df: DataFrame, register: DataFrame) -> DataFrame:
    """Add the ``region_name`` of each row's country."""
    regions = register.select("country_name", "region_name")
    return lookup_join(df, regions, ["country_name"]).fillna({"region_name": UNKNOWN})
