"""Validate the panel's country names against the country register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.operators.cleaning import drop_empty_rows
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join


def find_unregistered_countries(panel: DataFrame, register: DataFrame) -> DataFrame:
    """Return each country name that has values but isn't in the register, with its ``row_count``.

    Names are matched exactly everywhere else, so these rows are missing from all regional aggregates.
    ``listed_name`` is the register entry that differs only in case and whitespace, if there is
    exactly one.
    """
    non_empty = drop_empty_rows(panel).dropna(subset="country_name")
    name_counts = (
        non_empty.groupBy("country_name")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", _normalized_country_name())
    )
    name_lookup = register.groupBy(_normalized_country_name().alias("plain")).agg(
        F.when(F.count("*") == 1, F.min("country_name")).alias("listed_name")
    )
    unmatched = materialize(name_counts.join(register, "country_name", "left_anti"))
    return lookup_join(unmatched, name_lookup, ["plain"]).drop("plain")


def _normalized_country_name() -> Column:
    return F.lower(F.trim(F.regexp_replace("country_name", r"[\s\xA0]+", " ")))
