"""Data quality checks that validate series labels against the parsing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import (
    DEMOGRAPHIC_RULES,
    INDICATOR,
    QUALIFIER_PHRASES,
    RESPONSE,
    UNIT,
    label_attributes,
)
from surveystar.functions.values import all_of, any_of
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join
from surveystar.operators.star import parse_distinct_labels
from surveystar.schema import LABEL_DIMENSIONS


def label_counts(panel: DataFrame) -> DataFrame:
    """Return each distinct non-null label with its ``row_count``."""
    return (
        panel.dropna(subset="series_name")
        .groupBy("series_name")
        .agg(F.count("*").alias("row_count"))
    )


def find_grain_collisions(panel: DataFrame) -> DataFrame:
    """Find distinct labels that parse to the same dimension members and so collide at the fact table's grain."""
    grain = [name for dimension in LABEL_DIMENSIONS for name in dimension.attributes]
    labels = materialize(parse_distinct_labels(panel.dropna(subset="series_name")))
    collisions = (
        labels.groupBy(*grain)
        .agg(
            F.min("series_name").alias("first_label"),
            F.count("*").alias("label_count"),
            F.count_distinct(UNIT.name).alias("unit_count"),
        )
        .where(F.col("label_count") > 1)
    )
    return lookup_join(
        labels, materialize(collisions), grain, "inner", nulls_match=True
    ).drop(*grain, UNIT.name)


def find_misparsed_labels(panel: DataFrame) -> DataFrame:
    """Return one row per label and parsing issue, with the number of affected rows."""
    label = F.col("series_name")
    unit = F.col(UNIT.name)
    checks = {
        "no_indicator": F.trim(INDICATOR.name) == "",
        "blank_response": F.trim(RESPONSE.name) == "",
        "no_unit": unit == "",
        "colon_in_unit": unit.contains(":"),
        "qualifier_in_unit": any_of(map(unit.contains, QUALIFIER_PHRASES)),
        "both_sides": any_of(
            all_of(map(label.contains, rule.phrases)) for rule in DEMOGRAPHIC_RULES
        ),
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    parsed = label_counts(panel).withColumns(
        label_attributes(rules=(INDICATOR, RESPONSE, UNIT))
    )
    return parsed.select("series_name", finding.alias("finding"), "row_count").dropna(
        subset="finding"
    )


def find_unrecognised_qualifiers(panel: DataFrame) -> DataFrame:
    """Find comma-separated qualifiers between the question and the unit that match no demographic rule."""
    known_qualifiers = sorted(
        {token.strip() for phrase in QUALIFIER_PHRASES for token in phrase.split(",")}
        | {""}
    )
    qualifier_text = F.regexp_extract("series_name", r"^[^,(]*+,([^(]*+)", 1)
    qualifiers = F.array_distinct(
        F.transform(F.split(qualifier_text, ","), lambda token: F.trim(token))
    )
    return (
        label_counts(panel)
        .withColumn("qualifier", F.explode(qualifiers))
        .where(~F.col("qualifier").isin(known_qualifiers))
        .groupBy("qualifier")
        .agg(
            F.count("*").alias("label_count"),
            F.sum("row_count").alias("row_count"),
            F.min("series_name").alias("first_label"),
        )
    )
