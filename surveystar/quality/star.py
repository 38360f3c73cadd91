"""Star schema checks: required columns before publishing and referential integrity afterwards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import label_attributes
from surveystar.functions.values import none_null
from surveystar.operators.reshape import unpivot_years
from surveystar.operators.star import StarSchema
from surveystar.schema import LABEL_DIMENSIONS, SERIES_KEY, TIME, Dimension


def check_required_columns(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Count nulls in each required column of the raw panel and of the facts that ``staged`` would produce.

    Dimensions are built from the same rows as the facts, so a foreign key is null only when the
    dimension rejects the member for a null in a required attribute. The check therefore needs no join.
    """
    facts = unpivot_years(staged.withColumns(label_attributes()))
    dependencies = {
        dimension.id_column: dimension.required
        for dimension in (*LABEL_DIMENSIONS, TIME)
    }
    raw_counts = _null_counts(raw, "raw", {name: [name] for name in SERIES_KEY})
    return raw_counts.unionByName(_null_counts(facts, "fact", dependencies))


def _null_counts(
    df: DataFrame, layer: str, dependencies: dict[str, Sequence[str]]
) -> DataFrame:
    """Return one row per key of ``dependencies``, counting the rows where any of its source columns is null."""

    def build_null_check(name: str) -> Column:
        null_count = F.count_if(~none_null(dependencies[name]))
        return F.struct(
            F.lit(layer).alias("layer_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            null_count.alias("null_count"),
            (null_count == 0).alias("passed"),
        )

    return df.agg(F.array(*map(build_null_check, dependencies)).alias("checks")).select(
        F.inline("checks")
    )


def integrity_report(star: StarSchema) -> DataFrame:
    """Count orphaned facts, orphaned foreign keys and unreferenced members per dimension."""
    return reduce(
        DataFrame.unionByName,
        (_check_referential_integrity(star, dimension) for dimension in star.members),
    )


def _check_referential_integrity(star: StarSchema, dimension: Dimension) -> DataFrame:
    facts = star.facts.select(
        dimension.id_column, F.lit(1).alias("facts"), F.lit(0).alias("members")
    )
    members = star.members[dimension].select(dimension.id_column, F.lit(0), F.lit(1))
    # Union and count by ID instead of joining, so hot keys are partially aggregated before the shuffle.
    counts_by_id = (
        facts.union(members)
        .groupBy(dimension.id_column)
        .agg(F.sum("facts").alias("facts"), F.sum("members").alias("members"))
    )
    is_orphaned = F.col("members") == 0
    return counts_by_id.agg(
        F.lit(dimension.name).alias("dimension_name"),
        F.zeroifnull(F.sum("facts")).alias("fact_count"),
        F.zeroifnull(F.sum("members")).alias("member_count"),
        F.zeroifnull(F.sum(F.when(is_orphaned, F.col("facts")))).alias("orphan_facts"),
        F.count_if(is_orphaned).alias("orphan_ids"),
        F.count_if(F.col("facts") == 0).alias("unused_members"),
    )
