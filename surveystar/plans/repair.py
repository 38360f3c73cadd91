"""Repair a published star schema without its source data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import strip_trailing_qualifiers
from surveystar.functions.values import none_null
from surveystar.operators.concurrency import run_concurrently
from surveystar.operators.lookup import lookup_join
from surveystar.operators.star import StarSchema
from surveystar.plans.lifecycle import TRANSFORM, Report, running
from surveystar.plans.run import with_mart
from surveystar.plans.transform import read_star, write_dimensions
from surveystar.schema import (
    FACTS,
    INDICATORS,
    ORPHANED_FACTS,
    RESPONSE_TYPES,
    Dimension,
)
from surveystar.sources.warehouse import Warehouse


def repair(warehouse: Warehouse) -> Report:
    """Republish the star schema and its mart without duplicate members, orphaned facts or unused members.

    Names are trimmed, and trailing qualifiers are stripped from indicators. Members are then
    deduplicated, keeping the lowest id. Facts that reference a missing member are moved unchanged to
    :data:`ORPHANED_FACTS`, alongside any already there. The repair is idempotent.
    """
    with with_mart(warehouse) as draft, running(TRANSFORM, draft) as report:
        star = read_star(warehouse)
        cleaned = StarSchema(
            star.facts,
            {
                dimension: _clean_members(df, dimension)
                for dimension, df in star.members.items()
            },
        )
        orphans = _find_orphaned_facts(star)
        if warehouse.exists(ORPHANED_FACTS):
            orphans = warehouse.read(ORPHANED_FACTS).unionByName(
                orphans, allowMissingColumns=True
            )
        report["facts"], report["orphans"] = run_concurrently(
            draft.spark,
            lambda: draft.overwrite(
                FACTS, cleaned.facts_by_name(*cleaned.members, how="inner")
            ),
            lambda: draft.overwrite(ORPHANED_FACTS, orphans),
        )

        valid_facts = draft.snapshot(FACTS)
        referenced_members = {
            dimension: df.join(
                valid_facts.select(dimension.id_column).distinct(),
                dimension.id_column,
                "left_semi",
            )
            for dimension, df in cleaned.members.items()
        }
        write_dimensions(draft, referenced_members)
    return report


def _clean_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    if dimension == INDICATORS:
        return members.withColumn(
            "indicator_name", strip_trailing_qualifiers(F.trim("indicator_name"))
        )
    if dimension == RESPONSE_TYPES:
        return members.withColumn("response_type_name", F.trim("response_type_name"))
    return members


def _find_orphaned_facts(star: StarSchema) -> DataFrame:
    df = star.facts
    flag_cols = [f"in_{dimension.name}" for dimension in star.members]
    for flag_col, (dimension, members) in zip(flag_cols, star.members.items()):
        member_ids = members.select(dimension.id_column, F.lit(True).alias(flag_col))
        df = lookup_join(df, member_ids, [dimension.id_column], keys_from=star.facts)
    return df.where(~none_null(flag_cols)).drop(*flag_cols)
