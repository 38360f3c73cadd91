"""Incremental loads into a published star schema. Ids never change once assigned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import DEFAULT_RULES, Rule
from surveystar.operators.cleaning import split_incomplete
from surveystar.operators.concurrency import map_concurrently, run_concurrently
from surveystar.operators.dimensions import (
    build_dimension,
    prefilter_members,
    next_surrogate_id,
    deduplicate_members,
    find_new_members,
    assign_surrogate_ids,
)
from surveystar.operators.lineage import materialize_with_metrics
from surveystar.operators.star import (
    Members,
    ParsedPanel,
    referenced_dimensions,
    dimensions_in_join_order,
)
from surveystar.plans.lifecycle import TRANSFORM, Report, running
from surveystar.plans.transform import StarOptions, require_ids
from surveystar.schema import (
    COUNTRIES,
    FACT_REJECTS,
    FACTS,
    SERIES_KEY,
    TIME,
    Dimension,
    year_column,
)
from surveystar.sources.partitions import get_partition_values
from surveystar.sources.warehouse import Warehouse


def resolve_dimension_ids(
    staged: DataFrame, published: Members, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Look up each staged value's ids in the ``published`` dimensions. Unmatched ids are null."""
    members = {
        dimension: deduplicate_members(df, dimension)
        for dimension, df in published.items()
    }
    id_cols = [dimension.id_column for dimension in dimensions_in_join_order(members)]
    return (
        ParsedPanel.of(staged, rules)
        .resolve(members)
        .select("series_name", "year", "value", *id_cols)
    )


def extend_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    source: DataFrame,
    facts: DataFrame | None = None,
) -> None:
    """Append members from ``source`` that are not yet in the stored dimension. This is idempotent.

    New ids start after the maximum id in both the dimension and ``facts``, so that an orphaned fact
    can't end up referencing a new member.
    """
    existing = warehouse.snapshot(dimension.table)
    new_members, metrics = materialize_with_metrics(
        find_new_members(source, dimension, existing), members=F.count("*")
    )
    if not metrics["members"]:
        return
    used_ids = existing.select(dimension.id_column)
    if facts is not None:
        used_ids = used_ids.union(facts.select(dimension.id_column))
    warehouse.append(
        dimension.table, assign_surrogate_ids(new_members, dimension, used_ids)
    )


def extend_dimensions(
    warehouse: Warehouse, panel: ParsedPanel, facts: DataFrame | None = None
) -> Members:
    """Store the dimension members referenced by ``panel``, and return them deduplicated for lookups.

    A missing dimension table is created, unless ``facts`` is given, in which case it is an error.
    """

    def extend_or_create(dimension: Dimension) -> DataFrame:
        source = panel.members_named(dimension)
        if warehouse.exists(dimension.table):
            extend_dimension(warehouse, dimension, source, facts)
        elif facts is None:
            warehouse.overwrite(
                dimension.table, build_dimension(source, dimension, stable_ids=False)
            )
        else:
            raise FileNotFoundError(
                f"the stored facts name {dimension.table}, which is missing"
            )
        return deduplicate_members(
            prefilter_members(source, dimension, warehouse.snapshot(dimension.table)),
            dimension,
        )

    return map_concurrently(warehouse.spark, panel.dimensions, extend_or_create)


def replace_year(
    warehouse: Warehouse,
    staged: DataFrame,
    year: int,
    options: StarOptions = StarOptions(),
) -> Report:
    """Replace the stored facts for ``year`` with that year's column from ``staged``.

    New dimension members are written before any fact references them, and only that year's
    partition of the fact table is overwritten. New fact ids are greater than all existing ones, starting
    from the reported ``first_fact_id``. The mart becomes stale, so its completion marker is cleared.

    ``options`` should match those used to build the star schema. An interrupted load is safe to rerun.
    """
    with running(TRANSFORM, warehouse) as report:
        facts = warehouse.read(FACTS)
        key_cols = (
            SERIES_KEY if COUNTRIES in referenced_dimensions(facts) else ["series_name"]
        )
        accepted, rejected = split_incomplete(staged, key_cols)
        year_df = accepted.select(*key_cols, year_column(year))
        panel, first_id, rows_rejected = run_concurrently(
            warehouse.spark,
            lambda: ParsedPanel.of(
                year_df, options.rules, drop_missing=options.drop_missing
            ),
            lambda: next_surrogate_id(facts, "fact_id"),
            lambda: warehouse.overwrite(FACT_REJECTS, rejected),
        )
        members = extend_dimensions(warehouse, panel, facts)
        new_facts = panel.facts(
            members, stable_ids=options.stable_ids, first_id=first_id
        )
        warehouse.replace_partitions(FACTS, require_ids(new_facts))

        # New facts overwrite the year's lowest time id. An externally built dimension may have several ids per year.
        time_ids = sorted(
            get_partition_values(
                FACTS, warehouse.read(TIME.table).where(F.col("year") == year)
            )
        )
        for time_id in time_ids if panel.labels.isEmpty() else time_ids[1:]:
            warehouse.clear_partition(FACTS, time_id)
        report.update(year=year, first_fact_id=first_id, rows_rejected=rows_rejected)
    return report
