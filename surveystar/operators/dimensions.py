"""Build dimension tables with surrogate ids, and find members missing from an existing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import fits_broadcast, lookup_join
from surveystar.operators.numbering import with_row_numbers
from surveystar.schema import TIME, Dimension


def build_dimension(
    df: DataFrame, dimension: Dimension, *, stable_ids: bool = True
) -> DataFrame:
    """Build a dimension table with one member per distinct combination of its attributes in ``df``.

    Stable ids are sequential from 1, ordered by the attributes with nulls first. ``stable_ids=False``
    avoids a sort, but the ids are sparse and differ between runs, so facts must look them up in the
    written dimension. The time dimension uses the year as its id.
    """
    members = df.select(*dimension.attributes).distinct()
    if dimension == TIME:
        members = members.withColumn(TIME.id_column, F.col("year"))
    elif stable_ids:
        members = with_row_numbers(members, dimension.attributes, dimension.id_column)
    else:
        members = members.withColumn(
            dimension.id_column, F.monotonically_increasing_id()
        )
    return members.select(dimension.id_column, *dimension.attributes)


def find_new_members(
    df: DataFrame, dimension: Dimension, existing: DataFrame
) -> DataFrame:
    """Return the distinct attribute combinations in ``df`` that aren't in ``existing``, using null-safe equality."""
    known_members = prefilter_members(df, dimension, existing)
    return (
        df.select(*dimension.attributes)
        .distinct()
        .subtract(known_members.select(*dimension.attributes))
    )


def prefilter_members(
    df: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Filter ``members`` to those referenced by ``df``, to avoid shuffling the rest.

    Return all members for the time dimension, or if the batch is too large to broadcast.
    """
    natural_keys = df.select(*dimension.attributes)
    if dimension == TIME or not fits_broadcast(natural_keys):
        return members
    join_conditions = [
        F.col(f"member.{name}").eqNullSafe(F.col(f"named.{name}"))
        for name in dimension.attributes
    ]
    return members.alias("member").join(
        F.broadcast(natural_keys.alias("named")), join_conditions, "left_semi"
    )


def assign_surrogate_ids(
    members: DataFrame, dimension: Dimension, existing_ids: DataFrame
) -> DataFrame:
    """Assign sequential ids to new ``members`` in attribute order, starting after the largest of ``existing_ids``.

    The time dimension uses years as ids, unless one of them collides with an existing id.
    """
    if dimension == TIME and members.intersect(existing_ids.distinct()).isEmpty():
        return build_dimension(members, TIME)
    first_id = next_surrogate_id(existing_ids, dimension.id_column)
    numbered = with_row_numbers(
        members, dimension.attributes, dimension.id_column, first_id
    )
    return numbered.select(dimension.id_column, *dimension.attributes)


def next_surrogate_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id in ``df`` plus one, or 1 if there are no ids."""
    max_id = df.agg(F.max(id_column)).first()[0]
    return 1 if max_id is None else max_id + 1


def deduplicate_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate members by their attributes, keeping the smallest id.

    A dimension from another load may contain duplicate members, which would duplicate the rows
    joined to them.
    """
    min_id = F.min(dimension.id_column).alias(dimension.id_column)
    return members.groupBy(*dimension.attributes).agg(min_id)


def canonical_ids(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each member's id to its ``canonical_id``, the smallest id among members with the same attributes."""
    canonical = deduplicate_members(members, dimension).withColumnRenamed(
        dimension.id_column, "canonical_id"
    )
    matched = lookup_join(members, canonical, dimension.attributes, nulls_match=True)
    return materialize(matched.select(dimension.id_column, "canonical_id"))
