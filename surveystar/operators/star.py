"""The star schema model, and the transformation of a staged panel into a fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import DEFAULT_RULES, UNIT, Rule, label_attributes
from surveystar.functions.values import is_reported
from surveystar.operators.cleaning import drop_empty_rows
from surveystar.operators.concurrency import map_concurrently
from surveystar.operators.dimensions import canonical_ids
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join, precompute_sizes
from surveystar.operators.numbering import with_row_numbers, with_order_key
from surveystar.operators.reshape import unpivot_years
from surveystar.schema import COUNTRIES, DIMENSIONS, LABEL_DIMENSIONS, TIME, Dimension

Members = Mapping[Dimension, DataFrame]

MEASURES = ("value", UNIT.name)


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimension tables."""

    facts: DataFrame
    members: Members

    def where(self, condition: Column) -> StarSchema:
        """Return a star schema with the facts filtered by ``condition``."""
        return StarSchema(self.facts.where(condition), self.members)

    def facts_with(self, *dimensions: Dimension, how: str = "left") -> DataFrame:
        """Join the facts to ``dimensions``, leaving attributes null where an id has no matching member.

        With ``how="inner"``, these orphaned facts are dropped instead.
        """
        precompute_sizes(*(self.members[dimension] for dimension in dimensions))
        df = self.facts
        for dimension in dimensions:
            df = lookup_join(
                df,
                self.members[dimension],
                [dimension.id_column],
                how,
                keys_from=self.facts,
            )
        return df

    def facts_by_name(self, *dimensions: Dimension, how: str = "left") -> DataFrame:
        """Return the facts with canonical ids for ``dimensions``, or null where the member is missing.

        Members with equal attributes share a canonical id, so facts can be grouped without joining in the strings.
        Members with all-null attributes therefore count as missing, except with ``how="inner"``, which drops orphans.
        """

        def build_id_mapping(dimension: Dimension) -> DataFrame:
            members = self.members[dimension]
            valid_members = (
                members
                if how == "inner"
                else members.dropna("all", subset=dimension.attributes)
            )
            return canonical_ids(valid_members, dimension)

        id_mappings = map_concurrently(
            self.facts.sparkSession, dimensions, build_id_mapping
        )
        df = self.facts
        for dimension in dimensions:
            df = lookup_join(
                df,
                id_mappings[dimension],
                [dimension.id_column],
                how,
                keys_from=self.facts,
            )
            df = df.withColumn(dimension.id_column, F.col("canonical_id")).drop(
                "canonical_id"
            )
        return df

    def flatten(self) -> DataFrame:
        """Denormalize the star schema by joining the facts to all dimensions."""
        return self.facts_with(*dimensions_in_join_order(self.members))


@dataclass(frozen=True)
class ParsedPanel:
    """A panel's ``rows`` and its distinct ``labels`` with their parsed attributes.

    Parsing a label costs several times as much as looking it up, and labels repeat heavily, so each
    distinct label is parsed once and the results are attached to the rows in a single join.
    """

    rows: DataFrame
    labels: DataFrame
    drop_missing: bool = False

    @classmethod
    def of(
        cls,
        panel: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        *,
        drop_missing: bool = False,
    ) -> ParsedPanel:
        """Parse the labels of ``panel``. With ``drop_missing``, null and NaN values are excluded."""
        df = drop_empty_rows(panel) if drop_missing else panel
        return cls(df, materialize(parse_distinct_labels(df, rules)), drop_missing)

    @property
    def dimensions(self) -> list[Dimension]:
        """The dimensions of this panel's star schema. Countries are included only if ``country_name`` is present."""
        return [
            dim
            for dim in DIMENSIONS
            if dim != COUNTRIES or "country_name" in self.rows.columns
        ]

    def members_named(self, dimension: Dimension) -> DataFrame:
        """Return source rows with the attributes of every ``dimension`` member that the panel references."""
        if dimension == TIME:
            return self._by_year(self.rows)
        return self.rows if dimension == COUNTRIES else self.labels

    def resolve(self, members: Members) -> DataFrame:
        """Return one row per panel row and year, with its unit and an id for each dimension in ``members``.

        An id is null where the dimension has no matching member.
        """
        return self._join(self._label_ids(members), members)

    def facts(
        self, members: Members, *, stable_ids: bool = False, first_id: int = 1
    ) -> DataFrame:
        """Build fact rows from the output of :meth:`resolve`, with unique ids from ``first_id`` upwards.

        Stable ids are consecutive and ordered by label, time and value, which requires a sort.
        """
        columns = [
            *(dimension.id_column for dimension in dimensions_in_join_order(members)),
            *MEASURES,
        ]
        if not stable_ids:
            return self.resolve(members).select(
                (F.monotonically_increasing_id() + first_id).alias("fact_id"), *columns
            )

        # Sort the labels first so that the much larger fact table sorts on a numeric key instead of a long string.
        labels = with_order_key(
            self._label_ids(members), ["series_name"], "label_order"
        )
        df = self._join(labels, members).select("label_order", *columns)
        order_by = [
            name
            for name in ("label_order", TIME.id_column, "value", COUNTRIES.id_column)
            if name in df.columns
        ]
        return with_row_numbers(df, order_by, "fact_id", first_id).select(
            "fact_id", *columns
        )

    def _label_ids(self, members: Members) -> DataFrame:
        precompute_sizes(*(members[dimension] for dimension in LABEL_DIMENSIONS))
        labels = self.labels
        for dimension in LABEL_DIMENSIONS:
            labels = lookup_join(
                labels,
                members[dimension],
                dimension.attributes,
                nulls_match=True,
                keys_from=self.labels,
            )
        return labels.select(
            "series_name", *(dim.id_column for dim in LABEL_DIMENSIONS), UNIT.name
        )

    def _join(self, label_ids: DataFrame, members: Members) -> DataFrame:
        """Look up dimension ids, joining labels and countries before the unpivot multiplies the row count."""
        df = lookup_join(
            self.rows, materialize(label_ids), ["series_name"], nulls_match=True
        )
        if COUNTRIES in members:
            df = lookup_join(
                df, members[COUNTRIES], COUNTRIES.attributes, keys_from=self.rows
            )
        return lookup_join(
            self._by_year(df),
            members[TIME],
            TIME.attributes,
            keys_from=self.members_named(TIME),
        )

    def _by_year(self, df: DataFrame) -> DataFrame:
        unpivoted = unpivot_years(df)
        return unpivoted.where(is_reported("value")) if self.drop_missing else unpivoted


def parse_distinct_labels(
    df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Parse each distinct ``series_name`` into its attributes."""
    return (
        df.select("series_name").distinct().withColumns(label_attributes(rules=rules))
    )


def dimensions_in_join_order(members: Members) -> list[Dimension]:
    """Return the dimensions of ``members`` in fact table column order, which is also the join order."""
    return [dimension for dimension in DIMENSIONS if dimension in members]


def referenced_dimensions(facts: DataFrame) -> list[Dimension]:
    """Return the dimensions that have a foreign key column in ``facts``."""
    return [
        dimension for dimension in DIMENSIONS if dimension.id_column in facts.columns
    ]
