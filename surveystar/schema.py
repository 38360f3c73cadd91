"""The data model: wide panels, star schema dimensions and warehouse tables.

A *panel* has one row per country and series label and one ``yNNNN`` column per survey year.
Export files use the *headers* ``Country Name``, ``Series Name`` and ``NNNN`` for the same
columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

DEFAULT_YEARS = (2017, 2022)

SERIES_KEY = ("country_name", "series_name")

_KEY_COLUMN_HEADERS = {"country_name": "Country Name", "series_name": "Series Name"}
_YEAR_COLUMN = re.compile(r"y([0-9]{4})")
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def year_column(year: int) -> str:
    """Return the name of the panel column that holds the values for ``year``."""
    return f"y{year:04d}"


def panel_years(panel: DataFrame) -> list[int]:
    """Return the years for which ``panel`` has a column, in ascending order."""
    return sorted(
        int(match[1]) for match in map(_YEAR_COLUMN.fullmatch, panel.columns) if match
    )


def year_columns(panel: DataFrame) -> list[str]:
    """Return the year column names of ``panel``, in ascending order."""
    return [year_column(year) for year in panel_years(panel)]


def last_two_years(panel: DataFrame) -> tuple[int, int]:
    """Return the two most recent years of ``panel``, which reports compare to measure change."""
    years = panel_years(panel)
    if len(years) < 2:
        raise ValueError(
            f"two year columns are needed to measure change, found {years}"
        )
    return years[-2], years[-1]


def panel_schema(years: Sequence[int] = DEFAULT_YEARS) -> StructType:
    """Return the declared schema of a raw panel, in the column order of a CSV export."""
    key_fields = [StructField(name, StringType()) for name in SERIES_KEY]
    value_fields = [StructField(year_column(year), DoubleType()) for year in years]
    return StructType(key_fields + value_fields)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def column_to_header(column: str) -> str:
    """Convert a panel column name to its export header. Other names are returned unchanged."""
    return (
        column[1:]
        if _YEAR_COLUMN.fullmatch(column)
        else _KEY_COLUMN_HEADERS.get(column, column)
    )


def header_to_column(header: str) -> str:
    """Convert an export header to its panel column name. Inverse of :func:`column_to_header`."""
    if _YEAR_COLUMN.fullmatch(f"y{header}"):
        return f"y{header}"
    return next(
        (name for name, text in _KEY_COLUMN_HEADERS.items() if text == header), header
    )


@dataclass(frozen=True)
class Table:
    """A warehouse table. A ``namespace`` of ``None`` refers to the warehouse's default namespace."""

    namespace: str | None
    name: str
    partitioned_by: str | None = None

    def __post_init__(self) -> None:
        # Names are used in paths and SQL, so only plain identifiers are allowed.
        for part in (self.namespace, self.name, self.partitioned_by):
            if part is not None and not _IDENTIFIER.fullmatch(part):
                raise ValueError(f"{part!r} is not a plain identifier")

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}" if self.namespace else self.name

    def renamed(self, full_name: str) -> Table:
        """Return a copy named ``full_name``: either ``namespace.name``, or ``name`` for the default namespace."""
        namespace, _, name = full_name.rpartition(".")
        return Table(namespace or None, name, self.partitioned_by)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension. ``attributes`` form the natural key and facts reference ``id_column``."""

    name: str
    id_column: str
    attributes: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        return Table("dim", self.name)


TIME = Dimension("time", "time_id", ("year",), required=("year",))
INDICATORS = Dimension(
    "indicators", "indicator_id", ("indicator_name",), required=("indicator_name",)
)
RESPONSE_TYPES = Dimension("response_type", "response_type_id", ("response_type_name",))
DEMOGRAPHICS = Dimension(
    "demographics",
    "demographic_id",
    (
        "age_category",
        "gender",
        "income_level",
        "geography",
        "employment_status",
        "education_level",
    ),
    required=("age_category",),
)
COUNTRIES = Dimension(
    "countries", "country_id", ("country_name",), required=("country_name",)
)

# The dimensions whose attributes are parsed from the series label.
LABEL_DIMENSIONS = (INDICATORS, RESPONSE_TYPES, DEMOGRAPHICS)

# All dimensions in join order. Those that grow with the data are joined first, while rows are still narrow.
DIMENSIONS = (COUNTRIES, *LABEL_DIMENSIONS, TIME)

STAGING = Table("stg", "panel")
STAGING_REJECTS = Table("stg", "panel_rejects")
REJECTED_FILES = Table("stg", "refused_files")
FACTS = Table("fact", "indicator_values", partitioned_by="time_id")
FACT_REJECTS = Table("fact", "rejects")
ORPHANED_FACTS = Table("fact", "orphans")
MART = Table(None, "indicator_mart")
