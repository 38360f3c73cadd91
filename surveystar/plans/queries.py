"""Named queries that run a batch job and return its output.

Each takes a SparkSession and the input data directory, and uses a temporary warehouse under
``spark.checkpoint.dir``. To keep the tables, call the jobs with your own warehouse.
"""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.functions.labels import NORMALISED_RULES
from surveystar.operators.dimensions import next_surrogate_id
from surveystar.operators.lineage import materialize
from surveystar.operators.star import ParsedPanel, parse_distinct_labels
from surveystar.plans.incremental import (
    extend_dimension,
    replace_year,
    resolve_dimension_ids,
)
from surveystar.plans.repair import repair
from surveystar.schema import INDICATORS, MART, STAGING
from surveystar.sources.dataset import read_published_star, read_table, table_path
from surveystar.sources.warehouse import FileWarehouse
from surveystar.storage import scratch_path


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately and test recovery on restart."""


def lookup_published_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged value's ids in the published dimensions. Unmatched ids are null."""
    published = read_published_star(spark, data_dir).members
    return resolve_dimension_ids(read_table(spark, data_dir, "staged_rows"), published)


def extend_indicator_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new indicators from the staged rows to a copy of the published dimension, and return the result."""
    warehouse = FileWarehouse.in_scratch(spark)
    warehouse.overwrite(INDICATORS.table, read_table(spark, data_dir, "wh_indicators"))
    labels = parse_distinct_labels(
        read_table(spark, data_dir, "staged_rows").dropna(subset="series_name")
    )
    first_new_id = next_surrogate_id(warehouse.read(INDICATORS.table), "indicator_id")
    extend_dimension(warehouse, INDICATORS, labels)
    return warehouse.read(INDICATORS.table).withColumn(
        "is_new", F.col("indicator_id") >= first_new_id
    )


def _simulate_failure() -> None:
    raise _SimulatedFailure
