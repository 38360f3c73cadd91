"""Test physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest

from surveystar.catalog import get_all_queries
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join
from surveystar.sources.dataset import read_table
from surveystar.sources.lines import parse_lines
from tests.helpers import executed_plan, written_plans

QUERIES = get_all_queries()

FORBIDDEN_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ExistingRDD"
)


def find_shuffles(plan):
    return re.findall(r"(?<!\w)Exchange (\w+)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "trim_bottom_rows",
        "ordered_stage",
        "lookup_published_dimensions",
        "label_grain_collisions",
        "robust_value_outliers",
        "mart_top_indicators",
        "mart_demographic_cube",
        "headline_correlations",
        "stream_latest_values",
        "stream_revision_sessions",
    ],
)
def test_large_tables_avoid_single_partition_broadcast_and_cross_join(
    spark, skewed_dir, at_scale, monkeypatch, name
):
    with written_plans(monkeypatch) as plans:
        plans.append(executed_plan(QUERIES[name](spark, skewed_dir)))
    matches = re.findall(
        f"{FORBIDDEN_OPERATORS}|SinglePartition|BroadcastExchange", "".join(plans)
    )
    # Spark exposes each micro-batch as an RDD, so streaming plans are expected to contain ExistingRDD.
    assert matches == (["ExistingRDD"] if name.startswith("stream_") else [])


@pytest.mark.parametrize("name", ["mart_indicator_summary", "mart_top_indicators"])
def test_mart_does_not_materialize_facts_or_shuffle_by_indicator_name(
    spark, awkward_dir, monkeypatch, name
):
    with written_plans(monkeypatch) as plans:
        plan = executed_plan(QUERIES[name](spark, awkward_dir))
    assert "value#" not in "".join(plans) and not re.search(
        r"hashpartitioning\([^)]*indicator_name", plan
    )


def test_large_compressible_dimension_is_not_broadcast(spark):
    dimension_df = materialize(
        spark.range(70_000).selectExpr("id", "repeat('x', 2000) || id AS name")
    )
    assert "BroadcastExchange" not in executed_plan(
        lookup_join(spark.range(9), dimension_df, ["id"])
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("unpivot_year_columns", 0),
        ("trim_bottom_rows", 0),
        ("unpivot_csv_by_header", 0),
        ("parse_series_labels", 1),
        ("demographic_gaps", 1),
        ("series_trend_lines", 1),
        ("forecast_next_year", 1),
        ("revision_vintages", 1),
        ("mart_indicator_summary", 1),
        ("country_rankings", 1),
        ("robust_value_outliers", 1),
        ("series_coverage", 1),
        ("top_movers", 1),
        ("conflicting_series_rows", 1),
        ("regional_weighted_means", 1),
        ("headline_correlations", 1),
        ("revision_validity_history", 1),
    ],
)
def test_query_has_expected_shuffle_count(spark, awkward_dir, name, count):
    assert len(find_shuffles(executed_plan(QUERIES[name](spark, awkward_dir)))) == count


def test_labels_are_parsed_after_column_pruning_and_deduplication(spark, awkward_dir):
    plan = executed_plan(QUERIES["parse_series_labels"](spark, awkward_dir))
    assert "ReadSchema: struct<series_name:string>" in plan
    assert "regexp_extract" not in plan.partition("Exchange")[2]


def test_value_filters_are_pushed_down(spark, awkward_dir):
    plan = executed_plan(QUERIES["mart_response_shares"](spark, awkward_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(value,0.0\)", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(QUERIES["mart_top_indicators"](spark, awkward_dir)),
    )


def test_filtering_parsed_lines_does_not_reparse(spark, awkward_dir):
    filtered_df = parse_lines(read_table(spark, awkward_dir, "export_lines")).where(
        "y2017 > 0 AND series_name IS NOT NULL"
    )
    plan = executed_plan(filtered_df)
    assert plan.count("from_csv(") == plan.count("from_json(") == 1
