"""Test that task count, not task size, grows with the input, even when the session has few shuffle partitions."""

import pytest

from surveystar.catalog import get_all_queries
from surveystar.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    ROWS_PER_TASK_SETTING,
    HotKeys,
)
from surveystar.statements import load_statement
from tests.helpers import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    as_tuples,
    settings,
    stages_run,
    write_tables,
)

ROWS, ROWS_PER_TASK = 6_000, 250
SMALL_TASKS = {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK), MIN_HOT_ROWS_SETTING: "100"}
# At this threshold, hot key detection samples 10% of the rows, which keeps its own shuffle small.
SAMPLED_SMALL_TASKS = {**SMALL_TASKS, MIN_HOT_ROWS_SETTING: "1000"}

GROUPING_QUERIES = [
    "robust_value_outliers",
    "top_movers",
    "country_rankings",
    "headline_correlations",
    "conflicting_series_rows",
    "impute_missing_wave",
]


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write a synthetic panel of 75 countries and 79 labels, with a few duplicate series and unit errors."""
    rows = [
        (
            f"Land {n % 75}",
            f"Saves {n % 79} (%)",
            n % 97 * (1.0 if n % 500 else 100.0),
            float(n * n % 101),
        )
        for n in range(ROWS)
    ]
    return write_tables(tmp_path_factory.mktemp("even"), panel_rows=rows)


@pytest.mark.parametrize("name", GROUPING_QUERIES)
def test_grouping_task_count_scales_with_row_count(spark, even_dir, name):
    query = get_all_queries()[name]
    with settings(spark, SMALL_TASKS), stages_run(spark) as stages:
        rows = as_tuples(query(spark, even_dir))
    largest_shuffle_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert largest_shuffle_stage.numTasks() >= ROWS / ROWS_PER_TASK
    assert rows
    assert_same_rows(rows, query(spark, even_dir))


def test_detects_all_hot_keys_when_they_outnumber_partitions(spark):
    df = spark.range(13_000).selectExpr("if(id < 12000, id % 40, id) AS key")
    with settings(spark, SMALL_TASKS):
        hot_keys = HotKeys.find(df, ["key"])
    assert_same_rows(
        df.where(hot_keys.match(["key"])).distinct(), [(key,) for key in range(40)]
    )
    assert hot_keys.other_rows == 1_000


def synthetic_panel(output_dir, key_fn):
    """Write a panel in which ``key_fn(n)`` gives the country and label IDs of row ``n``."""
    rows = [
        (
            f"Land {country_id}",
            f"Saves {label_id} (%)",
            float(n % 97),
            float(n * n % 101),
        )
        for n, (country_id, label_id) in enumerate(map(key_fn, range(ROWS)))
    ]
    return write_tables(output_dir, panel_rows=rows)


def assert_large_shuffles_have_small_tasks(stages):
    large_stages = [stage for stage in stages if stage.shuffleReadRecords() >= ROWS / 3]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in large_stages)
        <= 2 * ROWS_PER_TASK
    )


def test_top_movers_limits_task_size_for_hot_country(spark, tmp_path):
    data_dir = synthetic_panel(tmp_path, lambda n: (0, n % 5_000))
    with settings(spark, SAMPLED_SMALL_TASKS), stages_run(spark) as stages:
        top_movers = get_all_queries()["top_movers"](spark, data_dir).toArrow()
    assert_large_shuffles_have_small_tasks(stages)
    assert_matches_sql(top_movers, data_dir, load_statement("analysis/top_movers"))


def test_hot_series_in_hot_country_is_preaggregated_before_shuffle(spark, tmp_path):
    data_dir = synthetic_panel(tmp_path, lambda n: (0, min(n, ROWS // 3)))
    with settings(spark, SAMPLED_SMALL_TASKS), stages_run(spark) as stages:
        top_movers = get_all_queries()["top_movers"](spark, data_dir).toArrow()
    assert max(stage.shuffleReadRecords() for stage in stages) < ROWS / 2
    assert_matches_sql(top_movers, data_dir, load_statement("analysis/top_movers"))


def test_ranking_limits_task_size_for_hot_labels(spark, tmp_path):
    data_dir = synthetic_panel(tmp_path, lambda n: (n % 2_999, n % 2))
    with settings(spark, SAMPLED_SMALL_TASKS), stages_run(spark) as stages:
        ranks = get_all_queries()["country_rankings"](spark, data_dir).toArrow()
    assert_large_shuffles_have_small_tasks(stages)
    assert_matches_sql(ranks, data_dir, load_statement("analysis/country_rankings"))


@pytest.mark.parametrize("labels", [2, 40])
def test_series_to_headline_join_limits_task_size(spark, tmp_path, labels):
    data_dir = synthetic_panel(tmp_path, lambda n: divmod(n, labels))
    with settings(
        spark, {**SAMPLED_SMALL_TASKS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        correlations_df = get_all_queries()["headline_correlations"](spark, data_dir)
        with stages_run(spark) as stages:
            correlations = correlations_df.toArrow()
    assert_large_shuffles_have_small_tasks(stages)
    assert_matches_sql(
        correlations, data_dir, load_statement("analysis/headline_correlations")
    )


def test_conflict_detection_limits_task_size_for_hot_series(spark, tmp_path):
    values = [*map(float, range(ROWS)), *[0.0, -0.0, NAN, None] * 800]
    data_dir = write_tables(
        tmp_path, panel_rows=[("Land", "Saves (%)", value, 1.0) for value in values]
    )
    with settings(spark, SAMPLED_SMALL_TASKS), stages_run(spark) as stages:
        conflicts = as_tuples(
            get_all_queries()["conflicting_series_rows"](spark, data_dir)
        )
    assert_large_shuffles_have_small_tasks(stages)
    assert conflicts == [("Land", "Saves (%)", len(values), ROWS + 1, ROWS - 1.0, 0.0)]


def test_imputation_limits_task_size_for_hot_labels(spark, tmp_path):
    data_dir = synthetic_panel(tmp_path, lambda n: (n % 2_999, n % 2))
    query = get_all_queries()["impute_missing_wave"]
    with settings(spark, SAMPLED_SMALL_TASKS), stages_run(spark) as stages:
        estimates = as_tuples(query(spark, data_dir))
    assert_large_shuffles_have_small_tasks(stages)
    assert len(estimates) == 2 * 2_999
    assert_same_rows(estimates, query(spark, data_dir))
