"""Check the error bounds of sketches and stratified sampling against exact counts."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surveystar.dashboards.sampling import stratified_sample
from surveystar.functions.labels import INDICATOR
from surveystar.quality import profile
from tests.helpers import (
    assert_same_rows,
    parametrize_queries,
    frame,
    as_tuples,
    read_table_rows,
)


@parametrize_queries("approx_dimension_sizes")
def test_distinct_counts_are_within_five_percent(result, folder):
    regions = {
        name: region for name, _, region, _, _ in read_table_rows(folder, "countries")
    }
    rows_by_region = defaultdict(list)
    for country, label, _, _ in read_table_rows(folder, "panel_rows"):
        if None not in (country, label):
            for region in (regions.get(country) or "unknown", None):
                rows_by_region[region].append((country, label))

    estimates = as_tuples(result)
    assert_same_rows(
        [row[:2] for row in estimates],
        [(region, len(rows)) for region, rows in rows_by_region.items()],
    )
    for region, _, *estimated in estimates:
        labels = {label for _, label in rows_by_region[region]}
        indicators = {
            (re.match(INDICATOR.pattern, label, re.ASCII) or ["", ""])[1]
            for label in labels
        }
        assert estimated == pytest.approx(
            [len(labels), len(indicators), len(set(rows_by_region[region]))],
            rel=0.05,
            abs=2,
        )


def assert_quantiles_within_tolerance(result, panel_rows):
    values = defaultdict(list)
    for _, label, *year_values in panel_rows:
        for year, value in zip((2017, 2022), year_values):
            if label is not None and value is not None and math.isfinite(value):
                values[label, year].append(value)

    rows = as_tuples(result)
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in values.items()]
    )
    for label, year, count, *estimates in rows:
        sorted_values = sorted(values[label, year])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            ranks = range(
                bisect_left(sorted_values, estimate) + 1,
                bisect_right(sorted_values, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


@parametrize_queries("approx_value_quantiles")
def test_quantiles_are_input_values_within_rank_tolerance(result, folder):
    assert_quantiles_within_tolerance(result, read_table_rows(folder, "panel_rows"))


def test_quantiles_are_within_tolerance_when_group_exceeds_sketch_size(spark):
    rng = random.Random(4)
    rows = [("Land", "Saves (%)", float(i), rng.expovariate(1)) for i in range(120_000)]
    assert_quantiles_within_tolerance(
        profile.estimate_value_quantiles(frame(spark, "panel_rows", rows)), rows
    )


def assert_heavy_hitters_within_tolerance(result, panel_rows):
    heavy_hitters = as_tuples(result)
    total = len(panel_rows)
    for index, column in enumerate(("country_name", "series_name")):
        counts = Counter(row[index] for row in panel_rows if row[index] is not None)
        estimates = {
            key: estimate for name, key, estimate in heavy_hitters if name == column
        }
        assert {key for key, count in counts.items() if count >= 0.005 * total} <= set(
            estimates
        )
        for key, estimate in estimates.items():
            assert (
                counts[key] >= 0.004 * total
                and abs(estimate - counts[key]) <= 0.001 * total
            )


@parametrize_queries("approx_heavy_keys")
def test_finds_all_heavy_hitters(result, folder):
    assert_heavy_hitters_within_tolerance(result, read_table_rows(folder, "panel_rows"))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    row_id = F.col("id")
    label = (
        F.when(row_id < 1000, "first")
        .when(row_id % 199 == 0, "spread")
        .when(row_id >= 199_250, "too light")
    )
    panel_df = spark.range(200_000).select(
        F.when(row_id % 2 == 0, "Land").alias("country_name"),
        label.otherwise(row_id.cast("string")).alias("series_name"),
    )
    assert_heavy_hitters_within_tolerance(
        profile.find_heavy_hitters(panel_df), as_tuples(panel_df)
    )


@parametrize_queries("stratified_fact_sample")
def test_sample_meets_quota_for_every_stratum(result, folder):
    facts = {row[0]: row for row in read_table_rows(folder, "wh_facts")}
    stratum_sizes = Counter(row[3:5] for row in facts.values())
    quotas = {stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()}

    sample = as_tuples(result)
    sampled_facts = [facts[fact_id] for fact_id in {row[0] for row in sample}]
    assert Counter(row[3:5] for row in sampled_facts) == quotas
    assert_same_rows(
        sample,
        [(*row, stratum_sizes[row[3:5]] / quotas[row[3:5]]) for row in sampled_facts],
    )


def test_sample_is_unbiased_and_independent_of_partitioning(spark):
    facts_df = spark.range(100_000).selectExpr(
        "id * 8589934592 AS fact_id", "1 AS time_id", "1 AS demographic_id"
    )
    sample = as_tuples(stratified_sample(facts_df))
    assert_same_rows(stratified_sample(facts_df.repartition(3)), sample)
    lower_half_count = sum(row[0] < 50_000 * 2**33 for row in sample)
    assert lower_half_count / len(sample) == pytest.approx(
        0.5, abs=2.5 / math.sqrt(len(sample))
    )
