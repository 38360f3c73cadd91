"""Check that skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from surveystar.operators.groups import SkewAwareGrouping
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join
from surveystar.operators.numbering import with_row_numbers
from surveystar.operators.skew import HotKeys
from tests.helpers import (
    NAN,
    assert_same_rows,
    executed_plan,
    frame,
    largest_task_share,
    as_tuples,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on key 0, a sixth on the null key, and many tied values."""
    rng = random.Random(3)
    keys = [0] * 300 + [None] * 100 + [rng.randrange(1, 60) for _ in range(200)]
    rng.shuffle(keys)
    rows = [
        (row_id, key, rng.choice([None, 1.0, 1.0, 1.0, *range(2, 9)]))
        for row_id, key in enumerate(keys)
    ]
    return frame(spark, "id bigint, key int, value double", rows).repartition(8, "id")


def test_only_keys_above_skew_threshold_are_hot(spark):
    df = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key")
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert as_tuples(df.where(hot_keys.match(["key"])).distinct()) == [(-1,)]
    assert not HotKeys.find(df.where("key >= 0"), ["key"])


def test_small_table_has_no_hot_keys(skewed):
    assert not HotKeys.find(skewed, ["key"])


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, skewed, how, nulls_match):
    # The join key is bigint in the lookup table and int in the input, so equal values hash differently.
    lookup_df = frame(
        spark,
        "key bigint, name string",
        [(key, f"n{key}") for key in (None, 2**40, *range(0, 40))],
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(
        renamed_df, F.expr("key <=> other" if nulls_match else "key = other"), how
    ).drop("other")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how, nulls_match=nulls_match),
        expected_df,
    )


def test_lookup_distributes_duplicate_rows_across_tasks(spark, at_scale):
    duplicates_df = materialize(
        spark.range(0, 8000, numPartitions=8).select(F.lit(7).alias("key"))
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert (
            largest_task_share(
                lookup_join(duplicates_df, frame(spark, "key int", [(7,)]), ["key"])
            )
            < 0.5
        )


def test_lookup_distributes_hot_key_from_single_partition(spark, at_scale):
    df = materialize(spark.range(0, 8000, numPartitions=1).withColumn("key", F.lit(7)))
    assert (
        largest_task_share(lookup_join(df, frame(spark, "key int", [(7,)]), ["key"]))
        < 0.5
    )


def test_lookup_table_is_broadcast_only_below_threshold(spark, skewed):
    lookup_df = materialize(
        spark.range(20_000).select(F.col("id").cast("int").alias("key"))
    )
    assert "BroadcastExchange" in executed_plan(lookup_join(skewed, lookup_df, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "BroadcastExchange" not in executed_plan(
            lookup_join(skewed, lookup_df, ["key"])
        )


@pytest.mark.parametrize(
    "payload",
    [
        "repeat('x', 2000)",
        "binary(repeat('x', 2000))",
        "array_repeat(id, 300)",
        "array(named_struct('text', repeat('x', 2000)), null)",
        "map(1, array(repeat('x', 2000)))",
    ],
)
def test_broadcast_threshold_applies_to_uncompressed_size(spark, skewed, payload):
    def get_join_plan(count):
        lookup_df = materialize(
            spark.range(count, numPartitions=1).selectExpr(
                "id AS key", f"{payload} AS payload"
            )
        )
        return executed_plan(lookup_join(skewed, lookup_df, ["key"]))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "BroadcastExchange" in get_join_plan(
            100
        ) and "BroadcastExchange" not in get_join_plan(1_000)


def test_row_numbers_follow_sort_order_without_gaps(spark, at_scale):
    sorted_rows = [
        (None, 1.0),
        ("", None),
        ("", -1.0),
        ("", NAN),
        ("B", 0.0),
        ("a", 0.0),
        ("～", 0.0),
        ("\U0001f600", 0.0),
    ]
    sorted_rows = [row for row in sorted_rows for _ in range(25)]
    df = frame(
        spark,
        "name string, value double",
        random.Random(1).sample(sorted_rows, len(sorted_rows)),
    )
    expected = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 2**40)]
    assert_same_rows(
        with_row_numbers(df, ["name", "value"], "number", start=2**40), expected
    )


def test_row_numbering_distributes_duplicates_across_partitions(spark, at_scale):
    df = spark.range(0, 8000, numPartitions=8).select(
        F.least("id", F.lit(3)).alias("value")
    )
    numbered_df = with_row_numbers(df, ["value"], "number")
    assert len(numbered_df.inputFiles()) >= 4
    assert_same_rows(numbered_df, [(min(i, 3), i + 1) for i in range(8000)])


@pytest.mark.parametrize("share_ties", [False, True])
def test_ranks_in_hot_groups_match_window_rank(at_scale, skewed, share_ties):
    grouping = SkewAwareGrouping.measure(skewed, ["key"])
    value = F.col("value")
    assert grouping.is_hot is not None
    ranked_df = grouping.compute(
        skewed,
        lambda df, groups: groups.with_places(
            df, value, tie_break=["id"], share_ties=share_ties
        ),
    )

    window = Window.partitionBy("key")
    rank = F.rank().over(
        window.orderBy(value.asc_nulls_last(), *([] if share_ties else ["id"]))
    )
    assert_same_rows(
        ranked_df,
        skewed.select(
            "*", F.when(value.isNotNull(), rank), F.count(value).over(window)
        ),
    )


def test_medians_of_hot_groups_are_exact(at_scale, skewed):
    df = skewed.withColumn("value", F.col("value") * F.col("id"))
    grouping = SkewAwareGrouping.measure(df, ["key"])
    medians_df = grouping.compute(
        df, lambda input_df, groups: groups.with_median(input_df, F.col("value"), "m")
    )

    rows = as_tuples(df)
    values = {
        key: [
            value for _, row_key, value in rows if row_key == key and value is not None
        ]
        for _, key, _ in rows
    }
    expected = [
        (row_id, statistics.median(values[key]) if values[key] else None)
        for row_id, key, _ in rows
    ]
    assert_same_rows(medians_df.select("id", "m"), expected)


def test_next_values_in_hot_groups_match_window_lead(at_scale, skewed):
    grouping = SkewAwareGrouping.measure(skewed, ["key"])
    lead_df = grouping.compute(
        skewed, lambda df, groups: groups.with_next(df, ["id"], "id", "next")
    )
    assert_same_rows(
        lead_df,
        skewed.select("*", F.lead("id").over(Window.partitionBy("key").orderBy("id"))),
    )
