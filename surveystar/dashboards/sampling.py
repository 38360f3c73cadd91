"""Weighted sampling of the fact table, for dashboards that trade precision for speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.operators.groups import SkewAwareGrouping
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join

# The probability that a stratum has too few candidates is at most exp(-_SAFETY_MARGIN).
_SAFETY_MARGIN = 50


def stratified_sample(
    facts: DataFrame,
    strata: Sequence[str] = ("time_id", "demographic_id"),
    downsample_factor: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / ``downsample_factor``) facts per stratum of size n, with ``sample_weight`` summing to n.

    Each fact's id is hashed to a sort key and the smallest keys are selected, so the sample is
    deterministic. The keys are uniformly distributed, so the selected facts fall below a threshold
    derived from n (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013). Only the
    candidates below that threshold are sorted.
    """
    stratum_size = F.col("stratum_size")
    sample_size = F.ceil(F.col("stratum_size") / downsample_factor)
    threshold = (
        sample_size
        + _SAFETY_MARGIN
        + F.sqrt(_SAFETY_MARGIN**2 + 2 * _SAFETY_MARGIN * sample_size)
    ) / stratum_size
    sizes = materialize(
        facts.groupBy(*strata)
        .agg(F.count("*").alias("stratum_size"))
        .withColumn("bound", threshold)
    )

    sort_key = F.xxhash64("fact_id", F.lit(seed)) / 2.0**64 + 0.5
    candidates = materialize(
        lookup_join(facts, sizes, strata, nulls_match=True).where(
            sort_key <= F.col("bound")
        )
    )
    ranked_df = SkewAwareGrouping.measure(candidates, strata).compute(
        candidates,
        lambda df, group_ops: group_ops.with_places(
            df, sort_key, tie_break=["fact_id"]
        ),
    )

    undersampled_error = F.raise_error(
        F.lit("too few facts were shortlisted; draw again with another seed")
    )
    weight = F.when(
        F.col("value_count") >= sample_size, stratum_size / sample_size
    ).otherwise(undersampled_error)
    return ranked_df.where(F.col("place") <= sample_size).select(
        *facts.columns, weight.alias("sample_weight")
    )
