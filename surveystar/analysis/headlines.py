"""Selection and comparison of headline series, the series that nearly all countries report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.text import string_array_literal
from surveystar.functions.values import is_percentage, none_null, zero_if_negligible
from surveystar.operators.groups import SkewAwareGrouping, GroupOperations
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join
from surveystar.operators.reshape import largest_values, unpivot_years
from surveystar.operators.top import collect_top_n
from surveystar.schema import SERIES_KEY, year_columns

HEADLINE_COUNT = 8

# Number of candidate labels, beyond those requested, whose countries are counted in the first pass.
_EXTRA_CANDIDATE_LABELS = 16


@dataclass(frozen=True)
class Headlines:
    """The most widely reported ``labels`` and their ``values``, a panel with one row per country and label."""

    labels: list[str]
    values: DataFrame

    @classmethod
    def of(
        cls,
        panel: DataFrame,
        count: int = HEADLINE_COUNT,
        is_usable: Callable[[str], Column] = is_percentage,
    ) -> Headlines:
        """Find the ``count`` labels with a usable latest value in the most countries, breaking ties by name.

        Counting distinct countries for all labels shuffles the whole panel. A label's row count is a
        cheap upper bound on its country count, so the labels with the most rows are evaluated first.
        Falls back to counting all labels only if a non-candidate could still rank in the top ``count``.
        """
        label = F.col("series_name")
        is_valid = none_null(SERIES_KEY) & is_usable(year_columns(panel)[-1])

        def get_top_label_counts(df: DataFrame, top_n: int) -> dict[str, int]:
            return dict(
                collect_top_n(
                    df.where(is_valid).groupBy(label).count(),
                    [F.desc("count"), label],
                    top_n,
                )
            )

        candidates = get_top_label_counts(panel, count + _EXTRA_CANDIDATE_LABELS)
        values = materialize(
            largest_values(panel.where(label.isin(list(candidates))), is_usable)
        )
        top_labels = get_top_label_counts(values, count)
        if len(candidates) == count + _EXTRA_CANDIDATE_LABELS and min(
            candidates.values()
        ) >= min(top_labels.values()):
            values = largest_values(panel, is_usable)
            top_labels = get_top_label_counts(values, count)
        return cls(list(top_labels), values.where(label.isin(list(top_labels))))

    def by_country(self) -> DataFrame:
        """Return one row per country that has any latest headline value, with the values in the ``observed`` array."""
        latest_col = year_columns(self.values)[-1]
        observed = F.array(
            *(
                F.max(F.when(F.col("series_name") == name, F.col(latest_col)))
                for name in self.labels
            )
        )
        reported_df = self.values.dropna(subset=latest_col)
        return reported_df.groupBy("country_name").agg(
            observed.cast("array<double>").alias("observed")
        )


def composite_index(panel: DataFrame) -> DataFrame:
    """Score each country and year from 0 to 100 using the mean of its min-max scaled headline values."""
    values = unpivot_years(Headlines.of(panel).values).dropna(subset="value")
    # Safe to broadcast: one row per headline label, regardless of panel size.
    bounds = F.broadcast(
        values.groupBy("series_name").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    scaled = F.coalesce(
        F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low")),
        F.lit(0.5),
    )
    return (
        values.join(bounds, "series_name")
        .groupBy("country_name", "year")
        .agg(
            F.count("*").cast("int").alias("labels_used"),
            (100 * F.avg(scaled)).alias("score"),
        )
    )


def correlations(panel: DataFrame, min_countries: int = 10) -> DataFrame:
    """Compute the Pearson correlation across countries between each headline series and every other series.

    Each country's headline values are packed into one array, so the join does not fan out its series rows.
    """
    headlines = Headlines.of(panel)
    country_headlines = materialize(headlines.by_country())
    latest_col = year_columns(panel)[-1]
    both_vary = (F.min("headline") < F.max("headline")) & (
        F.min(latest_col) < F.max(latest_col)
    )
    pearson = F.try_divide(
        F.covar_pop("headline", latest_col),
        F.stddev_pop("headline") * F.stddev_pop(latest_col),
    )
    reduce_to_max = partial(largest_values, is_usable=is_percentage, keep=["observed"])

    def compute_correlations(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        joined_df = lookup_join(
            df,
            country_headlines,
            ["country_name"],
            "inner",
            tasks=group_ops.task_count(df),
        )
        return (
            group_ops.reduce(joined_df, SERIES_KEY, reduce_to_max, keys_from=df)
            .select(
                "series_name",
                latest_col,
                F.posexplode("observed").alias("index", "headline"),
            )
            .dropna(subset="headline")
            .groupBy("series_name", "index")
            .agg(
                F.count("*").alias("country_count"),
                F.when(both_vary, pearson).alias("correlation"),
            )
        )

    valid_df = panel.where(none_null(SERIES_KEY) & is_percentage(latest_col)).select(
        *SERIES_KEY, latest_col
    )
    return (
        SkewAwareGrouping.measure(valid_df, ["series_name"])
        .compute(valid_df, compute_correlations)
        .select(
            F.get(string_array_literal(headlines.labels), "index").alias(
                "headline_label"
            ),
            "series_name",
            "country_count",
            zero_if_negligible(F.col("correlation")).alias("correlation"),
        )
        .where(
            (F.col("country_count") >= min_countries)
            & (F.col("headline_label") != F.col("series_name"))
        )
    )
