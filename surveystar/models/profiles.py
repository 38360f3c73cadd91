"""Country feature vectors built from the headline series, and sufficient statistics for modelling them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.analysis.headlines import Headlines
from surveystar.functions.vectors import array_literal, deterministic_sum
from surveystar.operators.lineage import materialize

FOLDS = 10

# Moments are collected to the driver, which a high-cardinality grouping column would overwhelm.
MAX_GROUPS = 5_000


def country_fold(seed: int = 0) -> Column:
    """Return a country's cross-validation fold for ``seed``. Its predictions use a model fitted on the other folds."""
    country_hash = (
        F.xxhash64("country_name", F.lit(seed)) if seed else F.xxhash64("country_name")
    )
    return F.pmod(country_hash, F.lit(FOLDS)).cast("int")


@dataclass(frozen=True)
class Profiles:
    """Feature vectors of the countries that report a headline series, with each series' mean and range (max - min).

    ``rows`` has ``country_name``, the array ``observed`` with nulls for missing values, and the array
    ``profile``, in which missing values are imputed with the series mean.
    """

    labels: list[str]
    rows: DataFrame
    means: np.ndarray
    ranges: np.ndarray
    size: int

    @classmethod
    def of(cls, panel: DataFrame) -> Profiles:
        """Build country profiles from the latest year of ``panel``."""
        headlines = Headlines.of(panel)

        def summarize_series(index: int) -> Column:
            value = F.get("observed", index)
            return F.array(
                deterministic_sum(value) / F.count(value), F.min(value), F.max(value)
            )

        summaries = F.array(*map(summarize_series, range(len(headlines.labels))))
        df = materialize(headlines.by_country())
        country_count, series_stats = df.agg(F.count("*"), summaries).first()
        means, mins, maxs = np.reshape(series_stats, (-1, 3)).T
        # Clip the mean to [min, max] so that it is exact for a constant series.
        means = means.clip(mins, maxs)
        profile = F.zip_with(
            "observed", array_literal(means), lambda x, mean: F.coalesce(x, mean)
        )
        return cls(
            headlines.labels,
            df.withColumn("profile", profile),
            means,
            maxs - mins,
            country_count,
        )

    def centred(self) -> Column:
        """Return each row's profile minus the series means."""
        return F.zip_with(
            "profile", array_literal(self.means), lambda x, mean: x - mean
        )


@dataclass(frozen=True)
class Moments:
    """Pairwise statistics over the vectors in which elements ``i`` and ``j`` are both non-null.

    ``counts[i, j]`` is the number of such vectors, ``sums[i, j]`` is the sum of element ``i``, and
    ``products[i, j]`` is the sum of element ``i`` times element ``j``.
    """

    counts: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def pooled(cls, group_moments: Iterable[Moments], vector_size: int) -> Moments:
        """Combine ``group_moments`` into the moments of all their vectors."""
        stacked = (
            np.array([moments.counts, moments.sums, moments.products])
            for moments in group_moments
        )
        return cls(*sum(stacked, np.zeros((3, vector_size, vector_size))))

    def means(self, default: float = 0.0) -> np.ndarray:
        """Return each element's mean, or ``default`` if it has no non-null values."""
        counts = self.counts.diagonal()
        return np.where(
            counts > 0, self.sums.diagonal() / np.maximum(counts, 1), default
        )

    def scatter(self) -> np.ndarray:
        """Return the scatter matrix, treating a missing element's deviation from the mean as 0."""
        means = self.means()
        cross_terms = self.sums * means
        return (
            self.products
            - cross_terms
            - cross_terms.T
            + self.counts * np.outer(means, means)
        )


def compute_moments_by_group(
    df: DataFrame, group: Column, vector: Column, vector_size: int
) -> dict[Any, Moments]:
    """Compute the :class:`Moments` of ``vector`` for each value of the low-cardinality ``group``, sorted by key."""
    left, right = F.col("left"), F.col("right")
    pair_stats = (
        df.select(group.alias("group"), vector.alias("vector"))
        .select("*", F.posexplode("vector").alias("i", "left"))
        .select("*", F.posexplode("vector").alias("j", "right"))
        .dropna(subset=["left", "right"])
        .groupBy("group", "i", "j")
        .agg(F.count("*"), deterministic_sum(left), deterministic_sum(left * right))
    )
    matrices_by_group: dict[Any, np.ndarray] = {}
    collected_rows = (
        pair_stats.limit(MAX_GROUPS * vector_size**2 + 1).coalesce(1).collect()
    )
    if len(collected_rows) > MAX_GROUPS * vector_size**2:
        raise ValueError(f"there are more than {MAX_GROUPS} groups")
    for key, i, j, *stats in sorted(collected_rows):
        matrices_by_group.setdefault(key, np.zeros((3, vector_size, vector_size)))[
            :, i, j
        ] = stats
    return {key: Moments(*matrices) for key, matrices in matrices_by_group.items()}
