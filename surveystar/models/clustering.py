"""K-means clustering of country profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.values import EPSILON
from surveystar.functions.vectors import (
    dot,
    argmin,
    array_literal,
    deterministic_sum,
    squared_distance,
)
from surveystar.models.profiles import Profiles
from surveystar.operators.numbering import with_row_numbers


def cluster_profiles(
    panel: DataFrame, clusters: int = 5, tolerance: float = 0.02, max_passes: int = 100
) -> DataFrame:
    """Return each country's ``cluster_no`` and its ``distance`` from the cluster centroid.

    Lloyd's algorithm is initialised with equal-frequency bins of the profile sums and stops once the
    fraction of countries that would be reassigned is at most ``tolerance``. MLlib's k-means starts
    from a partition-dependent sample; this gives the same clusters regardless of partitioning.
    """
    profiles = Profiles.of(panel)
    profile_sum = dot("profile", array_literal(np.ones(len(profiles.labels))))
    ranked = with_row_numbers(
        profiles.rows.drop("observed"), [profile_sum, "country_name"], "place", start=0
    )

    assignment = F.floor(F.col("place") * clusters / max(profiles.size, 1)).cast("int")
    centroids = np.zeros((clusters, len(profiles.labels)))
    centroids, _, _ = _update_centres(ranked, assignment, assignment, centroids)
    is_seeding_complete = False
    for _ in range(max_passes):
        new_assignment = argmin(_squared_distances(centroids))
        new_centroids, sizes, num_reassigned = _update_centres(
            ranked, new_assignment, assignment, centroids
        )
        if is_seeding_complete and num_reassigned <= tolerance * profiles.size:
            break
        assignment = new_assignment
        centroids = new_centroids
        outlier = (
            None if sizes.all() else _farthest_profile(ranked, centroids[sizes > 0])
        )
        is_seeding_complete = outlier is None
        if not is_seeding_complete:
            centroids[sizes.argmin()] = outlier
    else:
        raise RuntimeError(f"the clusters did not settle in {max_passes} passes")

    distance = F.sqrt(
        squared_distance("profile", F.get(array_literal(centroids), "cluster_no"))
    )
    return ranked.withColumn("cluster_no", assignment).select(
        "country_name", "cluster_no", distance.alias("distance")
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    return F.transform(
        array_literal(centroids), lambda centroid: squared_distance("profile", centroid)
    )


def _update_centres(
    df: DataFrame, assignment: Column, prev_assignment: Column, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the updated centroids, the cluster sizes and the number of reassigned rows.

    An empty cluster keeps its previous centroid.
    """
    totals = (
        df.select(
            assignment.alias("cluster"), prev_assignment.alias("former"), "profile"
        )
        .select("cluster", "former", F.posexplode("profile").alias("index", "value"))
        .groupBy("cluster", "index")
        .agg(
            deterministic_sum(F.col("value")),
            F.count("*"),
            F.count_if(F.col("cluster") != F.col("former")),
        )
    )
    centroids, sizes, reassigned_counts = (
        centroids.copy(),
        np.zeros(len(centroids), int),
        np.zeros(len(centroids), int),
    )
    for cluster_id, index, total, size, num_reassigned in totals.collect():
        (
            centroids[cluster_id, index],
            sizes[cluster_id],
            reassigned_counts[cluster_id],
        ) = (total / size, size, num_reassigned)
    return centroids, sizes, int(reassigned_counts.sum())


def _farthest_profile(df: DataFrame, centroids: np.ndarray) -> list[float] | None:
    """Return the profile farthest from its nearest centroid, to reseed an empty cluster.

    Return ``None`` if every profile coincides with a centroid.
    """
    min_squared_distance = F.array_min(_squared_distances(centroids))
    farthest = (
        df.where(min_squared_distance > EPSILON**2)
        .orderBy(min_squared_distance.desc(), "country_name")
        .first()
    )
    return farthest["profile"] if farthest else None
