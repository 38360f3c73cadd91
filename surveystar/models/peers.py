"""Approximate nearest neighbour search over country profiles, avoiding an all-pairs comparison.

Profiles are sorted along several randomly rotated and shifted Z-order curves (Zhang, Li and Jestes,
"Efficient Parallel kNN Joins for Large Data in MapReduce", 2012). Similar profiles are close on most
curves, so each is only compared within a fixed window. The work is linear in the number of
countries and needs no grouping key, so even many identical profiles don't cause partition skew.

The number of curves needed depends on the data. Exact neighbours are computed for a sample of a few
hundred countries, and curves are added until recall on that sample reaches the target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.values import EPSILON
from surveystar.models.profiles import Profiles
from surveystar.operators.concurrency import run_concurrently
from surveystar.operators.lineage import materialize, release
from surveystar.operators.lookup import lookup_join
from surveystar.operators.skew import shuffle_partitions
from surveystar.operators.top import collect_top_n, top_n_per_group

log = logging.getLogger(__name__)

_CURVES_PER_PASS = 3
_MAX_PASSES = 20

# Number of sampled countries, enough to estimate recall to about one percentage point.
_PROBES = 400

# Windows are truncated at partition boundaries, so a partition should be many times larger than a window.
_MIN_ROWS_PER_TASK = 30_000

Batches = Iterator[pa.RecordBatch]


def nearest_peers(
    panel: DataFrame, k: int = 5, recall: float = 0.96, window: int = 512
) -> DataFrame:
    """Return each country's ``k`` approximate nearest neighbours by Euclidean distance between profiles.

    Distances are exact. ``recall`` is the approximate minimum fraction of returned peers that are
    no farther from their country than its true k-th nearest neighbour.
    """
    profiles = Profiles.of(panel)
    points = profiles.rows.select("country_name", profiles.centred().alias("point"))
    num_partitions = min(
        _CURVES_PER_PASS * profiles.size // _MIN_ROWS_PER_TASK + 1,
        shuffle_partitions(panel.sparkSession),
    )

    def find_candidates(seed: int) -> DataFrame:
        keyed = points.mapInArrow(
            _curve_keys(len(profiles.labels), seed),
            "country_name string, point array<double>, curve long, key binary",
        )
        return (
            keyed.repartitionByRange(num_partitions, "key", "country_name")
            .sortWithinPartitions("key", "country_name")
            .mapInArrow(
                _window_search(k, window),
                "country_name string, peer_name string, distance double",
            )
        )

    if profiles.size <= window:
        return _top_k_peers(find_candidates(0), k)

    peers, probes = run_concurrently(
        panel.sparkSession,
        lambda: materialize(_top_k_peers(find_candidates(0), k)),
        lambda: _sample_probes(points, k),
    )
    is_true_peer = F.col("distance") ** 2 <= F.col("squared_reach") + EPSILON
    for num_passes in range(1, _MAX_PASSES + 1):
        (sample_recall,) = (
            lookup_join(peers, probes, ["country_name"], "inner")
            .agg(F.avg(is_true_peer.cast("int")))
            .first()
        )
        log.info(
            "%d curves find %.1f%% of the true peers",
            num_passes * _CURVES_PER_PASS,
            100 * sample_recall,
        )
        if sample_recall >= recall:
            return peers
        prev_peers = peers
        peers = materialize(
            _top_k_peers(
                find_candidates(num_passes).unionByName(peers.drop("place")), k
            )
        )
        release(prev_peers)
    raise RuntimeError(
        f"only {sample_recall:.1%} of the true peers were found; search with a larger window"
    )


def _top_k_peers(candidates: DataFrame, k: int) -> DataFrame:
    # Each country has only a few candidates per curve, so there are no hot keys.
    deduplicated = candidates.repartition("country_name").dropDuplicates(
        ["country_name", "peer_name"]
    )
    peers = top_n_per_group(
        deduplicated, ["country_name"], ["distance", "peer_name"], k, "place"
    )
    return peers.select("country_name", "place", "peer_name", "distance")


def _sample_probes(points: DataFrame, k: int) -> DataFrame:
    """Sample countries uniformly, with the squared distance to their true k-th neighbour as ``squared_reach``."""
    names, vectors = zip(*collect_top_n(points, [F.xxhash64("country_name")], _PROBES))
    candidates = points.mapInArrow(
        _exact_search(names, np.array(vectors), k), "country_name string, square double"
    )
    # Keep k + 1 rows because each probe also matches itself.
    nearest = top_n_per_group(candidates, ["country_name"], ["square"], k + 1, "place")
    return materialize(
        nearest.groupBy("country_name").agg(F.max("square").alias("squared_reach"))
    )


# The task functions below are closures with no other dependency on this package, so Spark serialises
# them by value and executors need only NumPy and Arrow.


def _curve_keys(num_features: int, seed: int) -> Callable[[Batches], Batches]:
    """Build a task function that emits each point once per curve, with a ``key`` of curve index and Z-order value."""
    rng = np.random.default_rng(seed)
    rotations = np.linalg.qr(
        rng.normal(size=(_CURVES_PER_PASS, num_features, num_features))
    ).Q
    shifts = rng.uniform(1, 3, size=(_CURVES_PER_PASS, num_features))
    # Upper bound on the norm of a vector of centred percentages, under any rotation.
    radius = 100 * math.sqrt(num_features)

    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            points = np.reshape(batch["point"].flatten(), (-1, num_features)) / radius
            for curve, (rotation, shift) in enumerate(zip(rotations, shifts)):
                grid_coords = ((points @ rotation + shift) / 4 * 0xFFFF).astype(
                    np.uint16
                )
                bits = (
                    grid_coords[:, None, :]
                    >> np.arange(15, -1, -1, dtype=np.uint16)[:, None]
                    & 1
                )
                keys = np.insert(
                    np.packbits(bits.reshape(len(batch), -1), axis=1), 0, curve, axis=1
                )
                batch_with_curve = batch.append_column(
                    "curve", pa.repeat(curve, len(batch))
                )
                yield batch_with_curve.append_column(
                    "key", pa.array(map(bytes, keys), pa.binary())
                )

    return add_keys


def _window_search(k: int, window: int) -> Callable[[Batches], Batches]:
    """Build a task function that finds each sorted point's ``k`` nearest neighbours within about ``window`` rows."""
    chunk_size = max(window // 4, 1)

    def search_curve(segment: pa.Table) -> pa.Table:
        points = np.reshape(
            segment["point"].combine_chunks().flatten(), (len(segment), -1)
        )
        squared_norms = (points**2).sum(axis=1)
        num_peers = min(k, len(segment) - 1)
        nearest = np.empty((len(segment), num_peers), dtype=np.int64)
        for start in range(0, len(segment), chunk_size):
            query_indices = np.arange(start, min(start + chunk_size, len(segment)))
            candidate_slice = slice(max(start - window, 0), start + chunk_size + window)
            # Squared distances minus the query's squared norm, which doesn't affect the ranking.
            partial_distances = (
                squared_norms[candidate_slice]
                - 2 * points[query_indices] @ points[candidate_slice].T
            )
            partial_distances[
                query_indices - start, query_indices - candidate_slice.start
            ] = np.inf
            nearest[query_indices] = (
                candidate_slice.start
                + np.argpartition(partial_distances, num_peers, axis=1)[:, :num_peers]
            )
        return pa.table(
            {
                "country_name": segment["country_name"].take(
                    np.arange(len(segment)).repeat(num_peers)
                ),
                "peer_name": segment["country_name"].take(nearest.ravel()),
                "distance": np.linalg.norm(
                    points[:, None] - points[nearest], axis=2
                ).ravel(),
            }
        )

    def search(batches: Batches) -> Batches:
        overlap = []
        for batch in batches:
            # Prepend the tail of the previous batch so that windows span batch boundaries.
            table = pa.Table.from_batches([*overlap, batch])
            curves = table["curve"].to_numpy()
            for curve in np.unique(curves):
                yield from search_curve(table.filter(curves == curve)).to_batches()
            overlap = table[-window:].to_batches()

    return search


def _exact_search(
    names: tuple[str, ...], probes: np.ndarray, k: int
) -> Callable[[Batches], Batches]:
    """Build a task function that finds each probe's ``k + 1`` smallest squared distances within a partition."""

    def search(batches: Batches) -> Batches:
        nearest_distances = np.empty((len(probes), 0))
        for batch in batches:
            points = np.reshape(batch["point"].flatten(), (len(batch), -1))
            squared_distances = (
                (probes**2).sum(axis=1)[:, None]
                - 2 * probes @ points.T
                + (points**2).sum(axis=1)
            )
            nearest_distances = np.sort(
                np.hstack([nearest_distances, squared_distances]), axis=1
            )[:, : k + 1]
        repeated_names = pa.array(names).take(
            np.arange(len(names)).repeat(nearest_distances.shape[1])
        )
        yield pa.record_batch(
            {"country_name": repeated_names, "square": nearest_distances.ravel()}
        )

    return search
