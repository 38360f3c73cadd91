"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.operators.lineage import materialize, materialize_with_metrics, release
from surveystar.operators.lookup import lookup_join
from surveystar.workers import ship_package

# This many edges take 4 MB, and a single task processes them faster than the cluster can start another iteration.
MAX_LOCAL_EDGES = 250_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` of the undirected bigint edges ``(node, other)`` with its ``component``.

    A component is identified by its smallest node. Each iteration merges every node into the
    neighbour with the smallest hash. This shrinks the graph by a constant fraction regardless of
    topology, so even long chains take O(log n) iterations, each cheaper than the last. The
    neighbours of a high-degree node are only ever aggregated. Once at most ``max_local_edges``
    edges remain, a single task finishes the computation in memory.
    """
    contractions = []
    edges, edge_count = _materialise_edges(edges)
    while edge_count > max_local_edges:
        leaders = _min_hash_neighbours(edges, seed=len(contractions))
        contractions.append(leaders)
        contracted = previous_edges = edges
        for endpoint in ("node", "other"):
            contracted = lookup_join(
                contracted,
                leaders.withColumnRenamed("node", endpoint),
                [endpoint],
                keys_from=edges,
            )
            contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, edge_count = _materialise_edges(contracted)
        release(previous_edges)

    ship_package(edges.sparkSession)
    components = materialize(
        edges.coalesce(1).mapInArrow(
            _label_partition_components, "node bigint, component bigint"
        )
    )
    release(edges)
    return _expand_components(components, contractions) if contractions else components


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(local_connected_components(*endpoints)), ["node", "component"]
        )


def _expand_components(
    contracted_components: DataFrame, contractions: list[DataFrame]
) -> DataFrame:
    """Propagate component labels from the contracted graph back to the original nodes."""
    labelled = contracted_components
    for leaders in reversed(contractions):
        joined = lookup_join(
            leaders, labelled.withColumnRenamed("node", "leader"), ["leader"]
        )
        labelled = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    labelled = materialize(labelled)
    release(contracted_components, *contractions)
    min_nodes = labelled.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(labelled, min_nodes, ["component"]).select(
        "node", F.col("smallest").alias("component")
    )


def _materialise_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate undirected edges, drop self-loops, and return the materialized edges and their count."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    distinct_edges = (
        edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    materialized, metrics = materialize_with_metrics(distinct_edges, links=F.count("*"))
    return materialized, metrics["links"]


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's ``leader``: the node with the smallest hash among itself and its neighbours."""
    node_has_smaller_hash = F.xxhash64("node", F.lit(seed)) < F.xxhash64(
        "other", F.lit(seed)
    )
    candidates = edges.select(
        F.when(node_has_smaller_hash, F.col("node"))
        .otherwise(F.col("other"))
        .alias("leader"),
        F.explode(F.array("node", "other")).alias("node"),
    )
    leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader")
    return materialize(candidates.groupBy("node").agg(leader))
