"""Roll up values through parent-child hierarchies of any depth, including those with cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveystar.operators.lineage import materialize, materialize_with_metrics, release
from surveystar.operators.lookup import lookup_join

# Cycles are scanned in chunks of this many nodes, so that a long cycle is never processed by a single task.
LOOP_STRETCH = 100_000


def roll_up(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null ``measures`` of ``(node, parent)`` rows over each node and its descendants.

    Each node is counted once per total. A null or unknown parent marks a root. ``levels_below``
    is the distance in edges to the farthest descendant.

    Pointer doubling avoids building the transitive closure. Each node holds the totals of the nodes
    fewer than ``span`` edges below it and a pointer to the ancestor ``span`` edges above it. Every
    iteration doubles the span, so depth d takes about log2(d) iterations over one row per node.
    """
    nodes = materialize(
        nodes.select("node", "parent", *measures, F.lit(0).alias("levels_below"))
    )
    initial_label = F.struct(F.col("node").alias("loop"), F.lit(0).alias("position"))
    state = nodes.withColumns(
        {"ancestor": F.col("parent"), "smallest_ahead": initial_label}
    )

    span, previous_reached_count = 1, None
    while True:
        previous_state = state
        state, metrics = materialize_with_metrics(
            _pointer_doubling_step(state, span, measures),
            reached=F.count_if("is_reached"),
            unsettled=F.count_if(F.col("is_reached") & ~F.col("is_settled")),
        )
        release(previous_state)
        if metrics["reached"] == 0:
            return state.select("node", *measures, "levels_below")
        # Nodes outside cycles stop being reached once the span exceeds their height; cycle nodes never do.
        if metrics["reached"] == previous_reached_count and metrics["unsettled"] == 0:
            acyclic_nodes = state.where(~F.col("is_reached")).select(
                "node", *measures, "levels_below"
            )
            return acyclic_nodes.unionByName(_roll_up_cycles(nodes, state, measures))
        span = 2 * span
        previous_reached_count = metrics["reached"]


def _pointer_doubling_step(
    state: DataFrame, span: int, measures: Sequence[str]
) -> DataFrame:
    """Add to each node the totals of the nodes ``span`` edges below it, and advance its ancestor pointer.

    ``smallest_ahead`` tracks the smallest node on the path to the ancestor and the distance to it.
    Within a cycle it converges to one node, which identifies the cycle and defines each node's position.
    """
    descendant_totals = (
        state.dropna(subset="ancestor")
        .groupBy(F.col("ancestor").alias("node"))
        .agg(
            F.max("levels_below").alias("_levels"),
            *(F.sum(name).alias(f"_{name}") for name in measures),
        )
    )
    shifted_label = F.col("smallest_ahead").withField(
        "position", F.col("smallest_ahead.position") + span
    )
    ancestor_state = state.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("_ancestor"),
        shifted_label.alias("_ahead"),
    )
    joined = lookup_join(state, ancestor_state, ["ancestor"]).join(
        descendant_totals, "node", "left"
    )
    return joined.select(
        "node",
        "parent",
        *(
            (F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
            for name in measures
        ),
        F.greatest("levels_below", F.col("_levels") + span).alias("levels_below"),
        F.col("_ancestor").alias("ancestor"),
        F.least("smallest_ahead", "_ahead").alias("smallest_ahead"),
        F.col("_levels").isNotNull().alias("is_reached"),
        (F.col("smallest_ahead.loop") == F.col("_ahead.loop")).alias("is_settled"),
    )


def _roll_up_cycles(
    nodes: DataFrame, state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Recompute the totals of nodes in cycles, which pointer doubling overcounts.

    All nodes in a cycle have the same descendants: the cycle itself and the trees attached to it.
    """
    cycle_nodes = state.where("is_reached").select("node", "smallest_ahead.*")
    children = state.where(~F.col("is_reached")).select(
        F.col("parent").alias("node"),
        *measures,
        (F.col("levels_below") + 1).alias("levels_below"),
    )
    sums = [F.sum(name).alias(name) for name in measures]
    # "farthest" is the maximum distance from any node in this node's tree to the cycle's smallest node.
    trees = materialize(
        lookup_join(
            nodes.drop("parent").unionByName(children), cycle_nodes, ["node"], "inner"
        )
        .groupBy("node", "loop", "position")
        .agg(*sums, (F.max("levels_below") + F.col("position")).alias("farthest"))
        .withColumn("stretch", F.floor(F.col("position") / LOOP_STRETCH))
    )

    cycle_window = Window.partitionBy("loop")
    preceding_chunks_window = cycle_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_stats = (
        trees.groupBy("loop", "stretch")
        .agg(*sums, F.max("farthest").alias("farthest"), F.count("*").alias("length"))
        .select(
            "loop",
            "stretch",
            *(
                F.sum(name).over(cycle_window).alias(name)
                for name in (*measures, "length")
            ),
            F.max("farthest").over(cycle_window).alias("farthest_of_all"),
            F.max("farthest").over(preceding_chunks_window).alias("farthest_before"),
        )
    )

    # Paths that enter the cycle at a lower position must pass its smallest node and wrap around.
    chunk_window = Window.partitionBy("loop", "stretch").orderBy("position")
    preceding_max = F.max("farthest").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    wraparound_distance = F.greatest(preceding_max, "farthest_before") + F.col("length")
    levels = F.greatest("farthest_of_all", wraparound_distance) - F.col("position")
    joined = trees.drop(*measures).join(chunk_stats, ["loop", "stretch"])
    return joined.select("node", *measures, levels.cast("int").alias("levels_below"))
