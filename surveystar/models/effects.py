"""Two-way effects model for comparing countries that report different series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.operators.concurrency import map_concurrently
from surveystar.operators.lineage import (
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
    release,
)
from surveystar.operators.lookup import lookup_join
from surveystar.operators.reshape import largest_percentages, select_years
from surveystar.operators.skew import shuffle_partitions
from surveystar.schema import year_column, panel_years

# Approximate maximum length of an adjacency list (a country's labels or a label's countries).
LIST_LENGTH = 10_000
_MIN_LINKS_PER_BUCKET = 50_000

_NAME_COLUMNS = {"country": "country_name", "label": "series_name"}
_OPPOSITE_SIDE = {"country": "label", "label": "country"}


def adjusted_levels(
    panel: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-6,
    max_passes: int = 500,
) -> DataFrame:
    """Summarise each country's latest percentages as one level, adjusted for which series it reports.

    The model is ``value = mean + country effect + label effect``, fitted by least squares with an
    L2 ``penalty`` on the effects. The label effects are eliminated, and the country effects are solved
    by conjugate gradients to about ``tolerance`` percentage points. All vectors stay in Spark.
    """
    latest_year = panel_years(panel)[-1]
    observations = largest_percentages(
        select_years(panel, latest_year)
    ).withColumnRenamed(year_column(latest_year), "value")
    observations, metrics = materialize_with_metrics(observations, mean=F.avg("value"))
    mean = F.lit(metrics["mean"]).cast("double")

    def build_vertices(side: str) -> DataFrame:
        totals = observations.groupBy(_NAME_COLUMNS[side]).agg(
            F.count("*").alias(f"{side}_size"),
            F.sum(F.col("value") - mean).alias(f"{side}_sum"),
        )
        return materialize(totals.withColumn(side, F.monotonically_increasing_id()))

    vertices = map_concurrently(panel.sparkSession, _NAME_COLUMNS, build_vertices)
    graph = _ReportGraph(observations, vertices, penalty)
    label_effect_sums = graph.from_labels(
        vertices["label"].select("label", F.col("label_sum").alias("amount"))
    )
    countries = (
        vertices["country"]
        .join(label_effect_sums, "country")
        .select(
            "country",
            (F.col("country_size") + penalty).alias("diagonal"),
            (F.col("country_sum") - F.col("amount")).alias("residual"),
        )
    )
    effects = _conjugate_gradients(countries, graph, tolerance, max_passes)
    return (
        vertices["country"]
        .join(effects, "country")
        .select(
            "country_name",
            F.col("country_size").alias("series_count"),
            (mean + F.col("effect")).alias("adjusted_level"),
        )
    )


class _ReportGraph:
    """Bipartite graph of countries and the labels they report, stored as integer adjacency lists for each side.

    Each iteration joins one row per list instead of one per observation. Lists for hot countries
    and labels are split by salting to bound row and task sizes. Each side is bucketed by its id, so
    only the vectors are shuffled in an iteration.
    """

    def __init__(
        self, observations: DataFrame, vertices: dict[str, DataFrame], penalty: float
    ) -> None:
        edges = observations
        for side, side_vertices in vertices.items():
            edges = lookup_join(
                edges, side_vertices, [_NAME_COLUMNS[side]], keys_from=observations
            )
        edges, metrics = materialize_with_metrics(
            edges.select("country", "country_size", "label", "label_size"),
            links=F.count("*"),
        )
        num_buckets = min(
            metrics["links"] // _MIN_LINKS_PER_BUCKET + 1,
            shuffle_partitions(observations.sparkSession),
        )

        def build_adjacency_lists(side: str) -> DataFrame:
            salt = F.pmod(
                F.xxhash64(_OPPOSITE_SIDE[side]),
                F.ceil(F.col(f"{side}_size") / LIST_LENGTH),
            ).alias("part")
            grouped = edges.groupBy(side, f"{side}_size", salt).agg(
                F.collect_list(_OPPOSITE_SIDE[side]).alias("others")
            )
            return materialize_bucketed(grouped.drop("part"), side, num_buckets)

        self._lists = map_concurrently(
            observations.sparkSession, vertices, build_adjacency_lists
        )
        self._penalty = penalty
        release(edges)

    def from_countries(self, amounts: DataFrame) -> DataFrame:
        """For each label, sum ``amount`` over the countries that report it."""
        return self._send(self._lists["country"].join(amounts, "country"), "label")

    def from_labels(self, amounts: DataFrame) -> DataFrame:
        """For each country, sum the implied effects of its labels, ``amount / (label_size + penalty)``."""
        effect = F.col("amount") / (F.col("label_size") + self._penalty)
        return self._send(
            self._lists["label"].join(amounts, "label").withColumn("amount", effect),
            "country",
        )

    @staticmethod
    def _send(adjacency_lists: DataFrame, target_side: str) -> DataFrame:
        messages = adjacency_lists.select(
            F.explode("others").alias(target_side), "amount"
        )
        return messages.groupBy(target_side).agg(F.sum("amount").alias("amount"))


def _conjugate_gradients(
    countries: DataFrame, graph: _ReportGraph, tolerance: float, max_passes: int
) -> DataFrame:
    """Solve for each country's ``effect``, given its ``diagonal`` and its ``residual`` at effect 0.

    Uses the Chronopoulos and Gear (1989) variant with a diagonal preconditioner. Both dot products
    are computed while the vectors are materialized, so each iteration is a single Spark query.
    """
    state = countries.withColumns(
        dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
    )
    preconditioned_residual = F.col("residual") / F.col("diagonal")
    prev_squared_norm = prev_step_size = None
    checkpoint = state
    for _ in range(max_passes):
        coupling = graph.from_labels(
            graph.from_countries(
                state.select("country", preconditioned_residual.alias("amount"))
            )
        )
        state, metrics = materialize_with_metrics(
            state.join(coupling, "country")
            .withColumn("image", F.col("residual") - F.col("amount"))
            .drop("amount"),
            energy=F.sum(preconditioned_residual * F.col("residual")),
            curvature=F.sum(preconditioned_residual * F.col("image")),
            largest=F.max(F.abs(preconditioned_residual)),
        )
        release(checkpoint)
        checkpoint = state
        squared_norm = metrics["energy"]
        if not squared_norm:
            return state.select("country", "effect")
        beta = squared_norm / prev_squared_norm if prev_squared_norm else 0.0
        step_size = squared_norm / (
            metrics["curvature"]
            - (beta * squared_norm / prev_step_size if prev_step_size else 0.0)
        )
        state = state.withColumns(
            {
                "direction": preconditioned_residual + beta * F.col("direction"),
                "direction_image": F.col("image") + beta * F.col("direction_image"),
            }
        ).withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("direction_image"),
            }
        )
        if metrics["largest"] < tolerance:
            return state.select("country", "effect")
        prev_squared_norm = squared_norm
        prev_step_size = step_size
    raise RuntimeError(f"the country effects did not converge in {max_passes} passes")
