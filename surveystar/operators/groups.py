"""Skew-aware ranks, medians and lead values within groups of any size.

A window function processes each group in a single task. That is the cheapest plan for ordinary
groups but a bottleneck for hot ones, so :class:`SkewAwareGrouping` detects hot keys first. Ordinary
groups use window functions. Hot groups are sorted across many tasks and joined to their
aggregates. Both strategies produce the same results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join
from surveystar.operators.numbering import with_row_numbers
from surveystar.operators.skew import HotKeys, shuffle_partitions, required_task_count

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewAwareGrouping:
    """A grouping by ``keys``. ``is_hot`` matches the rows of hot groups, or is None if there are none.

    ``hot_rows`` and ``ordinary_rows`` are the estimated total row counts of the hot and remaining groups.
    """

    keys: tuple[str, ...]
    is_hot: Column | None
    hot_rows: float
    ordinary_rows: float

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], weight: Column | None = None
    ) -> SkewAwareGrouping:
        """Detect hot groups with one pass over the key columns; see :meth:`HotKeys.find`.

        The result also applies to DataFrames derived from ``rows`` by parsing, filtering or lookup
        joins, so measure the cheapest table that has the keys.
        """
        hot_keys = HotKeys.find(rows, keys, weight)
        return cls(
            tuple(keys),
            hot_keys.match(keys) if hot_keys else None,
            hot_keys.hot_rows,
            hot_keys.other_rows,
        )

    def apply(
        self, rows: DataFrame, ordinary_transform: Transform, hot_transform: Transform
    ) -> DataFrame:
        """Apply separate transforms to the ordinary and hot groups, and union the results."""
        if self.is_hot is None:
            return ordinary_transform(rows)
        return ordinary_transform(rows.where(~self.is_hot)).unionByName(
            hot_transform(rows.where(self.is_hot))
        )

    def compute(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, GroupOperations], DataFrame],
    ) -> DataFrame:
        """Run ``transform`` separately on the ordinary and hot groups, each with its own :class:`GroupOperations`."""
        ordinary_ops = _WindowGroupOperations(self.keys, self.ordinary_rows)
        hot_ops = _DistributedGroupOperations(self.keys, self.hot_rows)
        return self.apply(
            rows,
            lambda df: transform(df, ordinary_ops),
            lambda df: transform(df, hot_ops),
        )


@dataclass(frozen=True)
class GroupOperations(ABC):
    """Operations that need all rows of a group. ``row_count`` is the estimated total across the groups."""

    keys: tuple[str, ...]
    row_count: float

    def task_count(self, rows: DataFrame) -> int | None:
        """Return the number of tasks needed to shuffle ``rows``, or None to let Spark choose if one is enough."""
        # Spark would size tasks by compressed bytes, but repeated labels take many times that space in memory.
        spark = rows.sparkSession
        num_tasks = required_task_count(spark, self.row_count)
        if num_tasks <= 1:
            return None
        return max(
            num_tasks,
            min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)),
        )

    def split_by(self, *keys: str) -> GroupOperations:
        """Return a copy with ``keys`` appended to the grouping keys."""
        return replace(self, keys=(*self.keys, *keys))

    @abstractmethod
    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the grouping keys if each group fits in a task, so later operations reuse the shuffle."""

    def reduce(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        transform: Transform,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Call :meth:`gather`, then ``transform``, which aggregates by ``keys``, a superset of the grouping keys.

        A hot group doesn't fit in one task, so its subgroups by ``keys`` are checked for skew and repartitioned
        instead. This requires a pass over ``keys_from``, which defaults to ``rows``.
        """
        return transform(self.gather(rows))

    @abstractmethod
    def with_totals(self, rows: DataFrame, **agg_exprs: Column) -> DataFrame:
        """Add a column for each named aggregate, computed over the row's group."""

    @abstractmethod
    def with_next(
        self, rows: DataFrame, order_by: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        """Add ``input_col`` from the group's next row as ``output_col``. ``order_by`` must have no ties."""

    @abstractmethod
    def _numbered(
        self, rows: DataFrame, value: Column, tie_break: Sequence[str], share_ties: bool
    ) -> DataFrame:
        """Add the rank as ``place``, with nulls last, and the group's non-null count as ``value_count``."""

    def with_places(
        self,
        rows: DataFrame,
        value: Column,
        *,
        tie_break: Sequence[str] = (),
        share_ties: bool = False,
    ) -> DataFrame:
        """Add each row's rank in its group by ascending ``value`` as ``place``, and the group's ``value_count``.

        Null values get a null rank and aren't counted. Ties get consecutive ranks, ordered by
        ``tie_break``. With ``share_ties`` they all get the lowest of those ranks, as in SQL ``RANK``.
        """
        numbered = self._numbered(
            rows, value, () if share_ties else tie_break, share_ties
        )
        return numbered.withColumn(
            "place", F.when(value.isNotNull(), F.col("place").cast("long"))
        )

    def with_median(self, rows: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the exact median of ``value`` in each row's group, and the group's ``value_count``."""
        return self.with_totals(
            self.with_places(rows, value), **{output_col: median_from_positions(value)}
        ).drop("place")


def median_from_positions(value: Column) -> Column:
    """Return an aggregate for the median of ``value`` over rows ranked by :meth:`GroupOperations.with_places`."""
    offset_from_middle = 2 * F.col("place") - F.col("value_count") - 1
    return F.avg(F.when(offset_from_middle.between(-1, 1), value))


class _WindowGroupOperations(GroupOperations):
    """Window-based implementation for ordinary groups. Chained operations share a single shuffle."""

    def gather(self, rows: DataFrame) -> DataFrame:
        num_tasks = self.task_count(rows)
        return (
            rows.repartition(num_tasks, *self.keys)
            if num_tasks
            else rows.repartition(*self.keys)
        )

    def with_totals(self, rows: DataFrame, **agg_exprs: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    def with_next(
        self, rows: DataFrame, order_by: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        return rows.withColumn(
            output_col,
            F.lead(input_col).over(Window.partitionBy(*self.keys).orderBy(*order_by)),
        )

    def _numbered(
        self, rows: DataFrame, value: Column, tie_break: Sequence[str], share_ties: bool
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(
            value.asc_nulls_last(), *tie_break
        )
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rank = F.rank() if share_ties else F.row_number()
        return rows.withColumns(
            {
                "place": rank.over(window),
                "value_count": F.count(value).over(unbounded_window),
            }
        )


class _DistributedGroupOperations(GroupOperations):
    """Implementation for hot groups that never holds an entire group in a single task."""

    def gather(self, rows: DataFrame) -> DataFrame:
        return rows

    def reduce(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        transform: Transform,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        if self.task_count(rows) is None:
            return transform(rows)
        subgroups = SkewAwareGrouping.measure(
            rows if keys_from is None else keys_from, keys
        )
        return subgroups.compute(rows, lambda df, ops: transform(ops.gather(df)))

    def with_totals(self, rows: DataFrame, **agg_exprs: Column) -> DataFrame:
        return _join_aggregates(rows, rows, self.keys, agg_exprs)

    def with_next(
        self, rows: DataFrame, order_by: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        numbered = with_row_numbers(
            rows, [*self.keys, *order_by], "_position", tasks=self.task_count(rows)
        )
        previous_position = (F.col("_position") - 1).alias("_position")
        successors = numbered.select(
            *self.keys, previous_position, F.col(input_col).alias(output_col)
        )
        return lookup_join(
            numbered, successors, ["_position", *self.keys], nulls_match=True
        ).drop("_position")

    def _numbered(
        self, rows: DataFrame, value: Column, tie_break: Sequence[str], share_ties: bool
    ) -> DataFrame:
        order_by = [*self.keys, value.asc_nulls_last(), *tie_break]
        numbered = ranked = with_row_numbers(
            rows, order_by, "place", tasks=self.task_count(rows)
        ).withColumn("_value", value)
        if share_ties:
            ranked = _join_aggregates(
                ranked, numbered, [*self.keys, "_value"], {"place": F.min("place")}
            )
        ranked = _join_aggregates(
            ranked,
            numbered,
            self.keys,
            {"_first": F.min("place"), "value_count": F.count(value)},
        )
        return ranked.withColumn("place", F.col("place") - F.col("_first") + 1).drop(
            "_first", "_value"
        )


def _join_aggregates(
    rows: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    agg_exprs: dict[str, Column],
) -> DataFrame:
    """Aggregate ``source`` by ``keys`` and join the results to ``rows`` using null-safe equality."""
    aggregates = materialize(
        source.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
    )
    return lookup_join(
        rows.drop(*agg_exprs), aggregates, keys, nulls_match=True, keys_from=source
    )
