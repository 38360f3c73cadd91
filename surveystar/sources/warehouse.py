"""Table storage backends: Parquet directories, the Spark catalog or (in ``jdbc``) a database."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from typing import Any, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from surveystar.operators.lineage import RowCounter, materialize
from surveystar.schema import Table, empty_dataframe
from surveystar.sources.markers import JobMarkers, PendingJobMarkers
from surveystar.storage import (
    is_file,
    read_text,
    scratch_path,
    scratch_scope,
    write_text,
)


class Warehouse(ABC):
    """A set of tables with a shared ``state_folder`` for completion markers and streaming checkpoints.

    ``name_overrides`` maps logical table names to physical ones, such as those used by existing
    dashboards: ``{"indicator_mart": "reports.flat_view"}``. Partition values are integers.
    All errors propagate to the caller.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.state_folder = state_folder.rstrip("/")
        self.markers = JobMarkers(spark, f"{self.state_folder}/markers")
        self._names = dict(name_overrides or {})
        # During a release, maps each table written so far to its draft table.
        self._drafts: dict[Table, Table] | None = None

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether ``table`` exists."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read ``table`` as a DataFrame."""

    def overwrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite ``table`` with ``df``, creating the table and namespace if needed. Return the row count.

        A failure leaves the table missing, unless the write is part of a :meth:`release`.
        """
        if self._drafts is not None:
            self._drafts[table] = self._spare(table)
        return self._overwrite(table, df)

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to an existing table."""

    @abstractmethod
    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others untouched.

        ``df`` may be derived from ``table`` itself.
        """

    @abstractmethod
    def clear_partition(self, table: Table, partition_value: int) -> None:
        """Delete all rows from one partition of ``table``."""

    def snapshot(self, table: Table) -> DataFrame:
        """Read ``table`` for a job that joins it or scans it several times."""
        return self.read(table)

    def schema(self, table: Table) -> StructType:
        """Return the schema of ``table``."""
        return self.read(table).schema

    def count(self, table: Table) -> int:
        """Return the number of rows in ``table``."""
        return self.read(table).count()

    def create_if_absent(self, table: Table, template_df: DataFrame) -> None:
        """Create an empty ``table`` with the schema of ``template_df`` if it doesn't exist."""
        if not self.exists(table):
            self.overwrite(table, template_df.limit(0))

    def clear(self, table: Table) -> None:
        """Truncate ``table`` if it exists."""
        if self.exists(table):
            self.overwrite(table, empty_dataframe(self.spark, self.schema(table)))

    @contextmanager
    def release(self, name: str) -> Iterator[Self]:
        """Replace several tables as one all-or-nothing release.

        Yields a draft warehouse whose overwrites and marker changes are invisible to other readers
        until the block succeeds. The replaced tables are retained for :meth:`roll_back`.
        A nested release is part of the outer one.
        """
        if self._drafts is not None:
            yield self
            return
        draft = copy(self.pinned())
        draft._drafts, draft.markers = {}, PendingJobMarkers(self.markers)
        yield draft
        self.markers.clear(f"release_{name}")
        replaced_tables = [str(table) for table in draft._drafts if self.exists(table)]
        self._promote(draft._drafts)
        self.markers.complete(f"release_{name}", {"replaced": replaced_tables})
        draft.markers.flush()

    def roll_back(self, name: str, required_tables: Collection[Table] = ()) -> None:
        """Restore the tables replaced by the last release of ``name``. They must include all ``required_tables``."""
        replaced_tables = (self.markers.report(f"release_{name}") or {}).get(
            "replaced", []
        )
        if not replaced_tables or not set(map(str, required_tables)) <= set(
            replaced_tables
        ):
            raise LookupError(
                f"there is no whole earlier release of {name} to go back to"
            )
        self.markers.clear(f"release_{name}")
        self._restore(
            [Table(None, "any").renamed(full_name) for full_name in replaced_tables]
        )

    def pinned(self) -> Self:
        """Return a warehouse pinned to the current release for consistent multi-table reads, where supported."""
        return self

    @abstractmethod
    def _overwrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite the physical table resolved by :meth:`_stored_as`."""

    @abstractmethod
    def _spare(self, table: Table) -> Table:
        """Return a draft location for ``table`` that holds neither its current nor its previous version."""

    @abstractmethod
    def _promote(self, drafts: Mapping[Table, Table]) -> None:
        """Promote the drafts to current, keeping the tables they replace as the previous versions."""

    @abstractmethod
    def _restore(self, tables: Sequence[Table]) -> None:
        """Restore the previous version of each table."""

    def _named(self, table: Table, suffix: str = "") -> Table:
        return table.renamed(self._names.get(str(table), str(table)) + suffix)

    def _current(self, table: Table) -> Table:
        return self._named(table)

    def _stored_as(self, table: Table) -> Table:
        return (self._drafts or {}).get(table) or self._current(table)

    def _conformed(self, table: Table, df: DataFrame) -> DataFrame:
        """Reorder and cast the columns of ``df`` to match the schema of the existing ``table``."""
        return df.select(
            *(df[field.name].cast(field.dataType) for field in self.schema(table))
        )


class RenamingWarehouse(Warehouse):
    """A warehouse that publishes a release by renaming its draft tables, because readers query tables by name."""

    @abstractmethod
    def _rename(
        self, tables_to_drop: Sequence[Table], renames: Sequence[tuple[Table, Table]]
    ) -> None:
        """Drop the physical tables in ``tables_to_drop``, then apply ``renames`` in order."""

    def _spare(self, table: Table) -> Table:
        return self._named(table, "_draft")

    def _promote(self, drafts: Mapping[Table, Table]) -> None:
        self._exchange(list(drafts), incoming="_draft", outgoing="_previous")

    def _restore(self, tables: Sequence[Table]) -> None:
        self._exchange(tables, incoming="_previous", outgoing="_draft")

    def _exchange(self, tables: Sequence[Table], incoming: str, outgoing: str) -> None:
        demotions = [
            (self._named(table), self._named(table, outgoing))
            for table in tables
            if self.exists(table)
        ]
        promotions = [
            (self._named(table, incoming), self._named(table)) for table in tables
        ]
        self._rename(
            [target for _, target in demotions if self.exists(target)],
            demotions + promotions,
        )


class FileWarehouse(Warehouse):
    """Stores tables as Parquet directories at ``root/namespace/name`` on any file system Spark can access.

    Multiple directories can't be renamed atomically, so a released table rotates through ``name_a``,
    ``name_b`` and ``name_c``. A small pointer file tracks the current versions, and :meth:`path` resolves it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> None:
        self.root = root.rstrip("/")
        super().__init__(spark, f"{self.root}/_state", name_overrides)
        self._pinned_pointer: dict[str, Any] | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> FileWarehouse:
        """A new, empty warehouse under ``spark.checkpoint.dir``, for trial runs."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the directory of ``table``."""
        physical_table = self._stored_as(table)
        return (
            f"{self.root}/{physical_table.namespace or 'default'}/{physical_table.name}"
        )

    def exists(self, table: Table) -> bool:
        return is_file(self.spark, self._schema_path(table))

    def schema(self, table: Table) -> StructType:
        schema_json = read_text(self.spark, self._schema_path(table))
        if schema_json is None:
            raise FileNotFoundError(
                f"table {table} is missing or half written: {self.path(table)}"
            )
        return StructType.fromJson(json.loads(schema_json))

    def read(self, table: Table) -> DataFrame:
        schema = self.schema(table)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(*schema.names)
        )

    def _overwrite(self, table: Table, df: DataFrame) -> int:
        counter = RowCounter()
        _writer(table, counter.watch(df), "overwrite").save(
            self.path(table), partitionOverwriteMode="static"
        )
        write_text(self.spark, self._schema_path(table), df.schema.json())
        return counter.total

    def append(self, table: Table, df: DataFrame) -> None:
        _writer(table, self._conformed(table, df), "append").save(self.path(table))

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        writer = _writer(table, self._conformed(table, df), "overwrite")
        writer.save(self.path(table), partitionOverwriteMode="dynamic")

    def clear_partition(self, table: Table, partition_value: int) -> None:
        empty_df = empty_dataframe(self.spark, self.schema(table)).drop(
            table.partitioned_by
        )
        empty_df.write.mode("overwrite").parquet(
            f"{self.path(table)}/{table.partitioned_by}={partition_value:d}"
        )

    def pinned(self) -> Self:
        pinned = copy(self)
        pinned._pinned_pointer = self._pointer()
        return pinned

    def _current(self, table: Table) -> Table:
        return self._named(
            table, self._pointer()["current"].get(str(self._named(table)), "")
        )

    def _spare(self, table: Table) -> Table:
        pointer = self._pointer()
        used_suffixes = {
            pointer[version].get(str(self._named(table)))
            for version in ("current", "previous")
        }
        return self._named(table, min({"_a", "_b", "_c"} - used_suffixes))

    def _promote(self, drafts: Mapping[Table, Table]) -> None:
        self._point_to(
            {
                str(self._named(table)): draft.name[-2:]
                for table, draft in drafts.items()
            }
        )

    def _restore(self, tables: Sequence[Table]) -> None:
        previous_suffixes = self._pointer()["previous"]
        self._point_to(
            {
                name: previous_suffixes[name]
                for name in map(str, map(self._named, tables))
            }
        )

    def _pointer(self) -> dict[str, Any]:
        """Return the pinned or latest pointer. Two files are written alternately, so a partial write is harmless."""
        if self._pinned_pointer:
            return self._pinned_pointer
        valid_pointers = filter(
            None, map(self.markers.report, ("pointer_0", "pointer_1"))
        )
        return max(
            valid_pointers,
            key=lambda p: p["number"],
            default={"number": 0, "current": {}, "previous": {}},
        )

    def _point_to(self, suffixes: Mapping[str, str]) -> None:
        pointer = self._pointer()
        pointer["previous"] |= {
            name: pointer["current"].get(name, "") for name in suffixes
        }
        pointer["current"] |= suffixes
        pointer["number"] += 1
        self.markers.complete(f"pointer_{pointer['number'] % 2}", pointer)

    def _schema_path(self, table: Table) -> str:
        # The directory layout doesn't preserve a partition column's type and position, or an empty table's schema.
        return f"{self.path(table)}/_schema.json"


class CatalogWarehouse(RenamingWarehouse):
    """Stores tables in the session catalog, where SQL users and dashboards can query them by name.

    ``prefix`` is prepended to every namespace so that several warehouses can share a catalog. The
    catalog has no transactions, so the renames that commit a release are sequential, not atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        prefix: str = "",
        name_overrides: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, state_folder, name_overrides)
        self._prefix = prefix

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(str(self._qualified(table)))

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(str(self._qualified(table)))

    def _overwrite(self, table: Table, df: DataFrame) -> int:
        target = self._qualified(table)
        counter = RowCounter()
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {target.namespace}")
        _writer(table, counter.watch(df), "overwrite").saveAsTable(
            str(target), partitionOverwriteMode="dynamic"
        )
        return counter.total

    def append(self, table: Table, df: DataFrame) -> None:
        self._insert(table, df, overwrite=False)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        # Dynamic partition overwrite was set as a table option when the table was created.
        with scratch_scope(self.spark):
            self._insert(table, materialize(df, self.spark), overwrite=True)

    def clear_partition(self, table: Table, partition_value: int) -> None:
        partition_spec = f"PARTITION ({table.partitioned_by} = {partition_value:d})"
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} DROP IF EXISTS {partition_spec}"
        )

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        self._conformed(table, df).write.insertInto(
            str(self._qualified(table)), overwrite
        )

    def _rename(
        self, tables_to_drop: Sequence[Table], renames: Sequence[tuple[Table, Table]]
    ) -> None:
        for physical_table in tables_to_drop:
            self.spark.sql(f"DROP TABLE {self._prefixed(physical_table)}")
        for old, new in renames:
            self.spark.sql(
                f"ALTER TABLE {self._prefixed(old)} RENAME TO {self._prefixed(new)}"
            )
            # Some catalogs don't update partition locations when a table is renamed.
            if any(
                column.isPartition
                for column in self.spark.catalog.listColumns(str(self._prefixed(new)))
            ):
                self.spark.sql(f"REPAIR TABLE {self._prefixed(new)} SYNC PARTITIONS")

    def _qualified(self, table: Table) -> Table:
        return self._prefixed(self._stored_as(table))

    def _prefixed(self, physical_table: Table) -> Table:
        return Table(
            f"{self._prefix}{physical_table.namespace or 'default'}",
            physical_table.name,
        )


def _writer(table: Table, df: DataFrame, mode: str) -> DataFrameWriter:
    writer = df.write.format("parquet").mode(mode)
    return writer.partitionBy(table.partitioned_by) if table.partitioned_by else writer
