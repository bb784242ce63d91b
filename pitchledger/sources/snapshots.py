"""Versioned Parquet tables with atomic multi-table commits.

A ``Snapshot`` is an immutable list of the folders that make up each table. Writing a table returns a new,
unpublished snapshot visible only to the writing job; ``publish`` commits all its changes atomically.
Files are never modified or removed, so rolling back means not publishing, and old versions stay readable.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchledger.schemas import quoted
from pitchledger.sources import changes, files


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the data ``folders`` and any ``partitions`` overwritten since, keyed by partition value.

    A table with a ``key`` is a change table; see ``sources.changes``.
    """

    schema: StructType
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()

    def to_json(self) -> dict[str, Any]:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> StoredTable:
        return cls(**{**entry, "schema": StructType.fromJson(entry["schema"])})


@dataclass(frozen=True)
class Snapshot:
    """The tables at ``location`` as of one version, with the job metadata (``notes``) published alongside them."""

    spark: SparkSession = field(repr=False)
    location: str
    version: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict, repr=False)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Snapshot:
        """Open the latest published snapshot, or the given ``version``. A new location has no tables."""
        location = files.absolute_path(spark, location)
        if version is None:
            version = files.latest_version(spark, location)
        if version == 0:
            return cls(spark, location)
        manifest = files.read_version(spark, location, version)
        tables = {
            name: StoredTable.from_json(entry)
            for name, entry in manifest["tables"].items()
        }
        return cls(spark, location, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        table = self._table(name)
        df = self._current(table, self._scan(table, table.folders))
        if table.partitions:
            df = df.filter(
                f"({table.partition_by[0]} IN ({', '.join(table.partitions)})) IS NOT TRUE"
            )
        for folder in table.partitions.values():
            df = df.unionByName(self._scan(table, [folder]))
        return df

    def read_keys(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows of a change table that match ``keys_df`` on the first key column, without a full scan."""
        table = self._table(name)
        df = self._scan(table, table.folders)
        return self._current(
            table,
            (
                changes.filter_changes_by_keys(df, keys_df, table.key[0])
                if table.folders
                else df
            ),
        )

    def declare(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        existing: str | None = None,
        key: Sequence[str] = (),
    ) -> Snapshot:
        """Register a table if it does not exist, either empty or referencing ``existing`` files in place."""
        if name in self.tables:
            return self
        folders = [files.absolute_path(self.spark, existing)] if existing else []
        return self._with_table(
            name, StoredTable(schema, partition_by, folders, key=key)
        )

    def adopt(
        self, name: str, source: Snapshot, source_name: str | None = None
    ) -> Snapshot:
        """Shallow-clone a table from another snapshot, sharing its files instead of copying them."""
        return self._with_table(name, source._table(source_name or name))

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> Snapshot:
        """Overwrite the table's data and schema with ``df``. A ``key`` permanently converts it to a change table."""
        previous_table = self.tables.get(name, StoredTable(df.schema))
        key = key or previous_table.key
        table = StoredTable(
            df.schema, () if key else previous_table.partition_by, key=key
        )
        return self._with_table(name, table, folders=[self._write(name, table, df)])

    def rewrite(self, name: str) -> Snapshot:
        """Compact a table into a single folder containing only its current rows."""
        table = self._table(name)
        if not table.key:
            return self.replace(name, self.read(name))
        df = changes.compact_changes(self._scan(table, table.folders), table.key)
        folder = self.new_folder(name)
        df.write.options(**changes.WRITE_OPTIONS).parquet(folder)
        return self._with_table(name, table, folders=[folder])

    def replace_partition(
        self, name: str, partition_value: int, df: DataFrame
    ) -> Snapshot:
        """Overwrite the partition for ``partition_value`` with ``df``. Other partitions are not rewritten."""
        table = self._table(name)
        partitions = {
            **table.partitions,
            str(partition_value): self._write(name, table, df),
        }
        return self._with_table(name, table, partitions=partitions)

    def append(
        self, name: str, df: DataFrame, withdraw: DataFrame | None = None
    ) -> Snapshot:
        """Append ``df`` to an unpartitioned table.

        In a change table, this replaces the rows of each key in ``df`` and deletes keys found only in ``withdraw``.
        """
        table = self._table(name)
        return self._with_table(
            name,
            table,
            folders=[*table.folders, self._write(name, table, df, withdraw)],
        )

    def note(self, **notes: Any) -> Snapshot:
        """Attach JSON metadata, such as a job's report or progress, to be published with the tables."""
        return dataclasses.replace(self, notes={**self.notes, **notes})

    def publish(self) -> Snapshot:
        """Commit this snapshot as the next version. Fails if another job has published since it was opened."""
        tables = {name: table.to_json() for name, table in self.tables.items()}
        files.publish_version(
            self.spark,
            self.location,
            self.version + 1,
            {"tables": tables, "notes": self.notes},
        )
        return dataclasses.replace(self, version=self.version + 1)

    def new_folder(self, name: str) -> str:
        """Return a unique path for data to be published in the next version."""
        return files.unique_path(
            files.join_path(self.location, name), f"v{self.version + 1}"
        )

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise LookupError(f"{self.location} has no table {name!r}")
        return self.tables[name]

    def _scan(self, table: StoredTable, folders: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*table.schema, *(changes.CHANGE_FIELDS if table.key else ())]
        )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def _current(self, table: StoredTable, df: DataFrame) -> DataFrame:
        if table.key:
            df = (
                changes.get_current_rows(df, table.key)
                if len(table.folders) > 1
                else df
            ).filter("NOT _withdrawn")
        return df.selectExpr(*map(quoted, table.schema.names))

    def _write(
        self,
        name: str,
        table: StoredTable,
        df: DataFrame,
        withdraw: DataFrame | None = None,
    ) -> str:
        df = df.selectExpr(*map(quoted, table.schema.names))
        folder = self.new_folder(name)
        if table.key:
            writer = changes.build_changes(
                df, table.key, len(table.folders), withdraw
            ).write
            writer.options(**changes.WRITE_OPTIONS).parquet(folder)
        else:
            df.write.partitionBy(*table.partition_by).parquet(folder)
        return folder

    def _with_table(self, name: str, table: StoredTable, **overrides: Any) -> Snapshot:
        return dataclasses.replace(
            self, tables={**self.tables, name: dataclasses.replace(table, **overrides)}
        )
