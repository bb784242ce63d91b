"""Parquet input tables, always read with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchledger.schemas import PARTITIONING, TABLES
from pitchledger.sources.files import join_path
from pitchledger.sources.snapshots import Snapshot


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the schema of the table ``name``."""
    return spark.read.schema(TABLES[name]).parquet(str(path))


def open_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    with_all_columns: Sequence[str] = (),
) -> Snapshot:
    """Open the named tables from the snapshot published in ``data_dir``, falling back to ``<name>.parquet``.

    Files are read with the declared schema. Tables in ``with_all_columns`` also keep any extra columns, placed last.
    """
    snapshot = Snapshot.open(spark, data_dir)
    for name in names:
        if name not in snapshot.tables:
            path, declared_schema = table_path(data_dir, name), TABLES[name]
            file_schema = (
                spark.read.parquet(path).schema
                if name in with_all_columns
                else declared_schema
            )
            schema = StructType(
                [
                    *declared_schema,
                    *(
                        field
                        for field in file_schema
                        if field.name not in declared_schema.names
                    ),
                ]
            )
            snapshot = snapshot.declare(
                name, schema, PARTITIONING.get(name, ()), existing=path
            )
    return snapshot


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``. Warehouse tables are all read from the same snapshot version."""
    return list(map(open_tables(spark, data_dir, *names).read, names))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return open_tables(spark, data_dir, name).read(name)
