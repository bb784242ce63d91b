"""Helpers for reading query inputs and running jobs in scratch locations without modifying those inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.config import ScrapeSettings
from pitchledger.plans.ingest import Crawl
from pitchledger.plans.warehouse import create_warehouse
from pitchledger.sources.scratch import materialize, new_scratch_path
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import read_tables, table_path


def read_facts_and_players(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "fact_player", "dim_player")


def clone_warehouse(spark: SparkSession, data_dir: str) -> Snapshot:
    """Shallow-clone the tables in ``data_dir`` into a new warehouse. No data is copied until a job changes it."""
    return create_warehouse(spark, new_scratch_path(spark, "warehouse"), data_dir)


def publish_merge(
    merged_df: DataFrame, table_name: str, report_column: str
) -> DataFrame:
    """Materialize a merge, publish it to a new location without ``report_column``, and return it with all columns."""
    spark = merged_df.sparkSession
    merged_df = materialize(merged_df, "merge")
    Snapshot.open(spark, new_scratch_path(spark, table_name)).replace(
        table_name, merged_df.drop(report_column)
    ).publish()
    return merged_df


def open_stored_crawl(
    spark: SparkSession, data_dir: str, settings: ScrapeSettings
) -> Crawl:
    """Build a crawl config for the pages and target clubs in ``data_dir``, with a new backup location."""
    pages_path = table_path(data_dir, "stored_pages")
    clubs_path = table_path(data_dir, "target_clubs")
    return Crawl(pages_path, clubs_path, new_scratch_path(spark, "backup"), settings)
