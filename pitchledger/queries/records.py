"""Queries over batches and backups of player records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.config import CURRENT_SEASON, Season
from pitchledger.operators import batch_checks, records
from pitchledger.operators.identity import identity_groups
from pitchledger.plans.restore import restore_backups
from pitchledger.sources.exports import read_backup, write_backup
from pitchledger.sources.scratch import new_scratch_path
from pitchledger.sources.tables import read_table, read_tables, table_path


def dedupe_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the pending batch by player name, keeping the first record by club order, then squad order."""
    return records.dedupe_players(read_table(spark, data_dir, "scraped_players"))


def backup_players_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated batch as a CSV backup and read it back."""
    location = new_scratch_path(spark, "backup")
    write_backup(dedupe_players(spark, data_dir), location)
    return read_backup(spark, location)


def restore_backup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore historical CSV backups and return their valid lines as typed records."""
    restored = restore_backups(
        spark, table_path(data_dir, "backup_lines"), new_scratch_path(spark, "restore")
    )
    return restored.read("restored_records")


def quarantine_backup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore historical CSV backups and return the quarantined lines with their rejection reasons."""
    restored = restore_backups(
        spark, table_path(data_dir, "backup_lines"), new_scratch_path(spark, "restore")
    )
    return restored.read("quarantine")


def default_counts_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each club's batch records that hold default values instead of scraped ones."""
    return batch_checks.default_counts_by_club(dedupe_players(spark, data_dir))


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct players who share a name and report which one deduplication keeps."""
    return batch_checks.find_name_collisions(
        read_table(spark, data_dir, "scraped_players")
    )


def resolve_record_keys(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Look up which of the batch's players, clubs and facts already exist in the warehouse."""
    tables = read_tables(
        spark, data_dir, "dim_player", "dim_club", "dim_season", "fact_player"
    )
    return batch_checks.resolve_record_keys(
        dedupe_players(spark, data_dir), *tables, season
    )


def preview_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged value the batch would overwrite, flagging those it would reset to a default."""
    return batch_checks.preview_changes(
        dedupe_players(spark, data_dir), read_table(spark, data_dir, "stg_player")
    )


def departed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged players who are no longer listed by their club."""
    return batch_checks.departed_players(
        *read_tables(spark, data_dir, "scraped_players", "stg_player")
    )


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of names and profile URLs linked by renames and name collisions across all runs."""
    history, latest_batch = read_tables(
        spark, data_dir, "player_snapshots", "scraped_players"
    )
    return identity_groups(history.unionByName(latest_batch, allowMissingColumns=True))
