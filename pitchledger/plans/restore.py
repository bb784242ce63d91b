"""Restore player records, a batch or an entire warehouse from CSV backups."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pitchledger.config import CURRENT_SEASON, Season
from pitchledger.operators import restore
from pitchledger.operators.grouping import first_per_group
from pitchledger.plans import load
from pitchledger.plans.replay import prepare_runs
from pitchledger.plans.warehouse import empty_warehouse
from pitchledger.sources.exports import check_backup
from pitchledger.sources.lines import read_lines
from pitchledger.sources.scratch import materialize
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import read_with_schema

log = logging.getLogger(__name__)


def restore_backups(spark: SparkSession, lines_path: str, location: str) -> Snapshot:
    """Publish each data line to exactly one table: ``restored_records``, or ``quarantine`` with a rejection reason."""
    return _prepare_restore(Snapshot.open(spark, location), lines_path).publish()


def load_backup(
    spark: SparkSession,
    backup_path: str,
    location: str,
    season: Season = CURRENT_SEASON,
) -> Snapshot:
    """Load a backup's CSV files as one batch, so a failed load can be retried without scraping again.

    Empty strings are read as null. Records left without a player or club, and corrupt records, are not loaded
    and go to ``records_set_aside`` with their raw text and rejection reason.
    """
    return _load_lines(
        check_backup(spark, backup_path), location, season, "records_set_aside"
    )


def load_legacy_backup(
    spark: SparkSession, path: str, location: str, season: Season = CURRENT_SEASON
) -> Snapshot:
    """Load a legacy-format CSV file, or all files under a directory, as one batch.

    Each file has a header in any language followed by one record per line (CRLF, LF or CR), so files of any size are
    supported. Records are deduplicated by player name, keeping the first valid line by file path and then position.
    Invalid lines go to ``quarantine`` with their rejection reason.
    """
    return _load_lines(
        restore.validate_lines(read_lines(spark, path)), location, season, "quarantine"
    )


def _load_lines(
    lines: DataFrame, location: str, season: Season, reject_table: str
) -> Snapshot:
    lines = materialize(lines, "lines")
    batch = materialize(
        first_per_group(
            restore.parse_valid_records(lines), ["player_name"], restore.LINE_KEY
        ),
        "batch",
    )
    warehouse = load.prepare_load(
        Snapshot.open(lines.sparkSession, location), batch, season
    )
    return _with_counts(
        warehouse.replace(reject_table, restore.get_corrupt_lines(lines)), reject_table
    ).publish()


def rebuild_warehouse(
    spark: SparkSession,
    lines_path: str,
    files_path: str,
    seasons_path: str,
    location: str,
    season: Season = CURRENT_SEASON,
) -> Snapshot:
    """Build a new warehouse equivalent to replaying every legacy backup into ``season`` in chronological order.

    Only the season dimension is needed from the original warehouse. All tables are published atomically, along with
    ``quarantine``, ``unlisted_files`` (no timestamp, treated as the oldest backup) and ``lost_files`` (no lines).
    """
    warehouse = empty_warehouse(spark, location).replace(
        "dim_season", read_with_schema(spark, seasons_path, "dim_season")
    )
    season_id = load.require_season(warehouse, season)
    listed_files = (
        read_with_schema(spark, files_path, "backup_files")
        .groupBy("file_name")
        .agg(F.max("taken_at").alias("taken_at"))
    )
    found_files = (
        read_with_schema(spark, lines_path, "backup_lines")
        .select("file_name")
        .distinct()
    )
    warehouse = (
        _prepare_restore(warehouse, lines_path)
        .replace(
            "unlisted_files", found_files.join(listed_files, "file_name", "left_anti")
        )
        .replace("lost_files", listed_files.join(found_files, "file_name", "left_anti"))
    )
    records = materialize(
        restore.backup_runs(warehouse.read("restored_records"), listed_files), "runs"
    )
    warehouse = prepare_runs(
        load.prepare_clubs(warehouse, records), records, season_id, restore.UNLISTED_RUN
    )
    return _with_counts(
        warehouse, "quarantine", "unlisted_files", "lost_files"
    ).publish()


def _prepare_restore(snapshot: Snapshot, lines_path: str) -> Snapshot:
    lines = materialize(
        restore.validate_backup_lines(
            read_with_schema(snapshot.spark, lines_path, "backup_lines")
        ),
        "lines",
    )
    snapshot = snapshot.replace("restored_records", restore.parse_valid_records(lines))
    return snapshot.replace("quarantine", restore.get_corrupt_lines(lines))


def _with_counts(snapshot: Snapshot, *table_names: str) -> Snapshot:
    counts = {name: snapshot.read(name).count() for name in table_names}
    for name, row_count in counts.items():
        if row_count:
            log.warning("the table %s has %d rows", name, row_count)
    return snapshot.note(**counts)
