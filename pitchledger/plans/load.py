"""Load a batch of player records through staging into the dimension and fact tables.

A load publishes twice. New clubs are committed first and are never rolled back. Staging, players and facts are
then published atomically, so a failed or interrupted load leaves them unchanged and can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitchledger.config import CURRENT_SEASON, Season
from pitchledger.operators import merge
from pitchledger.operators.records import conform_records, dedupe_players
from pitchledger.schemas import FACT_KEY
from pitchledger.sources.scratch import materialize
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import read_with_schema

log = logging.getLogger(__name__)

CLUBS_COMMITTED = "clubs committed"
STAGING_PREPARED = "staging prepared"
PLAYERS_PREPARED = "players prepared"
FACTS_PREPARED = "facts prepared"
# Key of the snapshot note in which a streaming writer stores its progress.
STREAM_NOTE = "warehouse_stream"


class LoadError(ValueError):
    """Raised when a batch cannot be loaded into the warehouse. Staging, players and facts are left unchanged."""


def load_warehouse(
    spark: SparkSession,
    batch_path: str,
    location: str,
    season: Season = CURRENT_SEASON,
    on_step: Callable[[str], None] = log.info,
) -> Snapshot:
    """Load the scrape run at ``batch_path`` into ``season``. ``on_step`` is called after each completed step."""
    return load_records(
        read_with_schema(spark, batch_path, "scraped_players"),
        location,
        season,
        on_step,
    )


def load_records(
    records: DataFrame,
    location: str,
    season: Season = CURRENT_SEASON,
    on_step: Callable[[str], None] = log.info,
) -> Snapshot:
    """Like ``load_warehouse``, but for a DataFrame with the columns of a scrape run, e.g. one converted from pandas."""
    batch = materialize(conform_records(dedupe_players(records)), "batch")
    return prepare_load(
        Snapshot.open(records.sparkSession, location), batch, season, on_step
    ).publish()


def prepare_load(
    warehouse: Snapshot,
    records: DataFrame,
    season: Season,
    on_step: Callable[[str], None] = log.info,
) -> Snapshot:
    """Commit new clubs and return the rest of the load unpublished. ``records`` must be unique by player name.

    The entire staging table is upserted into the season, including players absent from this batch.
    """
    warehouse = commit_new_clubs(warehouse, records)
    on_step(CLUBS_COMMITTED)
    season_id = require_season(warehouse, season)
    warehouse = prepare_staging(warehouse, records)
    staging = warehouse.read("stg_player")
    require_clubs(staging, warehouse.read("dim_club"))
    on_step(STAGING_PREPARED)
    warehouse = prepare_players(warehouse, staging)
    on_step(PLAYERS_PREPARED)
    warehouse = prepare_facts(warehouse, staging, season_id)
    on_step(FACTS_PREPARED)
    return warehouse


def reserve_fact_ids(warehouse: Snapshot) -> Snapshot:
    """Record the fact table's maximum ids so that new dimension rows never reuse an id held by an orphaned fact.

    Loads never create orphaned facts, so the full table scan is needed only once per warehouse.
    """
    if "reserved_ids" in warehouse.notes:
        return warehouse
    max_ids = warehouse.read("fact_player").selectExpr(
        *(f"greatest(max({name}), 0) AS {name}" for name in FACT_KEY)
    )
    return warehouse.note(reserved_ids=max_ids.first().asDict())


def commit_new_clubs(warehouse: Snapshot, records: DataFrame) -> Snapshot:
    """Append new clubs from ``records`` to ``dim_club`` and publish. This is the first step of every batch load."""
    require_batch_fed(warehouse)
    return prepare_clubs(warehouse, records).publish()


def prepare_clubs(warehouse: Snapshot, records: DataFrame) -> Snapshot:
    """Append any new clubs from ``records`` to ``dim_club`` without publishing."""
    warehouse = reserve_fact_ids(warehouse)
    new_clubs = merge.new_clubs(
        warehouse.read("dim_club"), records, warehouse.notes["reserved_ids"]["club_id"]
    )
    new_clubs = materialize(new_clubs, "new-clubs")
    return warehouse if new_clubs.isEmpty() else warehouse.append("dim_club", new_clubs)


def prepare_staging(warehouse: Snapshot, records: DataFrame) -> Snapshot:
    """Upsert ``records`` into the staging table without publishing."""
    staging = merge.upsert_staging(warehouse.read("stg_player"), records)
    return warehouse.replace("stg_player", staging.drop("outcome"))


def prepare_players(warehouse: Snapshot, staging: DataFrame) -> Snapshot:
    """Upsert ``staging`` into the player dimension without publishing. Must run after ``prepare_clubs``."""
    players = merge.upsert_players(
        warehouse.read("dim_player"),
        staging,
        warehouse.notes["reserved_ids"]["player_id"],
    )
    return warehouse.replace("dim_player", players.drop("outcome"))


def prepare_facts(warehouse: Snapshot, staging: DataFrame, season_id: int) -> Snapshot:
    """Upsert ``staging`` into one season's fact partition. Other seasons are neither shuffled nor written."""
    return warehouse.replace_partition(
        "fact_player", season_id, _merge_season(warehouse, staging, season_id)
    )


def load_facts(
    spark: SparkSession, location: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Upsert the current staging table into the fact table and return all facts with their merge ``outcome``.

    Staged players without an id are skipped; their count is published in the note ``rows_set_aside``.
    """
    warehouse = Snapshot.open(spark, location)
    staging = warehouse.read("stg_player")
    season_id = require_season(warehouse, season)
    require_clubs(staging, warehouse.read("dim_club"))
    skipped_count = staging.join(
        warehouse.read("dim_player"), "player_name", "left_anti"
    ).count()
    log.info("%d staged rows set aside because their player has no id", skipped_count)
    merged = materialize(_merge_season(warehouse, staging, season_id), "facts")
    warehouse.replace_partition("fact_player", season_id, merged).note(
        rows_set_aside=skipped_count
    ).publish()
    other_seasons = warehouse.read("fact_player").where(f"season_id != {season_id}")
    return other_seasons.withColumn("outcome", lit("kept")).unionByName(merged)


def require_batch_fed(warehouse: Snapshot) -> None:
    """Raise ``LoadError`` if a stream maintains the warehouse, since it derives the rows from its own history."""
    if STREAM_NOTE in warehouse.notes:
        raise LoadError(
            "a stream feeds this warehouse and would undo the load; start a new warehouse from it instead"
        )


def require_season(warehouse: Snapshot, season: Season) -> int:
    """Return the id of ``season``, or raise ``LoadError`` if it is not in the season dimension."""
    season_row = (
        warehouse.read("dim_season").where(col("season") == season.label).first()
    )
    if season_row is None:
        raise LoadError(f"season {season.label} is not in dim_season")
    return season_row["season_id"]


def require_clubs(staging: DataFrame, clubs: DataFrame) -> None:
    """Raise ``LoadError`` if a staged row's club is missing from ``clubs``, rather than silently dropping its fact."""
    missing = (
        staging.select("club_name")
        .distinct()
        .join(clubs, "club_name", "left_anti")
        .take(5)
    )
    if missing:
        raise LoadError(
            f"staged clubs are not in dim_club, among them {sorted(row['club_name'] for row in missing)}"
        )


def _merge_season(warehouse: Snapshot, staging: DataFrame, season_id: int) -> DataFrame:
    staged_facts = merge.staged_facts(
        staging, warehouse.read("dim_player"), warehouse.read("dim_club"), season_id
    )
    return merge.upsert_facts(
        warehouse.read("fact_player").where(f"season_id = {season_id}"), staged_facts
    )
