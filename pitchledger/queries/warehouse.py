"""Queries that load, audit and export the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pitchledger.config import CURRENT_SEASON, ScrapeSettings, Season
from pitchledger.operators import audit, merge
from pitchledger.plans import drills, load, restore, salaries
from pitchledger.plans.export import sync_with_database
from pitchledger.plans.ingest import ingest_pages
from pitchledger.plans.replay import replay_runs
from pitchledger.plans.warehouse import mark_inserted, named_facts, with_previous_values
from pitchledger.queries.records import dedupe_players
from pitchledger.queries.workspace import (
    publish_merge,
    open_stored_crawl,
    clone_warehouse,
)
from pitchledger.schemas import (
    FACT_KEY,
    FACT_NATURAL_KEY,
    MEASURES,
    PLAYER_ATTRIBUTES,
    WAREHOUSE_TABLES,
)
from pitchledger.sources.database import Database
from pitchledger.sources.exports import write_backup
from pitchledger.sources.scratch import new_scratch_path
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import read_table, read_tables, table_path


def _get_loaded_facts(
    loaded: Snapshot, before: Snapshot, season: Season, *attributes: str
) -> DataFrame:
    facts = named_facts(loaded, mark_inserted(loaded, before, season))
    return facts.selectExpr(
        *FACT_NATURAL_KEY, *FACT_KEY, *attributes, *MEASURES, "is_new"
    )


def ingest_pages_to_warehouse(
    spark: SparkSession, data_dir: str, settings: ScrapeSettings = ScrapeSettings()
) -> DataFrame:
    """Scrape the stored pages, back up and load the records, and return all facts with inserts flagged."""
    before = clone_warehouse(spark, data_dir)
    loaded = ingest_pages(
        spark, open_stored_crawl(spark, data_dir, settings), before.location
    )
    return _get_loaded_facts(loaded, before, settings.season)


def load_warehouse(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Load the pending batch through staging into the star schema and return all facts with inserts flagged."""
    before = clone_warehouse(spark, data_dir)
    loaded = load.load_warehouse(
        spark, table_path(data_dir, "scraped_players"), before.location, season
    )
    return _get_loaded_facts(loaded, before, season)


def replay_scrape_runs(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Replay the backlog of scrape runs in order and return the season's facts with inserts flagged."""
    before = clone_warehouse(spark, data_dir)
    loaded = replay_runs(
        spark, table_path(data_dir, "player_snapshots"), before.location, season
    )
    facts = _get_loaded_facts(loaded, before, season).filter(
        col("season_id") == load.require_season(loaded, season)
    )
    return facts.selectExpr("player_name", "club_name", *MEASURES, "is_new")


def load_csv_backup(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Back up the pending batch, load it from the CSV files alone, and return all facts with inserts flagged."""
    before = clone_warehouse(spark, data_dir)
    backup_dir = write_backup(
        dedupe_players(spark, data_dir), new_scratch_path(spark, "backup")
    )
    loaded = restore.load_backup(spark, backup_dir, before.location, season)
    return _get_loaded_facts(loaded, before, season, *PLAYER_ATTRIBUTES)


def rebuild_warehouse_from_backups(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Rebuild the warehouse from historical CSV backups, oldest first, and return its facts with player attributes."""
    paths = (
        table_path(data_dir, name)
        for name in ("backup_lines", "backup_files", "dim_season")
    )
    rebuilt = restore.rebuild_warehouse(
        spark, *paths, new_scratch_path(spark, "warehouse"), season
    )
    return named_facts(rebuilt).select(
        "player_name", "club_name", *FACT_KEY, *PLAYER_ATTRIBUTES, *MEASURES
    )


def load_salaries(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Merge payroll data and return the old salary, new salary and source entry ID for each staging and fact row."""
    before = clone_warehouse(spark, data_dir)
    loaded = salaries.load_salaries(
        spark, table_path(data_dir, "payroll"), before.location, season
    )
    entries = loaded.read("salary_entries")
    old_salary_expr = "salary_eur AS old_salary_eur"
    staging = (
        loaded.read("stg_player")
        .join(
            before.read("stg_player").selectExpr("player_name", old_salary_expr),
            "player_name",
        )
        .join(
            entries.filter(col("season") == season.label).select(
                "player_name", "entry_id"
            ),
            "player_name",
            "left",
        )
        .withColumns(
            {
                "table_name": lit("stg_player"),
                **dict.fromkeys(FACT_KEY, expr("bigint(NULL)")),
            }
        )
    )
    facts = (
        with_previous_values(
            loaded.read("fact_player"), before.read("fact_player"), old_salary_expr
        )
        .join(loaded.read("dim_player"), "player_id", "left")
        .join(
            entries.select("player_id", "season_id", "entry_id"),
            ["player_id", "season_id"],
            "left",
        )
        .withColumn("table_name", lit("fact_player"))
    )
    columns = [
        "table_name",
        "player_name",
        *FACT_KEY,
        "old_salary_eur",
        "salary_eur",
        "entry_id",
    ]
    return staging.select(columns).union(facts.select(columns))


def resume_stopped_load(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Interrupt and restart a load, counting the rows visible to readers before, between and after the attempts."""
    location = clone_warehouse(spark, data_dir).location
    return drills.simulate_interrupted_load(
        spark, table_path(data_dir, "scraped_players"), location, season
    )


def roll_back_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a load into an unknown season, and show that only its new clubs were published."""
    location = clone_warehouse(spark, data_dir).location
    return drills.simulate_failed_load(
        spark, table_path(data_dir, "scraped_players"), location
    )


def insert_new_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's new clubs into the club dimension, then publish and return it."""
    clubs = merge.insert_new_clubs(
        read_table(spark, data_dir, "dim_club"), dedupe_players(spark, data_dir)
    )
    return publish_merge(clubs, "dim_club", "is_new").select(
        "club_name", "club_id", "is_new"
    )


def upsert_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch into staging by player name, then publish and return the rows with their merge outcomes."""
    staging = merge.upsert_staging(
        read_table(spark, data_dir, "stg_player"), dedupe_players(spark, data_dir)
    )
    return publish_merge(staging, "stg_player", "outcome")


def upsert_player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the player dimension, then publish and return the rows with their merge outcomes."""
    players = merge.upsert_players(
        *read_tables(spark, data_dir, "dim_player", "stg_player")
    )
    players = publish_merge(players, "dim_player", "outcome")
    return players.select("player_name", "player_id", *PLAYER_ATTRIBUTES, "outcome")


def upsert_facts(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Upsert staging into the given season, then publish and return the facts with their merge outcomes."""
    return load.load_facts(spark, clone_warehouse(spark, data_dir).location, season)


def sync_facts_with_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export players and facts to a SQL database (embedded by default) and read back the joined result."""
    return sync_with_database(
        spark, clone_warehouse(spark, data_dir).location, database
    )


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys and anomalous values in the staging and fact tables."""
    return audit.audit_warehouse(*read_tables(spark, data_dir, *WAREHOUSE_TABLES))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored facts, facts eligible for metrics and facts used as model input, per club and season."""
    return audit.record_counts(
        *read_tables(spark, data_dir, "fact_player", "dim_player")
    )
