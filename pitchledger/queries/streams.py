"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchledger.config import CURRENT_SEASON, ForestSettings, ScrapeSettings, Season
from pitchledger.plans.load import require_season
from pitchledger.plans.valuation import train_and_save_model
from pitchledger.plans.warehouse import named_facts
from pitchledger.queries.workspace import clone_warehouse
from pitchledger.schemas import MEASURES, PLAYER_ATTRIBUTES
from pitchledger.sources.scratch import new_scratch_path
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import open_tables, read_table, table_path
from pitchledger.streaming import pages, runs, scoring
from pitchledger.streaming.runner import read_stream
from pitchledger.streaming.warehouse import follow_warehouse


def _read_fetch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "stored_pages"), "stored_pages")


def _read_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "player_snapshots"), "player_snapshots"
    )


def stream_page_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetches into a table of the latest page per URL and return the size of each stored page."""
    location = new_scratch_path(spark, "stream")
    pages.follow_current_pages(
        _read_fetch_stream(spark, data_dir), location
    ).awaitTermination()
    current_pages = Snapshot.open(spark, location).read("current_pages")
    return current_pages.selectExpr(
        "url", "fetch_id", "fetched_at", "bigint(octet_length(html)) AS html_bytes"
    )


def stream_blocked_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of blocked or failed fetches per page type from the fetch stream."""
    location = new_scratch_path(spark, "stream")
    pages.follow_blocked_fetches(
        _read_fetch_stream(spark, data_dir), location
    ).awaitTermination()
    return Snapshot.open(spark, location).read("blocked_fetches")


def stream_player_records(
    spark: SparkSession, data_dir: str, settings: ScrapeSettings = ScrapeSettings()
) -> DataFrame:
    """Build player records from a stream of the five page types, which may arrive in any order."""
    location = new_scratch_path(spark, "stream")
    clubs = read_table(spark, data_dir, "target_clubs")
    pages.start_player_records_stream(
        _read_fetch_stream(spark, data_dir), clubs, location, settings
    ).awaitTermination()
    return Snapshot.open(spark, location).read("player_records")


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed player records into staging. Late or duplicate records never overwrite newer ones."""
    location = new_scratch_path(spark, "stream")
    initial_state = open_tables(spark, data_dir, "stg_player")
    runs.follow_staging(
        _read_snapshot_stream(spark, data_dir), initial_state, location
    ).awaitTermination()
    return Snapshot.open(spark, location).read("stg_player")


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Stream player records into the full star schema and return the season's facts with player attributes."""
    location = clone_warehouse(spark, data_dir).location
    follow_warehouse(
        _read_snapshot_stream(spark, data_dir), location, season
    ).awaitTermination()
    warehouse = Snapshot.open(spark, location)
    facts = named_facts(warehouse).filter(
        col("season_id") == require_season(warehouse, season)
    )
    return facts.selectExpr("player_name", "club_name", *PLAYER_ATTRIBUTES, *MEASURES)


def stream_club_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate squad size, market value and attacking output by club and scrape run."""
    location = new_scratch_path(spark, "stream")
    runs.follow_club_output(
        _read_snapshot_stream(spark, data_dir), location
    ).awaitTermination()
    return Snapshot.open(spark, location).read("club_output")


def stream_player_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each player's club or market value between scrape runs."""
    location = new_scratch_path(spark, "stream")
    runs.follow_player_changes(
        _read_snapshot_stream(spark, data_dir), location
    ).awaitTermination()
    return Snapshot.open(spark, location).read("player_changes")


def stream_value_scoring(
    spark: SparkSession, data_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train and save the market-value model, then score streamed player records with the saved model."""
    location = new_scratch_path(spark, "stream")
    model_location = new_scratch_path(spark, "model")
    train_and_save_model(
        spark, clone_warehouse(spark, data_dir).location, model_location, forest
    )
    scoring.start_value_scores_stream(
        _read_snapshot_stream(spark, data_dir), model_location, location
    ).awaitTermination()
    return scoring.read_value_scores(spark, location)
