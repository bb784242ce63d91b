"""Scouting reports over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.config import CURRENT_SEASON, Season
from pitchledger.operators import (
    club_reports,
    market_reports,
    player_reports,
    similarity,
)
from pitchledger.queries.workspace import read_facts_and_players
from pitchledger.sources.tables import read_table, read_tables


def top_producers_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regular players by output per 90 minutes for each position and season."""
    return player_reports.top_producers(*read_facts_and_players(spark, data_dir))


def bargain_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's 25 cheapest and 25 most expensive regular players by market value per unit of output."""
    return player_reports.bargain_shortlist(*read_facts_and_players(spark, data_dir))


def player_season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trends in each player's minutes, output and market value across recorded seasons."""
    return player_reports.season_trends(
        *read_tables(spark, data_dir, "fact_player", "dim_player", "dim_season")
    )


def position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's output and market value percentile ranks within their position and season."""
    return player_reports.position_percentiles(*read_facts_and_players(spark, data_dir))


def expiring_contracts(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Return transfer targets whose contracts expire in the given season, with their career totals."""
    tables = read_tables(spark, data_dir, "stg_player", "dim_player", "fact_player")
    return player_reports.expiring_contracts(*tables, season)


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar players and their cost savings for each player season with a market value."""
    return similarity.similar_players(*read_facts_and_players(spark, data_dir))


def club_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of attacking output from the top player and top three players per club and season."""
    return club_reports.club_dependency(*read_facts_and_players(spark, data_dir))


def club_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate squad value, salaries and output by club and season, with subtotals for each and a grand total."""
    return club_reports.season_rollup(*read_facts_and_players(spark, data_dir))


def academy_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the minutes and market value of home academy graduates by club and season."""
    return club_reports.academy_contribution(*read_facts_and_players(spark, data_dir))


def approx_squad_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of players and agencies per club."""
    return club_reports.squad_turnover(*read_facts_and_players(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th, 50th and 90th percentiles of market value per position and season."""
    return market_reports.value_quantiles(*read_facts_and_players(spark, data_dir))


def agency_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player counts, club counts and market value by agency."""
    return market_reports.agency_portfolios(read_table(spark, data_dir, "stg_player"))
