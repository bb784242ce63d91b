"""Queries for the 14 player metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.config import CURRENT_SEASON, Season
from pitchledger.functions.metrics import METRICS
from pitchledger.operators import metrics
from pitchledger.plans import export
from pitchledger.plans.load import load_warehouse
from pitchledger.plans.metrics import refresh_metrics
from pitchledger.plans.warehouse import named_facts, with_previous_values
from pitchledger.queries.workspace import read_facts_and_players, clone_warehouse
from pitchledger.schemas import FACT_KEY, FACT_NATURAL_KEY
from pitchledger.sources.exports import read_by_season
from pitchledger.sources.scratch import new_scratch_path
from pitchledger.sources.tables import table_path


def attacking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals, assists and their sum per 90 minutes for each player season."""
    metric_names = ["goals_per_90", "assists_per_90", "output_per_90"]
    return metrics.select_metrics(
        *read_facts_and_players(spark, data_dir), metric_names
    )


def discipline_and_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes per card, share of possible minutes and injuries per ten appearances for each player season."""
    metric_names = ["minutes_per_card", "minutes_share_pct", "injuries_per_10_apps"]
    return metrics.select_metrics(
        *read_facts_and_players(spark, data_dir), metric_names
    )


def goalkeeping_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes per goal conceded and the clean-sheet rate for each player season, with the player's position."""
    metric_names = ["minutes_per_goal_conceded", "clean_sheet_pct"]
    return metrics.select_metrics(
        *read_facts_and_players(spark, data_dir),
        metric_names,
        attributes=["main_position"],
    )


def value_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market value per goal or assist, per point of output and per year of age for each player season."""
    metric_names = [
        "value_per_contribution_eur",
        "value_m_per_output",
        "value_per_age_year_eur",
    ]
    return metrics.select_metrics(
        *read_facts_and_players(spark, data_dir), metric_names
    )


def salary_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary per goal or assist and per minute played for each player season."""
    metric_names = ["salary_per_contribution_eur", "salary_per_minute_eur"]
    return metrics.select_metrics(
        *read_facts_and_players(spark, data_dir), metric_names
    )


def club_output_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player season's share of its club's goals and assists across all seasons."""
    return metrics.club_output_share(*read_facts_and_players(spark, data_dir))


def season_output_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player season's share of its club's goals and assists within that season."""
    return metrics.club_output_share(
        *read_facts_and_players(spark, data_dir), pool=metrics.EACH_SEASON
    )


def refresh_player_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 14 metrics back to the fact table and return them for every fact."""
    warehouse = refresh_metrics(spark, clone_warehouse(spark, data_dir).location)
    return warehouse.read("fact_player").selectExpr(*FACT_KEY, *METRICS)


def refresh_metrics_after_load(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Compute the metrics, load the batch and recompute them, flagging facts whose metrics the load left stale."""
    location = clone_warehouse(spark, data_dir).location
    refresh_metrics(spark, location)
    loaded = load_warehouse(
        spark, table_path(data_dir, "scraped_players"), location, season
    )
    refreshed = refresh_metrics(spark, location)
    all_metrics = f"struct({', '.join(METRICS)})"
    facts = with_previous_values(
        refreshed.read("fact_player"),
        loaded.read("fact_player"),
        f"{all_metrics} AS stale",
    )
    return named_facts(refreshed, facts).selectExpr(
        *FACT_NATURAL_KEY,
        *METRICS,
        "stale.output_per_90 AS stale_output_per_90",
        "stale.club_output_share_pct AS stale_club_output_share_pct",
        f"stale != {all_metrics} AS was_stale",
    )


def export_reporting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one wide table of facts, attributes and metrics, partitioned by season, and read it back."""
    export_path = new_scratch_path(spark, "reporting")
    export.export_reporting_table(
        spark, clone_warehouse(spark, data_dir).location, export_path
    )
    return read_by_season(spark, export_path)
