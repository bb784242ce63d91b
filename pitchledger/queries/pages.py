"""Queries over the stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchledger.config import CURRENT_SEASON, HomeClub, ScrapeSettings, Season
from pitchledger.operators import crawl, extract, market_reports, records
from pitchledger.operators.pages import page_index
from pitchledger.plans.ingest import scrape_records
from pitchledger.queries.workspace import open_stored_crawl
from pitchledger.sources.tables import (
    read_with_schema,
    read_table,
    read_tables,
    table_path,
)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, "stored_pages"), "stored_pages")


def scan_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored pages by URL: current fetch, page type, number of copies and load status."""
    return page_index(_read_pages(spark, data_dir))


def extract_squad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw name, link, position, age and value cells from every row on the squad pages."""
    return extract.squad_rows(_read_pages(spark, data_dir))


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract height, preferred foot, contract end and agency from each profile page."""
    return extract.profiles(_read_pages(spark, data_dir))


def extract_other_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the secondary positions from each profile page."""
    return extract.other_positions(_read_pages(spark, data_dir))


def extract_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine season totals from each performance page."""
    return extract.season_totals(_read_pages(spark, data_dir))


def extract_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every listed injury with its season and days out."""
    return extract.injuries(_read_pages(spark, data_dir))


def extract_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every listed transfer between two clubs."""
    return extract.transfers(_read_pages(spark, data_dir))


def summarize_injuries(
    spark: SparkSession, data_dir: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Return each player's injury count for ``season``, and their latest injury with its days out."""
    return extract.injury_summaries(_read_pages(spark, data_dir), season)


def classify_player_origins(
    spark: SparkSession, data_dir: str, home: HomeClub = HomeClub()
) -> DataFrame:
    """Classify whether each player joined the home club from its academy, from another club, or never joined."""
    return extract.origins(_read_pages(spark, data_dir), home)


def clean_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each market value string on the squad pages into whole euros."""
    return records.market_values(extract_squad_rows(spark, data_dir))


def clean_squads(
    spark: SparkSession, data_dir: str, settings: ScrapeSettings = ScrapeSettings()
) -> DataFrame:
    """Return the validated and typed squad listings of the target clubs."""
    clubs = read_table(spark, data_dir, "target_clubs")
    return records.squad_listings(extract_squad_rows(spark, data_dir), clubs, settings)


def derive_page_urls(
    spark: SparkSession, data_dir: str, settings: ScrapeSettings = ScrapeSettings()
) -> DataFrame:
    """Derive the four detail page URLs to fetch for every player of the target clubs."""
    return records.required_detail_pages(clean_squads(spark, data_dir, settings))


def pages_to_refetch(
    spark: SparkSession, data_dir: str, settings: ScrapeSettings = ScrapeSettings()
) -> DataFrame:
    """Return the required pages that are missing or blocked, so an interrupted crawl can resume."""
    return crawl.pages_to_refetch(
        *read_tables(spark, data_dir, "stored_pages", "target_clubs"), settings
    )


def crawl_coverage_by_club(
    spark: SparkSession, data_dir: str, settings: ScrapeSettings = ScrapeSettings()
) -> DataFrame:
    """Count the players found and the detail pages successfully loaded for each target club."""
    return crawl.coverage_by_club(
        *read_tables(spark, data_dir, "stored_pages", "target_clubs"), settings
    )


def unreadable_squad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market value and age strings that cannot be parsed, with their occurrence counts."""
    return crawl.find_unparseable_cells(extract_squad_rows(spark, data_dir))


def scrape_player_records(
    spark: SparkSession, data_dir: str, settings: ScrapeSettings = ScrapeSettings()
) -> DataFrame:
    """Build one 26-column record per player name from all five page types, and write the CSV backup."""
    return scrape_records(spark, open_stored_crawl(spark, data_dir, settings)).records


def injury_burden_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate injury counts and days lost by injury type and season."""
    return market_reports.injury_burden(extract_injuries(spark, data_dir))


def home_club_arrivals(
    spark: SparkSession, data_dir: str, home: HomeClub = HomeClub()
) -> DataFrame:
    """Return the home club's signings, incoming loans and promotions, which are used to classify player origins."""
    return market_reports.home_arrivals(extract_transfers(spark, data_dir), home)


def transfer_flows(
    spark: SparkSession, data_dir: str, home: HomeClub = HomeClub()
) -> DataFrame:
    """Aggregate transferred players by pair of clubs, flagging flows into the home club."""
    return market_reports.transfer_flows(extract_transfers(spark, data_dir), home)


def transfer_steps_to_home(
    spark: SparkSession, data_dir: str, home: HomeClub = HomeClub()
) -> DataFrame:
    """Return the number of hops from each club to the home club in the transfer graph."""
    return market_reports.steps_to_home(extract_transfers(spark, data_dir), home)
