"""Parse stored web pages into player records, back them up as CSV and load them into the warehouse."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchledger.config import ScrapeSettings
from pitchledger.operators import crawl, extract, records
from pitchledger.operators.pages import small_page_batches
from pitchledger.plans.load import prepare_load
from pitchledger.sources.exports import write_backup
from pitchledger.sources.scratch import materialize
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import read_with_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Crawl:
    """Paths to a crawl's stored pages, target clubs and backup output, plus its scrape settings."""

    pages: str
    clubs: str
    backup: str
    settings: ScrapeSettings = ScrapeSettings()


@dataclass(frozen=True)
class ScrapeResult:
    """The player records extracted from a crawl, and the target clubs for which no players were found."""

    records: DataFrame
    clubs_without_players: DataFrame


def scrape_records(spark: SparkSession, config: Crawl) -> ScrapeResult:
    """Build one record per player name, parsing each page once, and overwrite the CSV backup with the records."""
    pages = read_with_schema(spark, config.pages, "stored_pages")
    with small_page_batches(spark):
        parsed_pages = materialize(
            extract.page_digests(pages, config.settings), "digests"
        )
    clubs = read_with_schema(spark, config.clubs, "target_clubs")
    listings = records.squad_listings(
        extract.digest_squad_rows(parsed_pages), clubs, config.settings
    )
    players = materialize(
        records.assemble_records(records.dedupe_players(listings), parsed_pages),
        "records",
    )
    log.info("backup written to %s", write_backup(players, config.backup))
    return ScrapeResult(players, crawl.clubs_without_players(listings, clubs))


def ingest_pages(spark: SparkSession, config: Crawl, location: str) -> Snapshot:
    """Scrape, back up and load player records. Target clubs with no players go to ``clubs_without_players``.

    Placeholder values from a failed page overwrite stored values; only known salaries are preserved.
    """
    return prepare_ingest(Snapshot.open(spark, location), config).publish()


def prepare_ingest(warehouse: Snapshot, config: Crawl) -> Snapshot:
    """Run ``ingest_pages`` without the final publish. The backup is still written and new clubs are committed."""
    result = scrape_records(warehouse.spark, config)
    warehouse = prepare_load(warehouse, result.records, config.settings.season)
    warehouse = warehouse.replace("clubs_without_players", result.clubs_without_players)
    if empty_club_count := warehouse.read("clubs_without_players").count():
        log.warning(
            "%d target clubs gave no players; see the table clubs_without_players",
            empty_club_count,
        )
    return warehouse.note(clubs_without_players=empty_club_count)
