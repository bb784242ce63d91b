"""Tests that every page query returns the same rows as the pure-Python reference scraper."""

import pytest

from pitchledger.queries import pages
from tests.support.ahead import run_ahead
from tests.support.plain_pages import ReferenceScraper
from tests.support.tables import assert_same_rows, read_rows

PAGE_QUERIES = [
    pages.scan_current_pages,
    pages.extract_squad_rows,
    pages.extract_profiles,
    pages.extract_other_positions,
    pages.extract_season_totals,
    pages.extract_injuries,
    pages.extract_transfers,
    pages.summarize_injuries,
    pages.classify_player_origins,
    pages.clean_market_values,
    pages.clean_squads,
    pages.derive_page_urls,
    pages.pages_to_refetch,
    pages.crawl_coverage_by_club,
    pages.unreadable_squad_cells,
    pages.scrape_player_records,
    pages.injury_burden_by_type,
    pages.home_club_arrivals,
    pages.transfer_flows,
    pages.transfer_steps_to_home,
]


@pytest.fixture(scope="module")
def site(any_data_dir):
    return ReferenceScraper(
        read_rows(any_data_dir, "stored_pages"), read_rows(any_data_dir, "target_clubs")
    )


@pytest.fixture(scope="module")
def results(spark, any_data_dir):
    with run_ahead(spark, any_data_dir, PAGE_QUERIES) as futures:
        yield futures


@pytest.mark.parametrize("query", PAGE_QUERIES)
def test_query_matches_reference(results, site, query):
    expected = list(getattr(site, query.__name__)())
    assert expected
    assert_same_rows(results[query].result(), expected)
