"""Tests that every query expressible in SQL returns the same rows as its DuckDB equivalent."""

import pytest

from pitchledger.queries import (
    metrics,
    metrics_sql,
    pages,
    pages_sql,
    records,
    records_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    valuation,
    valuation_sql,
    warehouse,
    warehouse_sql,
)
from pitchledger.schemas import FACT_KEY
from tests.support.ahead import run_ahead
from tests.support.tables import assert_same_rows, select_fields, run_sql

SQL_EQUIVALENTS = {
    pages.scan_current_pages: pages_sql.CURRENT_PAGE_INDEX,
    records.dedupe_players: records_sql.FIRST_RECORD_PER_NAME,
    records.backup_players_csv: records_sql.BACKUP_ROUND_TRIP,
    records.default_counts_by_club: records_sql.DEFAULT_COUNTS_BY_CLUB,
    records.namesake_collisions: records_sql.PLAYER_NAME_COLLISIONS,
    records.resolve_record_keys: records_sql.RECORD_KEYS,
    records.preview_load_changes: records_sql.LOAD_CHANGES,
    records.departed_players: records_sql.DEPARTED_PLAYERS,
    records.player_identity_groups: records_sql.IDENTITY_GROUPS,
    warehouse.replay_scrape_runs: warehouse_sql.SEASON_FACTS_AFTER_REPLAY,
    warehouse.load_salaries: warehouse_sql.SALARIES_BEFORE_AND_AFTER,
    warehouse.resume_stopped_load: warehouse_sql.ROW_COUNTS_AROUND_STOPPED_LOAD,
    warehouse.upsert_staging: warehouse_sql.STAGING_AFTER_LOAD,
    warehouse.upsert_facts: warehouse_sql.FACTS_FROM_STAGING,
    warehouse.sync_facts_with_database: warehouse_sql.FACTS_WITH_PLAYERS,
    warehouse.audit_warehouse: warehouse_sql.WAREHOUSE_AUDIT,
    warehouse.record_counts: warehouse_sql.RECORD_COUNTS,
    metrics.attacking_rates: metrics_sql.ATTACKING_RATES,
    metrics.discipline_and_availability: metrics_sql.DISCIPLINE_AND_AVAILABILITY,
    metrics.goalkeeping_rates: metrics_sql.GOALKEEPING_RATES,
    metrics.value_efficiency: metrics_sql.VALUE_EFFICIENCY,
    metrics.salary_efficiency: metrics_sql.SALARY_EFFICIENCY,
    metrics.club_output_share: metrics_sql.CLUB_OUTPUT_SHARE,
    metrics.season_output_share: metrics_sql.SEASON_OUTPUT_SHARE,
    metrics.refresh_player_metrics: metrics_sql.PLAYER_METRICS,
    metrics.refresh_metrics_after_load: metrics_sql.METRICS_AFTER_LOAD,
    metrics.export_reporting_table: metrics_sql.REPORTING_TABLE,
    reports.top_producers_by_position: reports_sql.TOP_PRODUCERS_BY_POSITION,
    reports.bargain_shortlist: reports_sql.BARGAIN_SHORTLIST,
    reports.player_season_trends: reports_sql.PLAYER_SEASON_TRENDS,
    reports.position_percentiles: reports_sql.POSITION_PERCENTILES,
    reports.expiring_contracts: reports_sql.EXPIRING_CONTRACTS,
    reports.club_dependency: reports_sql.CLUB_DEPENDENCY,
    reports.club_season_rollup: reports_sql.CLUB_SEASON_ROLLUP,
    reports.academy_contribution: reports_sql.ACADEMY_CONTRIBUTION,
    reports.agency_portfolios: reports_sql.AGENCY_PORTFOLIOS,
    valuation.model_features: valuation_sql.MODEL_FEATURES,
    valuation.split_train_test: valuation_sql.TRAIN_TEST_SPLIT,
    valuation.mean_baseline_error: valuation_sql.MEAN_BASELINE_ERROR,
    streams.stream_page_intake: streams_sql.CURRENT_PAGE_SIZES,
    streams.stream_blocked_fetches: streams_sql.BLOCKED_FETCHES_BY_HOUR,
    streams.stream_staging_upsert: streams_sql.STAGING_AFTER_ALL_RUNS,
    streams.stream_warehouse_load: streams_sql.SEASON_FACTS_AFTER_ALL_RUNS,
    streams.stream_club_output: streams_sql.CLUB_OUTPUT_BY_RUN,
    streams.stream_player_changes: streams_sql.PLAYER_CHANGES,
}
SQL_EQUIVALENTS_WITHOUT_IDS = {
    warehouse.load_warehouse: warehouse_sql.NAMED_FACTS_AFTER_LOAD,
    warehouse.insert_new_clubs: warehouse_sql.CLUBS_AFTER_LOAD,
    warehouse.upsert_player_dimension: warehouse_sql.PLAYERS_FROM_STAGING,
}


@pytest.fixture(scope="module")
def results(spark, any_data_dir):
    with run_ahead(
        spark, any_data_dir, SQL_EQUIVALENTS | SQL_EQUIVALENTS_WITHOUT_IDS
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql(results, any_data_dir, query):
    rows = results[query].result()
    expected = run_sql(any_data_dir, SQL_EQUIVALENTS[query])
    assert list(rows[0]) == list(expected[0])
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("query", SQL_EQUIVALENTS_WITHOUT_IDS)
def test_query_matches_sql_ignoring_surrogate_keys(results, any_data_dir, query):
    rows = [
        select_fields(row, set(row) - set(FACT_KEY)) for row in results[query].result()
    ]
    assert_same_rows(rows, run_sql(any_data_dir, SQL_EQUIVALENTS_WITHOUT_IDS[query]))
