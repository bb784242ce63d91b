"""DuckDB SQL equivalents of the streaming queries' final output, computed over the full input."""

from __future__ import annotations

from pitchledger.queries.pages_sql import CLASSIFIED_FETCHES
from pitchledger.queries.warehouse_sql import (
    FIRST_RECORD_PER_NAME_AND_RUN,
    SEASON_FACTS_AFTER_REPLAY,
    STAGED_STATES,
)
from pitchledger.schemas import MEASURES, PLAYER_ATTRIBUTES

CURRENT_PAGE_SIZES = """
SELECT url, fetch_id, CAST(timezone('UTC', fetched_at) AS TIMESTAMP) AS fetched_at, strlen(html) AS html_bytes
FROM stored_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

BLOCKED_FETCHES_BY_HOUR = f"""
SELECT date_trunc('hour', CAST(timezone('UTC', fetched_at) AS TIMESTAMP)) AS hour_start, kind, count(*) AS fetches,
    count(*) FILTER (NOT loaded) AS blocked, blocked / fetches AS blocked_share
FROM ({CLASSIFIED_FETCHES}) GROUP BY hour_start, kind"""

STAGING_AFTER_ALL_RUNS = f"""
SELECT * EXCLUDE (run_id), run_id AS last_run_id FROM ({STAGED_STATES})
QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY run_id DESC NULLS LAST) = 1"""

_PLAYER_COLUMNS = ", ".join(["player_name", *PLAYER_ATTRIBUTES])

SEASON_FACTS_AFTER_ALL_RUNS = f"""
WITH staging AS ({STAGING_AFTER_ALL_RUNS}), players AS (
    SELECT {_PLAYER_COLUMNS} FROM staging UNION ALL SELECT {_PLAYER_COLUMNS} FROM dim_player ANTI JOIN staging USING (player_name)
)
SELECT player_name, club_name, {", ".join(PLAYER_ATTRIBUTES + MEASURES)}
FROM ({SEASON_FACTS_AFTER_REPLAY}) JOIN players USING (player_name)"""

CLUB_OUTPUT_BY_RUN = """
SELECT run_id, club_name, count(*) AS listings,
    CAST(sum(coalesce(goals, 0) + coalesce(assists, 0)) AS BIGINT) AS club_output,
    CAST(sum(coalesce(market_value_eur, 0)) AS BIGINT) AS squad_value_eur,
    max(coalesce(goals, 0) + coalesce(assists, 0)) AS top_contribution,
    CAST(timezone('UTC', max(scraped_at)) AS TIMESTAMP) AS last_scraped_at
FROM (SELECT DISTINCT * FROM player_snapshots) GROUP BY run_id, club_name"""

PLAYER_CHANGES = f"""
WITH records AS ({FIRST_RECORD_PER_NAME_AND_RUN})
SELECT this.player_name, this.run_id, previous.run_id AS previous_run_id, previous.club_name AS old_club,
    this.club_name AS new_club, previous.market_value_eur AS old_value_eur, this.market_value_eur AS new_value_eur,
    CASE WHEN old_value_eur > 0 AND new_value_eur > 0 THEN new_value_eur - old_value_eur END AS value_change_eur
FROM records this ASOF JOIN records previous
    ON this.player_name = previous.player_name AND this.run_id > previous.run_id
WHERE old_club != new_club OR value_change_eur != 0"""
