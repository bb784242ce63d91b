"""DuckDB SQL equivalents of the player record queries, run against views named after the input tables."""

from __future__ import annotations

from pitchledger.schemas import PLAYER_RECORD, SEASON_COUNTS, STAGING_COLUMNS

FIRST_RECORD_PER_NAME = """
SELECT * FROM scraped_players QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY club_pos, row_pos) = 1"""

_TEXT_COLUMNS = [
    field.name for field in PLAYER_RECORD if field.dataType.typeName() == "string"
]

BACKUP_ROUND_TRIP = f"""
SELECT * EXCLUDE (club_pos, row_pos) REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)})
FROM ({FIRST_RECORD_PER_NAME})"""

_DETAIL_NUMBERS = (
    *SEASON_COUNTS,
    "injuries",
    "last_injury_days",
    "height_cm",
    "salary_eur",
)

DEFAULT_COUNTS_BY_CLUB = f"""
SELECT club_name, count(*) AS players,
    count(*) FILTER (coalesce(market_value_eur, 0) = 0) AS no_value,
    count(*) FILTER (coalesce(height_cm, 0) = 0) AS no_height,
    count(*) FILTER (foot IS NULL OR foot = 'Desconocido') AS no_foot,
    count(*) FILTER (contract_end IS NULL) AS no_contract,
    count(*) FILTER (agency IS NULL OR agency = 'Sin agente') AS no_agency,
    count(*) FILTER (coalesce(salary_eur, 0) = 0) AS no_salary,
    count(*) FILTER ((
        {" OR ".join(f"{name} != 0" for name in _DETAIL_NUMBERS)}
        OR last_injury != 'Ninguna registrada' OR foot != 'Desconocido' OR contract_end IS NOT NULL OR is_academy
        OR previous_club != 'Desconocido' OR other_positions != 'Ninguna' OR agency != 'Sin agente'
    ) IS NOT TRUE) AS failed_profiles
FROM ({FIRST_RECORD_PER_NAME}) GROUP BY club_name"""

PLAYER_NAME_COLLISIONS = f"""
SELECT player_name, count(*) + 1 AS profiles, kept.profile_url AS kept_url, kept.club_name AS kept_club,
    list(other.profile_url ORDER BY other.profile_url) AS lost_urls
FROM ({FIRST_RECORD_PER_NAME}) kept
JOIN (SELECT DISTINCT player_name, profile_url FROM scraped_players) other USING (player_name)
WHERE other.profile_url != kept.profile_url
GROUP BY player_name, kept.profile_url, kept.club_name"""

RECORD_KEYS = f"""
WITH keyed AS (
    SELECT player_name, club_name, player_id, club_id,
        (SELECT season_id FROM dim_season WHERE season = '2025-2026') AS season_id
    FROM ({FIRST_RECORD_PER_NAME}) LEFT JOIN dim_player USING (player_name) LEFT JOIN dim_club USING (club_name)
)
SELECT keyed.*, fact_player.player_id IS NOT NULL AS has_fact
FROM keyed LEFT JOIN fact_player USING (player_id, club_id, season_id)"""

_TEXT_DEFAULTS = {
    "last_injury": "Ninguna registrada",
    "foot": "Desconocido",
    "previous_club": "Desconocido",
    "other_positions": "Ninguna",
    "agency": "Sin agente",
    "club_name": "",
    "main_position": "",
    "is_academy": "false",
}

LOAD_CHANGES = " UNION ALL ".join(
    f"""
    SELECT player_name, '{name}' AS field, CAST(staged.{name} AS VARCHAR) AS old_value,
        CAST(batch.{name} AS VARCHAR) AS new_value,
        coalesce(new_value, '') IN ('', '{_TEXT_DEFAULTS.get(name, "0")}') AS is_reset
    FROM stg_player staged JOIN ({FIRST_RECORD_PER_NAME}) batch USING (player_name)
    WHERE old_value IS DISTINCT FROM new_value AND NOT (field = 'salary_eur' AND is_reset)"""
    for name in STAGING_COLUMNS[1:]
)

DEPARTED_PLAYERS = """
SELECT player_name, club_name, age, market_value_eur, contract_end FROM stg_player
WHERE player_name NOT IN (SELECT player_name FROM scraped_players)
    AND club_name IN (SELECT club_name FROM scraped_players)"""

IDENTITY_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT player_name, profile_url FROM player_snapshots UNION SELECT player_name, profile_url FROM scraped_players
), reach(profile_url, other_url) AS (
    SELECT profile_url, profile_url FROM pairs
    UNION
    SELECT reach.profile_url, namesake.profile_url
    FROM reach JOIN pairs ON pairs.profile_url = reach.other_url JOIN pairs namesake USING (player_name)
), labels AS (SELECT profile_url, min(other_url) AS group_url FROM reach GROUP BY profile_url)
SELECT player_name, profile_url, group_url,
    count(DISTINCT player_name) OVER (PARTITION BY group_url) AS group_names,
    count(DISTINCT profile_url) OVER (PARTITION BY group_url) AS group_urls
FROM pairs JOIN labels USING (profile_url)"""
