"""DuckDB SQL equivalents of the warehouse queries, run over views named after the input tables.

New surrogate keys are arbitrary, so these queries identify inserted players and clubs by name.
"""

from __future__ import annotations

from pitchledger.queries.records_sql import FIRST_RECORD_PER_NAME
from pitchledger.schemas import MEASURES, PLAYER_ATTRIBUTES, STAGING_COLUMNS

_MEASURES = ", ".join(MEASURES)
_ATTRIBUTES = ", ".join(PLAYER_ATTRIBUTES)
_STAGING = ", ".join(STAGING_COLUMNS)
_SEASON_ID = "(SELECT season_id FROM dim_season WHERE season = '2025-2026')"


def _build_upsert_sql(target_sql: str, source_sql: str, merge_keys: str) -> str:
    first_key = merge_keys.split(",")[0]
    return f"""
    SELECT incoming.* REPLACE (
            CASE WHEN previous.{first_key} IS NULL OR incoming.salary_eur != 0
                THEN incoming.salary_eur ELSE previous.salary_eur END AS salary_eur),
        CASE WHEN previous.{first_key} IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM ({source_sql}) incoming LEFT JOIN ({target_sql}) previous USING ({merge_keys})
    UNION ALL
    SELECT previous.*, 'kept' FROM ({target_sql}) previous ANTI JOIN ({source_sql}) incoming USING ({merge_keys})"""


def _build_fact_upsert_sql(staging_sql: str) -> str:
    target_sql = f"""
    SELECT player_name, club_name, season_id, {_MEASURES}
    FROM fact_player JOIN dim_player USING (player_id) JOIN dim_club USING (club_id)"""
    source_sql = f"SELECT player_name, club_name, {_SEASON_ID} AS season_id, {_MEASURES} FROM ({staging_sql})"
    return _build_upsert_sql(
        target_sql, source_sql, "player_name, club_name, season_id"
    )


STAGING_AFTER_LOAD = _build_upsert_sql(
    "SELECT * FROM stg_player",
    f"SELECT {_STAGING} FROM ({FIRST_RECORD_PER_NAME})",
    "player_name",
)

FACTS_AFTER_LOAD = _build_fact_upsert_sql(STAGING_AFTER_LOAD)

NAMED_FACTS_AFTER_LOAD = f"""
SELECT player_name, club_name, season, {_MEASURES}, outcome = 'inserted' AS is_new
FROM ({FACTS_AFTER_LOAD}) JOIN dim_season USING (season_id)"""

CLUBS_AFTER_LOAD = f"""
SELECT club_name, club_name NOT IN (SELECT club_name FROM dim_club) AS is_new
FROM (SELECT club_name FROM dim_club UNION SELECT club_name FROM ({FIRST_RECORD_PER_NAME}))"""

PLAYERS_FROM_STAGING = f"""
SELECT player_name, {_ATTRIBUTES},
    CASE WHEN player_name IN (SELECT player_name FROM dim_player) THEN 'updated' ELSE 'inserted' END AS outcome
FROM stg_player
UNION ALL
SELECT player_name, {_ATTRIBUTES}, 'kept' FROM dim_player ANTI JOIN stg_player USING (player_name)"""

FACTS_FROM_STAGING = _build_upsert_sql(
    "SELECT * FROM fact_player",
    f"""
    SELECT player_id, club_id, {_SEASON_ID} AS season_id, {_MEASURES}
    FROM stg_player JOIN dim_player USING (player_name) JOIN dim_club USING (club_name)""",
    "player_id, club_id, season_id",
)

ROW_COUNTS_AROUND_STOPPED_LOAD = f"""
WITH staging AS ({STAGING_AFTER_LOAD}), facts AS ({FACTS_AFTER_LOAD}),
counts(table_name, stored, added, rows_changed) AS (
    SELECT 'dim_club', (SELECT count(*) FROM dim_club), (SELECT count(*) FROM ({CLUBS_AFTER_LOAD}) WHERE is_new), 0
    UNION ALL
    SELECT 'stg_player', (SELECT count(*) FROM stg_player), (SELECT count(*) FROM staging WHERE outcome = 'inserted'),
        (SELECT count(*) FROM (SELECT * FROM stg_player EXCEPT SELECT {_STAGING} FROM staging))
    UNION ALL
    SELECT 'dim_player', (SELECT count(*) FROM dim_player),
        (SELECT count(*) FROM staging ANTI JOIN dim_player USING (player_name)),
        (SELECT count(*) FROM (
            SELECT player_name, {_ATTRIBUTES} FROM dim_player SEMI JOIN staging USING (player_name)
            EXCEPT SELECT player_name, {_ATTRIBUTES} FROM staging))
    UNION ALL
    SELECT 'fact_player', (SELECT count(*) FROM fact_player), (SELECT count(*) FROM facts WHERE outcome = 'inserted'),
        (SELECT count(*) FROM (
            SELECT player_name, club_name, season_id, {_MEASURES}
            FROM fact_player JOIN dim_player USING (player_id) JOIN dim_club USING (club_id)
            EXCEPT SELECT * EXCLUDE (outcome) FROM facts))
)
SELECT table_name, stored AS rows_before,
    stored + CASE WHEN table_name = 'dim_club' THEN added ELSE 0 END AS rows_at_stop,
    stored + added AS rows_after, rows_changed
FROM counts"""

FIRST_RECORD_PER_NAME_AND_RUN = """
SELECT * FROM player_snapshots
QUALIFY row_number() OVER (PARTITION BY run_id, player_name ORDER BY club_pos, row_pos) = 1"""

STAGED_STATES = f"""
WITH states AS (
    SELECT {_STAGING}, run_id FROM ({FIRST_RECORD_PER_NAME_AND_RUN}) UNION ALL SELECT {_STAGING}, NULL FROM stg_player
)
SELECT * REPLACE (
    coalesce(last_value(nullif(salary_eur, 0) IGNORE NULLS) OVER so_far, first_value(salary_eur) OVER so_far)
    AS salary_eur)
FROM states WINDOW so_far AS (PARTITION BY player_name ORDER BY run_id NULLS FIRST)"""

_LAST_LOADED_STATE_PER_CLUB = f"""
SELECT * FROM ({STAGED_STATES})
WHERE run_id IS NOT NULL OR player_name NOT IN (
    SELECT player_name FROM player_snapshots WHERE run_id = (SELECT min(run_id) FROM player_snapshots))
QUALIFY row_number() OVER (PARTITION BY player_name, club_name ORDER BY run_id DESC NULLS LAST) = 1"""

SEASON_FACTS_AFTER_REPLAY = f"""
SELECT player_name, club_name, {_MEASURES}, outcome = 'inserted' AS is_new
FROM ({_build_fact_upsert_sql(_LAST_LOADED_STATE_PER_CLUB)}) WHERE season_id = {_SEASON_ID}"""

_CHECKS = [
    (
        "staged_club_unknown",
        "stg_player",
        "club_name NOT IN (SELECT club_name FROM dim_club)",
    ),
    (
        "staged_player_unknown",
        "stg_player",
        "player_name NOT IN (SELECT player_name FROM dim_player)",
    ),
    (
        "fact_player_unknown",
        "fact_player",
        "player_id NOT IN (SELECT player_id FROM dim_player)",
    ),
    (
        "fact_club_unknown",
        "fact_player",
        "club_id NOT IN (SELECT club_id FROM dim_club)",
    ),
    (
        "fact_season_unknown",
        "fact_player",
        "season_id NOT IN (SELECT season_id FROM dim_season)",
    ),
    (
        "output_without_minutes",
        "fact_player",
        "minutes_played = 0 AND greatest(goals, assists) > 0",
    ),
    ("minutes_over_possible", "fact_player", "minutes_played > 90 * appearances"),
    ("no_age", "fact_player", "age IS NULL OR age <= 0"),
    ("no_value", "fact_player", "market_value_eur IS NULL OR market_value_eur <= 0"),
    ("no_salary", "fact_player", "salary_eur IS NULL OR salary_eur <= 0"),
]

WAREHOUSE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, (SELECT count(*) FROM {table}) AS rows_checked,
        (SELECT count(*) FROM {table} WHERE {condition}) AS rows_flagged"""
    for name, table, condition in _CHECKS
)

FACTS_WITH_PLAYERS = f"""
SELECT player_id, club_id, season_id, player_name, main_position, {_MEASURES}
FROM fact_player JOIN dim_player USING (player_id)"""

RECORD_COUNTS = """
SELECT club_id, season_id, count(*) AS facts, count(player_name) AS analysed,
    count(player_name) FILTER (market_value_eur > 0) AS modelled
FROM fact_player LEFT JOIN dim_player USING (player_id) GROUP BY club_id, season_id"""

SALARIES_BEFORE_AND_AFTER = """
WITH winners AS (
    SELECT * FROM payroll WHERE salary_eur <> 0
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY reported_at DESC, entry_id DESC) = 1
)
SELECT 'stg_player' AS table_name, s.player_name, NULL::BIGINT AS player_id, NULL::BIGINT AS club_id,
    NULL::BIGINT AS season_id, s.salary_eur AS old_salary_eur, coalesce(w.salary_eur, s.salary_eur) AS salary_eur,
    w.entry_id
FROM stg_player s LEFT JOIN winners w ON w.player_name = s.player_name AND w.season = '2025-2026'
UNION ALL
SELECT 'fact_player', p.player_name, f.player_id, f.club_id, f.season_id, f.salary_eur,
    coalesce(w.salary_eur, f.salary_eur), w.entry_id
FROM fact_player f LEFT JOIN dim_player p USING (player_id) LEFT JOIN dim_season d USING (season_id)
    LEFT JOIN winners w ON w.player_name = p.player_name AND w.season = d.season
"""
