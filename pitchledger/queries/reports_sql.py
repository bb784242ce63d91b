"""DuckDB SQL equivalents of the scouting reports, run against views named after the input tables."""

from __future__ import annotations

from pitchledger.queries.metrics_sql import FACTS_WITH_METRICS, round2_sql

_MATCHED_FACTS = """
SELECT *, coalesce(goals, 0) + coalesce(assists, 0) AS contribution
FROM fact_player JOIN dim_player USING (player_id)"""


def _sum_or_zero(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


TOP_PRODUCERS_BY_POSITION = f"""
SELECT season_id, main_position,
    row_number() OVER (PARTITION BY season_id, main_position ORDER BY output_per_90 DESC, player_id, club_id) AS place,
    player_id, club_id, minutes_played, output_per_90
FROM ({FACTS_WITH_METRICS}) WHERE minutes_played >= 900 AND output_per_90 IS NOT NULL QUALIFY place <= 10"""

BARGAIN_SHORTLIST = " UNION ALL ".join(
    f"""
    SELECT season_id, '{verdict}' AS verdict,
        row_number() OVER (PARTITION BY season_id ORDER BY value_m_per_output {direction}, player_id, club_id) AS place,
        player_id, club_id, output_per_90, value_m_per_output
    FROM ({FACTS_WITH_METRICS})
    WHERE minutes_played >= 900 AND market_value_eur > 0 AND output_per_90 > 0 QUALIFY place <= 25"""
    for verdict, direction in [("bargain", "ASC"), ("overpriced", "DESC")]
)

PLAYER_SEASON_TRENDS = f"""
WITH seasons AS (
    SELECT player_id, season, {_sum_or_zero("minutes_played")} AS minutes_played, {_sum_or_zero("contribution")} AS contributions,
        max(market_value_eur) FILTER (market_value_eur > 0) AS market_value_eur
    FROM ({_MATCHED_FACTS}) JOIN dim_season USING (season_id) GROUP BY player_id, season
)
SELECT this.*, previous.season AS previous_season, this.minutes_played - previous.minutes_played AS minutes_change,
    this.market_value_eur - previous.market_value_eur AS value_change_eur,
    (SELECT {_sum_or_zero("contributions")} FROM seasons WHERE player_id = this.player_id AND season <= this.season)
        AS career_contributions
FROM seasons this ASOF LEFT JOIN seasons previous
    ON this.player_id = previous.player_id AND this.season > previous.season"""

POSITION_PERCENTILES = f"""
SELECT player_id, club_id, season_id, main_position, output_per_90,
    percent_rank() OVER (PARTITION BY season_id, main_position ORDER BY output_per_90) AS output_percentile,
    percent_rank() OVER (PARTITION BY season_id, main_position ORDER BY market_value_eur) AS value_percentile
FROM ({FACTS_WITH_METRICS}) WHERE minutes_played > 0 AND market_value_eur > 0 AND output_per_90 IS NOT NULL"""

EXPIRING_CONTRACTS = f"""
SELECT player_name, club_name, staged.main_position, staged.age, staged.agency, staged.market_value_eur,
    staged.contract_end, count(DISTINCT season_id) AS career_seasons, {_sum_or_zero("fact.minutes_played")} AS career_minutes,
    {_sum_or_zero("contribution")} AS career_contributions, {_sum_or_zero("fact.injuries")} AS career_injuries
FROM stg_player staged LEFT JOIN ({_MATCHED_FACTS}) fact USING (player_name)
WHERE staged.contract_end BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY ALL"""

CLUB_DEPENDENCY = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY club_id, season_id ORDER BY contribution DESC, player_id) AS place
    FROM ({_MATCHED_FACTS})
), squads AS (
    SELECT club_id, season_id, {_sum_or_zero("contribution")} AS season_output,
        min(player_id) FILTER (place = 1) AS top_player_id,
        CAST(sum(contribution) FILTER (place = 1) AS DOUBLE) AS best,
        CAST(sum(contribution) FILTER (place <= 3) AS DOUBLE) AS best_three
    FROM ranked GROUP BY club_id, season_id
)
SELECT club_id, season_id, season_output, top_player_id,
    {round2_sql("best / greatest(season_output, 1) * 100")} AS top_share_pct,
    {round2_sql("best_three / greatest(season_output, 1) * 100")} AS top_three_share_pct
FROM squads"""

CLUB_SEASON_ROLLUP = f"""
WITH totals AS (
    SELECT CASE grouping(club_id, season_id) WHEN 0 THEN 'club_season' WHEN 1 THEN 'club' WHEN 2 THEN 'season'
            ELSE 'all' END AS grain,
        club_id, season_id, count(DISTINCT player_id) AS players, {_sum_or_zero("goals")} AS goals,
        {_sum_or_zero("assists")} AS assists, {_sum_or_zero("minutes_played")} AS minutes_played,
        {_sum_or_zero("market_value_eur")} AS market_value_eur, {_sum_or_zero("salary_eur")} AS salary_eur
    FROM ({_MATCHED_FACTS}) GROUP BY CUBE (club_id, season_id)
)
SELECT *, CASE WHEN minutes_played > 0 THEN (goals + assists) / minutes_played * 90 ELSE 0 END AS output_per_90,
    CASE WHEN goals + assists > 0 THEN salary_eur / (goals + assists) ELSE 0 END AS salary_per_contribution_eur
FROM totals"""

ACADEMY_CONTRIBUTION = f"""
SELECT club_id, season_id, count(*) AS players, count(*) FILTER (is_academy) AS academy_players,
    {_sum_or_zero("CASE WHEN is_academy THEN minutes_played END")} AS academy_minutes,
    {_sum_or_zero("CASE WHEN is_academy THEN market_value_eur END")} AS academy_value_eur,
    CASE WHEN sum(minutes_played) > 0 THEN 100 * academy_minutes / sum(minutes_played) ELSE 0 END AS academy_minutes_pct
FROM ({_MATCHED_FACTS}) GROUP BY club_id, season_id"""

AGENCY_PORTFOLIOS = f"""
WITH players AS (
    SELECT coalesce(nullif(agency, ''), 'Sin agente') AS agency, player_name, club_name,
        CASE WHEN market_value_eur > 0 THEN market_value_eur END AS value
    FROM stg_player
)
SELECT agency, count(*) AS players, count(DISTINCT club_name) AS clubs, {_sum_or_zero("value")} AS total_value_eur,
    CAST(median(value) AS DOUBLE) AS median_value_eur,
    first(player_name ORDER BY value DESC, player_name) FILTER (value IS NOT NULL) AS top_player
FROM players GROUP BY agency"""
