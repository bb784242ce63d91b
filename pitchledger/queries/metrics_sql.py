"""DuckDB SQL reference implementations of the metric queries, run against views named after the input tables."""

from __future__ import annotations

from pitchledger.functions.metrics import METRICS
from pitchledger.queries.warehouse_sql import FACTS_AFTER_LOAD
from pitchledger.schemas import MEASURES, PLAYER_ATTRIBUTES

_KEY = "player_id, club_id, season_id"
_METRICS = ", ".join(METRICS)


def round2_sql(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def _with_metrics(facts_sql: str, club: str = "club_id") -> str:
    return f"""
    SELECT *,
        CASE WHEN m = 0 THEN 0 ELSE {round2_sql("goals / m * 90")} END AS goals_per_90,
        CASE WHEN m = 0 THEN 0 ELSE {round2_sql("assists / m * 90")} END AS assists_per_90,
        {round2_sql("goals_per_90 + assists_per_90")} AS output_per_90,
        CAST(CASE WHEN cards > 0 THEN round_even(m / cards, 0) ELSE m END AS BIGINT) AS minutes_per_card,
        CASE WHEN m = 0 THEN 0 WHEN m / (a * 90) > 1 THEN 100 ELSE {round2_sql("m / (a * 90) * 100")} END AS minutes_share_pct,
        CAST(CASE WHEN goals_conceded > 0 THEN round_even(m / goals_conceded, 0) ELSE m END AS BIGINT)
            AS minutes_per_goal_conceded,
        CASE WHEN m = 0 THEN 0 ELSE {round2_sql("clean_sheets / a * 100")} END AS clean_sheet_pct,
        CAST(CASE WHEN g > 0 THEN round_even(v / g, 0) ELSE 0 END AS BIGINT) AS value_per_contribution_eur,
        CAST(CASE WHEN g > 0 THEN round_even(s / g, 0) ELSE 0 END AS BIGINT) AS salary_per_contribution_eur,
        CASE WHEN output_per_90 > 0 THEN {round2_sql("v / 1000000 / output_per_90")} ELSE 0 END AS value_m_per_output,
        CASE WHEN m > 0 THEN {round2_sql("s / m")} ELSE s END AS salary_per_minute_eur,
        {round2_sql("g / greatest(club_output, 1) * 100")} AS club_output_share_pct,
        CAST(round_even(v / CASE WHEN age > 0 THEN age ELSE 25 END, 0) AS BIGINT) AS value_per_age_year_eur,
        {round2_sql("injuries / a * 10")} AS injuries_per_10_apps
    FROM (
        SELECT *,
            CAST(minutes_played AS DOUBLE) AS m,
            CAST(market_value_eur AS DOUBLE) AS v,
            CAST(goals + assists AS DOUBLE) AS g,
            CAST(CASE WHEN appearances = 0 THEN 1 ELSE appearances END AS DOUBLE) AS a,
            CAST(coalesce(salary_eur, 0) AS DOUBLE) AS s,
            yellow_cards + 2 * red_cards AS cards,
            CAST(sum(coalesce(goals, 0) + coalesce(assists, 0)) OVER (PARTITION BY {club}) AS BIGINT) AS club_output
        FROM ({facts_sql})
    )"""


_KNOWN_FACTS = "SELECT * FROM fact_player JOIN dim_player USING (player_id)"

FACTS_WITH_METRICS = _with_metrics(_KNOWN_FACTS)

ATTACKING_RATES = f"SELECT {_KEY}, goals_per_90, assists_per_90, output_per_90 FROM ({FACTS_WITH_METRICS})"

DISCIPLINE_AND_AVAILABILITY = f"""
SELECT {_KEY}, minutes_per_card, minutes_share_pct, injuries_per_10_apps FROM ({FACTS_WITH_METRICS})"""

GOALKEEPING_RATES = f"""
SELECT {_KEY}, main_position, minutes_per_goal_conceded, clean_sheet_pct FROM ({FACTS_WITH_METRICS})"""

VALUE_EFFICIENCY = f"""
SELECT {_KEY}, value_per_contribution_eur, value_m_per_output, value_per_age_year_eur FROM ({FACTS_WITH_METRICS})"""

SALARY_EFFICIENCY = f"SELECT {_KEY}, salary_per_contribution_eur, salary_per_minute_eur FROM ({FACTS_WITH_METRICS})"

CLUB_OUTPUT_SHARE = (
    f"SELECT {_KEY}, club_output, club_output_share_pct FROM ({FACTS_WITH_METRICS})"
)

SEASON_OUTPUT_SHARE = f"""
SELECT {_KEY}, club_output, club_output_share_pct FROM ({_with_metrics(_KNOWN_FACTS, club="club_id, season_id")})"""

PLAYER_METRICS = f"SELECT {_KEY}, {_METRICS} FROM fact_player LEFT JOIN ({FACTS_WITH_METRICS}) USING ({_KEY})"

REPORTING_TABLE = f"""
SELECT {_KEY}, player_name, club_name, season, {", ".join(PLAYER_ATTRIBUTES + MEASURES)}, {_METRICS}
FROM ({FACTS_WITH_METRICS}) JOIN dim_club USING (club_id) JOIN dim_season USING (season_id)"""

METRICS_AFTER_LOAD = f"""
WITH fresh AS ({_with_metrics(FACTS_AFTER_LOAD, club="club_name")}),
stale AS (SELECT * FROM ({FACTS_WITH_METRICS}) JOIN dim_club USING (club_id))
SELECT player_name, club_name, season, {", ".join(f"fresh.{name}" for name in METRICS)},
    stale.output_per_90 AS stale_output_per_90,
    stale.club_output_share_pct AS stale_club_output_share_pct,
    {" OR ".join(f"fresh.{name} IS DISTINCT FROM stale.{name}" for name in METRICS)} AS was_stale
FROM fresh LEFT JOIN stale USING (player_name, club_name, season_id) JOIN dim_season USING (season_id)"""
