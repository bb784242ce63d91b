"""Player scouting reports. Facts whose player is missing from the dimension are excluded from every report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from pitchledger.config import Season
from pitchledger.functions.metrics import KNOWN_CONTRIBUTIONS
from pitchledger.operators.grouping import attach_summary, top_per_group, value_ranks
from pitchledger.operators.metrics import with_metrics
from pitchledger.operators.star import facts_with_players
from pitchledger.schemas import FACT_KEY
from pitchledger.sources.scratch import materialize

PEER_GROUP = ("season_id", "main_position")
# Ten full matches. Per-90 rates over fewer minutes are too noisy to be meaningful.
REGULAR_MINUTES = 900


def top_producers(
    facts: DataFrame,
    dim_player: DataFrame,
    count: int = 10,
    min_minutes: int = REGULAR_MINUTES,
) -> DataFrame:
    """Return the regular players with the most goals and assists per 90 minutes in each position and season."""
    regulars = facts.filter(
        f"minutes_played >= {min_minutes} AND goals IS NOT NULL AND assists IS NOT NULL"
    )
    player_metrics = with_metrics(
        facts_with_players(regulars, dim_player, "main_position")
    )
    top_players = top_per_group(
        player_metrics,
        PEER_GROUP,
        [desc("output_per_90"), "player_id", "club_id"],
        count,
    )
    return top_players.select(
        *PEER_GROUP, "place", "player_id", "club_id", "minutes_played", "output_per_90"
    )


def bargain_shortlist(
    facts: DataFrame,
    dim_player: DataFrame,
    count: int = 25,
    min_minutes: int = REGULAR_MINUTES,
) -> DataFrame:
    """Return each season's regulars with the lowest (``bargain``) and highest (``overpriced``) value/output ratio."""
    regulars = facts_with_players(
        facts.filter(f"minutes_played >= {min_minutes} AND market_value_eur > 0"),
        dim_player,
    )
    stacked = (
        with_metrics(regulars)
        .filter("output_per_90 > 0")
        .selectExpr(
            "*",
            "stack(2, 'bargain', value_m_per_output, 'overpriced', -value_m_per_output) AS (verdict, rank_by)",
        )
    )
    ranked = top_per_group(
        stacked, ["season_id", "verdict"], ["rank_by", "player_id", "club_id"], count
    )
    return ranked.select(
        "season_id",
        "verdict",
        "place",
        "player_id",
        "club_id",
        "output_per_90",
        "value_m_per_output",
    )


def season_trends(
    facts: DataFrame, dim_player: DataFrame, dim_season: DataFrame
) -> DataFrame:
    """Compare each player's season totals with their previous recorded season.

    Facts are aggregated across clubs first, so each player's window partition has one row per season.
    """
    season_totals = (
        facts.join(dim_season, "season_id")
        .groupBy("player_id", "season")
        .agg(
            F.expr("coalesce(sum(minutes_played), 0) AS minutes_played"),
            F.expr(f"sum({KNOWN_CONTRIBUTIONS}) AS contributions"),
            F.expr(
                "max(market_value_eur) FILTER (WHERE market_value_eur > 0) AS market_value_eur"
            ),
        )
    )
    career_window = "OVER (PARTITION BY player_id ORDER BY season)"
    return facts_with_players(season_totals, dim_player).selectExpr(
        "*",
        f"lag(season) {career_window} AS previous_season",
        f"minutes_played - lag(minutes_played) {career_window} AS minutes_change",
        f"market_value_eur - lag(market_value_eur) {career_window} AS value_change_eur",
        f"sum(contributions) {career_window} AS career_contributions",
    )


def position_percentiles(facts: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Compute output and market value percentile ranks among peers for each fact with minutes and a value.

    Peers share a season and position. There are only a few such groups, so a ``percent_rank`` window would sort
    the whole table in just a few tasks.
    """
    eligible = facts.filter(
        "minutes_played > 0 AND market_value_eur > 0 AND goals IS NOT NULL AND assists IS NOT NULL"
    )
    peers = with_metrics(facts_with_players(eligible, dim_player, "main_position"))
    ranked = peers = materialize(
        peers.select(*FACT_KEY, "main_position", "market_value_eur", "output_per_90"),
        "peers",
    )
    for metric, percentile in {
        "output_per_90": "output_percentile",
        "market_value_eur": "value_percentile",
    }.items():
        percent_ranks = value_ranks(peers, PEER_GROUP, metric).selectExpr(
            *PEER_GROUP,
            metric,
            "ties",
            f"below / greatest(group_rows - 1, 1) AS {percentile}",
        )
        ranked = attach_summary(
            ranked, percent_ranks, [*PEER_GROUP, metric], size="ties"
        ).drop("ties")
    return ranked.drop("market_value_eur")


def expiring_contracts(
    stg_player: DataFrame, dim_player: DataFrame, facts: DataFrame, season: Season
) -> DataFrame:
    """Return the staged players whose contract ends during ``season``, with their career totals."""
    expiring = stg_player.filter(
        col("contract_end").between(season.first_day, season.last_day)
    ).select(
        "player_name",
        "club_name",
        "main_position",
        "age",
        "agency",
        "market_value_eur",
        "contract_end",
    )
    agg_exprs = {
        "career_seasons": "count(DISTINCT season_id)",
        "career_minutes": "sum(minutes_played)",
        "career_contributions": f"sum({KNOWN_CONTRIBUTIONS})",
        "career_injuries": "sum(injuries)",
    }
    career_totals = (
        facts_with_players(
            facts, dim_player.join(expiring, "player_name", "left_semi"), "player_name"
        )
        .groupBy("player_name")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    return expiring.join(career_totals, "player_name", "left").fillna(
        0, list(agg_exprs)
    )
