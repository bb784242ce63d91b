"""Club-level reports. Facts with no match in the player dimension are excluded.

Players without a club share one club id, which makes that key heavily skewed. Every report therefore reduces each
club's rows map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    min_by,
    when,
)

from pitchledger.functions.metrics import KNOWN_CONTRIBUTIONS, share_pct
from pitchledger.operators.grouping import join_null_safe, top_per_group
from pitchledger.operators.star import facts_with_players
from pitchledger.schemas import DETAIL_DEFAULTS, FACT_KEY
from pitchledger.sources.scratch import materialize

SQUAD_KEY = ("club_id", "season_id")
# 2^14 registers give a standard error under 1%, and small sets are counted almost exactly.
_SKETCH_BITS = 14


def club_dependency(facts: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Compute the share of each squad's goals and assists contributed by its top player and its top three."""
    players = facts_with_players(facts, dim_player).selectExpr(
        *FACT_KEY, f"{KNOWN_CONTRIBUTIONS} AS contribution"
    )
    players = materialize(players, "contributions")
    totals = players.groupBy(*SQUAD_KEY).agg(
        F.sum("contribution").alias("season_output")
    )
    top_contributors = (
        top_per_group(players, SQUAD_KEY, [desc("contribution"), "player_id"], 3)
        .groupBy(*SQUAD_KEY)
        .agg(
            min_by("player_id", "place").alias("top_player_id"),
            F.max("contribution").alias("best"),
            F.sum("contribution").alias("best_three"),
        )
    )
    return totals.join(top_contributors, list(SQUAD_KEY)).selectExpr(
        *SQUAD_KEY,
        "season_output",
        "top_player_id",
        f"{share_pct('best', 'season_output')} AS top_share_pct",
        f"{share_pct('best_three', 'season_output')} AS top_three_share_pct",
    )


def season_rollup(facts: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Aggregate player counts, output, value and salary at each ``grain``: club and season, club, season, and all.

    Additive measures are rolled up from squad totals, where each player has one fact row. Only the key columns are
    expanded for the three coarser grains, which need a distinct player count.
    """
    measures = ("goals", "assists", "minutes_played", "market_value_eur", "salary_eur")
    grain = expr(
        "elt(int(grouping_id()) + 1, 'club_season', 'club', 'season', 'all') AS grain"
    )
    matched_facts = facts_with_players(facts, dim_player)
    totals = (
        matched_facts.groupBy(*SQUAD_KEY)
        .agg(count("*").alias("facts"), *(F.sum(name).alias(name) for name in measures))
        .cube(*SQUAD_KEY)
        .agg(
            grain,
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("facts", *measures)
            ),
        )
    )
    coarser_grains = matched_facts.groupingSets(
        [["club_id"], ["season_id"], []], *SQUAD_KEY
    )
    player_counts = coarser_grains.agg(
        grain, count_distinct("player_id").alias("players")
    )
    return join_null_safe(
        totals, player_counts, ["grain", *SQUAD_KEY], "left"
    ).selectExpr(
        "grain",
        *SQUAD_KEY,
        "coalesce(players, facts) AS players",
        *measures,
        "if(minutes_played > 0, (goals + assists) / minutes_played * 90, 0) AS output_per_90",
        "if(goals + assists > 0, salary_eur / (goals + assists), 0) AS salary_per_contribution_eur",
    )


def academy_contribution(facts: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Aggregate the player count, minutes and market value of home academy graduates in each squad."""
    academy_minutes = "coalesce(sum(minutes_played) FILTER (WHERE is_academy), 0)"
    return (
        facts_with_players(facts, dim_player, "is_academy")
        .groupBy(*SQUAD_KEY)
        .agg(
            count("*").alias("players"),
            count_if("is_academy").alias("academy_players"),
            expr(f"{academy_minutes} AS academy_minutes"),
            expr(
                "coalesce(sum(market_value_eur) FILTER (WHERE is_academy), 0) AS academy_value_eur"
            ),
            expr(
                f"if(sum(minutes_played) > 0, 100D * {academy_minutes} / sum(minutes_played), 0) AS academy_minutes_pct"
            ),
        )
    )


def squad_turnover(facts: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Estimate the number of distinct players and agencies per club using mergeable HyperLogLog sketches."""

    def estimate_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    agency = when(~col("agency").isin("", DETAIL_DEFAULTS["agency"]), col("agency"))
    return (
        facts_with_players(facts, dim_player, "agency")
        .groupBy("club_id")
        .agg(
            count("*").alias("facts"),
            estimate_distinct(col("player_id")).alias("players"),
            estimate_distinct(agency).alias("agencies"),
        )
    )
