"""Market-wide reports on player values, agencies, injuries and transfer routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lower,
    nullifzero,
    percentile_approx,
)

from pitchledger.config import HomeClub
from pitchledger.functions.page_fields import is_arrival, is_loan_return
from pitchledger.functions.text import contains_any
from pitchledger.operators.graph import shortest_paths_to_targets
from pitchledger.operators.grouping import value_ranks
from pitchledger.operators.star import facts_with_players
from pitchledger.schemas import DETAIL_DEFAULTS

PRICE_BANDS = {"p10_value_eur": 0.1, "p50_value_eur": 0.5, "p90_value_eur": 0.9}


def value_quantiles(
    facts: DataFrame, dim_player: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate market value percentiles per season and position.

    Each percentile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    valued_facts = facts_with_players(
        facts.filter("market_value_eur > 0"), dim_player, "main_position"
    )
    percentiles = percentile_approx(
        "market_value_eur", list(PRICE_BANDS.values()), accuracy
    )
    return (
        valued_facts.fillna({"main_position": ""})
        .groupBy("season_id", "main_position")
        .agg(
            count("*").alias("facts"),
            *(percentiles[index].alias(name) for index, name in enumerate(PRICE_BANDS)),
        )
    )


def agency_portfolios(stg_player: DataFrame) -> DataFrame:
    """Compute each agency's player and club counts, total and exact median market value, and most valuable player.

    Players without an agent form a heavily skewed group, which Spark's ``median`` would process in a single task.
    """
    players = stg_player.replace("", None, "agency").fillna(
        {"agency": DETAIL_DEFAULTS["agency"]}
    )
    value_filter = "FILTER (WHERE market_value_eur > 0)"
    totals = players.groupBy("agency").agg(
        count("*").alias("players"),
        count_distinct("club_name").alias("clubs"),
        expr(f"coalesce(sum(market_value_eur) {value_filter}, 0) AS total_value_eur"),
        expr(f"min(struct(-market_value_eur, player_name)) {value_filter}")[
            "player_name"
        ].alias("top_player"),
    )
    medians = (
        value_ranks(
            players.filter("market_value_eur > 0"), ["agency"], "market_value_eur"
        )
        .filter("group_rows BETWEEN 2 * below AND 2 * (below + ties)")
        .groupBy("agency")
        .agg(avg("market_value_eur").alias("median_value_eur"))
    )
    return totals.join(medians, "agency", "left").select(
        "agency",
        "players",
        "clubs",
        "total_value_eur",
        "median_value_eur",
        "top_player",
    )


def injury_burden(injuries: DataFrame) -> DataFrame:
    """Aggregate cases, players and days lost by season and injury type. The mean excludes unknown durations."""
    return injuries.groupBy("season_text", lower("injury").alias("injury")).agg(
        count("*").alias("cases"),
        count_distinct("url").alias("players"),
        F.sum("days_out").alias("total_days"),
        F.max("days_out").alias("longest_days"),
        avg(nullifzero("days_out")).alias("mean_days"),
    )


def home_arrivals(transfers: DataFrame, home: HomeClub) -> DataFrame:
    """Return the home club's incoming transfers, flagging those from its academy with ``is_academy``."""
    arrivals = transfers.filter(is_arrival(col("to_club"), col("row_text"), home))
    return arrivals.withColumn(
        "is_academy", contains_any(col("from_club"), home.academy_terms)
    )


def transfer_flows(transfers: DataFrame, home: HomeClub) -> DataFrame:
    """Count distinct players on each club-to-club route and on its reverse, excluding loan returns."""
    routes = (
        _exclude_loan_returns(transfers)
        .groupBy("from_club", "to_club")
        .agg(count_distinct("url").alias("players"))
    )
    club_pair_window = Window.partitionBy(
        least("from_club", "to_club"), greatest("from_club", "to_club")
    )
    reverse_players = F.sum("players").over(club_pair_window) - expr(
        "if(from_club = to_club, 0, players)"
    )
    return routes.withColumns(
        {
            "reverse_players": reverse_players,
            "to_home": contains_any(col("to_club"), home.arrival_terms),
        }
    )


def steps_to_home(transfers: DataFrame, home: HomeClub) -> DataFrame:
    """Return the length and next club of each club's shortest transfer path to the home club, if one exists."""
    edges = _exclude_loan_returns(transfers).selectExpr(
        "from_club AS source", "to_club AS target"
    )
    paths = shortest_paths_to_targets(
        edges, lambda club: contains_any(club, home.arrival_terms)
    )
    return paths.selectExpr("node AS club_name", "steps", "next_node AS next_club")


def _exclude_loan_returns(transfers: DataFrame) -> DataFrame:
    return transfers.filter(~is_loan_return(col("row_text")))
