"""Joins from the fact table to its dimensions.

Dimensions have no broadcast hint because they grow with the facts. Spark auto-broadcasts a dimension while its
files are small; beyond that both sides are shuffled and adaptive execution splits a hot club's skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from pitchledger.sources.scratch import materialize

# Maximum size of the broadcast player id bitmap, in 64-bit words.
_MOST_ID_WORDS = 1 << 20


def facts_with_players(
    facts: DataFrame, dim_player: DataFrame, *attributes: str
) -> DataFrame:
    """Inner join the facts to the player dimension, adding the given player ``attributes``."""
    return facts.join(dim_player.select("player_id", *attributes), "player_id")


def look_up_players(
    df: DataFrame, dim_player: DataFrame, *attributes: str
) -> DataFrame:
    """Add player ``attributes`` to previously joined rows, deduplicating the dimension to avoid a second fan-out."""
    return df.join(
        dim_player.select("player_id", *attributes).repartition("player_id").distinct(),
        "player_id",
    )


def filter_by_players(
    facts: DataFrame, dim_player: DataFrame, how: str = "inner"
) -> DataFrame:
    """Filter the facts with an ``inner`` or ``left_anti`` join on the dimension's player ids.

    Nearby ids are packed into the same bitmap word, so the bitmap can be broadcast even when the ids are too many,
    which avoids shuffling the facts. Falls back to a regular join if ids are duplicated or the bitmap is too large.
    """
    bitmap = dim_player.groupBy(expr("shiftright(player_id, 6) AS id_word")).agg(
        expr("bit_or(shiftleft(1L, int(player_id & 63))) AS id_bits"),
        count("player_id").alias("ids"),
    )
    num_words, words_with_duplicates = bitmap.agg(
        count("*"), expr("count_if(ids > bit_count(id_bits))")
    ).first()
    if words_with_duplicates or num_words > _MOST_ID_WORDS:
        return facts.join(dim_player.select("player_id"), "player_id", how)
    is_bit_set = expr(
        "shiftright(player_id, 6) = id_word AND getbit(id_bits, int(player_id & 63)) = 1"
    )
    return facts.join(broadcast(bitmap.drop("ids")), is_bit_set, how).drop(
        "id_word", "id_bits"
    )


def flag_known_players(facts: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Add ``is_known`` to every fact, indicating whether its player is in the dimension."""
    known_ids = dim_player.selectExpr("player_id", "true AS is_known")
    return facts.join(known_ids, "player_id", "left").fillna({"is_known": False})


def flag_known_players_in_place(facts: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Like ``flag_known_players``, but for jobs that need every fact column.

    Unknown players are found from the id column alone. They are normally few enough for Spark to
    broadcast, which avoids shuffling the wide rows.
    """
    unknown_ids = filter_by_players(
        facts.select("player_id"), dim_player, "left_anti"
    ).distinct()
    unknown_ids = materialize(unknown_ids, "unknown-players").selectExpr(
        "player_id", "false AS is_known"
    )
    return facts.join(unknown_ids, "player_id", "left").fillna({"is_known": True})


def named_facts(
    facts: DataFrame, dim_player: DataFrame, dim_club: DataFrame, dim_season: DataFrame
) -> DataFrame:
    """Inner join the facts to the player, club and season dimensions, keeping all columns."""
    return (
        facts.join(dim_season, "season_id")
        .join(dim_club, "club_id")
        .join(dim_player, "player_id")
    )
