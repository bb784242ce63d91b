"""Pre-load checks for a batch of player records.

``records`` is the raw output of a scrape run; ``batch`` is that output deduplicated by name with ``dedupe_players``.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from pitchledger.config import Season
from pitchledger.schemas import (
    DETAIL_DEFAULTS,
    FACT_KEY,
    LISTING_ORDER,
    PLAYER_RECORD,
    STAGING_COLUMNS,
)

_PLACEHOLDERS = {"age": 0, "market_value_eur": 0, **DETAIL_DEFAULTS}
_PLACEHOLDER_COUNTS = {
    "no_value": "market_value_eur",
    "no_height": "height_cm",
    "no_foot": "foot",
    "no_contract": "contract_end",
    "no_agency": "agency",
    "no_salary": "salary_eur",
}


def _is_placeholder(value: Column, column_name: str) -> Column:
    return value.isNull() | value.eqNullSafe(_PLACEHOLDERS.get(column_name))


def default_counts_by_club(batch: DataFrame) -> DataFrame:
    """Count, per club, the placeholders in each tracked column and the records whose 20 details are all placeholders."""
    is_placeholder = {name: _is_placeholder(col(name), name) for name in _PLACEHOLDERS}
    return batch.groupBy("club_name").agg(
        count("*").alias("players"),
        *(
            count_if(is_placeholder[name]).alias(alias)
            for alias, name in _PLACEHOLDER_COUNTS.items()
        ),
        count_if(
            reduce(operator.and_, (is_placeholder[name] for name in DETAIL_DEFAULTS))
        ).alias("failed_profiles"),
    )


def find_name_collisions(records: DataFrame) -> DataFrame:
    """Find names shared by multiple profile URLs, reporting which profile deduplication keeps and which it drops."""
    listing = struct(*LISTING_ORDER, "profile_url", "club_name")
    profiles = records.groupBy("player_name", "profile_url").agg(
        F.min(listing).alias("listing")
    )
    return (
        profiles.groupBy("player_name")
        .agg(
            count("*").alias("profiles"),
            F.min("listing").alias("kept"),
            collect_list("profile_url").alias("urls"),
        )
        .filter("profiles > 1")
        .selectExpr(
            "player_name",
            "profiles",
            "kept.profile_url AS kept_url",
            "kept.club_name AS kept_club",
            "sort_array(array_remove(urls, kept.profile_url)) AS lost_urls",
        )
    )


def resolve_record_keys(
    batch: DataFrame,
    dim_player: DataFrame,
    dim_club: DataFrame,
    dim_season: DataFrame,
    facts: DataFrame,
    season: Season,
) -> DataFrame:
    """Look up each record's player, club and season ids (null if unmatched) and flag whether its fact row exists."""
    season_id = (
        dim_season.filter(col("season") == season.label)
        .agg(F.min("season_id"))
        .scalar()
    )
    existing_facts = facts.filter(col("season_id") == season_id).selectExpr(
        *FACT_KEY, "true AS has_fact"
    )
    return (
        batch.select("player_name", "club_name", season_id.alias("season_id"))
        .join(dim_player.select("player_name", "player_id"), "player_name", "left")
        .join(dim_club, "club_name", "left")
        .join(existing_facts, list(FACT_KEY), "left")
        .selectExpr(
            "player_name", "club_name", *FACT_KEY, "has_fact IS NOT NULL AS has_fact"
        )
    )


def preview_changes(batch: DataFrame, stg_player: DataFrame) -> DataFrame:
    """List each staged value the batch would overwrite. ``is_reset`` flags a null, empty or placeholder new value."""

    def diff_column(name: str) -> Column:
        old = col(f"stored.{name}")
        new = col(f"incoming.{name}")
        is_reset = _is_placeholder(new, name)
        if PLAYER_RECORD[name].dataType.typeName() == "string":
            is_reset |= new == ""
        is_changed = ~old.eqNullSafe(new)
        return when(
            is_changed & ~is_reset if name == "salary_eur" else is_changed,
            struct(
                lit(name).alias("field"),
                old.cast("string").alias("old_value"),
                new.cast("string").alias("new_value"),
                is_reset.alias("is_reset"),
            ),
        )

    changes = array_compact(
        array(*(diff_column(name) for name in STAGING_COLUMNS if name != "player_name"))
    )
    joined = stg_player.alias("stored").join(batch.alias("incoming"), "player_name")
    return joined.select("player_name", inline(changes))


def departed_players(records: DataFrame, stg_player: DataFrame) -> DataFrame:
    """Return staged players absent from the run even though their club was scraped. Loads do not remove them."""
    # AQE can split a skewed club partition only if both sides of the join come directly from a shuffle.
    scraped_clubs = records.select("club_name").distinct().hint("rebalance")
    return (
        stg_player.join(
            records.select("player_name").distinct(), "player_name", "left_anti"
        )
        .join(scraped_clubs, "club_name", "left_semi")
        .select("player_name", "club_name", "age", "market_value_eur", "contract_end")
    )
