"""Player metrics over the fact table. Facts of unknown players (not in the dimension) contribute to no metric."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from pitchledger.functions.metrics import FORMULAS, METRICS, ROW_METRICS
from pitchledger.operators.grouping import attach_summary
from pitchledger.operators.star import (
    facts_with_players,
    flag_known_players,
    flag_known_players_in_place,
    named_facts,
)
from pitchledger.schemas import (
    FACT_KEY,
    FACT_NATURAL_KEY,
    MEASURES,
    PLAYER_ATTRIBUTES,
    quoted,
)
from pitchledger.sources.scratch import materialize

ALL_SEASONS = ("club_id",)
EACH_SEASON = ("club_id", "season_id")


def with_metrics(
    facts: DataFrame, metric_names: Sequence[str] = ROW_METRICS
) -> DataFrame:
    """Drop any stored metrics and recompute ``metric_names``. Spark prunes those not used downstream."""
    return facts.drop(*METRICS).selectExpr(
        "*", *(f"{FORMULAS[name]} AS {name}" for name in metric_names)
    )


def select_metrics(
    facts: DataFrame,
    dim_player: DataFrame,
    metric_names: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Select the fact key, player ``attributes`` and requested ``ROW_METRICS`` for facts of known players."""
    return with_metrics(facts_with_players(facts, dim_player, *attributes)).select(
        *FACT_KEY, *attributes, *metric_names
    )


def club_output_share(
    facts: DataFrame, dim_player: DataFrame, pool: Sequence[str] = ALL_SEASONS
) -> DataFrame:
    """Compute each known player's share of club goals and assists per fact, over ``ALL_SEASONS`` or ``EACH_SEASON``."""
    matched_facts = materialize(
        facts_with_players(facts.select(*FACT_KEY, "goals", "assists"), dim_player),
        "known-facts",
    )
    matched_facts = _with_club_output(
        matched_facts, matched_facts.withColumn("is_known", lit(True)), pool
    )
    return with_metrics(matched_facts, ["club_output_share_pct"]).select(
        *FACT_KEY, "club_output", "club_output_share_pct"
    )


def update_metrics(
    facts: DataFrame, dim_player: DataFrame, pool: Sequence[str] = ALL_SEASONS
) -> DataFrame:
    """Add or refresh the fact table's 14 metrics, setting them to null for unknown players.

    Each row is updated in place, so no facts are added or dropped and no self-join is needed.
    """
    base_columns = [quoted(name) for name in facts.columns if name not in METRICS]
    flagged_facts = flag_known_players_in_place(facts, dim_player)
    facts_with_metrics = with_metrics(
        _with_club_output(flagged_facts, flagged_facts, pool), METRICS
    )
    return facts_with_metrics.selectExpr(
        *base_columns, *(f"if(is_known, {name}, NULL) AS {name}" for name in METRICS)
    )


def reporting_table(
    facts: DataFrame, dim_player: DataFrame, dim_club: DataFrame, dim_season: DataFrame
) -> DataFrame:
    """Denormalize facts that match all three dimensions into rows of IDs, names, attributes, measures and metrics."""
    facts = _with_club_output(facts, flag_known_players(facts, dim_player), ALL_SEASONS)
    denormalized = with_metrics(
        named_facts(facts, dim_player, dim_club, dim_season), METRICS
    )
    return denormalized.selectExpr(
        *FACT_KEY, *FACT_NATURAL_KEY, *PLAYER_ATTRIBUTES, *MEASURES, *METRICS
    )


def _with_club_output(
    facts: DataFrame, flagged_facts: DataFrame, pool: Sequence[str]
) -> DataFrame:
    """Add each club's total goals and assists by known players. ``flagged_facts`` is ``facts`` with ``is_known``."""
    sum_exprs = [
        f"coalesce(sum({name}) FILTER (WHERE is_known), 0)"
        for name in ("goals", "assists")
    ]
    totals = flagged_facts.groupBy(*pool).agg(
        expr(" + ".join(sum_exprs)).alias("club_output"), count("*").alias("club_facts")
    )
    return attach_summary(facts, totals, pool, size="club_facts").drop("club_facts")
