"""Data quality checks and row counts for the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from pitchledger.operators.star import flag_known_players

FACT_ANOMALY_RULES = {
    "output_without_minutes": "minutes_played = 0 AND (goals > 0 OR assists > 0)",
    "minutes_over_possible": "minutes_played > 90 * CAST(appearances AS DECIMAL(20))",
    "no_age": "coalesce(age, 0) <= 0",
    "no_value": "coalesce(market_value_eur, 0) <= 0",
    "no_salary": "coalesce(salary_eur, 0) <= 0",
}


def audit_warehouse(
    stg_player: DataFrame,
    dim_club: DataFrame,
    dim_season: DataFrame,
    dim_player: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Count the rows flagged by each referential integrity and anomaly check. Each table is scanned once."""
    staging_counts = _count_flagged(
        _flag_dimension_match(stg_player, dim_player, "player_name"),
        rules={"staged_player_unknown": "has_player_name IS NULL"},
        lookups={"staged_club_unknown": (dim_club, "club_name")},
    )
    facts = _count_flagged(
        _flag_dimension_match(facts, dim_player, "player_id"),
        rules={"fact_player_unknown": "has_player_id IS NULL", **FACT_ANOMALY_RULES},
        lookups={
            "fact_club_unknown": (dim_club, "club_id"),
            "fact_season_unknown": (dim_season, "season_id"),
        },
    )
    return staging_counts.union(facts)


def _flag_dimension_match(
    df: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    return df.join(
        dimension.selectExpr(join_key, f"true AS has_{join_key}"), join_key, "left"
    )


def _count_flagged(
    df: DataFrame,
    rules: Mapping[str, str],
    lookups: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Count flagged rows per check, pre-aggregating by the lookup keys so a hot club key cannot skew the join."""
    counts = df.groupBy(*(key for _, key in lookups.values())).agg(
        count("*").alias("rows_checked"),
        *(expr(f"count_if({rule}) AS {name}") for name, rule in rules.items()),
    )
    for name, (dimension, key) in lookups.items():
        counts = _flag_dimension_match(counts, dimension, key).withColumn(
            name, expr(f"if(has_{key}, 0, rows_checked)")
        )
    checks = [*rules, *lookups]
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in ["rows_checked", *checks])
    )
    flagged = totals.unpivot("rows_checked", checks, "check_name", "rows_flagged")
    return flagged.select("check_name", "rows_checked", "rows_flagged")


def record_counts(facts: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Count fact rows per club and season: in total, eligible for metrics, and used by the value model."""
    return (
        flag_known_players(facts, dim_player)
        .groupBy("club_id", "season_id")
        .agg(
            count("*").alias("facts"),
            count_if("is_known").alias("analysed"),
            expr("count_if(is_known AND market_value_eur > 0)").alias("modelled"),
        )
    )


def changed_keys(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the keys of rows in ``before`` that were updated or deleted in ``after``."""
    value_struct = f"struct({', '.join(name for name in before.columns if name not in key_columns)})"
    old = before.selectExpr(*key_columns, f"{value_struct} AS old")
    new = after.selectExpr(*key_columns, f"{value_struct} AS new")
    return (
        old.join(new, list(key_columns), "left")
        .filter("old IS DISTINCT FROM new")
        .select(*key_columns)
    )
