"""Apply payroll salaries, which are keyed by player name and season. Later entries supersede earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from pitchledger.operators.grouping import first_per_group
from pitchledger.schemas import quoted


def get_latest_salary_entries(
    payroll: DataFrame, dim_player: DataFrame, dim_season: DataFrame
) -> DataFrame:
    """Return the latest entry with a known salary per player name and season, with dimension ids where available."""
    latest_first = [desc("reported_at"), desc("entry_id")]
    return (
        first_per_group(
            payroll.filter("salary_eur != 0"), ["player_name", "season"], latest_first
        )
        .join(dim_player.select("player_name", "player_id"), "player_name", "left")
        .join(dim_season, "season", "left")
    )


def with_salaries(
    df: DataFrame, entries: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Update ``salary_eur`` from the entry matching on ``join_keys``. Unmatched rows are unchanged."""
    joined = df.join(
        entries.select(*join_keys, col("salary_eur").alias("paid_eur")),
        list(join_keys),
        "left",
    )
    return joined.withColumn(
        "salary_eur", coalesce("paid_eur", "salary_eur")
    ).selectExpr(*map(quoted, df.columns))


def unmatched_entries(
    entries: DataFrame, staging: DataFrame, facts: DataFrame, staged_season: str
) -> DataFrame:
    """Return the ``get_latest_salary_entries`` rows that match neither a fact nor a staged row in ``staged_season``."""
    staged_keys = staging.select("player_name", lit(staged_season).alias("season"))
    unstaged = entries.join(staged_keys, ["player_name", "season"], "left_anti")
    # Unknown players bypass the join to avoid skew: their null ids would all be shuffled to one task.
    without_fact = unstaged.filter("player_id IS NOT NULL").join(
        facts, ["player_id", "season_id"], "left_anti"
    )
    return unstaged.filter("player_id IS NULL").unionByName(without_fact)
