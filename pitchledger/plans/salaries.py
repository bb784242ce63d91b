"""Merge payroll salaries into the warehouse, since scraped pages contain no salary data."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from pitchledger.config import CURRENT_SEASON, Season
from pitchledger.operators import salaries
from pitchledger.plans.load import require_batch_fed
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import read_with_schema

log = logging.getLogger(__name__)


def load_salaries(
    spark: SparkSession,
    payroll_path: str,
    location: str,
    season: Season = CURRENT_SEASON,
) -> Snapshot:
    """Update facts with the latest salary per player and season, and staging with the salaries for ``season``.

    A player with two clubs gets the full salary at each. No rows are inserted or deleted and no other column changes.
    The selected entries are published as ``salary_entries``, and those that match no row as ``unmatched_salaries``.
    """
    warehouse = Snapshot.open(spark, location)
    require_batch_fed(warehouse)
    staging, facts, *dimensions = map(
        warehouse.read, ("stg_player", "fact_player", "dim_player", "dim_season")
    )
    payroll = read_with_schema(spark, payroll_path, "payroll")
    warehouse = warehouse.replace(
        "salary_entries", salaries.get_latest_salary_entries(payroll, *dimensions)
    )
    entries = warehouse.read("salary_entries")
    season_entries = entries.filter(col("season") == season.label)
    warehouse = (
        warehouse.replace(
            "stg_player",
            salaries.with_salaries(staging, season_entries, ["player_name"]),
        )
        .replace(
            "fact_player",
            salaries.with_salaries(facts, entries, ["player_id", "season_id"]),
        )
        .replace(
            "unmatched_salaries",
            salaries.unmatched_entries(entries, staging, facts, season.label),
        )
    )
    if unmatched_count := warehouse.read("unmatched_salaries").count():
        log.warning(
            "%d salaries reached neither staging nor a fact; see the table unmatched_salaries",
            unmatched_count,
        )
    return warehouse.note(unmatched_salaries=unmatched_count).publish()
