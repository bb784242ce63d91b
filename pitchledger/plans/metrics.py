"""Compute the 14 player metrics and write them back to the fact table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pitchledger.operators.metrics import ALL_SEASONS, update_metrics
from pitchledger.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


def refresh_metrics(
    spark: SparkSession, location: str, pool: Sequence[str] = ALL_SEASONS
) -> Snapshot:
    """Recompute the metrics and publish the fact table. The note ``facts_analysed`` counts the facts with metrics.

    Every season is rewritten, because a load changes the club totals used as denominators for older seasons' shares.
    """
    return prepare_metrics(Snapshot.open(spark, location), pool).publish()


def prepare_metrics(warehouse: Snapshot, pool: Sequence[str] = ALL_SEASONS) -> Snapshot:
    """Run ``refresh_metrics`` without publishing."""
    facts = update_metrics(
        warehouse.read("fact_player"), warehouse.read("dim_player"), pool
    )
    warehouse = warehouse.replace("fact_player", facts)
    # This metric has a fallback for every input, so it is null only for facts that were not analysed.
    analysed_count = (
        warehouse.read("fact_player")
        .filter("salary_per_minute_eur IS NOT NULL")
        .count()
    )
    log.info("analysed %d facts", analysed_count)
    return warehouse.note(facts_analysed=analysed_count)
