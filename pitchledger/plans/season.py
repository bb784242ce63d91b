"""End-to-end refresh pipeline: ingest, metrics and valuation, from stored pages to a fact table ready for reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pitchledger.config import ForestSettings
from pitchledger.plans.ingest import Crawl, prepare_ingest
from pitchledger.plans.metrics import prepare_metrics
from pitchledger.plans.valuation import prepare_values
from pitchledger.sources.snapshots import Snapshot

log = logging.getLogger(__name__)

STAGES = ("ingest", "metrics", "valuation")


def _log_stage(stage: str) -> None:
    log.info("%s published", stage)


def refresh_season(
    spark: SparkSession,
    crawl_config: Crawl,
    location: str,
    stages: Sequence[str] = STAGES,
    forest: ForestSettings = ForestSettings(),
    on_stage: Callable[[str], None] = _log_stage,
) -> Snapshot:
    """Run the given ``stages`` (all by default), publishing and then calling ``on_stage`` after each one.

    A failed stage aborts the refresh. The pending stages are published with each stage's tables, so repeating the
    call resumes from the failed stage. If another job has published in between, the refresh starts over.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    stage_handlers = {
        "ingest": lambda warehouse: prepare_ingest(warehouse, crawl_config),
        "metrics": prepare_metrics,
        "valuation": lambda warehouse: prepare_values(warehouse, forest),
    }
    pending = [stage for stage in STAGES if stage in stages]
    request_key = repr((crawl_config, pending))
    warehouse = Snapshot.open(spark, location)
    progress = warehouse.notes.get("refresh", {})
    if progress.get("pending") and (progress["request"], progress["version"]) == (
        request_key,
        warehouse.version,
    ):
        pending = progress["pending"]
    while pending:
        stage, *pending = pending
        warehouse = stage_handlers[stage](warehouse)
        progress = {
            "request": request_key,
            "pending": pending,
            "version": warehouse.version + 1,
        }
        warehouse = warehouse.note(refresh=progress).publish()
        on_stage(stage)
    return warehouse
