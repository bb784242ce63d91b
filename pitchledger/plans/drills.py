"""Recovery drills: simulate interrupted and failed loads on a warehouse copy and report the state readers see."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchledger.config import CURRENT_SEASON, Season
from pitchledger.operators.audit import changed_keys
from pitchledger.plans.load import STAGING_PREPARED, LoadError, load_warehouse
from pitchledger.schemas import WAREHOUSE_KEYS, WAREHOUSE_TABLES
from pitchledger.sources.snapshots import Snapshot


class _SimulatedCrash(Exception):
    """Raised to abort a load as if its process had crashed."""


def simulate_interrupted_load(
    spark: SparkSession,
    batch_path: str,
    location: str,
    season: Season = CURRENT_SEASON,
    crash_after: str = STAGING_PREPARED,
) -> DataFrame:
    """Abort a load after step ``crash_after``, rerun it, and return published row counts before, between and after."""

    def inject_crash(step: str) -> None:
        if step == crash_after:
            raise _SimulatedCrash

    before = Snapshot.open(spark, location)
    with suppress(_SimulatedCrash):
        load_warehouse(spark, batch_path, location, season, on_step=inject_crash)
    at_crash = Snapshot.open(spark, location)
    load_warehouse(spark, batch_path, location, season)
    snapshots = {
        "rows_before": before,
        "rows_at_stop": at_crash,
        "rows_after": Snapshot.open(spark, location),
    }
    return _count_rows(
        snapshots, [name for name in WAREHOUSE_TABLES if name != "dim_season"]
    )


def simulate_failed_load(
    spark: SparkSession, batch_path: str, location: str
) -> DataFrame:
    """Try to load the season after the latest stored one; return the error and the row counts before and after."""
    before = Snapshot.open(spark, location)
    start_year_expr = "try_cast(substring_index(season, '-', 1) AS INT)"
    (latest_year,) = (
        before.read("dim_season").selectExpr(f"max({start_year_expr})").first()
    )
    try:
        load_warehouse(
            spark,
            batch_path,
            location,
            Season((latest_year or CURRENT_SEASON.start_year) + 1),
        )
    except LoadError as error:
        snapshots = {
            "rows_before": before,
            "rows_after": Snapshot.open(spark, location),
        }
        return _count_rows(snapshots, WAREHOUSE_TABLES).withColumn(
            "failure", lit(str(error))
        )
    raise RuntimeError("the load accepted a season that dim_season lacks")


def _count_rows(snapshots: Mapping[str, Snapshot], tables: Sequence[str]) -> DataFrame:
    """Count each table's rows per snapshot, and the rows updated or deleted between the first and last snapshots."""
    count_cols = [*snapshots, "rows_changed"]

    def count_table(name: str) -> DataFrame:
        versions = [snapshot.read(name) for snapshot in snapshots.values()]
        named_dfs = zip(
            count_cols,
            [*versions, changed_keys(versions[0], versions[-1], WAREHOUSE_KEYS[name])],
        )
        tagged = reduce(
            DataFrame.union, (df.selectExpr(f"'{tag}' AS tag") for tag, df in named_dfs)
        )
        return tagged.selectExpr(
            f"'{name}' AS table_name",
            *(f"count_if(tag = '{tag}') AS {tag}" for tag in count_cols),
        )

    return reduce(DataFrame.union, map(count_table, tables))
