"""Create and query the warehouse: staging, three dimensions and a fact table, published atomically at one location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchledger.config import Season
from pitchledger.operators import star
from pitchledger.operators.merge import assign_ids
from pitchledger.plans.load import require_season, reserve_fact_ids
from pitchledger.schemas import (
    FACT_KEY,
    PARTITIONING,
    TABLES,
    WAREHOUSE_KEYS,
    WAREHOUSE_TABLES,
)
from pitchledger.sources.database import Database
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import open_tables


def create_warehouse(
    spark: SparkSession, location: str, data_dir: str | None = None
) -> Snapshot:
    """Create a warehouse, empty or from the five tables in ``data_dir``, which are read in place and never modified.

    The fact table keeps columns outside its declared schema, such as metrics and predictions. For tables maintained
    by a stream, the current rows are copied instead.
    """
    warehouse = empty_warehouse(spark, location)
    if data_dir:
        source = open_tables(
            spark, data_dir, *WAREHOUSE_TABLES, with_all_columns=["fact_player"]
        )
        for name in WAREHOUSE_TABLES:
            is_streamed = bool(source.tables[name].key)
            warehouse = (
                warehouse.replace(name, source.read(name))
                if is_streamed
                else warehouse.adopt(name, source)
            )
    return warehouse.publish()


def import_warehouse(
    spark: SparkSession,
    database: Database,
    location: str,
    sources: Mapping[str, str] | None = None,
) -> Snapshot:
    """Create a warehouse by copying its five tables from a SQL database.

    If table or column names differ there, ``sources`` maps the table to a view or subquery that renames them.
    Subqueries must be enclosed in parentheses.
    """
    warehouse = empty_warehouse(spark, location)
    for name, (key, *_) in WAREHOUSE_KEYS.items():
        df = database.read(
            spark,
            (sources or {}).get(name, name),
            split_by=key if key in FACT_KEY else None,
        )
        schema_cols = [col(field.name).cast(field.dataType) for field in TABLES[name]]
        warehouse = warehouse.replace(
            name, df.select(*schema_cols, *df.drop(*TABLES[name].names).columns)
        )
    return warehouse.publish()


def add_seasons(
    spark: SparkSession, location: str, seasons: Sequence[Season]
) -> Snapshot:
    """Add new seasons to ``dim_season``. Loads never add seasons, so a mistyped one fails instead of being stored."""
    warehouse = reserve_fact_ids(Snapshot.open(spark, location))
    existing = warehouse.read("dim_season")
    reserved_id = warehouse.notes["reserved_ids"]["season_id"]
    labels = spark.createDataFrame(
        [(season.label,) for season in set(seasons)], "season string"
    )
    new_seasons = assign_ids(
        labels.join(existing, "season", "left_anti"),
        "season",
        "season_id",
        existing,
        reserved_id,
    )
    return warehouse.replace("dim_season", existing.unionByName(new_seasons)).publish()


def named_facts(warehouse: Snapshot, facts: DataFrame | None = None) -> DataFrame:
    """Join the fact table, or any DataFrame with the fact key, to the player, club and season dimensions."""
    facts = warehouse.read("fact_player") if facts is None else facts
    return star.named_facts(
        facts, *map(warehouse.read, ("dim_player", "dim_club", "dim_season"))
    )


def with_previous_values(
    facts: DataFrame, previous_facts: DataFrame, *exprs: str
) -> DataFrame:
    """Add the SQL expressions ``exprs``, evaluated on each fact's previous version; null for newly inserted facts."""
    return facts.join(
        previous_facts.selectExpr(*FACT_KEY, *exprs), list(FACT_KEY), "left"
    )


def mark_inserted(after: Snapshot, before: Snapshot, season: Season) -> DataFrame:
    """Return the facts after a load, flagging inserted rows with ``is_new``. Only the loaded season is compared."""
    season_filter = f"season_id = {require_season(after, season)}"
    facts = after.read("fact_player")
    previous_facts = before.read("fact_player")
    joined = with_previous_values(
        facts.filter(season_filter),
        previous_facts.filter(season_filter),
        "false AS is_new",
    )
    other_seasons = facts.filter(f"NOT {season_filter}").selectExpr(
        "*", "false AS is_new"
    )
    return joined.fillna({"is_new": True}).unionByName(other_seasons)


def empty_warehouse(spark: SparkSession, location: str) -> Snapshot:
    """Return an unpublished snapshot of the five empty tables. ``location`` must not already contain tables."""
    warehouse = Snapshot.open(spark, location)
    if warehouse.tables:
        raise FileExistsError(f"{location} already holds tables")
    for name in WAREHOUSE_TABLES:
        warehouse = warehouse.declare(name, TABLES[name], PARTITIONING.get(name, ()))
    return warehouse
