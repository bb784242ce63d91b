"""Merge operations for a warehouse load. Each combines a stored table with incoming rows into its next version.

Merges never delete rows or change IDs. Incoming keys must be unique, and names are matched exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from pitchledger.schemas import (
    FACT_KEY,
    MEASURES,
    PLAYER_ATTRIBUTES,
    STAGING_COLUMNS,
    quoted,
)

_ID_BUCKETS = 4096


def coalesce_salary_sql(incoming: str, stored: str) -> str:
    """Build SQL that keeps the stored salary if the incoming one is 0 or null, since scraped pages have no salary."""
    return f"coalesce(nullif({incoming}, 0), {stored})"


def upsert(
    stored: DataFrame, incoming: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, adding an ``outcome`` of ``inserted``, ``updated`` or ``kept``.

    An update overwrites every shared column, even with null; only the salary is protected.
    Columns that exist only in the stored table, such as metrics, are unchanged on update and null on insert.
    """
    incoming_columns = set(incoming.columns)

    def build_merge_expr(name: str) -> str:
        stored_col = f"stored.{quoted(name)}"
        incoming_col = f"incoming.{quoted(name)}"
        if name in key_columns:
            return name
        if name not in incoming_columns:
            return stored_col
        if name == "salary_eur":
            return f"if(is_stored, {coalesce_salary_sql(incoming_col, stored_col)}, {incoming_col})"
        return f"if(is_incoming, {incoming_col}, {stored_col})"

    left = stored.withColumn("is_stored", lit(True)).alias("stored")
    right = incoming.withColumn("is_incoming", lit(True)).alias("incoming")
    return left.join(right, list(key_columns), "full").selectExpr(
        *(f"{build_merge_expr(name)} AS {quoted(name)}" for name in stored.columns),
        "if(is_stored, if(is_incoming, 'updated', 'kept'), 'inserted') AS outcome",
    )


def assign_ids(
    members: DataFrame,
    name_column: str,
    id_column: str,
    stored: DataFrame,
    reserved: int = 0,
) -> DataFrame:
    """Assign each new member a surrogate key greater than ``reserved`` and every ID in the ``stored`` dimension.

    Members are hashed into buckets, and IDs within a bucket increase by the number of buckets. The IDs therefore
    have gaps, but they are unique, need no global sort and are deterministic across task retries.
    """
    max_id = stored.agg(greatest(F.max(id_column), lit(reserved))).scalar()
    bucket = pmod(xxhash64(name_column), lit(_ID_BUCKETS))
    index_in_bucket = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(name_column))
        .cast("bigint")
        - 1
    )
    numbered = members.withColumn(id_column, index_in_bucket * _ID_BUCKETS + bucket + 1)
    return numbered.withColumn(id_column, col(id_column) + max_id)


def new_clubs(
    dim_club: DataFrame, records: DataFrame, reserved_id: int = 0
) -> DataFrame:
    """Build dimension rows for clubs in ``records`` missing from ``dim_club``, with IDs above ``reserved_id``."""
    new_names = (
        records.select("club_name").distinct().join(dim_club, "club_name", "left_anti")
    )
    return assign_ids(new_names, "club_name", "club_id", dim_club, reserved_id).select(
        "club_id", "club_name"
    )


def insert_new_clubs(
    dim_club: DataFrame, records: DataFrame, reserved_id: int = 0
) -> DataFrame:
    """Return the club dimension with ``new_clubs`` appended and flagged with ``is_new``."""
    new_rows = new_clubs(dim_club, records, reserved_id).withColumn("is_new", lit(True))
    return dim_club.withColumn("is_new", lit(False)).unionByName(new_rows)


def upsert_staging(stg_player: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into staging by player name. Defaults from failed pages also overwrite stored values."""
    return upsert(stg_player, records.selectExpr(*STAGING_COLUMNS), ["player_name"])


def upsert_players(
    dim_player: DataFrame, staging: DataFrame, reserved_id: int = 0
) -> DataFrame:
    """Upsert the six ``staging`` attributes into the player dimension (SCD Type 1). New IDs exceed ``reserved_id``."""
    incoming = staging.select("player_name", *PLAYER_ATTRIBUTES)
    # Assign a candidate ID to every staged player to avoid a second join to find the new ones.
    incoming = assign_ids(incoming, "player_name", "player_id", dim_player, reserved_id)
    stored = dim_player.withColumn("stored_id", col("player_id"))
    merged = upsert(stored, incoming, ["player_name"])
    return merged.withColumn("player_id", coalesce("stored_id", "player_id")).drop(
        "stored_id"
    )


def staged_facts(
    staging: DataFrame, dim_player: DataFrame, dim_club: DataFrame, season_id: int
) -> DataFrame:
    """Convert staged rows to facts for one season, dropping rows with no matching player or club ID."""
    return (
        staging.join(dim_player.select("player_name", "player_id"), "player_name")
        .join(dim_club, "club_name")
        .selectExpr(
            "player_id", "club_id", f"bigint({season_id}) AS season_id", *MEASURES
        )
    )


def upsert_facts(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert ``staged_facts`` into the fact table. If a player changes club, the previous club's fact is retained."""
    return upsert(facts, staged, FACT_KEY)
