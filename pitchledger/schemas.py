"""Column groups, placeholder values and the declared schema of every input table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT, _INTEGER = StringType(), LongType()

PLAYER_RECORD = StructType(
    [
        StructField("club_name", _TEXT),
        StructField("player_name", _TEXT),
        StructField("main_position", _TEXT),
        StructField("age", _INTEGER),
        StructField("market_value_eur", _INTEGER),
        StructField("profile_url", _TEXT),
        StructField("goals", _INTEGER),
        StructField("assists", _INTEGER),
        StructField("minutes_played", _INTEGER),
        StructField("appearances", _INTEGER),
        StructField("yellow_cards", _INTEGER),
        StructField("second_yellows", _INTEGER),
        StructField("red_cards", _INTEGER),
        StructField("goals_conceded", _INTEGER),
        StructField("clean_sheets", _INTEGER),
        StructField("last_injury", _TEXT),
        StructField("injuries", _INTEGER),
        StructField("last_injury_days", _INTEGER),
        StructField("height_cm", _INTEGER),
        StructField("foot", _TEXT),
        StructField("contract_end", DateType()),
        StructField("is_academy", BooleanType()),
        StructField("previous_club", _TEXT),
        StructField("other_positions", _TEXT),
        StructField("agency", _TEXT),
        StructField("salary_eur", _INTEGER),
    ]
)

RECORD_COLUMNS = tuple(PLAYER_RECORD.names)
STAGING_COLUMNS = (
    "player_name",
    *(name for name in RECORD_COLUMNS if name not in ("player_name", "profile_url")),
)
LISTING_ORDER = ("club_pos", "row_pos")
FACT_KEY = ("player_id", "club_id", "season_id")
FACT_NATURAL_KEY = ("player_name", "club_name", "season")
PLAYER_ATTRIBUTES = (
    "main_position",
    "height_cm",
    "foot",
    "is_academy",
    "agency",
    "other_positions",
)
SEASON_COUNTS = (
    "goals",
    "assists",
    "minutes_played",
    "appearances",
    "yellow_cards",
    "second_yellows",
    "red_cards",
    "goals_conceded",
    "clean_sheets",
)
INJURY_SUMMARY = ("last_injury", "injuries", "last_injury_days")
MEASURES = (
    "age",
    "market_value_eur",
    *SEASON_COUNTS,
    *INJURY_SUMMARY,
    "contract_end",
    "previous_club",
    "salary_eur",
)
MODEL_OUTPUTS = ("predicted_value_eur", "value_gap_eur")

# Defaults for a record's 20 detail columns, used when the scraped pages provide no value.
DETAIL_DEFAULTS = {
    **dict.fromkeys(SEASON_COUNTS, 0),
    "last_injury": "Ninguna registrada",
    "injuries": 0,
    "last_injury_days": 0,
    "height_cm": 0,
    "foot": "Desconocido",
    "contract_end": None,
    "is_academy": False,
    "previous_club": "Desconocido",
    "other_positions": "Ninguna",
    "agency": "Sin agente",
    "salary_eur": 0,
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. External tables may have arbitrary column names."""
    return "`" + name.replace("`", "``") + "`"


def _integer_fields(*names: str) -> list[StructField]:
    return [StructField(name, _INTEGER) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, _TEXT) for name in names]


def _record_fields(*names: str) -> list[StructField]:
    return [PLAYER_RECORD[name] for name in names]


TABLES = {
    "stored_pages": StructType(
        [
            *_integer_fields("fetch_id"),
            *_string_fields("url"),
            StructField("fetched_at", TimestampType()),
            *_string_fields("html"),
        ]
    ),
    "target_clubs": StructType(
        [*_integer_fields("club_pos"), *_string_fields("club_name", "url")]
    ),
    "scraped_players": StructType([*PLAYER_RECORD, *_integer_fields(*LISTING_ORDER)]),
    "player_snapshots": StructType(
        [
            *_integer_fields("run_id"),
            StructField("scraped_at", TimestampType()),
            *_integer_fields(*LISTING_ORDER),
            *PLAYER_RECORD,
        ]
    ),
    "backup_lines": StructType(
        [
            *_string_fields("file_name"),
            *_integer_fields("line_no"),
            *_string_fields("line_text"),
        ]
    ),
    "backup_files": StructType(
        [*_string_fields("file_name"), StructField("taken_at", TimestampType())]
    ),
    "payroll": StructType(
        [
            *_integer_fields("entry_id"),
            StructField("reported_at", TimestampType()),
            *_string_fields("player_name", "season"),
            *_integer_fields("salary_eur"),
        ]
    ),
    "stg_player": StructType(_record_fields(*STAGING_COLUMNS)),
    "dim_club": StructType([*_integer_fields("club_id"), *_string_fields("club_name")]),
    "dim_season": StructType(
        [*_integer_fields("season_id"), *_string_fields("season")]
    ),
    "dim_player": StructType(
        [
            *_integer_fields("player_id"),
            *_record_fields("player_name", *PLAYER_ATTRIBUTES),
        ]
    ),
    "fact_player": StructType(
        [*_integer_fields(*FACT_KEY), *_record_fields(*MEASURES)]
    ),
}
WAREHOUSE_KEYS = {
    "stg_player": ("player_name",),
    "dim_club": ("club_id",),
    "dim_season": ("season_id",),
    "dim_player": ("player_id",),
    "fact_player": FACT_KEY,
}
WAREHOUSE_TABLES = tuple(WAREHOUSE_KEYS)
# Each load affects a single season, so the fact table is partitioned by season.
PARTITIONING = {"fact_player": ("season_id",)}
