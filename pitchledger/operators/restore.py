"""Parse typed player records from CSV backups that may contain corrupt lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    size,
    unix_micros,
    when,
)

from pitchledger.functions.csv_lines import split_fields
from pitchledger.functions.text import to_date, to_integer
from pitchledger.operators.grouping import first_per_group
from pitchledger.schemas import PLAYER_RECORD, RECORD_COLUMNS

LINE_KEY = ("file_name", "line_no")
UNLISTED_RUN = -(2**63)
# Legacy backups store age and contract end as raw site text, so unparseable values there do not invalidate a line.
LEGACY_FORMAT_ERRORS = (
    "bad_quote",
    "field_count",
    "missing_name",
    "bad_number",
    "bad_flag",
)
# This library's backups are typed and terminate every line. An unterminated last line may have truncated digits.
BACKUP_ERRORS = (*LEGACY_FORMAT_ERRORS, "bad_age", "bad_date", "cut_off")
_MISSING_NUMBER = ("", "NaN")
_STRICT_NUMBERS = [
    field.name
    for field in PLAYER_RECORD
    if field.dataType.typeName() == "long" and field.name != "age"
]


def _field(name: str) -> Column:
    return expr(f"get(fields, {RECORD_COLUMNS.index(name)})")


def validate_backup_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate rows, then apply ``validate_lines``."""
    return validate_lines(lines.distinct())


def validate_lines(
    lines: DataFrame, error_codes: Sequence[str] = LEGACY_FORMAT_ERRORS
) -> DataFrame:
    """Validate each data line, returning ``fields`` if it is valid, or ``line_text`` and a ``reason`` if corrupt.

    The reason is the first match in ``error_codes``. The ``cut_off`` check requires an ``is_cut_off`` column.
    """

    def is_invalid_number(text: Column) -> Column:
        return to_integer(text).isNull() & ~text.isin(*_MISSING_NUMBER)

    conditions = {
        "bad_quote": isnull("fields"),
        "field_count": size("fields") != len(RECORD_COLUMNS),
        "missing_name": (_field("club_name") == "") | (_field("player_name") == ""),
        "bad_number": exists(array(*map(_field, _STRICT_NUMBERS)), is_invalid_number),
        "bad_flag": ~_field("is_academy").rlike(r"(?i)\A(?:true|false|)\z"),
        "bad_age": is_invalid_number(_field("age")),
        "bad_date": (_field("contract_end") != "")
        & to_date(_field("contract_end")).isNull(),
        "cut_off": col("is_cut_off"),
    }
    reason = coalesce(*(when(conditions[code], code) for code in error_codes))
    data_lines = lines.filter("line_no != 1 AND line_text != ''")
    # The generator blocks predicate pushdown, so each line is split once however often its fields are referenced.
    split_lines = data_lines.withColumn(
        "fields", explode(array(split_fields(col("line_text"))))
    )
    validated_lines = split_lines.withColumn("reason", reason)
    return validated_lines.selectExpr(
        *LINE_KEY,
        "if(reason IS NULL, fields, NULL) AS fields",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
    )


def parse_valid_records(validated_lines: DataFrame) -> DataFrame:
    """Parse the valid lines into typed records. Empty fields and numeric ``NaN`` values become null."""
    return _cast_fields(validated_lines.filter("reason IS NULL"))


def parse_records_strict(validated_lines: DataFrame) -> DataFrame:
    """Like ``parse_valid_records``, but a corrupt line raises an error with its location when evaluated."""
    message = format_string(
        "record %s of %s is corrupt: %s", "line_no", "file_name", "reason"
    )
    return _cast_fields(
        validated_lines.filter(
            when(isnull("reason"), True).otherwise(raise_error(message))
        )
    )


def _cast_fields(lines: DataFrame) -> DataFrame:
    columns = {
        field.name: expr(
            f"try_cast(nullif(get(fields, {index}), '') AS {field.dataType.simpleString()})"
        )
        for index, field in enumerate(PLAYER_RECORD)
    }
    columns |= {
        "age": to_integer(_field("age")),
        "contract_end": to_date(_field("contract_end")),
    }
    return lines.select(
        *LINE_KEY, *(column.alias(name) for name, column in columns.items())
    )


def get_corrupt_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the corrupt lines with their raw text and first validation error."""
    return validated_lines.filter("reason IS NOT NULL").select(
        *LINE_KEY, "line_text", "reason"
    )


def backup_runs(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep the first ``parse_valid_records`` row per player name and backup, with the backup time as ``run_id``.

    Files with the same timestamp form one backup. All files without a timestamp form the oldest backup.
    """
    run_id = coalesce(unix_micros("taken_at"), lit(UNLISTED_RUN))
    run_records = records.join(manifest, "file_name", "left").withColumn(
        "run_id", run_id
    )
    return first_per_group(run_records, ["player_name", "run_id"], LINE_KEY).select(
        "run_id", *RECORD_COLUMNS
    )
