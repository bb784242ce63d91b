"""Pure-Python reference implementation of the backup restore, using a character-by-character CSV parser."""

from datetime import datetime

from pitchledger.schemas import PLAYER_RECORD
from tests.support.plain_pages import parse_date, parse_integer
from tests.support.plain_warehouse import ReferenceWarehouse
from tests.support.tables import read_rows


def to_csv_line(record):
    values = (
        "" if record[name] is None else str(record[name])
        for name in PLAYER_RECORD.names
    )
    return ";".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text
        for text in values
    )


def split_line(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ";":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def parse_line(line):
    """Return the parsed record as a dict, or the rejection reason as a string."""
    raw_values = split_line(line)
    if raw_values is None or len(raw_values) != 26:
        return "bad_quote" if raw_values is None else "field_count"
    row = {}
    errors = set() if all(raw_values[:2]) else {"missing_name"}
    for field, text in zip(PLAYER_RECORD, raw_values):
        type_name = field.dataType.typeName()
        row[field.name] = {
            "string": text or None,
            "long": parse_integer(text),
            "boolean": {"true": True, "false": False}.get(text.lower()),
            "date": parse_date(*text.split("-")) if text.count("-") == 2 else None,
        }[type_name]
        if text and row[field.name] is None:
            errors.add("bad_flag" if type_name == "boolean" else None)
            errors.add(
                "bad_number"
                if type_name == "long" and field.name != "age" and text != "NaN"
                else None
            )
    return next(
        (
            error
            for error in ("missing_name", "bad_number", "bad_flag")
            if error in errors
        ),
        row,
    )


def restore(lines):
    valid_rows, rejected_rows = [], []
    for file_name, line_no, text in {
        (line["file_name"], line["line_no"], line["line_text"]) for line in lines
    }:
        if text and line_no != 1:
            key = {"file_name": file_name, "line_no": line_no}
            result = parse_line(text)
            if isinstance(result, dict):
                valid_rows.append(key | result)
            else:
                rejected_rows.append(key | {"line_text": text, "reason": result})
    return valid_rows, rejected_rows


def round_trip_records(records):
    """Simulate a CSV round trip: convert empty strings to null and drop records missing a player or club name."""
    normalized = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in records
    ]
    return [row for row in normalized if row["player_name"] and row["club_name"]]


def rebuild_warehouse(data_dir):
    backup_times = {
        row["file_name"]: row["taken_at"] for row in read_rows(data_dir, "backup_files")
    }
    records = [
        dict(
            row,
            run_id=backup_times.get(row["file_name"], datetime.min),
            club_pos=row["file_name"],
            row_pos=row["line_no"],
        )
        for row in restore(read_rows(data_dir, "backup_lines"))[0]
    ]
    return ReferenceWarehouse([], [], [], [], []).replay(records)
