"""Tests for CSV, partitioned Parquet and SQL database round trips, and for restoring legacy backups."""

import csv
import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pitchledger.plans.restore import restore_backups
from pitchledger.schemas import RECORD_COLUMNS
from pitchledger.sources import exports
from pitchledger.sources.tables import read_table
from tests.support.plain_backups import to_csv_line, restore
from tests.support.tables import (
    assert_same_rows,
    make_df,
    select_fields,
    read_rows,
    make_record,
)


def make_edge_case_records():
    # Synthetic strings built from characters that CSV tools often mishandle.
    rng = random.Random(5)
    fragments = [
        *"\";,\n\r\\ \t#'\0",
        "\r\n",
        '""',
        "\ufeff",
        "\u2028",
        "\u00a0",
        "é",
        "\U0001f600",
        "a",
        "null",
    ]
    texts = [
        None,
        "",
        *fragments,
        "x" * 50_000,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(1500)),
    ]
    overrides = {
        "salary_eur": 2**63 - 1,
        "age": None,
        "contract_end": date(1, 1, 1),
        "is_academy": None,
    }
    return [
        select_fields(
            make_record(str(i), text, agency=text, **overrides), RECORD_COLUMNS
        )
        for i, text in enumerate(texts)
    ]


def test_backup_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    records = make_edge_case_records()
    backup_dir = exports.write_backup(
        make_df(spark, "scraped_players", records), str(tmp_path)
    )
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in records
    ]
    assert_same_rows(exports.read_backup(spark, str(tmp_path)), expected)

    agencies = {}
    for path in Path(urlparse(backup_dir).path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file, delimiter=";", strict=True)
            assert tuple(reader.fieldnames) == RECORD_COLUMNS
            agencies |= {row["player_name"]: row["agency"] for row in reader}
    assert agencies == {row["player_name"]: row["agency"] or "" for row in records}


def test_backup_is_replaced_only_after_successful_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        exports.read_backup(spark, str(tmp_path))
    for name in ("Ana", "Bea"):
        records_df = make_df(spark, "scraped_players", [make_record(name)])
        exports.write_backup(records_df, str(tmp_path))
    failing_df = records_df.repartition(2).selectExpr(
        "* EXCEPT (foot)", "string(raise_error('lost')) AS foot"
    )
    with pytest.raises(Exception, match="lost"):
        exports.write_backup(failing_df, str(tmp_path))
    assert [
        row["player_name"]
        for row in exports.read_backup(spark, str(tmp_path)).collect()
    ] == ["Bea"]


def test_read_backup_raises_on_corrupt_record_and_prefers_published_backup(
    spark, tmp_path
):
    # The corrupt line is synthetic.
    (tmp_path / "old.csv").write_text(
        f"header\n{to_csv_line(make_record('Ana'))}\nClub;Bea;Pivote;24\n"
    )
    with pytest.raises(Exception, match="record 3 of old.csv is corrupt: field_count"):
        exports.read_backup(spark, str(tmp_path)).count()
    exports.write_backup(
        make_df(spark, "scraped_players", [make_record("Cai")]), str(tmp_path)
    )
    assert [
        row["player_name"]
        for row in exports.read_backup(spark, str(tmp_path)).collect()
    ] == ["Cai"]


def test_export_partitions_by_season_and_replaces_previous_export(spark, tmp_path):
    exports.write_by_season(
        spark.createDataFrame([("2001-2002", 1)], "season string, goals bigint"),
        str(tmp_path),
    )
    df = spark.createDataFrame(
        [("2025-2026", 2), ("007", 3), ("", 4)], "season string, goals bigint"
    )
    export_dir = Path(urlparse(exports.write_by_season(df, str(tmp_path))).path)
    assert (export_dir / "season=2025-2026").is_dir() and len(
        list(export_dir.glob("season=*"))
    ) == 3
    assert_same_rows(exports.read_by_season(spark, str(tmp_path)), df)


def test_restored_and_quarantined_lines_match_reference(spark, any_data_dir, tmp_path):
    restored, quarantined = restore(read_rows(any_data_dir, "backup_lines"))
    tables = restore_backups(
        spark, f"{any_data_dir}/backup_lines.parquet", str(tmp_path)
    )
    assert {line["reason"] for line in quarantined} == {
        "bad_quote",
        "field_count",
        "missing_name",
        "bad_number",
        "bad_flag",
    }
    assert_same_rows(tables.read("restored_records"), restored)
    assert_same_rows(tables.read("quarantine"), quarantined)
