"""Helpers for building small input tables from lists of dicts and comparing query results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pitchledger.schemas import (
    DETAIL_DEFAULTS,
    MEASURES,
    PLAYER_ATTRIBUTES,
    STAGING_COLUMNS,
    TABLES,
)

SEASONS = [
    {"season_id": 7, "season": "2024-2025"},
    {"season_id": 3, "season": "2025-2026"},
]


def make_record(player_name, club_name="Club Norte", club_pos=1, row_pos=0, **values):
    listing = {
        "main_position": "Pivote",
        "age": 24,
        "market_value_eur": 1_000_000,
        "profile_url": f"/{player_name}",
    }
    identifiers = {
        "player_name": player_name,
        "club_name": club_name,
        "club_pos": club_pos,
        "row_pos": row_pos,
    }
    return {**identifiers, **listing, **DETAIL_DEFAULTS, **values}


def make_snapshot_row(run_id, *names, **values):
    return {
        "run_id": run_id,
        "scraped_at": datetime(2026, 1, run_id),
        **make_record(*names, **values),
    }


def make_staging_row(*names, **values):
    return select_fields(make_record(*names, **values), STAGING_COLUMNS)


def player(player_id, player_name=None, **values):
    attributes = select_fields(
        make_record(player_name or f"Player {player_id}", **values),
        ["player_name", *PLAYER_ATTRIBUTES],
    )
    return {"player_id": player_id, **attributes}


def make_club(club_id, club_name):
    return {"club_id": club_id, "club_name": club_name}


def make_fact(player_id, club_id=1, season_id=3, **values):
    return {
        "player_id": player_id,
        "club_id": club_id,
        "season_id": season_id,
        **select_fields(make_record("", **values), MEASURES),
    }


def select_fields(row, names):
    return {name: row[name] for name in names}


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(to_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(folder, **tables):
    """Write every table to `folder` as Parquet. Tables not provided are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            Path(folder) / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir, table_name):
    rows = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in rows
    ]


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(result):
    return (
        [row.asDict(recursive=True) for row in result.collect()]
        if isinstance(result, DataFrame)
        else list(result)
    )


def assert_same_rows(actual, expected):
    """Compare DataFrames or lists of dicts as multisets. Doubles must match to 11 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    actual_counts, expected_counts = (
        Counter(
            tuple(sorted((name, normalize(value)) for name, value in row.items()))
            for row in collect_rows(dataset)
        )
        for dataset in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert [dict(row) for row in unexpected[:3]] == [dict(row) for row in missing[:3]]
