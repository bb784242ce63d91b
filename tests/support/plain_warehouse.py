"""In-memory reference warehouse that upserts one record at a time.

Rows are identified by natural keys (names), since new surrogate keys are arbitrary.
"""

from pitchledger.schemas import (
    FACT_KEY,
    MEASURES,
    PLAYER_ATTRIBUTES,
    STAGING_COLUMNS,
    WAREHOUSE_TABLES,
)
from tests.support.tables import select_fields, read_rows, collect_rows


def deduplicate_by_name(records):
    records_desc = sorted(
        records, key=lambda row: (row["club_pos"], row["row_pos"]), reverse=True
    )
    return list({row["player_name"]: row for row in records_desc}.values())


class ReferenceWarehouse:
    def __init__(self, stg_player, dim_club, dim_season, dim_player, fact_player):
        clubs = {row["club_id"]: row["club_name"] for row in dim_club}
        seasons = {row["season_id"]: row["season"] for row in dim_season}
        players = {row["player_id"]: row["player_name"] for row in dim_player}

        def get_natural_key(row):
            return tuple(
                lookup.get(row[column], row[column])
                for lookup, column in zip([players, clubs, seasons], FACT_KEY)
            )

        self.clubs = set(clubs.values())
        self.staging = {
            row["player_name"]: select_fields(row, STAGING_COLUMNS)
            for row in stg_player
        }
        self.players = {
            row["player_name"]: select_fields(row, PLAYER_ATTRIBUTES)
            for row in dim_player
        }
        self.facts = {
            get_natural_key(row): select_fields(row, MEASURES) for row in fact_player
        }
        key_counts = [
            len(table)
            for table in (
                self.staging,
                self.clubs,
                clubs,
                self.players,
                players,
                self.facts,
            )
        ]
        assert key_counts == [
            len(table)
            for table in (
                stg_player,
                dim_club,
                dim_club,
                dim_player,
                dim_player,
                fact_player,
            )
        ]

    @classmethod
    def from_folder(cls, data_dir):
        return cls(*(read_rows(data_dir, name) for name in WAREHOUSE_TABLES))

    @classmethod
    def from_snapshot(cls, snapshot):
        return cls(*(collect_rows(snapshot.read(name)) for name in WAREHOUSE_TABLES))

    def load(self, records, season="2025-2026"):
        def upsert(table, key, row):
            preserve_salary = key in table and not row["salary_eur"]
            table[key] = row | (
                {"salary_eur": table[key]["salary_eur"]} if preserve_salary else {}
            )

        for row in deduplicate_by_name(records):
            self.clubs.add(row["club_name"])
            upsert(
                self.staging, row["player_name"], select_fields(row, STAGING_COLUMNS)
            )
        for name, row in self.staging.items():
            self.players[name] = select_fields(row, PLAYER_ATTRIBUTES)
            upsert(
                self.facts,
                (name, row["club_name"], season),
                select_fields(row, MEASURES),
            )
        return self

    def replay(self, snapshots):
        for run_id in sorted({row["run_id"] for row in snapshots}):
            self.load([row for row in snapshots if row["run_id"] == run_id])
        return self

    def assert_equals(self, snapshot):
        actual = self.from_snapshot(snapshot)
        assert actual.clubs == self.clubs
        assert actual.staging == self.staging
        assert actual.players == self.players
        assert actual.facts == self.facts
