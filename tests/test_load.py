from datetime import date

import pyarrow.parquet as pq
import pytest

from pitchledger.config import Season
from pitchledger.operators import merge
from pitchledger.plans import load
from pitchledger.plans.ingest import Crawl, ingest_pages
from pitchledger.plans.metrics import refresh_metrics
from pitchledger.plans.warehouse import add_seasons, create_warehouse
from pitchledger.queries.warehouse import roll_back_failed_load
from pitchledger.schemas import WAREHOUSE_TABLES
from pitchledger.sources.snapshots import Snapshot
from tests.support.plain_pages import ReferenceScraper
from tests.support.plain_warehouse import ReferenceWarehouse
from tests.support.tables import (
    SEASONS,
    to_arrow_table,
    assert_same_rows,
    make_club,
    make_fact,
    make_df,
    player,
    read_rows,
    make_record,
    make_staging_row,
    write_tables,
)


@pytest.fixture
def location(spark, odd_data_dir, tmp_path):
    return create_warehouse(spark, str(tmp_path / "warehouse"), odd_data_dir).location


@pytest.fixture
def batch_path(odd_data_dir):
    return f"{odd_data_dir}/scraped_players.parquet"


@pytest.fixture
def loaded_plainly(odd_data_dir):
    return ReferenceWarehouse.from_folder(odd_data_dir).load(
        read_rows(odd_data_dir, "scraped_players")
    )


def ids(warehouse):
    players_df = warehouse.read("dim_player").select("player_name", "player_id")
    return set(players_df.collect()), set(warehouse.read("dim_club").collect())


def test_upsert_overwrites_fields_but_keeps_salary_if_new_value_is_missing(spark):
    cases = {
        "zero": (900, 0, 900),
        "null": (900, None, 900),
        "new": (900, 1000, 1000),
        "unknown": (None, 0, None),
    }
    existing_rows = [
        make_staging_row(name, salary_eur=old, contract_end=date(2027, 6, 30))
        for name, (old, _, _) in cases.items()
    ]
    batch = [
        make_record(name, salary_eur=new) for name, (_, new, _) in cases.items()
    ] + [make_record("inserted")]
    merged_df = merge.upsert_staging(
        make_df(spark, "stg_player", existing_rows),
        make_df(spark, "scraped_players", batch),
    )
    expected = [
        make_staging_row(name, salary_eur=salary) | {"outcome": "updated"}
        for name, (_, _, salary) in cases.items()
    ]
    assert_same_rows(
        merged_df, [*expected, make_staging_row("inserted") | {"outcome": "inserted"}]
    )


def test_new_ids_are_distinct_unused_and_independent_of_partitioning(spark):
    names_df = spark.range(20_000).selectExpr("string(id) AS name")
    first_ids = dict(
        merge.assign_ids(
            names_df.repartition(1), "name", "id", spark.range(3), reserved=2**40
        ).collect()
    )
    second_ids = dict(
        merge.assign_ids(
            names_df.repartition(5), "name", "id", spark.range(2**40, 2**40 + 1)
        ).collect()
    )
    assert first_ids == second_ids
    assert len(set(first_ids.values())) == 20_000
    assert min(first_ids.values()) > 2**40


def test_load_matches_reference_and_is_idempotent(
    spark, location, batch_path, loaded_plainly
):
    initial_snapshot = Snapshot.open(spark, location)
    first_snapshot, second_snapshot = (
        load.load_warehouse(spark, batch_path, location) for _ in range(2)
    )
    loaded_plainly.assert_equals(first_snapshot)
    assert all(
        initial_ids <= current_ids
        for initial_ids, current_ids in zip(ids(initial_snapshot), ids(first_snapshot))
    )
    for name in WAREHOUSE_TABLES:
        assert_same_rows(second_snapshot.read(name), first_snapshot.read(name))


@pytest.mark.parametrize("last_step", [load.CLUBS_COMMITTED, load.FACTS_PREPARED])
def test_interrupted_load_commits_only_clubs_and_can_restart(
    spark, odd_data_dir, location, batch_path, loaded_plainly, last_step
):
    def interrupt_load(step):
        if step == last_step:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load.load_warehouse(spark, batch_path, location, on_step=interrupt_load)
    interrupted_snapshot = Snapshot.open(spark, location)
    expected = ReferenceWarehouse.from_folder(odd_data_dir)
    expected.clubs = loaded_plainly.clubs
    expected.assert_equals(interrupted_snapshot)
    final_snapshot = load.load_warehouse(spark, batch_path, location)
    loaded_plainly.assert_equals(final_snapshot)
    assert_same_rows(
        final_snapshot.read("dim_club"), interrupted_snapshot.read("dim_club")
    )


def test_load_fails_on_missing_season_after_committing_clubs(
    spark, odd_data_dir, loaded_plainly
):
    expected = {
        name: [len(read_rows(odd_data_dir, name))] * 2 + [0]
        for name in WAREHOUSE_TABLES
    }
    expected["dim_club"][1] = len(loaded_plainly.clubs)
    report = roll_back_failed_load(spark, odd_data_dir).collect()
    assert {name: counts for name, *counts, _ in report} == expected
    assert all("2027-2028" in row["failure"] for row in report)


def test_load_preserves_extra_columns_and_inserts_fact_for_new_club(spark, tmp_path):
    batch = [
        make_record("Player 1", goals=5),
        make_record("Player 2", "Club Sur", row_pos=1, goals=6),
    ]
    dimensions = {
        "dim_season": SEASONS,
        "dim_club": [make_club(1, "Club Norte")],
        "dim_player": [player(1), player(2)],
    }
    data_dir = write_tables(tmp_path, scraped_players=batch, **dimensions)
    facts_with_rating = to_arrow_table(
        "fact_player", [make_fact(1), make_fact(2)]
    ).append_column("scout's rating €", [[7.5, 8.5]])
    pq.write_table(facts_with_rating, f"{data_dir}/fact_player.parquet")
    location = create_warehouse(spark, f"{data_dir}/warehouse", data_dir).location
    load.load_warehouse(spark, f"{data_dir}/scraped_players.parquet", location)
    facts_df = (
        refresh_metrics(spark, location)
        .read("fact_player")
        .select("player_id", "goals", "scout's rating €")
    )
    assert sorted(facts_df.collect()) == [(1, 5, 7.5), (2, 0, 8.5), (2, 6, None)]


def test_new_warehouse_loads_consecutive_seasons(
    spark, odd_data_dir, batch_path, tmp_path
):
    location = create_warehouse(spark, str(tmp_path)).location
    expected = ReferenceWarehouse([], [], [], [], [])
    for season in (Season(2030), Season(2031)):
        add_seasons(spark, location, [Season(2030), season])
        expected.load(read_rows(odd_data_dir, "scraped_players"), season.label)
        warehouse = load.load_warehouse(spark, batch_path, location, season)
    expected.assert_equals(warehouse)
    assert warehouse.read("dim_season").count() == 2
    with pytest.raises(FileExistsError):
        create_warehouse(spark, location)


def test_ingest_matches_reference_scrape_and_load(
    spark, odd_data_dir, location, tmp_path
):
    scraper = ReferenceScraper(
        read_rows(odd_data_dir, "stored_pages"), read_rows(odd_data_dir, "target_clubs")
    )
    crawl_config = Crawl(
        f"{odd_data_dir}/stored_pages.parquet",
        f"{odd_data_dir}/target_clubs.parquet",
        f"{tmp_path}/backup",
    )
    warehouse = ingest_pages(spark, crawl_config, location)
    records = [
        row | {"club_pos": 0, "row_pos": 0} for row in scraper.scrape_player_records()
    ]
    ReferenceWarehouse.from_folder(odd_data_dir).load(records).assert_equals(warehouse)
    empty_clubs = [
        club for club in scraper.crawl_coverage_by_club() if not club["players"]
    ]
    assert warehouse.notes["clubs_without_players"] == len(empty_clubs)
