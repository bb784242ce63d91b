"""Tests that streams match batch results for out-of-order, duplicate edge-case rows across batches and a restart."""

import os
import random
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from pitchledger.config import ForestSettings
from pitchledger.plans.load import load_warehouse
from pitchledger.plans.valuation import train_and_save_model
from pitchledger.plans.warehouse import create_warehouse
from pitchledger.queries import streams_sql
from pitchledger.sources.models import load_model
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import read_table
from pitchledger.streaming import pages, scoring
from pitchledger.streaming.runner import read_stream
from tests.support.plain_pages import ReferenceScraper
from tests.support.tables import (
    to_arrow_table,
    assert_same_rows,
    read_rows,
    run_sql,
    make_snapshot_row,
)


class FileStreamFeed:
    """A file stream source for one table. Each new file's modification time is about a month before the last."""

    def __init__(self, spark, tmp_path, table):
        self.spark = spark
        self.table = table
        self.folder = tmp_path / "in"
        self.location = str(tmp_path / "out")
        self.folder.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self.folder.iterdir()))
            pq.write_table(
                to_arrow_table(self.table, rows),
                hidden_path := self.folder / f"_{file_index}.parquet",
            )
            os.utime(hidden_path, (1.7e9 - file_index * 3e6,) * 2)
            hidden_path.rename(self.folder / f"{file_index}.parquet")
        return read_stream(self.spark, str(self.folder), self.table, files_per_batch=1)

    def run_shuffled(self, data_dir, start_query, between=lambda: None):
        rows = read_rows(data_dir, self.table)
        random.Random(8).shuffle(rows)
        start_query(self.deliver(rows[::3]), self.location).awaitTermination()
        between()
        start_query(
            self.deliver(rows[1::3], rows[2::3] + rows[:20]), self.location
        ).awaitTermination()
        return self.published()

    def published(self):
        return Snapshot.open(self.spark, self.location)


@pytest.fixture
def fetches(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path, "stored_pages")


@pytest.fixture
def snapshots(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path, "player_snapshots")


def test_current_pages_match_reference(fetches, odd_data_dir):
    actual = fetches.run_shuffled(odd_data_dir, pages.follow_current_pages).read(
        "current_pages"
    )
    assert_same_rows(
        actual,
        ReferenceScraper(read_rows(odd_data_dir, "stored_pages")).latest.values(),
    )


def test_blocked_fetches_are_counted_by_utc_hour_in_any_time_zone(
    fetches, odd_data_dir, sql_settings
):
    sql_settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    actual = fetches.run_shuffled(odd_data_dir, pages.follow_blocked_fetches).read(
        "blocked_fetches"
    )
    assert_same_rows(actual, run_sql(odd_data_dir, streams_sql.BLOCKED_FETCHES_BY_HOUR))


def test_player_records_match_reference(spark, fetches, odd_data_dir):
    clubs = read_table(spark, odd_data_dir, "target_clubs")
    snapshot = fetches.run_shuffled(
        odd_data_dir,
        lambda stream, out: pages.start_player_records_stream(stream, clubs, out),
    )
    reference = ReferenceScraper(
        read_rows(odd_data_dir, "stored_pages"), read_rows(odd_data_dir, "target_clubs")
    )
    assert_same_rows(snapshot.read("player_records"), reference.scrape_player_records())


def measure_max_scan_rows(spark, action):
    """Run ``action`` and return the highest output row count of any Parquet scan, from Spark SQL metrics."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        return store.executionsList().last().executionId()

    previous_id = get_latest_execution_id()
    action()
    row_counts = []
    for execution_id in range(previous_id + 1, get_latest_execution_id() + 1):
        metric_values = store.executionMetrics(execution_id).mkString("\n")
        scans = (
            node
            for node in as_list(store.planGraph(execution_id).allNodes())
            if "Scan parquet" in node.name()
        )
        for metric in (metric for node in scans for metric in as_list(node.metrics())):
            if metric.name() == "number of output rows":
                row_counts += re.findall(
                    rf"(?m)^{metric.accumulatorId()} -> ([\d,]+)$", metric_values
                )
    return max((int(count.replace(",", "")) for count in row_counts), default=0)


def make_squad_snapshots(run_id, player_indices, **fields):
    return [
        make_snapshot_row(run_id, f"Player {i}", f"Club {i // 25}", row_pos=i, **fields)
        for i in player_indices
    ]


def test_large_micro_batch_does_not_rescan_stored_pages(spark, fetches, data_dir):
    def process_batch(rows):
        pages.start_player_records_stream(
            fetches.deliver(rows), clubs, fetches.location
        ).awaitTermination()
        pages.follow_current_pages(
            fetches.deliver(), fetches.location
        ).awaitTermination()

    clubs = read_table(spark, data_dir, "target_clubs")
    page_rows = read_rows(data_dir, "stored_pages")
    filler_rows = [
        page_rows[0] | {"fetch_id": -i, "url": f"/other/{i}", "html": None}
        for i in range(1, 60_000)
    ]
    process_batch(page_rows + filler_rows)
    player = fetches.published().read("player_records").filter("height_cm > 0").first()
    blocked_fetch = {
        "fetch_id": 10**9,
        "url": player["profile_url"],
        "fetched_at": datetime(2030, 1, 1),
        "html": "",
    }
    assert (
        measure_max_scan_rows(
            spark, lambda: process_batch([blocked_fetch, *filler_rows[::30]])
        )
        <= 2001
    )
    reference = ReferenceScraper(
        [*page_rows, blocked_fetch], read_rows(data_dir, "target_clubs")
    )
    assert_same_rows(
        fetches.published().read("player_records"), reference.scrape_player_records()
    )


def test_scoring_writes_exactly_once_and_keeps_first_model_after_restart(
    spark, snapshots, odd_data_dir, tmp_path
):
    warehouse = create_warehouse(spark, f"{tmp_path}/warehouse", odd_data_dir).location
    models_dir = f"{tmp_path}/models"
    first_model = train_and_save_model(
        spark, warehouse, models_dir, ForestSettings(trees=3, max_depth=3)
    )
    snapshots.run_shuffled(
        odd_data_dir,
        lambda stream, out: scoring.start_value_scores_stream(stream, models_dir, out),
        between=lambda: train_and_save_model(
            spark, warehouse, models_dir, ForestSettings(trees=1, max_depth=1)
        ),
    )
    scores = scoring.read_value_scores(spark, snapshots.location)
    scorable_df = (
        read_table(spark, odd_data_dir, "player_snapshots")
        .filter("market_value_eur > 0")
        .distinct()
    )
    assert_same_rows(
        scores, load_model(first_model).score(scorable_df).select(scores.columns)
    )
