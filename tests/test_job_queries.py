"""Test end-to-end job queries that have no SQL equivalent against Python references, using default arguments."""

import statistics

import pytest

from pitchledger.functions.metrics import METRICS
from pitchledger.operators.features import FEATURES
from pitchledger.queries import records, streams, valuation, valuation_sql, warehouse
from pitchledger.schemas import (
    FACT_KEY,
    FACT_NATURAL_KEY,
    MEASURES,
    MODEL_OUTPUTS,
    PLAYER_ATTRIBUTES,
)
from tests.support.ahead import run_ahead
from tests.support.plain_backups import round_trip_records, rebuild_warehouse, restore
from tests.support.plain_pages import ReferenceScraper
from tests.support.plain_warehouse import ReferenceWarehouse, deduplicate_by_name
from tests.support.tables import assert_same_rows, select_fields, read_rows, run_sql

QUERIES = [
    valuation.refresh_season_end_to_end,
    valuation.report_from_saved_model,
    valuation.cross_validate_value_model,
    valuation.out_of_fold_value_gaps,
    valuation.tune_forest_depth,
    valuation.holdout_error_report,
    valuation.model_error_by_position,
    valuation.feature_importances,
    valuation.backtest_current_season,
    warehouse.ingest_pages_to_warehouse,
    warehouse.load_csv_backup,
    warehouse.rebuild_warehouse_from_backups,
    records.restore_backup_records,
    records.quarantine_backup_lines,
    streams.stream_player_records,
    streams.stream_value_scoring,
]


@pytest.fixture(scope="module")
def result(spark, tiny_data_dir):
    with run_ahead(spark, tiny_data_dir, QUERIES) as futures:
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def scraped(tiny_data_dir):
    scraper = ReferenceScraper(
        read_rows(tiny_data_dir, "stored_pages"),
        read_rows(tiny_data_dir, "target_clubs"),
    )
    return list(scraper.scrape_player_records())


@pytest.fixture(scope="module")
def ingested(tiny_data_dir, scraped):
    return ReferenceWarehouse.from_folder(tiny_data_dir).load(
        [row | {"club_pos": 0, "row_pos": 0} for row in scraped]
    )


def expected_named_facts(reference, data_dir, columns):
    existing_facts = ReferenceWarehouse.from_folder(data_dir).facts
    return [
        select_fields(
            dict(zip(FACT_NATURAL_KEY, key))
            | reference.players[key[0]]
            | measures
            | {"is_new": key not in existing_facts},
            columns,
        )
        for key, measures in reference.facts.items()
        if all(isinstance(name, str) for name in key)
    ]


def assert_facts(rows, columns, reference, data_dir):
    assert list(rows[0]) == columns
    compared_columns = set(columns) - {*FACT_KEY, *METRICS, *MODEL_OUTPUTS}
    assert_same_rows(
        [select_fields(row, compared_columns) for row in rows],
        expected_named_facts(reference, data_dir, compared_columns),
    )


def mean_absolute_error(rows):
    return statistics.fmean(
        abs(row["predicted_value_eur"] - row["market_value_eur"]) for row in rows
    )


def test_ingest(result, ingested, tiny_data_dir):
    columns = [*FACT_NATURAL_KEY, *FACT_KEY, *MEASURES, "is_new"]
    assert_facts(
        result(warehouse.ingest_pages_to_warehouse), columns, ingested, tiny_data_dir
    )


def test_load_csv_backup(result, tiny_data_dir):
    batch = round_trip_records(
        deduplicate_by_name(read_rows(tiny_data_dir, "scraped_players"))
    )
    reference = ReferenceWarehouse.from_folder(tiny_data_dir).load(batch)
    columns = [*FACT_NATURAL_KEY, *FACT_KEY, *PLAYER_ATTRIBUTES, *MEASURES, "is_new"]
    assert_facts(result(warehouse.load_csv_backup), columns, reference, tiny_data_dir)


def test_rebuild_warehouse_from_backups(result, tiny_data_dir):
    columns = ["player_name", "club_name", *FACT_KEY, *PLAYER_ATTRIBUTES, *MEASURES]
    assert_facts(
        result(warehouse.rebuild_warehouse_from_backups),
        columns,
        rebuild_warehouse(tiny_data_dir),
        tiny_data_dir,
    )


def test_restored_and_quarantined_lines(result, tiny_data_dir):
    restored, quarantined = restore(read_rows(tiny_data_dir, "backup_lines"))
    assert_same_rows(result(records.restore_backup_records), restored)
    assert_same_rows(result(records.quarantine_backup_lines), quarantined)


def test_streamed_player_records(result, scraped):
    assert_same_rows(result(streams.stream_player_records), scraped)


def test_refresh_season_end_to_end(result, ingested, tiny_data_dir):
    rows = result(valuation.refresh_season_end_to_end)
    assert_facts(
        rows,
        [*FACT_NATURAL_KEY, *MEASURES, *METRICS, *MODEL_OUTPUTS],
        ingested,
        tiny_data_dir,
    )
    for row in rows:
        assert (row["predicted_value_eur"] is not None) == (
            (row["market_value_eur"] or 0) > 0
        )
        if row["minutes_played"] and row["goals"] is not None:
            assert row["goals_per_90"] == pytest.approx(
                row["goals"] / row["minutes_played"] * 90, abs=0.0051
            )


def test_saved_model_reproduces_predictions_and_shortlist(result):
    rows = result(valuation.report_from_saved_model)
    assert all(row["reloaded_value_eur"] == row["predicted_value_eur"] for row in rows)
    for season_id in {row["season_id"] for row in rows}:
        season_rows = [row for row in rows if row["season_id"] == season_id]
        season_rows.sort(
            key=lambda row: (-row["value_gap_eur"], row["player_id"], row["club_id"])
        )
        expected_ranks = [
            rank if rank <= 25 and row["value_gap_eur"] > 0 else None
            for rank, row in enumerate(season_rows, 1)
        ]
        assert [row["shortlist_place"] for row in season_rows] == expected_ranks


def test_holdout_metrics_match_published_predictions(result):
    rows = result(valuation.report_from_saved_model)
    train, test = (
        [row for row in rows if row["is_test"] == is_test] for is_test in (False, True)
    )
    labels = [row["market_value_eur"] for row in test]
    train_mean = statistics.fmean(row["market_value_eur"] for row in train)
    mse = statistics.fmean(row["value_gap_eur"] ** 2 for row in test)
    expected_metrics = {
        "mae": mean_absolute_error(test),
        "rmse": mse**0.5,
        "r2": 1 - mse / statistics.pvariance(labels),
        "mape": 100
        * statistics.fmean(
            abs(row["value_gap_eur"]) / row["market_value_eur"] for row in test
        ),
        "baseline_mae": statistics.fmean(abs(label - train_mean) for label in labels),
    }
    split_sizes = {"train_rows": len(train), "test_rows": len(test)}
    assert result(valuation.holdout_error_report) == [
        pytest.approx(split_sizes | expected_metrics)
    ]
    assert all(
        select_fields(row, expected_metrics) == pytest.approx(expected_metrics)
        for row in rows
    )
    assert expected_metrics["mae"] < 0.7 * expected_metrics["baseline_mae"]


def test_feature_importances_are_ranked_and_match_saved_model(result):
    ranked = sorted(
        result(valuation.feature_importances), key=lambda row: -row["importance"]
    )
    assert [row["place"] for row in ranked] == list(range(1, 9))
    assert {row["feature"] for row in ranked} == set(FEATURES)
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)
    assert {
        row["top_feature"] for row in result(valuation.report_from_saved_model)
    } == {ranked[0]["feature"]}


def test_every_fold_outperforms_baseline(result):
    predictions = result(valuation.out_of_fold_value_gaps)
    fold_metrics = result(valuation.cross_validate_value_model)
    assert sorted(metrics["fold"] for metrics in fold_metrics) == list(range(5))
    for metrics in fold_metrics:
        fold_rows = [row for row in predictions if row["fold"] == metrics["fold"]]
        assert (metrics["train_rows"], metrics["test_rows"]) == (
            len(predictions) - len(fold_rows),
            len(fold_rows),
        )
        assert (
            metrics["mae"] == pytest.approx(mean_absolute_error(fold_rows))
            and metrics["mae"] < 0.7 * metrics["baseline_mae"]
        )
        assert metrics["mae_mean"] == pytest.approx(
            statistics.fmean(fold["mae"] for fold in fold_metrics)
        )


def test_weighted_mae_across_positions_is_below_baseline(result):
    rows = result(valuation.model_error_by_position)
    model_error, baseline_error = (
        sum(row[metric] * row["test_rows"] for row in rows)
        for metric in ("mae", "baseline_mae")
    )
    assert model_error < 0.7 * baseline_error


def test_every_depth_outperforms_baseline_on_validation_fold(result, tiny_data_dir):
    folds = [
        row["fold"] for row in run_sql(tiny_data_dir, valuation_sql.TRAIN_TEST_SPLIT)
    ]
    trials = result(valuation.tune_forest_depth)
    split_sizes = sum(fold > 1 for fold in folds), folds.count(1)
    assert sorted(tuple(trial.values())[:3] for trial in trials) == [
        (depth, *split_sizes) for depth in (4, 6, 8)
    ]
    assert all(trial["mae"] < 0.7 * trial["baseline_mae"] for trial in trials)
    assert [trial for trial in trials if trial["is_best"]] == [
        min(trials, key=lambda trial: trial["mae"])
    ]


def test_backtest_trains_on_prior_seasons_and_scores_current_season(
    result, tiny_data_dir
):
    seasons = {
        row["season_id"]: row["season"]
        for row in read_rows(tiny_data_dir, "dim_season")
    }
    examples = [
        row
        for row in run_sql(tiny_data_dir, valuation_sql.MODEL_FEATURES)
        if row["season_id"] in seasons
    ]
    train_mean = statistics.fmean(
        row["market_value_eur"]
        for row in examples
        if seasons[row["season_id"]] < "2025-2026"
    )
    expected = [
        row | {"baseline_value_eur": train_mean}
        for row in examples
        if seasons[row["season_id"]] == "2025-2026"
    ]
    rows = result(valuation.backtest_current_season)
    columns = [*FACT_KEY, "market_value_eur", "baseline_value_eur"]
    assert_same_rows(
        [select_fields(row, columns) for row in rows],
        [select_fields(row, columns) for row in expected],
    )
    assert mean_absolute_error(rows) < 0.7 * statistics.fmean(
        abs(row["market_value_eur"] - train_mean) for row in rows
    )


def test_stream_scores_each_labeled_listing_once_and_outperforms_baseline(
    result, tiny_data_dir
):
    rows = result(streams.stream_value_scoring)
    columns = ["run_id", "club_pos", "row_pos", "player_name"]
    listings_sql = f"SELECT DISTINCT {', '.join(columns)} FROM player_snapshots WHERE market_value_eur > 0"
    assert list(rows[0]) == [*columns, "market_value_eur", *MODEL_OUTPUTS]
    assert_same_rows(
        [select_fields(row, columns) for row in rows],
        run_sql(tiny_data_dir, listings_sql),
    )
    train_mean = run_sql(tiny_data_dir, valuation_sql.MEAN_BASELINE_ERROR)[0][
        "train_mean_eur"
    ]
    assert mean_absolute_error(rows) < statistics.fmean(
        abs(row["market_value_eur"] - train_mean) for row in rows
    )
