"""Tests for valuation queries whose training sets exceed the row limit for fitting and scoring with MLlib."""

import re
import statistics

import pytest
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from pitchledger.config import ForestSettings
from pitchledger.operators import forest, trees
from pitchledger.queries import streams, valuation
from pitchledger.sources import forests


@pytest.fixture
def result(spark, tiny_data_dir, monkeypatch):
    monkeypatch.setattr(forest, "_MOST_ROWS_FOR_MLLIB", 0)
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    monkeypatch.setattr(RandomForestRegressionModel, "transform", None)
    return lambda query: query(
        spark, tiny_data_dir, forest=ForestSettings(trees=8, max_depth=3)
    ).collect()


@pytest.fixture
def passes(monkeypatch):
    """Record each aggregation pass over the training data. The depth-3 test forest needs three."""
    calls, sum_groups = [], trees._sum_groups
    monkeypatch.setattr(
        trees, "_sum_groups", lambda *args: calls.append(args) or sum_groups(*args)
    )
    return calls


def assert_beats_mean_baseline(rows):
    scored_rows = [row for row in rows if row["predicted_value_eur"] is not None]
    assert all(
        row["value_gap_eur"] == row["predicted_value_eur"] - row["market_value_eur"]
        for row in scored_rows
    )
    mean = statistics.fmean(row["market_value_eur"] for row in scored_rows)
    baseline_mae = statistics.fmean(
        abs(row["market_value_eur"] - mean) for row in scored_rows
    )
    assert (
        statistics.fmean(abs(row["value_gap_eur"]) for row in scored_rows)
        < 0.7 * baseline_mae
    )


def test_every_labeled_fact_is_scored(result, passes):
    rows = result(valuation.estimate_market_values)
    assert len(passes) == 3
    assert all(
        (row["is_test"] is None) == (row["predicted_value_eur"] is None) for row in rows
    )
    assert_beats_mean_baseline(row for row in rows if row["is_test"])


def test_out_of_fold_value_gaps_cover_all_folds(result):
    rows = result(valuation.out_of_fold_value_gaps)
    assert {row["fold"] for row in rows} == set(range(5)) and all(
        None not in row for row in rows
    )
    assert_beats_mean_baseline(rows)


def test_season_refresh_scores_labeled_facts(result):
    rows = result(valuation.refresh_season_end_to_end)
    assert all(
        ((row["market_value_eur"] or 0) > 0) == (row["predicted_value_eur"] is not None)
        for row in rows
    )
    assert_beats_mean_baseline(rows)


def test_reloaded_model_reproduces_stored_predictions(result):
    rows = result(valuation.report_from_saved_model)
    assert all(row["reloaded_value_eur"] == row["predicted_value_eur"] for row in rows)
    absolute_errors = [abs(row["value_gap_eur"]) for row in rows if row["is_test"]]
    assert rows[0]["mae"] == pytest.approx(statistics.fmean(absolute_errors))


def test_report_adds_shortlist_rank_without_shuffling_facts(result, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})

    def build_report_and_check_plan(*args, **kwargs):
        report_df = valuation.report_from_saved_model(*args, **kwargs)
        plan = report_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(player_id#\w+, club_id", plan)
        return report_df

    assert (
        max(row["shortlist_place"] or 0 for row in result(build_report_and_check_plan))
        == 25
    )


def test_rescore_after_load_updates_predictions(result):
    fresh_rows = [
        row
        for row in result(valuation.rescore_after_load)
        if row["score_state"] == "fresh"
    ]
    assert any(
        row["first_predicted_eur"] not in (None, row["predicted_value_eur"])
        for row in fresh_rows
    )
    assert_beats_mean_baseline(fresh_rows)


def test_scoring_only_models_are_not_saved(result, monkeypatch):
    monkeypatch.setattr(RandomForestRegressionModel, "read", None)
    monkeypatch.setattr(forests, "write_forest", None)
    assert_beats_mean_baseline(result(valuation.out_of_fold_value_gaps))


def test_each_depth_has_distinct_mae(result, passes):
    rows = result(valuation.tune_forest_depth)
    assert len(passes) == 8
    assert (
        sorted(row["max_depth"] for row in rows) == [4, 6, 8]
        and len({row["mae"] for row in rows}) == 3
    )
    assert all(row["mae"] < 0.7 * row["baseline_mae"] for row in rows)


def test_backtest_outperforms_mean_of_prior_seasons(result):
    rows = result(valuation.backtest_current_season)
    baseline_mae = statistics.fmean(
        abs(row["baseline_value_eur"] - row["market_value_eur"]) for row in rows
    )
    assert statistics.fmean(abs(row["value_gap_eur"]) for row in rows) < baseline_mae


def test_shortlist_is_ranked_by_value_gap(result):
    rows = sorted(result(valuation.undervalued_players))
    assert rows == sorted(
        rows, key=lambda row: (row["season_id"], -row["value_gap_eur"])
    )
    assert (
        min(row["value_gap_eur"] for row in rows) > 0
        and max(row["place"] for row in rows) == 25
    )


def test_weighted_mae_across_positions_is_below_baseline(result):
    rows = result(valuation.model_error_by_position)
    model_error, baseline_error = (
        sum(row[metric] * row["test_rows"] for row in rows)
        for metric in ("mae", "baseline_mae")
    )
    assert model_error < 0.7 * baseline_error and all(
        abs(row["mean_gap_eur"]) <= row["mae"] for row in rows
    )


def test_stream_scores_each_listing_once(result):
    rows = result(streams.stream_value_scoring)
    assert (
        len({row[:3] for row in rows}) == len(rows)
        and len({row["predicted_value_eur"] for row in rows}) > 1
    )
    assert all(
        row["value_gap_eur"] == row["predicted_value_eur"] - row["market_value_eur"]
        for row in rows
    )


def test_stream_loads_only_published_model(result, monkeypatch):
    read_calls = []
    original_read = RandomForestRegressionModel.read
    monkeypatch.setattr(
        RandomForestRegressionModel,
        "read",
        lambda: read_calls.append(None) or original_read(),
    )
    assert (
        len(
            {row["predicted_value_eur"] for row in result(streams.stream_value_scoring)}
        )
        > 1
    )
    assert len(read_calls) == 1


def test_minutes_have_higher_importance_than_cards_and_injuries(result):
    importances = {
        row["feature"]: row["importance"]
        for row in result(valuation.feature_importances)
    }
    assert (
        sum(importances.values()) == pytest.approx(1) and min(importances.values()) >= 0
    )
    assert importances["minutes_played"] > max(
        importances["yellow_cards"], importances["red_cards"], importances["injuries"]
    )


def test_holdout_mae_is_below_baseline(result):
    (metrics,) = result(valuation.holdout_error_report)
    assert (
        metrics["mae"] < 0.7 * metrics["baseline_mae"]
        and metrics["mae"] <= metrics["rmse"]
    )


def test_positions_are_looked_up_for_test_rows_only(
    spark, tiny_data_dir, result, monkeypatch
):
    operators = valuation.valuation
    materialized_columns = []
    tables = valuation.read_facts_and_players(spark, tiny_data_dir)
    materialize = operators.materialize
    examples_df = operators.training_examples(
        *tables, ForestSettings(), "main_position"
    ).fillna({"main_position": ""})
    expected = examples_df.filter("is_test").groupBy("main_position").count().collect()
    monkeypatch.setattr(
        operators,
        "materialize",
        lambda df, name: materialized_columns.extend(df.columns)
        or materialize(df, name),
    )
    assert sorted(
        row[:2] for row in result(valuation.model_error_by_position)
    ) == sorted(map(tuple, expected))
    assert materialized_columns and "main_position" not in materialized_columns
