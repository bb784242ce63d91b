"""Tests for the valuation model. Accuracy tests use the default forest; invariant tests use a small one."""

import statistics
from dataclasses import replace

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, explode, expr, lit, sequence

from pitchledger.config import ForestSettings, Season
from pitchledger.functions.metrics import METRICS
from pitchledger.operators import valuation
from pitchledger.operators.features import FEATURES
from pitchledger.operators.forest import fit_value_model
from pitchledger.plans.ingest import Crawl
from pitchledger.plans.load import LoadError
from pitchledger.plans.season import refresh_season
from pitchledger.plans.valuation import estimate_values, report_values
from pitchledger.plans.warehouse import create_warehouse
from pitchledger.queries import valuation as queries
from pitchledger.schemas import FACT_KEY
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import read_table, read_tables
from tests.support.tables import (
    SEASONS,
    assert_same_rows,
    make_club,
    make_fact,
    player,
    read_rows,
    make_record,
    write_tables,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=8, max_depth=4)


@pytest.fixture(scope="module")
def examples(spark, tiny_data_dir):
    tables = read_tables(spark, tiny_data_dir, "fact_player", "dim_player")
    return valuation.training_examples(*tables, SMALL_FOREST_SETTINGS, "main_position")


@pytest.fixture(scope="module")
def scored(examples):
    return (
        valuation.fit_holdout_model(examples, SMALL_FOREST_SETTINGS)
        .score(examples)
        .collect()
    )


@pytest.fixture
def crawl(tiny_data_dir, tmp_path):
    return Crawl(
        f"{tiny_data_dir}/stored_pages.parquet",
        f"{tiny_data_dir}/target_clubs.parquet",
        f"{tmp_path}/backup",
    )


def predictions_by_key(rows):
    return {
        tuple(row[name] for name in FACT_KEY): row["predicted_value_eur"]
        for row in rows
    }


def approx_mean_absolute_error(rows, prediction_col="predicted_value_eur"):
    return pytest.approx(
        statistics.fmean(
            abs(row[prediction_col] - row["market_value_eur"]) for row in rows
        )
    )


def with_outlier_labels(examples, condition):
    outlier_label = expr(f"if({condition}, 1000000000000, market_value_eur)")
    return examples.withColumn("market_value_eur", outlier_label).repartition(5)


def test_error_metrics_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(100, 10), (200, -10), (300, 30), (400, -30)],
        "market_value_eur long, value_gap_eur long",
    )
    errors = df.withColumn("baseline_value_eur", lit(150.0)).agg(
        *valuation.error_columns(*valuation.ERROR_METRICS)
    )
    expected = {
        "mae": 20,
        "rmse": 500**0.5,
        "r2": 0.96,
        "mape": 8.125,
        "baseline_mae": 125,
    }
    assert errors.first().asDict() == pytest.approx(expected)


def test_default_forest_outperforms_mean_baseline_on_holdout(spark, data_dir):
    settings = ForestSettings()
    examples = valuation.training_examples(
        *read_tables(spark, data_dir, "fact_player", "dim_player"), settings
    )
    model = valuation.fit_holdout_model(examples, settings)
    errors = valuation.holdout_errors(examples, model).first()
    assert model.forest.getNumTrees == 100
    assert (
        errors["mae"] < 0.7 * errors["baseline_mae"]
        and errors["mae"] <= errors["rmse"]
        and errors["r2"] > 0.5
    )
    assert errors["baseline_mae"] == pytest.approx(
        queries.mean_baseline_error(spark, data_dir).first()["mae"]
    )

    ranked = valuation.ranked_importances(spark, model).orderBy("place").collect()
    importances = {row["feature"]: row["importance"] for row in ranked}
    assert list(importances.values()) == sorted(
        importances.values(), reverse=True
    ) and sum(importances.values()) == pytest.approx(1)
    assert [FEATURES[row["feature_pos"] - 1] for row in ranked] == list(importances)
    assert importances["minutes_played"] > max(
        importances["yellow_cards"], importances["red_cards"], importances["injuries"]
    )


def test_predictions_do_not_depend_on_test_labels_or_partitioning(examples, scored):
    model = valuation.fit_holdout_model(
        with_outlier_labels(examples, "is_test"), SMALL_FOREST_SETTINGS
    )
    assert predictions_by_key(model.score(examples).collect()) == predictions_by_key(
        scored
    )
    labels = [row["market_value_eur"] for row in scored if not row["is_test"]]
    assert all(
        min(labels) <= value <= max(labels)
        for value in predictions_by_key(scored).values()
    )


def test_predictions_do_not_depend_on_the_number_of_cores(spark, examples, monkeypatch):
    replicated_df = examples.withColumn(
        "club_id", explode(sequence(col("club_id") * 20, col("club_id") * 20 + 19))
    )
    predictions = []
    for cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        predictions.append(
            predictions_by_key(
                valuation.fit_holdout_model(replicated_df, SMALL_FOREST_SETTINGS)
                .score(examples)
                .collect()
            )
        )
    assert predictions[0] == predictions[1]


def test_parallel_and_sequential_fold_fits_give_same_predictions(examples):
    parallel_df, sequential_df = (
        valuation.score_out_of_fold(
            examples,
            valuation.fit_fold_models(
                examples, replace(SMALL_FOREST_SETTINGS, parallel_fits=parallelism)
            ),
        )
        for parallelism in (5, 1)
    )
    assert predictions_by_key(parallel_df.collect()) == predictions_by_key(
        sequential_df.collect()
    )


@pytest.mark.parametrize("size", [1, 2, 31])
def test_small_training_set_yields_distinct_trees_and_predictions_in_label_range(
    examples, size
):
    train_df = examples.orderBy(*FACT_KEY).limit(size)
    model = fit_value_model(train_df, ForestSettings(trees=20))
    labels = [row["market_value_eur"] for row in train_df.collect()]
    assert all(
        min(labels) <= value <= max(labels)
        for value in predictions_by_key(model.score(examples).collect()).values()
    )
    distinct_trees = {
        tree.toDebugString.split("\n", 1)[1] for tree in model.forest.trees
    }
    assert len(distinct_trees) == 20 if size == 31 else len(distinct_trees) > 1


def test_cross_validation_uses_out_of_fold_predictions(examples, scored):
    models = valuation.fit_fold_models(examples, SMALL_FOREST_SETTINGS)
    rows = valuation.score_out_of_fold(examples, models).collect()
    folds = [[row for row in rows if row["fold"] == fold] for fold in range(5)]
    outlier_models = valuation.fit_fold_models(
        with_outlier_labels(examples, "fold = 3"), SMALL_FOREST_SETTINGS
    )
    assert predictions_by_key(
        outlier_models[3].score(examples.filter("fold = 3")).collect()
    ) == predictions_by_key(folds[3])
    assert predictions_by_key(folds[0]) == predictions_by_key(
        row for row in scored if row["is_test"]
    )

    report = (
        valuation.cross_validation_errors(examples, models).orderBy("fold").collect()
    )
    errors = [row["mae"] for row in report]
    mae_stats = (
        pytest.approx(statistics.fmean(errors)),
        pytest.approx(statistics.pstdev(errors)),
    )
    assert list(map(tuple, report)) == [
        (
            fold,
            len(scored) - len(fold_rows),
            len(fold_rows),
            approx_mean_absolute_error(fold_rows),
            approx_mean_absolute_error(fold_rows, "baseline_value_eur"),
            *mae_stats,
        )
        for fold, fold_rows in enumerate(folds)
    ]


def test_errors_by_position_cover_the_test_rows(spark, tiny_data_dir, scored):
    report = queries.model_error_by_position(
        spark, tiny_data_dir, SMALL_FOREST_SETTINGS
    ).collect()
    assert sum(row["test_rows"] for row in report) == sum(
        row["is_test"] for row in scored
    )
    for report_row in report:
        position_rows = [
            row
            for row in scored
            if row["is_test"]
            and (row["main_position"] or "") == report_row["main_position"]
        ]
        bias = pytest.approx(
            statistics.fmean(row["value_gap_eur"] for row in position_rows)
        )
        assert (
            report_row["test_rows"],
            report_row["mae"],
            report_row["mean_gap_eur"],
        ) == (len(position_rows), approx_mean_absolute_error(position_rows), bias)


def test_undervalued_players_returns_largest_value_gaps_per_season(
    spark, tiny_data_dir, scored
):
    expected = []
    for season_id in {row["season_id"] for row in scored}:
        sort_keys = [
            (-row["value_gap_eur"], row["player_id"], row["club_id"])
            for row in scored
            if row["season_id"] == season_id
        ]
        expected += [
            (season_id, rank, *key)
            for rank, (negated_gap, *key) in enumerate(sorted(sort_keys)[:25], 1)
            if negated_gap < 0
        ]
    shortlist = queries.undervalued_players(
        spark, tiny_data_dir, SMALL_FOREST_SETTINGS
    ).collect()
    assert sorted(row[:4] for row in shortlist) == sorted(expected)


def test_depth_tuning_selects_lowest_mae_without_using_test_fold(examples):
    report = valuation.depth_errors(examples, SMALL_FOREST_SETTINGS).collect()
    assert sorted(row["max_depth"] for row in report) == [4, 6, 8]
    assert [row for row in report if row["is_best"]] == [
        min(report, key=lambda row: (row["mae"], row["max_depth"]))
    ]
    assert_same_rows(
        valuation.depth_errors(
            with_outlier_labels(examples, "is_test"), SMALL_FOREST_SETTINGS
        ),
        (row.asDict() for row in report),
    )


def test_backtest_trains_only_on_earlier_seasons(spark, tiny_data_dir, examples):
    seasons = {
        row["season_id"]: row["season"]
        for row in read_rows(tiny_data_dir, "dim_season")
    }
    holdout_season_ids = ", ".join(
        str(season_id) for season_id, label in seasons.items() if label >= "2023-2024"
    )
    original_results, outlier_results = (
        valuation.backtest_season(
            df,
            read_table(spark, tiny_data_dir, "dim_season"),
            Season(2023),
            SMALL_FOREST_SETTINGS,
        ).collect()
        for df in (
            examples,
            with_outlier_labels(examples, f"season_id IN ({holdout_season_ids})"),
        )
    )
    assert {seasons[row["season_id"]] for row in original_results} == {"2023-2024"}
    assert predictions_by_key(outlier_results) == predictions_by_key(original_results)
    assert (
        approx_mean_absolute_error(original_results).expected
        < approx_mean_absolute_error(original_results, "baseline_value_eur").expected
    )


def test_estimates_only_facts_with_known_player_and_positive_market_value(
    spark, odd_data_dir
):
    known_player_ids = {
        row["player_id"] for row in read_rows(odd_data_dir, "dim_player")
    }
    rows = queries.estimate_market_values(
        spark, odd_data_dir, SMALL_FOREST_SETTINGS
    ).collect()
    assert len(rows) == len(read_rows(odd_data_dir, "fact_player"))
    for row in rows:
        if row["player_id"] in known_player_ids and (row["market_value_eur"] or 0) > 0:
            assert row["is_test"] is not None
            assert (
                row["value_gap_eur"]
                == row["predicted_value_eur"] - row["market_value_eur"]
            )
        else:
            assert row[-3:] == (None, None, None)


def test_rescore_preserves_estimate_when_market_value_drops_to_zero(
    spark, tmp_path, monkeypatch
):
    def estimate_values_spy(*args, **kwargs):
        published.append(estimate_values(*args, **kwargs))
        return published[-1]

    published = []
    monkeypatch.setattr(queries, "estimate_values", estimate_values_spy)
    input_dir = write_tables(
        tmp_path,
        dim_season=SEASONS,
        dim_club=[make_club(1, "Club Norte")],
        dim_player=map(player, range(12)),
        fact_player=[
            make_fact(player_id, market_value_eur=500 if player_id else 0)
            for player_id in range(12)
        ],
        scraped_players=[
            make_record(f"Player {i}", row_pos=i, market_value_eur=900 if i > 1 else 0)
            for i in range(13)
        ],
    )
    results = {
        row["player_name"]: row[4:]
        for row in queries.rescore_after_load(
            spark, input_dir, forest=SMALL_FOREST_SETTINGS
        ).collect()
    }
    assert results["Player 0"] == ("none", None, None, None)
    assert results["Player 1"] == ("kept", 500, 500, 0)
    assert results["Player 2"] == ("fresh", 500, 900, 0)
    assert results["Player 12"] == ("fresh", None, 900, 0)
    assert [
        {"mae_mean", "mae_std"} <= set(snapshot.notes["valuation"])
        for snapshot in published
    ] == [True, True]


def test_reports_use_published_model_without_refitting(
    spark, tiny_data_dir, scored, tmp_path, monkeypatch
):
    location = create_warehouse(spark, str(tmp_path), tiny_data_dir).location
    with pytest.raises(FileNotFoundError, match="no model"):
        report_values(spark, location)
    estimate_values(spark, location, SMALL_FOREST_SETTINGS)
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    report = report_values(spark, location)
    rescored_df = report.model.score(report.estimates.drop("predicted_value_eur"))
    assert (
        predictions_by_key(report.estimates.collect())
        == predictions_by_key(rescored_df.collect())
        == predictions_by_key(scored)
    )
    assert report.errors.first()["mae"] == approx_mean_absolute_error(
        [row for row in scored if row["is_test"]]
    )
    assert report.fold_errors.count() == 5
    importances = dict(report.importances.select("feature", "importance").collect())
    assert importances == pytest.approx(report.model.importances())


def test_model_trained_on_single_row_predicts_its_label(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        dim_player=map(player, range(3)),
        fact_player=[make_fact(1), make_fact(2)],
    )
    rows = queries.out_of_fold_value_gaps(
        spark, input_dir, SMALL_FOREST_SETTINGS
    ).collect()
    assert len({row["fold"] for row in rows}) == 2
    assert [row["predicted_value_eur"] for row in rows] == [1_000_000, 1_000_000]


def test_refresh_resumes_after_interruption_and_is_idempotent(
    spark, tiny_data_dir, crawl, tmp_path
):
    location = create_warehouse(spark, f"{tmp_path}/warehouse", tiny_data_dir).location

    def interrupt_refresh(stage):
        raise InterruptedError(stage)

    with pytest.raises(InterruptedError, match="ingest"):
        refresh_season(
            spark,
            crawl,
            location,
            forest=SMALL_FOREST_SETTINGS,
            on_stage=interrupt_refresh,
        )
    completed_stages = []
    first, second = (
        refresh_season(
            spark,
            crawl,
            location,
            forest=SMALL_FOREST_SETTINGS,
            on_stage=completed_stages.append,
        )
        for _ in range(2)
    )
    third = refresh_season(
        spark, crawl, location, ["metrics"], on_stage=completed_stages.append
    )
    assert completed_stages == [
        "metrics",
        "valuation",
        "ingest",
        "metrics",
        "valuation",
        "metrics",
    ]
    assert {*METRICS, "predicted_value_eur"} <= set(first.read("fact_player").columns)
    assert {
        "rows_modelled",
        *valuation.ERROR_METRICS,
        "mae_mean",
        "mae_std",
        "importances",
    } <= set(first.notes["valuation"])
    for snapshot in (second, third):
        assert_same_rows(snapshot.read("fact_player"), first.read("fact_player"))


def test_failed_ingest_skips_downstream_stages(spark, tiny_data_dir, crawl, tmp_path):
    location = create_warehouse(spark, f"{tmp_path}/warehouse").location
    with pytest.raises(LoadError, match="2025-2026"):
        refresh_season(spark, crawl, location, forest=SMALL_FOREST_SETTINGS)
    assert not {"refresh", "facts_analysed", "valuation"} & set(
        Snapshot.open(spark, location).notes
    )
