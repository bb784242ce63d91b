"""Queries that train, evaluate and apply the market-value model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from pitchledger.config import CURRENT_SEASON, ForestSettings, ScrapeSettings, Season
from pitchledger.functions.metrics import METRICS
from pitchledger.operators import features, valuation
from pitchledger.operators.features import IS_VALUED, LABEL
from pitchledger.operators.star import flag_known_players, look_up_players
from pitchledger.plans.load import load_warehouse
from pitchledger.plans.season import refresh_season
from pitchledger.plans.valuation import estimate_values, report_values
from pitchledger.plans.warehouse import named_facts, with_previous_values
from pitchledger.queries.workspace import (
    read_facts_and_players,
    open_stored_crawl,
    clone_warehouse,
)
from pitchledger.schemas import FACT_KEY, FACT_NATURAL_KEY, MEASURES, MODEL_OUTPUTS
from pitchledger.sources.scratch import materialize
from pitchledger.sources.tables import read_table, table_path

FOREST_SETTINGS = ForestSettings()


def _load_training_examples(
    spark: SparkSession, data_dir: str, forest: ForestSettings
) -> DataFrame:
    return valuation.training_examples(*read_facts_and_players(spark, data_dir), forest)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight model features and the label for every player season with a market value."""
    return features.model_features(
        *read_facts_and_players(spark, data_dir), "player_name"
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled player season to one of five folds, using the first fold as the test set."""
    return features.with_folds(model_features(spark, data_dir).select(*FACT_KEY))


def mean_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of always predicting the training mean, the baseline the model must outperform."""
    return valuation.baseline_errors(
        features.with_folds(model_features(spark, data_dir))
    )


def holdout_error_report(
    spark: SparkSession, data_dir: str, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Return the model's MAE, RMSE, R-squared and MAPE on the 20% holdout set, along with the baseline MAE."""
    examples = _load_training_examples(spark, data_dir, forest)
    return valuation.holdout_errors(
        examples, valuation.fit_holdout_model(examples, forest)
    )


def model_error_by_position(
    spark: SparkSession, data_dir: str, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Compute test error and bias by position, which is not a model feature."""
    facts, dim_player = read_facts_and_players(spark, data_dir)
    examples = valuation.training_examples(facts, dim_player, forest)
    test_examples = look_up_players(
        examples.filter("is_test"), dim_player, "main_position"
    )
    return valuation.errors_by_position(
        test_examples, valuation.fit_holdout_model(examples, forest)
    )


def feature_importances(
    spark: SparkSession, data_dir: str, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Rank the random forest's eight features by importance."""
    return valuation.ranked_importances(
        spark,
        valuation.fit_holdout_model(
            _load_training_examples(spark, data_dir, forest), forest
        ),
    )


def undervalued_players(
    spark: SparkSession, data_dir: str, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Return the 25 players per season whose market value is furthest below the model's prediction."""
    facts, dim_player = read_facts_and_players(spark, data_dir)
    examples = valuation.training_examples(facts, dim_player, forest)
    shortlist = valuation.largest_gaps(
        valuation.fit_holdout_model(examples, forest).score(examples)
    )
    # Materialize the shortlist so Spark knows it is small and shuffles only the shortlisted player names.
    shortlist = materialize(shortlist, "shortlist")
    shortlisted_players = dim_player.join(shortlist, "player_id", "left_semi")
    return look_up_players(shortlist, shortlisted_players, "player_name").select(
        "season_id",
        "place",
        "player_id",
        "club_id",
        "player_name",
        LABEL,
        "is_test",
        *MODEL_OUTPUTS,
    )


def cross_validate_value_model(
    spark: SparkSession, data_dir: str, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Run five-fold cross-validation and return the per-fold errors with their mean and spread."""
    examples = _load_training_examples(spark, data_dir, forest)
    return valuation.cross_validation_errors(
        examples, valuation.fit_fold_models(examples, forest)
    )


def out_of_fold_value_gaps(
    spark: SparkSession, data_dir: str, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Compute the value gap for each labeled player season from its out-of-fold prediction."""
    examples = _load_training_examples(spark, data_dir, forest)
    predictions = valuation.score_out_of_fold(
        examples, valuation.fit_fold_models(examples, forest)
    )
    return predictions.select(*FACT_KEY, "fold", LABEL, *MODEL_OUTPUTS)


def tune_forest_depth(
    spark: SparkSession, data_dir: str, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Compute the validation error for tree depths 4, 6 and 8 without using the test set."""
    return valuation.depth_errors(
        _load_training_examples(spark, data_dir, forest), forest
    )


def backtest_current_season(
    spark: SparkSession,
    data_dir: str,
    season: Season = CURRENT_SEASON,
    forest: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Score the given season's players with a model trained only on earlier seasons."""
    dim_season = read_table(spark, data_dir, "dim_season")
    return valuation.backtest_season(
        _load_training_examples(spark, data_dir, forest), dim_season, season, forest
    )


def estimate_market_values(
    spark: SparkSession, data_dir: str, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Train and evaluate the model, write its predictions to the fact table, and return them for every fact."""
    warehouse = estimate_values(
        spark, clone_warehouse(spark, data_dir).location, forest
    )
    facts = flag_known_players(
        warehouse.read("fact_player"), warehouse.read("dim_player")
    )
    is_test_expr = f"if(is_known AND {IS_VALUED}, is_test, NULL) AS is_test"
    return features.with_folds(facts, forest.seed).selectExpr(
        *FACT_KEY, LABEL, is_test_expr, *MODEL_OUTPUTS
    )


def report_from_saved_model(
    spark: SparkSession, data_dir: str, forest: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Run valuation once, then build a report from its published outputs without retraining.

    Each labeled fact includes its stored prediction, the reloaded model's prediction, its shortlist rank, and the
    stored test errors and most important feature.
    """
    location = estimate_values(
        spark, clone_warehouse(spark, data_dir).location, forest, require_model=True
    ).location
    report = report_values(spark, location)
    errors = report.errors.first()
    top_feature = report.importances.filter("place = 1").first()
    # Materialize the shortlist so Spark knows it is small and can join it without shuffling the facts.
    ranks = materialize(
        report.shortlist().select(*FACT_KEY, col("place").alias("shortlist_place")),
        "shortlist",
    )
    rescored = report.model.score(
        report.estimates.withColumn("stored", struct(*MODEL_OUTPUTS)).drop(
            *MODEL_OUTPUTS
        )
    )
    return rescored.join(ranks, list(FACT_KEY), "left").select(
        *FACT_KEY,
        LABEL,
        "is_test",
        "stored.*",
        col("predicted_value_eur").alias("reloaded_value_eur"),
        "shortlist_place",
        *(
            lit(errors[metric]).cast("double").alias(metric)
            for metric in valuation.ERROR_METRICS
        ),
        lit(top_feature["feature"]).alias("top_feature"),
    )


def rescore_after_load(
    spark: SparkSession,
    data_dir: str,
    season: Season = CURRENT_SEASON,
    forest: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Score, load the batch, then retrain and rescore. Facts left without a market value keep the first prediction."""
    location = clone_warehouse(spark, data_dir).location
    before = estimate_values(spark, location, forest)
    load_warehouse(spark, table_path(data_dir, "scraped_players"), location, season)
    after = estimate_values(spark, location, forest)
    state_expr = f"CASE WHEN {IS_VALUED} THEN 'fresh' WHEN first_predicted_eur IS NOT NULL THEN 'kept' ELSE 'none' END"
    first_prediction_expr = "predicted_value_eur AS first_predicted_eur"
    facts = with_previous_values(
        after.read("fact_player"), before.read("fact_player"), first_prediction_expr
    )
    return named_facts(after, facts).selectExpr(
        *FACT_NATURAL_KEY,
        LABEL,
        f"{state_expr} AS score_state",
        "first_predicted_eur",
        *MODEL_OUTPUTS,
    )


def refresh_season_end_to_end(
    spark: SparkSession,
    data_dir: str,
    settings: ScrapeSettings = ScrapeSettings(),
    forest: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Run ingestion, metrics and valuation in order, and return the resulting facts with their natural keys."""
    location = clone_warehouse(spark, data_dir).location
    warehouse = refresh_season(
        spark, open_stored_crawl(spark, data_dir, settings), location, forest=forest
    )
    return named_facts(warehouse).selectExpr(
        *FACT_NATURAL_KEY, *MEASURES, *METRICS, *MODEL_OUTPUTS
    )
