"""Market-value predictions and error metrics. ``examples`` is always the result of ``training_examples``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, expr, lit

from pitchledger.config import ForestSettings, Season
from pitchledger.operators.features import (
    FEATURES,
    IS_VALUED,
    LABEL,
    TEST_FOLD,
    model_features,
    with_folds,
)
from pitchledger.operators.forest import (
    ValueModel,
    fit_to_depths,
    fit_value_model,
    fit_without_each_fold,
)
from pitchledger.operators.grouping import top_per_group
from pitchledger.operators.star import flag_known_players_in_place
from pitchledger.schemas import FACT_KEY, MODEL_OUTPUTS, quoted
from pitchledger.sources.scratch import materialize

VALIDATION_FOLD = 1
SHORTLIST_LENGTH = 25
# One in this many players is sampled to set the minimum gap for ranking. This only affects performance, not results.
_PLAYERS_PER_PROBE = 64

# Aggregates over the output of `ValueModel.score`. `regr_r2` is a squared correlation, not this R-squared.
ERROR_METRICS = {
    "mae": "avg(abs(value_gap_eur))",
    "rmse": "sqrt(avg(pow(value_gap_eur, 2)))",
    "r2": f"1 - try_divide(avg(pow(value_gap_eur, 2)), var_pop({LABEL}))",
    "mape": f"100 * avg(abs(value_gap_eur / if({LABEL} = 0, 1, {LABEL})))",
    "baseline_mae": f"avg(abs(baseline_value_eur - {LABEL}))",
}


def error_columns(*names: str) -> list[Column]:
    """Return the named ``ERROR_METRICS`` as expressions for ``agg``."""
    return [expr(f"{ERROR_METRICS[name]} AS {name}") for name in names]


def training_examples(
    facts: DataFrame, dim_player: DataFrame, settings: ForestSettings, *attributes: str
) -> DataFrame:
    """Build the model input with fold assignments, materialized because every fit and scoring pass reads it."""
    return materialize(
        with_folds(model_features(facts, dim_player, *attributes), settings.seed),
        "examples",
    )


def fit_holdout_model(examples: DataFrame, settings: ForestSettings) -> ValueModel:
    """Train a forest on all folds except the test fold."""
    return fit_value_model(examples.filter("NOT is_test"), settings)


def fit_fold_models(examples: DataFrame, settings: ForestSettings) -> list[ValueModel]:
    """For each fold, train a forest on the other folds. The one for ``TEST_FOLD`` is the holdout model."""
    return fit_without_each_fold(examples, settings)


def holdout_errors(examples: DataFrame, model: ValueModel) -> DataFrame:
    """Return one row of test-fold error metrics for the holdout model and the baseline."""
    return model.score(examples.filter("is_test")).agg(
        expr(f"{model.train_rows}L AS train_rows"),
        F.count("*").alias("test_rows"),
        *error_columns(*ERROR_METRICS),
    )


def baseline_errors(features_with_folds: DataFrame) -> DataFrame:
    """Return one row of test error metrics for a baseline that always predicts the training mean."""
    train_rows, train_mean = (
        features_with_folds.filter("NOT is_test").agg(F.count("*"), avg(LABEL)).first()
    )
    prediction = lit(train_mean).cast("double")
    return (
        features_with_folds.filter("is_test")
        .withColumn("value_gap_eur", prediction - col(LABEL))
        .agg(
            expr(f"{train_rows}L AS train_rows"),
            F.count("*").alias("test_rows"),
            prediction.alias("train_mean_eur"),
            *error_columns("mae", "rmse", "mape"),
        )
    )


def errors_by_position(examples: DataFrame, model: ValueModel) -> DataFrame:
    """Compute the holdout model's error and bias per ``main_position``, which is in ``examples`` but not a feature."""
    return (
        model.score(examples.filter("is_test"))
        .fillna({"main_position": ""})
        .groupBy("main_position")
        .agg(
            F.count("*").alias("test_rows"),
            avg(LABEL).alias("mean_value_eur"),
            *error_columns("mae"),
            avg("value_gap_eur").alias("mean_gap_eur"),
            *error_columns("baseline_mae"),
        )
    )


def score_out_of_fold(
    examples: DataFrame, fold_models: Sequence[ValueModel]
) -> DataFrame:
    """Score each example with the model that held it out, since in-sample predictions understate the gaps."""
    scored_folds = (
        model.score(examples.filter(f"fold = {fold}")).withColumn(
            "train_rows", expr(f"{model.train_rows}L")
        )
        for fold, model in enumerate(fold_models)
    )
    return reduce(DataFrame.unionByName, scored_folds)


def cross_validation_errors(
    examples: DataFrame, fold_models: Sequence[ValueModel]
) -> DataFrame:
    """Compute each non-empty fold's MAE, with the unweighted mean and population standard deviation across folds."""
    fold_metrics = (
        score_out_of_fold(examples, fold_models)
        .groupBy("fold", "train_rows")
        .agg(F.count("*").alias("test_rows"), *error_columns("mae", "baseline_mae"))
    )
    return fold_metrics.selectExpr(
        "collect_list(struct(*)) AS folds",
        "avg(mae) AS mae_mean",
        "stddev_pop(mae) AS mae_std",
    ).selectExpr("inline(folds)", "mae_mean", "mae_std")


def depth_errors(
    examples: DataFrame, settings: ForestSettings, depths: Sequence[int] = (4, 6, 8)
) -> DataFrame:
    """Compute the validation error for each tree depth and flag the lowest. The test fold is not used."""
    train = examples.filter(f"fold NOT IN ({TEST_FOLD}, {VALIDATION_FOLD})")
    models = fit_to_depths(train, settings, depths)
    trials = (
        model.score(examples.filter(f"fold = {VALIDATION_FOLD}")).agg(
            expr(f"{depth}L AS max_depth"),
            expr(f"{model.train_rows}L AS train_rows"),
            F.count("*").alias("validation_rows"),
            *error_columns("mae", "baseline_mae"),
        )
        for depth, model in zip(depths, models)
    )
    return (
        reduce(DataFrame.union, trials)
        .selectExpr(
            "collect_list(struct(*)) AS trials",
            "min(struct(mae, max_depth)).max_depth AS best_depth",
        )
        .selectExpr("inline(trials)", "best_depth")
        .selectExpr("* EXCEPT (best_depth)", "max_depth = best_depth AS is_best")
    )


def ranked_importances(spark: SparkSession, model: ValueModel) -> DataFrame:
    """Return the model's eight feature importances as a DataFrame, with their descending rank in ``place``."""
    rows = [
        {
            "feature": feature,
            "feature_pos": FEATURES.index(feature) + 1,
            "importance": importance,
            "place": rank,
        }
        for rank, (feature, importance) in enumerate(
            model.importances().items(), start=1
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def largest_gaps(scored: DataFrame, count: int = SHORTLIST_LENGTH) -> DataFrame:
    """Return each season's facts whose market value is furthest below the prediction, with their rank in ``place``.

    A fact below the top-``count`` cutoff of a player sample cannot make the full list, so it is pruned before sorting.
    """
    order = [desc("value_gap_eur"), "player_id", "club_id"]
    sample = scored.filter(f"pmod(xxhash64(player_id), {_PLAYERS_PER_PROBE}) = 0")
    cutoff_rows = top_per_group(sample, ["season_id"], order, count).filter(
        f"place = {count}"
    )
    cutoffs = broadcast(
        cutoff_rows.selectExpr("season_id AS bar_season_id", "value_gap_eur AS bar_eur")
    )
    is_below_cutoff = expr(
        "season_id = bar_season_id AND coalesce(value_gap_eur, double('-inf')) < bar_eur"
    )
    candidates = scored.join(cutoffs, is_below_cutoff, "left_anti")
    return top_per_group(candidates, ["season_id"], order, count).filter(
        "value_gap_eur > 0"
    )


def backtest_season(
    examples: DataFrame, dim_season: DataFrame, season: Season, settings: ForestSettings
) -> DataFrame:
    """Score the examples of ``season`` with a forest trained only on all earlier seasons."""

    def filter_by_season(condition: Column) -> DataFrame:
        return examples.join(dim_season.filter(condition), "season_id", "left_semi")

    model = fit_value_model(filter_by_season(col("season") < season.label), settings)
    scored = model.score(filter_by_season(col("season") == season.label))
    return scored.select(*FACT_KEY, LABEL, "baseline_value_eur", *MODEL_OUTPUTS)


def ensure_model_columns(facts: DataFrame) -> DataFrame:
    """Add the two model output columns to the fact table as nulls if they are missing."""
    return facts.selectExpr(
        "*",
        *(
            f"double(NULL) AS {name}"
            for name in MODEL_OUTPUTS
            if name not in facts.columns
        ),
    )


def update_predictions(
    facts: DataFrame, dim_player: DataFrame, model: ValueModel
) -> DataFrame:
    """Refresh predictions for the valued facts of known players. Other facts keep their existing values.

    Each row is updated in place, so no fact is inserted or dropped and no self-join is needed.
    """
    facts = ensure_model_columns(facts)
    previous_cols = {name: f"earlier_{name}" for name in MODEL_OUTPUTS}
    scored = model.score(
        flag_known_players_in_place(facts, dim_player).withColumnsRenamed(previous_cols)
    )
    updates = {
        name: expr(f"if(is_known AND {IS_VALUED}, {name}, {previous_cols[name]})")
        for name in MODEL_OUTPUTS
    }
    return scored.withColumns(updates).selectExpr(*map(quoted, facts.columns))
