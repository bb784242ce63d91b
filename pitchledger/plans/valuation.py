"""Train and evaluate the market value random forest, publish it with its predictions, and report on the results."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchledger.config import ForestSettings
from pitchledger.operators import valuation
from pitchledger.operators.features import IS_VALUED, TEST_FOLD, with_folds
from pitchledger.operators.forest import ValueModel
from pitchledger.operators.star import facts_with_players
from pitchledger.sources.models import load_model, with_model
from pitchledger.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValuationReport:
    """The latest published valuation. ``estimates`` holds the labelled facts, with ``player_name`` and ``is_test``."""

    model: ValueModel
    estimates: DataFrame
    errors: DataFrame
    fold_errors: DataFrame
    importances: DataFrame

    def shortlist(self, top_n: int = valuation.SHORTLIST_LENGTH) -> DataFrame:
        """Return the ``top_n`` most undervalued rows of ``estimates`` per season."""
        return valuation.largest_gaps(self.estimates, top_n)


def estimate_values(
    spark: SparkSession,
    location: str,
    settings: ForestSettings = ForestSettings(),
    cross_validate: bool = True,
    require_model: bool = False,
) -> Snapshot:
    """Publish the facts with their predicted value and value gap, together with the model and its evaluation.

    One random forest is trained on 80% of the labelled facts, scores all of them, and produces ``model_errors`` and
    ``model_importances``. Cross-validation costs four more fits and only populates ``model_fold_errors``. A summary is
    stored in the note ``valuation``. Without training rows the predictions are null, or the job fails if
    ``require_model`` is set.
    """
    return prepare_values(
        Snapshot.open(spark, location), settings, cross_validate, require_model
    ).publish()


def prepare_values(
    warehouse: Snapshot,
    settings: ForestSettings,
    cross_validate: bool = True,
    require_model: bool = False,
) -> Snapshot:
    """Run ``estimate_values`` without publishing."""
    facts = warehouse.read("fact_player")
    dim_player = warehouse.read("dim_player")
    examples = valuation.training_examples(facts, dim_player, settings)
    if require_model:
        _require_training_rows(examples)
    if cross_validate:
        fold_models = valuation.fit_fold_models(examples, settings)
        model = fold_models[TEST_FOLD]
        fold_errors = valuation.cross_validation_errors(examples, fold_models)
    else:
        model = valuation.fit_holdout_model(examples, settings)
        fold_errors = valuation.cross_validation_errors(examples.limit(0), [model])
    warehouse = (
        with_model(warehouse, model)
        .replace("model_errors", valuation.holdout_errors(examples, model))
        .replace("model_fold_errors", fold_errors)
        .replace(
            "model_importances",
            valuation.ranked_importances(warehouse.spark, model).coalesce(1),
        )
        .replace("fact_player", valuation.update_predictions(facts, dim_player, model))
    )
    holdout_metrics = warehouse.read("model_errors").first()
    cv_metrics = (
        warehouse.read("model_fold_errors").select("mae_mean", "mae_std").first()
    )
    report = {
        "seed": settings.seed,
        "rows_modelled": holdout_metrics["train_rows"] + holdout_metrics["test_rows"],
        **holdout_metrics.asDict(),
        **(cv_metrics.asDict() if cv_metrics else {}),
        "importances": model.importances(),
    }
    log.info("value model: %s", report)
    return warehouse.note(valuation=report)


def report_values(spark: SparkSession, location: str) -> ValuationReport:
    """Read the model, predictions and evaluation published by ``estimate_values``, without retraining."""
    warehouse = Snapshot.open(spark, location)
    model = load_model(warehouse)
    labelled_facts = warehouse.read("fact_player").filter(IS_VALUED)
    estimates = facts_with_players(
        labelled_facts, warehouse.read("dim_player"), "player_name"
    )
    evaluation_tables = map(
        warehouse.read, ("model_errors", "model_fold_errors", "model_importances")
    )
    return ValuationReport(
        model,
        with_folds(estimates, warehouse.notes["valuation"]["seed"]),
        *evaluation_tables,
    )


def train_and_save_model(
    spark: SparkSession,
    location: str,
    model_location: str,
    settings: ForestSettings = ForestSettings(),
) -> Snapshot:
    """Fit the model on the warehouse's training rows and publish it to ``model_location``, only reading the tables."""
    warehouse = Snapshot.open(spark, location)
    examples = valuation.training_examples(
        warehouse.read("fact_player"), warehouse.read("dim_player"), settings
    )
    _require_training_rows(examples)
    return with_model(
        Snapshot.open(spark, model_location),
        valuation.fit_holdout_model(examples, settings),
    ).publish()


def _require_training_rows(examples: DataFrame) -> None:
    if examples.filter("NOT is_test").isEmpty():
        raise ValueError(
            "there is no training row: the warehouse has no valued facts outside the test set"
        )
