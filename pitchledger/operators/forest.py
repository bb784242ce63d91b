"""Random forest regression of player market values. Both training backends produce an MLlib model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from pitchledger.config import ForestSettings
from pitchledger.functions import tree_walk
from pitchledger.operators.features import FEATURES, FOLDS, LABEL
from pitchledger.operators.trees import Node, grow_fold_trees, grow_trees, truncate_tree
from pitchledger.schemas import FACT_KEY
from pitchledger.sources.forests import TrainedForest

# MLlib training caches about 1 KB per row, so use it only for small datasets.
_MOST_ROWS_FOR_MLLIB = 200_000
# Each partition shuffles split statistics for every active node, so the partition count scales with sqrt(rows).
_MAX_SINGLE_TASK_ROWS = 1_500
# Memory for split statistics in each running task. MLlib's default of 256 MB is no faster.
_SPLIT_STATISTICS_MB = 64

# Pickle executor-side code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_walk)


@dataclass(frozen=True)
class ValueModel:
    """A fitted forest with its training row count and label statistics. Predicts null if trained on no rows.

    A forest from the custom trainer or loaded from disk also has ``flat`` arrays for faster, identical predictions.
    """

    fitted: RandomForestRegressionModel | TrainedForest | None
    train_rows: int
    train_mean_eur: float | None
    lowest_eur: int | None
    highest_eur: int | None
    flat: tree_walk.FlatForest | None = field(default=None, repr=False, compare=False)

    @property
    def forest(self) -> RandomForestRegressionModel | None:
        """The forest as an MLlib model."""
        return (
            self.fitted.model if isinstance(self.fitted, TrainedForest) else self.fitted
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_value_eur``, ``value_gap_eur`` and ``baseline_value_eur`` to a batch or streaming DataFrame.

        A positive gap means the player is undervalued. The baseline always predicts the mean training label.
        """
        if self.fitted:
            # Clamp to the training label range: a bootstrap sample can be empty, and its tree then predicts 0.
            clamped = expr(
                f"least(greatest(predicted_value_eur, {self.lowest_eur}), {self.highest_eur})"
            )
            if self.flat:
                predict_udf = arrow_udf(self.flat.predict, "double")
                df = df.withColumn(
                    "predicted_value_eur", predict_udf(*_feature_values())
                )
            else:
                df = self.forest.transform(_with_feature_vector(df)).drop("features")
            df = df.withColumn("predicted_value_eur", clamped)
        else:
            df = df.withColumn("predicted_value_eur", lit(None).cast("double"))
        return df.withColumns(
            {
                "value_gap_eur": expr(f"predicted_value_eur - {LABEL}"),
                "baseline_value_eur": lit(self.train_mean_eur).cast("double"),
            }
        )

    def importances(self) -> dict[str, float]:
        """Return normalized feature importances in descending order. Ties keep their ``FEATURES`` order."""
        scores = (
            self.forest.featureImportances.toArray().tolist()
            if self.forest
            else [0.0] * len(FEATURES)
        )
        return dict(
            sorted(zip(FEATURES, scores), key=lambda entry: entry[1], reverse=True)
        )


def fit_value_model(train: DataFrame, settings: ForestSettings) -> ValueModel:
    """Fit on ``features.model_features`` output. The same rows and settings give the same forest on any cluster.

    Small datasets use MLlib and large ones use ``trees.grow_trees``. Both train each tree on a bootstrap sample of
    all rows and consider every feature at each split; they differ in random sampling and bin boundaries.
    """
    row_count, *label_stats = summary = _collect_label_stats(train)
    if row_count == 0:
        return ValueModel(None, row_count, *label_stats)
    train = train.select(*FACT_KEY, *FEATURES, LABEL)
    if row_count > _MOST_ROWS_FOR_MLLIB:
        return _build_value_model(
            train.sparkSession,
            grow_trees(train, row_count, FEATURES, LABEL, settings),
            summary,
            settings,
        )
    num_partitions = math.ceil(math.sqrt(row_count / _MAX_SINGLE_TASK_ROWS))
    # Bootstrap sampling depends on row order, so sort to keep reruns and task retries deterministic.
    sorted_train = train.repartition(num_partitions, *FACT_KEY).sortWithinPartitions(
        *FACT_KEY
    )
    return ValueModel(
        _build_regressor(settings).fit(_with_feature_vector(sorted_train)),
        row_count,
        *label_stats,
    )


def fit_value_models(
    training_jobs: Sequence[tuple[DataFrame, ForestSettings]], parallelism: int
) -> list[ValueModel]:
    """Fit up to ``parallelism`` forests concurrently to keep cores busy while a fit waits between tree levels."""
    fit = inheritable_thread_target(training_jobs[0][0].sparkSession)(fit_value_model)
    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(fit, *zip(*training_jobs)))


def fit_without_each_fold(
    examples: DataFrame, settings: ForestSettings
) -> list[ValueModel]:
    """Fit one model per held-out ``fold``, as ``fit_value_model`` would. On large datasets the fits share scans."""
    train_filters = [col("fold") != fold for fold in range(FOLDS)]
    row_count, *summaries = examples.agg(
        count("*"), *map(_label_stats_expr, train_filters)
    ).first()
    if min(train_rows for train_rows, *_ in summaries) <= _MOST_ROWS_FOR_MLLIB:
        return fit_value_models(
            [(examples.filter(condition), settings) for condition in train_filters],
            settings.parallel_fits,
        )
    dataset = examples.select(*FACT_KEY, *FEATURES, LABEL, "fold")
    forests = grow_fold_trees(dataset, row_count, FEATURES, LABEL, settings, FOLDS)
    return [
        _build_value_model(examples.sparkSession, trees, summary, settings)
        for trees, summary in zip(forests, summaries)
    ]


def fit_to_depths(
    train: DataFrame, settings: ForestSettings, depths: Sequence[int]
) -> list[ValueModel]:
    """Fit one model per depth, as ``fit_value_model`` would. On large datasets, train once and truncate the trees."""
    spark = train.sparkSession
    candidates = [replace(settings, max_depth=depth) for depth in depths]
    row_count, *_ = summary = _collect_label_stats(train)
    if row_count <= _MOST_ROWS_FOR_MLLIB:
        return fit_value_models(
            [(train, candidate) for candidate in candidates], settings.parallel_fits
        )
    deepest_settings = replace(settings, max_depth=max(depths))
    trees = grow_trees(
        train.select(*FACT_KEY, *FEATURES, LABEL),
        row_count,
        FEATURES,
        LABEL,
        deepest_settings,
    )

    def build_truncated_model(candidate: ForestSettings) -> ValueModel:
        return _build_value_model(
            spark,
            [truncate_tree(tree, candidate.max_depth) for tree in trees],
            summary,
            candidate,
        )

    return list(map(build_truncated_model, candidates))


def _collect_label_stats(train: DataFrame) -> Row:
    return train.agg(_label_stats_expr(lit(True))).first()[0]


def _label_stats_expr(trains: Column) -> Column:
    label = when(trains, col(LABEL))
    return struct(count_if(trains), avg(label), F.min(label), F.max(label))


def _build_regressor(settings: ForestSettings) -> RandomForestRegressor:
    return RandomForestRegressor(
        labelCol=LABEL,
        predictionCol="predicted_value_eur",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
        maxMemoryInMB=_SPLIT_STATISTICS_MB,
        cacheNodeIds=True,
        seed=settings.seed,
    )


def _build_value_model(
    spark: SparkSession, trees: list[list[Node]], summary: Row, settings: ForestSettings
) -> ValueModel:
    forest = TrainedForest(spark, trees, len(FEATURES), _build_regressor(settings))
    return ValueModel(forest, *summary, forest.flatten())


def _feature_values() -> list[Column]:
    return [expr(f"double(coalesce({name}, 0))") for name in FEATURES]


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_feature_values())))
