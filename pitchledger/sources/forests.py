"""Read and write forests in MLlib's persistence format, the only way to import or export whole trees with MLlib."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from pitchledger.functions.tree_walk import FlatForest
from pitchledger.operators.trees import Node
from pitchledger.sources.files import join_path
from pitchledger.sources.scratch import new_scratch_path

_NODE_FIELDS = ("rows", "mean", "feature", "threshold", "gain", "left")
# Node impurity (variance) is not needed for predictions or feature importances, so it is set to NaN.
_NODE_DATA = """named_struct(
    'id', int(id), 'prediction', mean, 'impurity', double('NaN'),
    'impurityStats', array(`rows`, `rows` * mean, double('NaN')), 'rawCount', bigint(`rows`), 'gain', gain,
    'leftChild', int(`left`), 'rightChild', int(if(`left` < 0, -1, `left` + 1)),
    'split', named_struct(
        'featureIndex', int(feature),
        'leftCategoriesOrThreshold', if(`left` < 0, array(), array(threshold)),
        'numCategories', -1
    )
) AS nodeData"""


class TrainedForest:
    """A forest trained by this library. Conversion to an MLlib model takes several Spark jobs, so it is done lazily."""

    def __init__(
        self,
        spark: SparkSession,
        trees: Sequence[Sequence[Node]],
        features: int,
        regressor: RandomForestRegressor,
    ) -> None:
        self.spark = spark
        self.trees = trees
        self.features = features
        self.regressor = regressor

    @cached_property
    def model(self) -> RandomForestRegressionModel:
        folder = new_scratch_path(self.spark, "forest")
        self.save(folder)
        return RandomForestRegressionModel.read().session(self.spark).load(folder)

    def save(self, folder: str) -> None:
        write_forest(self.spark, folder, self.trees, self.features, self.regressor)

    def flatten(self) -> FlatForest:
        """Flatten the trees into the same arrays that ``read_forest`` would return after saving them."""
        nodes = {
            name: np.array(column)
            for name, column in _build_node_columns(self.trees).items()
        }
        thresholds = np.where(nodes["left"] < 0, np.nan, nodes["threshold"])
        columns = (
            nodes["id"],
            nodes["left"],
            nodes["left"] + 1,
            nodes["mean"],
            nodes["feature"],
            thresholds,
        )
        return _build_flat_forest(columns, self.regressor.getMaxDepth())


def write_forest(
    spark: SparkSession,
    folder: str,
    trees: Sequence[Sequence[Node]],
    features: int,
    regressor: RandomForestRegressor,
) -> None:
    """Save ``trees`` as an MLlib model, as if they had been trained by ``regressor``."""

    def build_metadata(class_name: str, params: dict, **extra_metadata: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": regressor.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_metadata,
            }
        )

    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    forest_metadata = build_metadata(
        "RandomForestRegressionModel", params, numFeatures=features, numTrees=len(trees)
    )
    spark.createDataFrame(pa.table({"value": [forest_metadata]})).coalesce(
        1
    ).write.text(join_path(folder, "metadata"))

    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": regressor.getMaxDepth()}
    )
    metadata_df = spark.createDataFrame(
        pa.table({"tree": range(len(trees)), "metadata": [tree_metadata] * len(trees)})
    )
    metadata_df = metadata_df.selectExpr(
        "int(tree) AS treeID", "metadata", "1D AS weights"
    )
    metadata_df.coalesce(1).write.parquet(join_path(folder, "treesMetadata"))

    nodes_df = spark.createDataFrame(pa.table(_build_node_columns(trees))).coalesce(1)
    nodes_df.selectExpr("int(tree) AS treeID", _NODE_DATA).write.parquet(
        join_path(folder, "data")
    )


def read_forest(
    spark: SparkSession, folder: str
) -> tuple[RandomForestRegressionModel, FlatForest]:
    """Load a saved forest with numeric features as both an MLlib model and flat arrays."""
    forest = RandomForestRegressionModel.read().session(spark).load(folder)
    nodes_df = spark.read.parquet(join_path(folder, "data")).select(
        "treeID", "nodeData.*"
    )
    split_exprs = (
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
    )
    nodes = nodes_df.selectExpr(
        "treeID", "id", "leftChild", "rightChild", "prediction", *split_exprs
    ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    return forest, _build_flat_forest(
        [column.to_numpy() for column in nodes.columns[1:]], forest.getMaxDepth()
    )


def _build_node_columns(trees: Sequence[Sequence[Node]]) -> dict[str, list]:
    columns = {
        name: [getattr(node, name) for nodes in trees for node in nodes]
        for name in _NODE_FIELDS
    }
    columns["tree"] = [tree_id for tree_id, nodes in enumerate(trees) for _ in nodes]
    columns["id"] = [node_id for nodes in trees for node_id in range(len(nodes))]
    return columns


def _build_flat_forest(columns: Sequence[np.ndarray], depth: int) -> FlatForest:
    ids, left, right, means, features, thresholds = columns
    roots = np.arange(len(ids)) - ids
    children = np.stack(
        [roots + np.where(left < 0, ids, child) for child in (left, right)], axis=1
    )
    features = np.maximum(features, 0).astype(np.intp)
    return FlatForest(np.unique(roots), depth, features, thresholds, children, means)
