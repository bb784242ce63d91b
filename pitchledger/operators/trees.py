"""Random forests for large training sets, grown level by level from histograms that Spark aggregates over all rows.

MLlib keeps a sample count and a node id for every row and tree, about a kilobyte per row, and visits each pair on every
level. Here a row stores only its bins, its label and a hash that drives every tree's bootstrap sampling. Only the
smaller of two siblings is aggregated; the other is derived from the parent by histogram subtraction. The driver
collects per-bin sums, never rows. Cross-validation forests are trained together from a single copy of the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from pitchledger.config import ForestSettings
from pitchledger.functions import bin_sums
from pitchledger.operators.grouping import value_ranks
from pitchledger.sources.scratch import checkpoint

# Each shard emits a histogram for every pending node, so the shard count scales with the square root of the row count.
_ROWS_OF_ONE_SHARD = 16_000
_MAX_ROWS_PER_SHARD = 1_000_000
# Together these cap the histograms of one pass at 64 MB with 64 bins. Larger forests take more passes.
_NODES_PER_GROUP = 64
_GROUPS_PER_PASS = 128
# Sentinel fold for rows that are never held out.
_NO_FOLD = -1

# Pickle the executor-side code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(bin_sums)


@dataclass(slots=True)
class Node:
    """A tree node with the count and mean label of its sampled rows.

    Rows whose ``feature`` is at most ``threshold`` go to the node at index ``left``, the others to ``left + 1``.
    ``gain`` is the split's variance reduction. All four are -1 for a leaf.
    """

    path: tuple[int, ...] = ()
    rows: float = 0.0
    mean: float = 0.0
    feature: int = -1
    threshold: float = -1.0
    gain: float = -1.0
    left: int = -1


@dataclass(frozen=True)
class _NodeGroup:
    """Nodes on one tree level whose histograms are pending, with their siblings and their parents' histograms."""

    tree: int
    forest: int
    nodes: Sequence[Node]
    siblings: Sequence[Node] = ()
    parent_sums: np.ndarray | None = None


def grow_trees(
    train: DataFrame,
    num_rows: int,
    features: Sequence[str],
    label: str,
    settings: ForestSettings,
) -> list[list[Node]]:
    """Train regression trees, each on its own bootstrap sample of ``train``, and return them as lists of nodes.

    Null features count as 0. Sampling depends only on the seed and a row's values, so include a unique key column.
    """
    return grow_fold_trees(
        train.withColumn("fold", lit(_NO_FOLD)), num_rows, features, label, settings, 1
    )[0]


def grow_fold_trees(
    examples: DataFrame,
    num_rows: int,
    features: Sequence[str],
    label: str,
    settings: ForestSettings,
    num_folds: int,
) -> list[list[list[Node]]]:
    """Train one forest per zero-based ``fold``, equivalent to ``grow_trees`` on the other folds without that column."""
    feature_cols = [expr(f"double(coalesce({name}, 0)) AS {name}") for name in features]
    bin_edges = _compute_fold_bin_edges(
        examples.select(*feature_cols, "fold"), settings.max_bins, num_folds
    )
    all_edges = [
        np.unique(np.concatenate(feature_edges)) for feature_edges in zip(*bin_edges)
    ]
    widths = list(map(len, all_edges))
    offsets = np.cumsum([0, *widths])
    ends = [
        np.concatenate(
            [
                offset + np.searchsorted(merged, edges)
                for offset, merged, edges in zip(offsets, all_edges, fold_edges)
            ]
        )
        for fold_edges in bin_edges
    ]
    num_shards = math.ceil(
        max(math.sqrt(num_rows / _ROWS_OF_ONE_SHARD), num_rows / _MAX_ROWS_PER_SHARD)
        / num_folds
    )
    row_hash = xxhash64(lit(settings.seed), *examples.drop("fold").columns)
    blocks = checkpoint(
        examples.select(
            *feature_cols,
            col(label).cast("double").alias("label"),
            row_hash.alias("hash"),
            "fold",
        )
        .withColumn(
            "shard",
            expr(
                f"int(pmod(fold, {num_folds}) * {num_shards} + pmod(hash, {num_shards}))"
            ),
        )
        .mapInArrow(partial(bin_sums.pack_blocks, all_edges), bin_sums.BLOCKS_SCHEMA)
        .repartitionById(num_folds * num_shards, col("shard").cast("int"))
        .mapInArrow(bin_sums.merge_blocks, bin_sums.BLOCKS_SCHEMA)
    )
    salts = tree_salts(settings)
    forests = [[[Node()] for _ in range(settings.trees)] for _ in range(num_folds)]
    pending = [
        _NodeGroup(i, fold, tuple(tree))
        for fold, trees in enumerate(forests)
        for i, tree in enumerate(trees)
    ]
    while pending:
        groups, pending = _plan_next_pass(pending)
        requests = [
            bin_sums.HistogramRequest(
                salts[group.tree],
                group.forest,
                np.array([node.path for node in group.nodes], np.int32),
            )
            for group in groups
        ]
        for group, sums in zip(groups, _sum_groups(blocks, widths, ends, requests)):
            tree = forests[group.forest][group.tree]
            pending += _split_group(
                tree, group, sums, bin_edges[group.forest], settings.max_depth
            )
    return forests


def truncate_tree(tree: Sequence[Node], depth: int) -> list[Node]:
    """Prune the tree to ``depth``. This equals training to that depth, since no split depends on deeper levels."""
    retained = {
        old_index: node
        for old_index, node in enumerate(tree)
        if len(node.path) <= depth
    }
    index_map = {old_index: new_index for new_index, old_index in enumerate(retained)}
    return [
        (
            replace(node, left=index_map[node.left])
            if node.left in retained
            else Node(node.path, node.rows, node.mean)
        )
        for node in retained.values()
    ]


def tree_salts(settings: ForestSettings) -> np.ndarray:
    """Generate one salt per tree for ``bin_sums.bootstrap_copies``."""
    return np.random.PCG64(settings.seed % (1 << 64)).random_raw(
        settings.trees
    ) | np.uint64(1)


def compute_bin_edges(df: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Compute each column's upper bin edges: one bin per value at low cardinality, otherwise by exact quantiles.

    Each edge is the midpoint of two adjacent values, and the last is infinite.
    """
    return _compute_fold_bin_edges(df.withColumn("fold", lit(_NO_FOLD)), max_bins, 1)[0]


def _compute_fold_bin_edges(
    df: DataFrame, max_bins: int, num_folds: int
) -> list[list[np.ndarray]]:
    """For each ``fold``, return ``compute_bin_edges`` of the other folds. Rows are counted once for all folds."""
    names = df.drop("fold").columns
    unpivoted = df.select("fold", posexplode(array(*names)).alias("feature", "value"))
    counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .withColumn("forest", explode(lit(list(range(num_folds)))))
    )
    key = ["forest", "feature"]
    ranks = checkpoint(
        value_ranks(counts.filter("fold != forest"), key, "value", copies="count")
    )
    bin_id = expr(
        f"if(count <= {max_bins}, below, (2 * below + ties) * {max_bins} DIV (2 * group_rows))"
    )
    bins = (
        ranks.join(broadcast(ranks.groupBy(*key).count()), key)
        .groupBy(*key, bin_id)
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .collect()
    )

    def get_edges(forest: int, feature: int) -> np.ndarray:
        ranges = np.array(
            sorted(
                (row["lowest"], row["highest"])
                for row in bins
                if row[:2] == (forest, feature)
            )
        )
        return np.append((ranges[:-1, 1] + ranges[1:, 0]) / 2, np.inf)

    return [
        [get_edges(forest, feature) for feature in range(len(names))]
        for forest in range(num_folds)
    ]


def _plan_next_pass(
    pending: list[_NodeGroup],
) -> tuple[list[_NodeGroup], list[_NodeGroup]]:
    """Return the groups that fit in one pass, and the rest. Finishing trees in order holds fewer parent histograms."""
    pending = sorted(pending, key=lambda group: (group.tree, len(group.nodes[0].path)))
    cumulative_nodes = np.cumsum([len(group.nodes) for group in pending])
    num_groups = np.searchsorted(
        cumulative_nodes, _GROUPS_PER_PASS * _NODES_PER_GROUP, side="right"
    )
    return pending[:num_groups], pending[num_groups:]


def _sum_groups(
    blocks: DataFrame,
    widths: list[int],
    ends: list[np.ndarray],
    groups: list[bin_sums.HistogramRequest],
) -> list[np.ndarray]:
    # Sum the shards in a fixed order so floating-point rounding is identical on any cluster.
    totals = (
        blocks.mapInArrow(
            partial(bin_sums.sum_shard, widths, ends, groups), bin_sums.SUMS_SCHEMA
        )
        .repartition(
            min(len(groups), blocks.sparkSession.sparkContext.defaultParallelism),
            "group",
        )
        .sortWithinPartitions("group", "shard")
        .mapInArrow(bin_sums.add_shards, "group long, sums binary")
    )
    sums = dict(totals.collect())
    return [
        np.frombuffer(sums[i], complex).reshape(len(group.paths), -1)
        for i, group in enumerate(groups)
    ]


def _split_group(
    tree: list[Node],
    group: _NodeGroup,
    sums: np.ndarray,
    bin_edges: Sequence[np.ndarray],
    max_depth: int,
) -> list[_NodeGroup]:
    """Split each node to maximize variance reduction, and return the children that can be split further."""
    if group.siblings:
        sums = np.concatenate([sums, group.parent_sums - sums])
    widths = list(map(len, bin_edges))
    depth = len(group.nodes[0].path)
    features = np.repeat(np.arange(len(widths)), widths).tolist()
    thresholds = np.concatenate(bin_edges).tolist()
    left_sums = np.hstack(
        [
            histogram.cumsum(axis=1)
            for histogram in np.hsplit(sums, np.cumsum(widths[:-1]))
        ]
    )
    totals = left_sums[:, -1:]
    right_sums = totals - left_sums
    gains = (
        left_sums.real
        * right_sums.real
        * ((_mean(left_sums) - _mean(right_sums)) / np.maximum(totals.real, 1)) ** 2
    )
    parents = []
    for i, (node, split) in enumerate(
        zip([*group.nodes, *group.siblings], gains.argmax(axis=1).tolist())
    ):
        if depth == 0:
            node.rows, node.mean = totals[i].real.item(), _mean(totals[i]).item()
        if depth == max_depth or gains[i, split] <= 0:
            continue
        node.feature, node.threshold = features[split], thresholds[split]
        node.gain, node.left = gains.item(i, split), len(tree)
        for branch, stats in (
            (split, left_sums.item(i, split)),
            (split + len(features), right_sums.item(i, split)),
        ):
            tree.append(Node((*node.path, branch), stats.real, stats.imag / stats.real))
        if depth + 1 < max_depth:
            parents.append((i, *sorted(tree[-2:], key=lambda child: child.rows)))
    batches = (
        zip(*parents[start : start + _NODES_PER_GROUP])
        for start in range(0, len(parents), _NODES_PER_GROUP)
    )
    return [
        _NodeGroup(group.tree, group.forest, smaller, larger, sums[list(indices)])
        for indices, smaller, larger in batches
    ]


def _mean(sums: np.ndarray) -> np.ndarray:
    return sums.imag / np.maximum(sums.real, 1)
