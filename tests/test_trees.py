"""Tests for histogram-based random forest training, validated against brute force and MLlib scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from pitchledger.config import ForestSettings
from pitchledger.functions import bin_sums
from pitchledger.functions.tree_walk import FlatForest
from pitchledger.operators import trees
from pitchledger.operators.features import FEATURES, LABEL
from pitchledger.operators.forest import ValueModel, fit_value_model


def generate_examples(spark, num_rows):
    cardinalities = zip(FEATURES, (20, 3000, 9, 7, 38, 5, 1, 3))
    features = (
        f"pmod(xxhash64(id, '{name}'), {cardinality}) AS {name}"
        for name, cardinality in cardinalities
    )
    df = spark.range(num_rows).selectExpr(
        "id AS player_id", "1L AS club_id", "1L AS season_id", *features
    )
    return df.withColumn(
        LABEL,
        expr(
            "100 * minutes_played + 9000 * goals + pmod(xxhash64(player_id), 50000) + 1"
        ),
    )


def test_every_split_maximizes_gain_on_bootstrap_sample(spark, monkeypatch):
    for name, value in {
        "_ROWS_OF_ONE_SHARD": 100,
        "_NODES_PER_GROUP": 3,
        "_GROUPS_PER_PASS": 4,
    }.items():
        monkeypatch.setattr(trees, name, value)
    monkeypatch.setattr(bin_sums, "_BLOCK_ROWS", 53)
    train = generate_examples(spark, 700)
    settings = ForestSettings(trees=3, max_depth=5)
    table = train.select(
        "*", xxhash64(lit(settings.seed), *train.columns).alias("hash")
    ).toArrow()
    *values, labels, hashes = (
        table[name].to_numpy() for name in (*FEATURES, LABEL, "hash")
    )
    bin_edges = trees.compute_bin_edges(train.select(*FEATURES), settings.max_bins)

    def compute_gain(sample, feature, threshold):
        is_left = values[feature][sample] <= threshold
        child_labels = (
            labels[child] for child in (sample[is_left], sample[~is_left]) if len(child)
        )
        return labels[sample].var() - sum(
            child.var() * len(child) for child in child_labels
        ) / len(sample)

    def assert_optimal_splits(tree, node, sample, depth):
        assert (node.rows, node.mean) == (
            len(sample),
            pytest.approx(labels[sample].mean()),
        )
        if depth == settings.max_depth or len(set(sample)) == 1:
            assert node.left == -1
            return
        max_gain = max(
            compute_gain(sample, feature, edge)
            for feature, edges in enumerate(bin_edges)
            for edge in edges
        )
        assert [
            node.gain,
            compute_gain(sample, node.feature, node.threshold),
        ] == pytest.approx([max_gain, max_gain])
        is_left = values[node.feature][sample] <= node.threshold
        assert_optimal_splits(tree, tree[node.left], sample[is_left], depth + 1)
        assert_optimal_splits(tree, tree[node.left + 1], sample[~is_left], depth + 1)

    forest = trees.grow_trees(train, 700, FEATURES, LABEL, settings)
    for tree, salt in zip(forest, trees.tree_salts(settings), strict=True):
        assert_optimal_splits(
            tree,
            tree[0],
            np.repeat(
                np.arange(700), bin_sums.bootstrap_copies(hashes.view(np.uint64), salt)
            ),
            0,
        )


def test_trees_draw_independent_bootstrap_samples():
    hashes = np.random.PCG64(0).random_raw(100_000)
    weights = np.stack(
        [
            bin_sums.bootstrap_copies(hashes, salt)
            for salt in trees.tree_salts(ForestSettings())
        ]
    )
    assert [weights.mean(), weights.var(), (weights == 0).mean()] == pytest.approx(
        [1, 1, np.exp(-1)], abs=0.003
    )
    assert np.abs(np.corrcoef(weights) - np.eye(len(weights))).max() < 0.02


def test_bin_edges_preserve_rare_values_and_use_quantiles_for_high_cardinality(spark):
    df = spark.range(1000).selectExpr(
        "id AS many", "least(id, 2) AS rare", "7L AS constant"
    )
    bin_edges = [edges.tolist() for edges in trees.compute_bin_edges(df, 4)]
    assert bin_edges == [[249.5, 499.5, 749.5, np.inf], [0.5, 1.5, np.inf], [np.inf]]


def test_large_dataset_forest_is_partition_independent_and_matches_mllib_scoring(
    spark, monkeypatch
):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    train = generate_examples(spark, 210_000)
    eval_df = generate_examples(spark, 2_000)
    model, repartitioned_model = (
        fit_value_model(df, ForestSettings(trees=10))
        for df in (train, train.repartition(5))
    )
    mllib_model = ValueModel(**{**vars(model), "flat": None})
    scored = model.score(eval_df).collect()
    assert (
        scored
        == repartitioned_model.score(eval_df).collect()
        == mllib_model.score(eval_df).collect()
    )
    assert (
        model.train_rows,
        model.forest.getNumTrees,
        model.forest.trees[0].depth,
    ) == (210_000, 10, 8)
    # Label noise alone gives a mean absolute error of 12,500.
    assert np.mean([abs(row["value_gap_eur"]) for row in scored]) < 13_500
    importances = model.importances()
    assert (
        list(importances)[:2] == ["minutes_played", "goals"]
        and importances["red_cards"] == 0
    )
    assert sum(importances.values()) == pytest.approx(1)


@pytest.mark.parametrize("scale", [1, 1_000_000_000_007])
def test_jointly_trained_fold_forests_match_separate_training(
    spark, monkeypatch, scale
):
    for name, value in {
        "_ROWS_OF_ONE_SHARD": 100,
        "_NODES_PER_GROUP": 5,
        "_GROUPS_PER_PASS": 7,
    }.items():
        monkeypatch.setattr(trees, name, value)
    monkeypatch.setattr(bin_sums, "_BLOCK_ROWS", 211)
    examples = generate_examples(spark, 3000).withColumn("fold", F.col("player_id") % 3)
    # Rounding error from summing the scaled labels must not affect the forest that holds out their fold.
    examples = examples.withColumn(LABEL, expr(f"{LABEL} * if(fold = 2, {scale}, 1)"))
    settings = ForestSettings(trees=2, max_depth=5)
    fold_forests = trees.grow_fold_trees(examples, 3000, FEATURES, LABEL, settings, 3)
    for fold in range(3) if scale == 1 else [2]:
        train = examples.filter(f"fold != {fold}").drop("fold")
        assert fold_forests[fold] == trees.grow_trees(
            train, 2000, FEATURES, LABEL, settings
        )


@pytest.mark.parametrize("depth", [0, 3, 8, 11])
def test_batch_prediction_matches_row_by_row_traversal(depth):
    rng = np.random.default_rng(depth)
    num_nodes = 2 ** (depth + 1) - 1
    nodes = np.arange(num_nodes)
    is_leaf = (nodes >= num_nodes // 2) | (nodes % 11 == 5)
    children = np.where(is_leaf[:, None], nodes[:, None], 2 * nodes[:, None] + [1, 2])
    features = rng.integers(0, 20, num_nodes)
    means = rng.random(num_nodes)
    thresholds = np.where(is_leaf, np.nan, rng.integers(-2, 2, num_nodes))
    values = rng.integers(-4, 5, (501, 20)).astype(float)

    def traverse(row, node=0):
        return (
            means[node]
            if is_leaf[node]
            else traverse(
                row, children[node, int(row[features[node]] > thresholds[node])]
            )
        )

    forest = FlatForest(np.array([0]), depth, features, thresholds, children, means)
    assert forest.predict(*map(pa.array, values.T)).to_pylist() == list(
        map(traverse, values)
    )
    assert forest.predict(*map(pa.array, values[:0].T)).to_pylist() == []


def test_histograms_reused_across_nodes_match_recomputed_histograms():
    rng = np.random.default_rng(0)
    bin_counts = [4, 50, 60]
    num_rows = 5001
    columns = {
        f"feature{i}": rng.integers(0, n_bins, num_rows).astype(float)
        for i, n_bins in enumerate(bin_counts)
    }
    columns |= {
        "label": rng.integers(1, 10**6, num_rows).astype(float),
        "hash": rng.integers(0, 2**63, num_rows),
    }
    batch = pa.record_batch(
        {**columns, "fold": [-1] * num_rows, "shard": [0] * num_rows}
    )
    blocks = list(
        bin_sums.pack_blocks(
            [np.arange(n_bins) for n_bins in bin_counts], iter([batch])
        )
    )
    # Cover nodes that are merged, shifted by one bin, repeated and split again.
    levels = [
        [[1, 20], [1, 134]],
        [[1], [115]],
        [[2, 80]],
        [[2, 81]],
        [[2, 80]],
        [[]],
        [[116, 30], [2, 200]],
    ]
    requests = [
        bin_sums.HistogramRequest(
            np.uint64(0x9E3779B97F4A7C15), 0, np.array(paths, np.int32)
        )
        for paths in levels
    ]

    def compute_histograms(reqs):
        return [
            part["sums"][0]
            for part in bin_sums.sum_shard(
                bin_counts, [np.arange(sum(bin_counts))], reqs, iter(blocks)
            )
        ]

    assert compute_histograms(requests) == [
        compute_histograms([request])[0] for request in requests
    ]


def test_truncated_deep_forest_matches_shallow_forest(spark):
    train = generate_examples(spark, 300)
    deep, shallow = (
        trees.grow_trees(train, 300, FEATURES, LABEL, ForestSettings(3, depth))
        for depth in (4, 2)
    )
    assert [trees.truncate_tree(tree, 2) for tree in deep] == shallow
    assert [trees.truncate_tree(tree, 4) for tree in deep] == deep


def random_batch(bin_counts, num_rows, shards=1):
    """Return a random record batch for ``pack_blocks`` whose feature values equal their bin indices."""
    rng = np.random.default_rng(0)
    columns = {
        f"feature{i}": rng.integers(0, n_bins, num_rows).astype(float)
        for i, n_bins in enumerate(bin_counts)
    }
    columns |= {
        "label": rng.integers(1, 10**6, num_rows).astype(float),
        "hash": rng.integers(0, 2**63, num_rows),
    }
    return pa.record_batch(
        {**columns, "fold": [-1] * num_rows, "shard": np.arange(num_rows) % shards}
    )


def reference_bin_sums(batch, bin_counts, salt, node_mask):
    weights = (
        bin_sums.bootstrap_copies(batch["hash"].to_numpy().view(np.uint64), salt)
        * node_mask
    )
    stats = weights * (1 + 1j * batch["label"].to_numpy())
    return [
        stats[batch[i].to_numpy() == value].sum()
        for i, n_bins in enumerate(bin_counts)
        for value in range(n_bins)
    ]


def test_partial_histograms_omit_empty_bins():
    bin_counts = [1000]
    salt = trees.tree_salts(ForestSettings())[0]
    batch = random_batch(bin_counts, 5000)
    blocks = bin_sums.pack_blocks([np.arange(1000)], iter([batch]))
    (partial,) = bin_sums.sum_shard(
        bin_counts,
        [np.arange(1000)],
        [bin_sums.HistogramRequest(salt, 0, np.array([[9]]))],
        blocks,
    )
    assert partial.nbytes < 500
    (total,) = bin_sums.add_shards(iter([partial, partial]))
    expected = reference_bin_sums(batch, bin_counts, salt, batch[0].to_numpy() <= 9)
    assert (np.frombuffer(total["sums"][0].as_py(), complex) / 2).tolist() == expected


def test_rows_are_packed_into_one_block_per_shard_and_merged_in_hash_order():
    batch = random_batch([4, 300], 900, shards=3)
    bin_edges = [np.arange(4), np.arange(300)]
    packed = list(
        bin_sums.pack_blocks(bin_edges, iter([batch[500:], batch[:0], batch[:500]]))
    )
    assert [blocks["shard"].to_pylist() for blocks in packed] == [[0, 1, 2], [0, 1, 2]]
    for shard in range(3):
        (block,) = bin_sums.merge_blocks(blocks.slice(shard, 1) for blocks in packed)
        feature0, feature1, labels, hashes, *_ = (
            col.to_numpy() for col in batch[shard::3].sort_by("hash").columns
        )
        bins = np.stack([feature0, 4 + feature1], axis=1).astype(np.uint16)
        assert list(block.to_pylist()[0].values()) == [
            shard,
            -1,
            hashes.tobytes(),
            labels.tobytes(),
            bins.tobytes(),
        ]


def test_bootstrap_weights_are_computed_only_for_aggregated_rows(monkeypatch):
    bin_counts = [100]
    salt = trees.tree_salts(ForestSettings())[0]
    batch = random_batch(bin_counts, 5000)
    seen_hashes = []
    bootstrap = bin_sums.bootstrap_copies
    expected = reference_bin_sums(batch, bin_counts, salt, batch[0].to_numpy() <= 9)
    monkeypatch.setattr(
        bin_sums,
        "bootstrap_copies",
        lambda hashes, salt: seen_hashes.extend(hashes) or bootstrap(hashes, salt),
    )
    blocks = bin_sums.pack_blocks([np.arange(100)], iter([batch]))
    partials = bin_sums.sum_shard(
        bin_counts,
        [np.arange(100)],
        [bin_sums.HistogramRequest(salt, 0, np.array([[9]]))],
        blocks,
    )
    (total,) = bin_sums.add_shards(partials)
    assert np.frombuffer(total["sums"][0].as_py(), complex).tolist() == expected
    assert len(seen_hashes) < 500
    assert bootstrap(
        bin_sums._MIN_IN_BAG_HASH - np.array([1, 0], np.uint64), np.uint64(1)
    ).tolist() == [0, 1]
