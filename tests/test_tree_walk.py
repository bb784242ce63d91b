"""Tests for scoring multiple trees of a forest in one traversal."""

import numpy as np
import pyarrow as pa
import pytest

from pitchledger.functions import tree_walk


@pytest.mark.parametrize(("mask_bytes", "walks"), [(0, 7), (2500, 3), (1 << 20, 1)])
def test_multi_tree_traversal_matches_per_tree_traversal(
    monkeypatch, mask_bytes, walks
):
    rng = np.random.default_rng(0)
    depth = 4
    tree_size = 31
    roots = tree_size * np.arange(7)
    nodes = np.arange(tree_size * 7)
    is_leaf = nodes % tree_size >= tree_size // 2
    children = np.where(
        is_leaf[:, None], nodes[:, None], (nodes + nodes % tree_size)[:, None] + [1, 2]
    )
    features = rng.integers(0, 5, len(nodes))
    means = rng.random(len(nodes))
    thresholds = np.where(is_leaf, np.nan, rng.random(len(nodes)))
    values = rng.random((501, 5))

    def traverse(row, node):
        return (
            means[node]
            if is_leaf[node]
            else traverse(
                row, children[node, int(row[features[node]] > thresholds[node])]
            )
        )

    unpack_calls, unpackbits = [], np.unpackbits
    monkeypatch.setattr(tree_walk, "_MASK_BYTES", mask_bytes)
    monkeypatch.setattr(
        np,
        "unpackbits",
        lambda bits, **kwargs: unpack_calls.append(bits) or unpackbits(bits, **kwargs),
    )
    actual = tree_walk.FlatForest(
        roots, depth, features, thresholds, children, means
    ).predict(*map(pa.array, values.T))
    assert actual.to_pylist() == [
        sum(traverse(row, root) for root in roots) / len(roots) for row in values
    ]
    assert len(unpack_calls) == depth * walks
