"""Vectorised forest inference on flat arrays. Each task scores a whole batch of rows, a few trees at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Up to this depth there are so few nodes that a row bitmask per node is cheaper than traversing level by level.
_MASKED_LEVELS = 8
# Trees are evaluated in batches small enough for their bitmasks to fit in the CPU cache.
_MASK_BYTES = 1 << 20


class FlatForest:
    """The nodes of all trees in flat arrays. Both ``children`` of a leaf point to itself, so traversal stops there.

    The top levels are also stored as perfect binary trees: on a level of ``width`` nodes, position ``p`` has children
    ``p`` and ``p + width``. Trees share a small set of distinct ``splits``, so each is evaluated only once per batch.
    """

    def __init__(
        self,
        roots: np.ndarray,
        depth: int,
        features: np.ndarray,
        thresholds: np.ndarray,
        children: np.ndarray,
        means: np.ndarray,
    ) -> None:
        self.features = features
        self.thresholds = thresholds
        self.children = children
        self.means = means
        self.lower_levels = max(depth - _MASKED_LEVELS, 0)
        # Deduplicate (feature, threshold) pairs as complex numbers, which sort lexicographically.
        self.splits, split_ids = np.unique(
            features + 1j * np.nan_to_num(thresholds), return_inverse=True
        )
        self.top_splits = []
        self.nodes_below = roots[:, None]
        for _ in range(depth - self.lower_levels):
            self.top_splits.append(split_ids[self.nodes_below])
            self.nodes_below = np.hstack(
                [children[self.nodes_below, side] for side in (0, 1)]
            )

    def predict(self, *columns: pa.Array) -> pa.Array:
        """Return the mean tree prediction for each row of the feature ``columns``, matching MLlib bit for bit."""
        values = np.stack([column.to_numpy() for column in columns])
        row_ids = np.arange(values.shape[1])
        split_masks = np.stack(
            [np.packbits(values[int(split.real)] > split.imag) for split in self.splits]
        )
        total = np.zeros(len(row_ids))
        for subtree_roots, positions in zip(
            self.nodes_below, self._places(split_masks, len(row_ids))
        ):
            # Indices are always in range; "wrap" is only used because it is twice as fast as the default mode.
            if not self.lower_levels:
                total += self.means[subtree_roots].take(positions, mode="wrap")
                continue
            nodes = subtree_roots.take(positions, mode="wrap")
            for _ in range(self.lower_levels):
                value = values.take(
                    self.features.take(nodes, mode="wrap") * len(row_ids) + row_ids,
                    mode="wrap",
                )
                goes_right = value > self.thresholds.take(nodes, mode="wrap")
                nodes = self.children.take(nodes + nodes + goes_right, mode="wrap")
            total += self.means.take(nodes, mode="wrap")
        return pa.array(total / len(self.nodes_below))

    def _places(self, split_masks: np.ndarray, num_rows: int) -> Iterator[np.ndarray]:
        """Yield each row's position in ``nodes_below`` per tree, given bitmasks of the rows exceeding each split."""
        (num_trees, width), mask_size = self.nodes_below.shape, split_masks.shape[1]
        trees_per_batch = 1 + _MASK_BYTES // max(width * mask_size, 1)
        for start in range(0, num_trees, trees_per_batch):
            node_masks = np.empty(
                (width, min(trees_per_batch, num_trees - start), mask_size), np.uint8
            )
            node_masks[0], path_bits = 0xFF, []
            for level, splits in enumerate(self.top_splits):
                left = node_masks[: 1 << level]
                right = node_masks[1 << level : 2 << level]
                split_masks.take(
                    splits[start : start + trees_per_batch].T,
                    axis=0,
                    out=right,
                    mode="wrap",
                )
                right &= left
                if 2 << level < width:
                    left ^= right
                path_bits.append(np.bitwise_or.reduce(right))
            positions = np.zeros((node_masks.shape[1], num_rows), np.uint8)
            for level_bits in reversed(path_bits):
                positions += positions + np.unpackbits(
                    level_bits, axis=1, count=num_rows
                )
            yield from positions
