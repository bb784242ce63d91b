"""Histogram aggregation for regression tree split finding. These functions run inside Spark tasks.

The bins of all features share one flat index. A node has one complex number per bin, so a single addition updates both
statistics: the real part is the row count in the tree's bootstrap sample, and the imaginary part is the label sum.
A node's path lists the branches that lead to it: branch ``b`` is ``bin <= b``, and ``b + num_bins`` is its complement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCKS_SCHEMA = "shard long, fold long, hashes binary, labels binary, bins binary"
SUMS_SCHEMA = "shard long, group long, size long, sums binary"

_PACKED_COLUMNS = ("hashes", "labels", "bins")
# Small enough for a block and its masks to fit in the CPU cache.
_BLOCK_ROWS = 1 << 17
_MAX_FEATURE_PAIR_CELLS = 2048
# This sample only selects the fastest way to compute a node's histogram; it never affects the result.
_ROWS_TO_MATCH_NODES = 8192
# Histograms of deep nodes are sparse. They are compressed in the task so that Spark never copies or sorts the zeros.
_CODEC = "zstd"
_DRAW_BITS = 16
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS),
).astype(np.uint8)
_MIN_IN_BAG_HASH = np.uint64(int(np.searchsorted(_POISSON, 1)) << (64 - _DRAW_BITS))


class HistogramRequest(NamedTuple):
    """A request for up to 255 nodes on one tree level. ``salt`` identifies the tree, ``forest`` the held-out fold."""

    salt: np.uint64
    forest: int
    paths: np.ndarray


class _NodeHistograms(NamedTuple):
    """Histograms for a set of nodes and, per block, each row's node id (1-based, or 0 if unassigned)."""

    sums: np.ndarray
    numbers: list[np.ndarray]


def bootstrap_copies(hashes: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap weight for the tree identified by ``salt``, which must be odd."""
    return _POISSON.take((hashes * salt >> (64 - _DRAW_BITS)).view(np.int64))


def pack_blocks(
    limits: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the leading feature columns by the upper bounds in ``limits`` and pack each batch into one block per shard."""
    bin_offsets = np.cumsum([0, *map(len, limits)])
    for batch in filter(len, batches):
        batch = batch.sort_by("shard")
        shard_starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1))
        columns = [
            bin_offsets[i] + np.searchsorted(bounds, batch[i].to_numpy())
            for i, bounds in enumerate(limits)
        ]
        bins = np.stack(columns, axis=1).astype(np.min_scalar_type(bin_offsets[-1]))
        blocks = {
            name: batch[name].take(shard_starts).cast(pa.int64())
            for name in ("shard", "fold")
        }
        for name, column in zip(
            _PACKED_COLUMNS, (batch["hash"].to_numpy(), batch["label"].to_numpy(), bins)
        ):
            blocks[name] = [
                chunk.tobytes() for chunk in np.split(column, shard_starts[1:])
            ]
        yield pa.record_batch(blocks)


def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repack all blocks of one shard in hash order, so the result is independent of the input partitioning."""
    chunks_by_column = {name: [] for name in _PACKED_COLUMNS}
    for batch in batches:
        shard = batch["shard"][0].as_py()
        fold = batch["fold"][0].as_py()
        for name, chunks in chunks_by_column.items():
            chunks.append(np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8))
    if not chunks_by_column["hashes"]:
        return
    order = np.argsort(np.concatenate(chunks_by_column["hashes"]).view(np.int64))
    columns = {
        name: np.concatenate(chunks).reshape(len(order), -1)
        for name, chunks in chunks_by_column.items()
    }
    for start in range(0, len(order), _BLOCK_ROWS):
        rows = order[start : start + _BLOCK_ROWS]
        yield _to_single_row_batch(
            shard=shard,
            fold=fold,
            **{name: column[rows].tobytes() for name, column in columns.items()},
        )


def sum_shard(
    widths: Sequence[int],
    ends: Sequence[np.ndarray],
    requests: Sequence[HistogramRequest],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's compressed histograms for each request whose forest trains on the shard's fold.

    Requests with the same salt should be adjacent. Blocks are binned by the union of all forests' bin boundaries, while
    paths and histograms use each forest's own bins. ``ends`` gives the last shared bin covered by each of those bins.
    """
    if not (blocks := list(_rows(batches))):
        return
    shard = _Shard(widths, blocks)
    eligible = [
        (group, request)
        for group, request in enumerate(requests)
        if request.forest != blocks[0]["fold"]
    ]
    for salt, salt_requests in groupby(eligible, key=lambda entry: entry[1].salt):
        shard.draw(salt)
        for group, (_, forest, paths) in salt_requests:
            bin_ends = ends[forest]
            histograms = shard.sum_nodes(
                np.append(bin_ends, bin_ends + sum(widths))[paths]
            )
            histograms = np.add.reduceat(
                histograms, np.append(0, bin_ends[:-1] + 1), axis=1
            )
            compressed = pa.compress(histograms.tobytes(), _CODEC, asbytes=True)
            yield _to_single_row_batch(
                shard=blocks[0]["shard"],
                group=group,
                size=histograms.nbytes,
                sums=compressed,
            )


def add_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial histograms from ``sum_shard`` for each group. The input must be sorted by group."""
    for group, rows in groupby(_rows(batches), key=lambda row: row["group"]):
        histograms = (
            np.frombuffer(pa.decompress(row["sums"], row["size"], _CODEC), complex)
            for row in rows
        )
        yield _to_single_row_batch(group=group, sums=sum(histograms).tobytes())


class _Shard:
    """Builds histograms from one task's blocks, one bootstrap sample at a time.

    Features are aggregated in pairs into joint histograms, whose marginals are the per-feature histograms.
    Trees that share a bootstrap sample across forests have many nodes with nearly identical rows. Such a node
    reuses the cached histogram of its best match, adding or subtracting only the rows that differ.
    """

    def __init__(self, widths: Sequence[int], blocks: Sequence[dict]) -> None:
        self.widths = widths
        self.firsts = np.cumsum([0, *widths])
        self.pairs = _pairs(widths)
        self.shapes = [[widths[feature] for feature in pair] for pair in self.pairs]
        self.starts = np.cumsum([0, *map(math.prod, self.shapes)])
        self.hashes = [np.frombuffer(block["hashes"], np.uint64) for block in blocks]
        self.labels = [np.frombuffer(block["labels"]) for block in blocks]
        self.cells, self.sides = zip(*(self._unpack(block["bins"]) for block in blocks))
        # Reuse requires exact sums: rounding error would depend on the matched node, and so on the held-out fold.
        labels = np.concatenate(self.labels)
        self.is_exact = (labels == labels.round()).all() and np.abs(
            labels
        ).sum() * _POISSON[-1] < 2**53

    def draw(self, salt: np.uint64) -> None:
        """Mark the in-bag rows for ``salt``. Bootstrap weights are computed later, only for aggregated rows."""
        self.salt = salt
        self.drawn = [
            np.packbits(hashes * salt >= _MIN_IN_BAG_HASH) for hashes in self.hashes
        ]
        self.summed: dict[tuple, _NodeHistograms] = {}

    def sum_nodes(self, paths: np.ndarray) -> np.ndarray:
        if (key := (paths.shape, paths.tobytes())) not in self.summed:
            self.summed[key] = self._sum(paths)
        return self.summed[key].sums[1:]

    def _sum(self, paths: np.ndarray) -> _NodeHistograms:
        steps = _build_level_steps(paths)
        block_node_ids = [
            _assign_rows_to_nodes(masks, steps, in_bag)
            for masks, in_bag in zip(self.sides, self.drawn)
        ]
        histograms = np.zeros((len(paths) + 1, self.firsts[-1]), complex)
        pair_sums = np.zeros((len(paths) + 1) * self.starts[-1], complex)
        if self.summed and self.is_exact:
            matches = (
                (*_match(cached, block_node_ids[0], len(histograms)), cached)
                for cached in self.summed.values()
            )
            _, node_mapping, cached = max(matches, key=lambda match: match[0])
            for node in np.flatnonzero(node_mapping):
                histograms[node_mapping[node]] += cached.sums[node]
            translation_table = node_mapping.tobytes().ljust(256)
            for block_idx, (node_ids, cached_ids) in enumerate(
                zip(block_node_ids, cached.numbers)
            ):
                mapped_ids = np.frombuffer(
                    cached_ids.tobytes().translate(translation_table), np.uint8
                )
                (changed_rows,) = (node_ids != mapped_ids).nonzero()
                for ids, sign in ((node_ids, 1.0), (mapped_ids, -1.0)):
                    self._add(
                        pair_sums,
                        block_idx,
                        ids,
                        changed_rows.compress(ids.take(changed_rows) > 0),
                        sign,
                    )
        else:
            for block_idx, node_ids in enumerate(block_node_ids):
                self._add(
                    pair_sums, block_idx, node_ids, np.flatnonzero(node_ids > 0), 1.0
                )
        joint_histograms = np.hsplit(
            pair_sums.reshape(len(histograms), -1), self.starts[1:-1]
        )
        for pair, shape, joint_histogram in zip(
            self.pairs, self.shapes, joint_histograms
        ):
            for feature, other_axis in zip(pair, (2, 1)):
                marginal = joint_histogram.reshape(len(histograms), shape[0], -1).sum(
                    axis=other_axis
                )
                histograms[
                    :, self.firsts[feature] : self.firsts[feature + 1]
                ] += marginal
        return _NodeHistograms(histograms, block_node_ids)

    def _add(
        self,
        pair_sums: np.ndarray,
        block_idx: int,
        node_ids: np.ndarray,
        rows: np.ndarray,
        sign: float,
    ) -> None:
        if not len(rows):
            return
        # All indices are in range; mode="wrap" is used only because it is twice as fast as the default.
        increments = np.empty(len(rows), complex)
        increments.real = weights = (
            bootstrap_copies(self.hashes[block_idx].take(rows, mode="wrap"), self.salt)
            * sign
        )
        np.multiply(
            weights, self.labels[block_idx].take(rows, mode="wrap"), out=increments.imag
        )
        node_offsets = node_ids.take(rows, mode="wrap") * self.starts[-1]
        for column in self.cells[block_idx].take(rows, axis=0, mode="wrap").T:
            np.add.at(pair_sums, node_offsets + column, increments)

    def _unpack(self, bins: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's joint histogram cell per feature pair, and a bitmask (one bit per row) for each branch."""
        columns = (
            np.frombuffer(bins, np.min_scalar_type(self.firsts[-1]))
            .reshape(-1, len(self.widths))
            .T.copy()
        )
        cells = [
            offset
            + np.ravel_multi_index(
                [columns[feature] - self.firsts[feature] for feature in pair], shape
            )
            for pair, shape, offset in zip(self.pairs, self.shapes, self.starts)
        ]
        cells = np.stack(cells, axis=1).astype(np.min_scalar_type(self.starts[-1]))
        features = np.repeat(np.arange(len(self.widths)), self.widths)
        left_masks = np.stack(
            [
                np.packbits(columns[feature] <= bin_idx)
                for bin_idx, feature in enumerate(features)
            ]
        )
        return cells, np.concatenate([left_masks, left_masks ^ left_masks[-1]])


def _pairs(widths: Sequence[int]) -> list[list[int]]:
    """Pair features by bin count, widest with narrowest. A feature stays unpaired if any pair would be too large."""
    remaining = sorted(range(len(widths)), key=widths.__getitem__)
    pairs = []
    while remaining:
        widest = remaining.pop()
        can_pair = (
            remaining
            and widths[widest] * widths[remaining[0]] <= _MAX_FEATURE_PAIR_CELLS
        )
        pairs.append([remaining.pop(0), widest] if can_pair else [widest])
    return pairs


def _build_level_steps(paths: np.ndarray) -> list[np.ndarray]:
    """Return the parent indices and branches of the distinct nodes at each level of ``paths``, in first-seen order."""
    steps, node_indices = [], [0] * len(paths)
    for branches in paths.T.tolist():
        nodes = {}
        node_indices = [
            nodes.setdefault(node, len(nodes)) for node in zip(node_indices, branches)
        ]
        steps.append(np.array(list(nodes)).T.copy())
    return steps


def _assign_rows_to_nodes(
    branch_masks: np.ndarray, steps: Sequence[np.ndarray], in_bag: np.ndarray
) -> np.ndarray:
    """Route rows through ``steps`` and return their 1-based node ids, or 0 for unassigned and out-of-bag rows."""
    node_masks = in_bag[None]
    for step in steps:
        node_masks = node_masks.take(step[0], axis=0)
        node_masks &= branch_masks.take(step[1], axis=0)
    # Nodes are disjoint, so each row's node id can be assembled from the masks one bit at a time.
    all_ids = np.arange(1, len(node_masks) + 1)
    node_ids = np.zeros(8 * len(in_bag), np.uint8)
    for bit in reversed(range(len(node_masks).bit_length())):
        node_ids += node_ids + np.unpackbits(
            np.bitwise_or.reduce(node_masks.compress(all_ids & (1 << bit), axis=0))
        )
    return node_ids


def _match(
    cached: _NodeHistograms, node_ids: np.ndarray, count: int
) -> tuple[int, np.ndarray]:
    """Estimate the additions ``cached`` saves, and map each of its nodes to the new node with most of its rows, or 0."""
    cached_ids = cached.numbers[0][:_ROWS_TO_MATCH_NODES].astype(np.intp)
    new_ids = node_ids[:_ROWS_TO_MATCH_NODES]
    overlap = np.bincount(
        cached_ids * count + new_ids, minlength=len(cached.sums) * count
    ).reshape(-1, count)
    savings = 2 * overlap - overlap.sum(axis=1, keepdims=True)
    savings[0], savings[:, 0] = 0, 0
    return savings.max(axis=1).sum(), savings.argmax(axis=1).astype(np.uint8)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _to_single_row_batch(**values: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])
