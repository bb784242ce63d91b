"""Candidate generation for the chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each set is embedded as 128
MinHash tokens. A run starts with all sets in one bucket and splits it recursively: a bucket samples ``1 / threshold``
token positions on average, and for each position the sets that share the token form a child bucket. A similar pair is
therefore expected to share at least one child, while dissimilar pairs are quickly separated. Runs are repeated until
the target recall is reached, and all runs share the same shuffles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from pitchledger.llm.frames import prefilter_by_id, uniform_draw
from pitchledger.llm.words import (
    lengths_to_offsets,
    hash_columns,
    segment_ids,
    concat_ranges,
    slice_by_size,
    mix64,
)
from pitchledger.operators.grouping import attach_summary
from pitchledger.sources.scratch import materialize

SKETCH_SIZE = 128

_DENSITY_SAMPLE_SIZE = 32
# A bucket is not worth splitting further once its average similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.9
_PAIR_BATCH_SIZE = 1 << 16
_MEMBERS_PER_TASK = 20_000


@dataclass(frozen=True)
class ChosenPathSettings:
    """Similarity threshold, target recall and split limits for the candidate search.

    ``recall`` is the probability of finding a pair with similarity exactly ``threshold``, even if it must survive every
    split. More similar pairs, and those that reach a small bucket sooner, are missed far less often. A bucket of more
    than ``bucket_limit`` sets is split ``splits_per_pass`` times before it is recounted, for at most ``passes`` passes.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 128
    splits_per_pass: int = 4
    passes: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
            )
        if min(self.bucket_limit, self.splits_per_pass, self.passes) < 1:
            raise ValueError(
                "the bucket limit, the splits and the passes must be at least 1"
            )

    def min_shared_tokens(self) -> int:
        """Return how many tokens a candidate pair must share, using at most 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_token_chances()), (1 - self.recall) / 100
            )
        )

    def runs(self) -> int:
        """Return the minimum number of runs for the target recall, given the survival probability of shared paths."""
        similarity = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        n_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_survival = np.ones(SKETCH_SIZE + 1)
        for _ in range(self.passes * self.splits_per_pass):
            p_child_miss = 1 - similarity * p_survival
            p_survival = 1 - p_child_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        p_survival[: self.min_shared_tokens()] = 0
        pmf = self._shared_token_chances()
        return next(
            n_runs
            for n_runs in itertools.count(1)
            if pmf @ (1 - p_survival) ** n_runs <= 1 - self.recall
        )

    def _shared_token_chances(self) -> np.ndarray:
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(SKETCH_SIZE, n) * p**n * q ** (SKETCH_SIZE - n)
                for n in range(SKETCH_SIZE + 1)
            ]
        )


def compute_minhash_sketches(elements: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Compute a MinHash sketch, with one byte per token, for each non-empty set of hashed elements."""
    elements = elements.astype(np.uint32)
    multipliers = mix64(np.arange(SKETCH_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
    tokens = np.array(
        [
            np.minimum.reduceat(elements * multiplier, bounds[:-1])
            for multiplier in multipliers
        ]
    )
    return [row.tobytes() for row in tokens.astype(np.uint8).T]


def find_candidate_edges(
    sketches: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Return ``(left, right)`` edges connecting candidate pairs of ``(node, sketch)`` rows, possibly transitively.

    Small buckets are compared by brute force. If a large bucket is dense or remains after the last pass, all its members
    are connected and left to the exact comparison. No bucket produces more edges than it has members.
    """
    sketches = sketches.select("node", "sketch")
    roots = hash_columns(
        [
            np.array([settings.seed], np.uint64),
            np.arange(settings.runs(), dtype=np.uint64),
        ]
    )
    members = _extend_paths(
        sketches.withColumn("paths", lit(roots.view(np.int64))), settings
    )
    buckets = materialize(_drop_singleton_buckets(members), "buckets")
    # Most sets start in singleton buckets, so filter them out here to avoid shuffling them.
    members = materialize(prefilter_by_id(members, buckets, "path"), "bucket-members")
    small_bucket_members, star_edges = [], []
    for passes_left in reversed(range(settings.passes)):
        is_small = col("size") <= settings.bucket_limit
        small_bucket_members.append(
            members.join(buckets.filter(is_small), "path", "left_semi")
        )
        (n_large_members,) = buckets.filter(~is_small).agg(F.sum("size")).first()
        if not n_large_members:
            break
        # Large buckets usually hold a small fraction of the corpus, so avoid writing one file per shuffle partition.
        n_partitions = math.ceil(n_large_members / _MEMBERS_PER_TASK)
        large = attach_summary(members, buckets.filter(~is_small), ["path"], "size")
        if not passes_left:
            star_edges.append(large.select("node", "hub"))
            break
        large = attach_summary(
            large,
            _estimate_bucket_densities(large, sketches).coalesce(n_partitions),
            ["path"],
            "members",
        )
        is_dense = col("density") >= _DENSITY_THRESHOLD * settings.threshold
        star_edges.append(large.filter(is_dense).select("node", "hub"))
        if large.filter(~is_dense).isEmpty():
            break
        to_split = (
            large.filter(~is_dense)
            .select("node", array("path").alias("paths"))
            .join(sketches, "node")
        )
        members = materialize(
            _extend_paths(to_split.repartition(n_partitions), settings),
            "bucket-members",
        )
        buckets = materialize(
            _drop_singleton_buckets(members).coalesce(n_partitions), "buckets"
        )
    edges = _find_edges_brute_force(
        reduce(DataFrame.union, small_bucket_members),
        sketches,
        settings.min_shared_tokens(),
    )
    return reduce(DataFrame.union, star_edges, edges).distinct()


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[is_unmerged := left != right], right[is_unmerged]
    return roots


def _extend_paths(sketches: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Extend each set's ``paths`` by one pass. Sampling depends only on the path hash, so rows are independent."""

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _unpack_sketches(batch["sketch"])
            paths = batch["paths"].flatten().to_numpy().view(np.uint64)
            rows = batch["paths"].value_parent_indices().to_numpy()
            for _ in range(settings.splits_per_pass):
                n_children = (1 / settings.threshold + paths / 2.0**64).astype(np.int64)
                parents = segment_ids(lengths_to_offsets(n_children))
                draws = mix64(
                    paths[parents]
                    + concat_ranges(np.zeros_like(n_children), n_children).view(
                        np.uint64
                    )
                )
                rows = rows[parents]
                paths = mix64(draws + tokens[rows, draws % SKETCH_SIZE])
            yield pa.record_batch(
                {"path": paths.view(np.int64), "node": batch["node"].take(rows)}
            )

    return sketches.mapInArrow(extend_batches, "path long, node long")


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("path").agg(
        count("*").alias("size"), F.min("node").alias("hub")
    )
    return buckets.filter("size > 1")


def _estimate_bucket_densities(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate each bucket's average similarity from a sample. This affects how, not whether, it is compared."""

    @arrow_udf("double")
    def compute_density(samples: pa.Array) -> pa.Array:
        averages = []
        for sample in samples:
            tokens = _unpack_sketches(sample.values)
            n_shared = (tokens[:, None] == tokens).sum() - tokens.size
            averages.append(n_shared / max(tokens.size * (len(tokens) - 1), 1))
        return pa.array(averages, pa.float64())

    is_sampled = (
        uniform_draw(col("path"), col("node")) * col("size") < _DENSITY_SAMPLE_SIZE
    )
    return (
        members.filter(is_sampled | (col("node") == col("hub")))
        .join(sketches, "node")
        .groupBy("path")
        .agg(
            F.max("size").alias("members"),
            compute_density(collect_list("sketch")).alias("density"),
        )
    )


def _find_edges_brute_force(
    members: DataFrame, sketches: DataFrame, min_shared: int
) -> DataFrame:
    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for bucket_slice in slice_by_size(sizes**2, _PAIR_BATCH_SIZE):
                nodes, tokens = batch["members"][bucket_slice].flatten().flatten()
                roots = _cluster_similar_sketches(
                    _unpack_sketches(tokens), sizes[bucket_slice], min_shared
                )
                non_roots = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.record_batch(
                    {
                        "left": nodes.take(non_roots),
                        "right": nodes.take(roots[non_roots]),
                    }
                )

    sorted_members = sort_array(collect_list(struct("node", "sketch")))
    buckets = (
        members.join(sketches, "node")
        .groupBy("path")
        .agg(sorted_members.alias("members"))
    )
    return buckets.select("members").mapInArrow(
        compare_sketches, "left long, right long"
    )


def _cluster_similar_sketches(
    tokens: np.ndarray, sizes: np.ndarray, min_shared: int
) -> np.ndarray:
    """Cluster similar rows in each contiguous bucket, skipping pairs already connected through its first row."""

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (tokens[left] == tokens[right]).sum(axis=1, dtype=np.uint8) >= min_shared

    rows = np.arange(len(tokens))
    pivots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    sizes = np.repeat(sizes, sizes)
    linked = is_similar(rows, pivots)
    left = np.repeat(rows[~linked], sizes[~linked])
    right = concat_ranges(pivots[~linked], sizes[~linked])
    matched = is_similar(left, right)
    return find_component_roots(
        len(rows),
        np.append(rows[linked], left[matched]),
        np.append(pivots[linked], right[matched]),
    )


def _unpack_sketches(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, SKETCH_SIZE)
