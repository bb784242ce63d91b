"""Build a prefix trie of conversation turns to measure the potential savings from prefix caching or tree packing.

Each conversation is encoded as its concatenated turn digests, so no text is shuffled. Sorting these paths puts them in
trie order, and a shard is a bounded range of that order. This handles skew: a prefix or whole conversation shared by a
third of the rows simply spans many shards. Each shard builds and traverses a double-array trie over dense local turn ids.

Only boundary nodes, those on the path of a shard's first or last conversation, can also appear in other shards, so they
are merged across shards. All other (interior) nodes need no merging.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    every,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from pitchledger.llm.double_array import ROOT, DoubleArray, levels
from pitchledger.llm.frames import word_count
from pitchledger.llm.words import (
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    segment_ids,
    stable_argsort,
    iter_text_slices,
)
from pitchledger.operators.grouping import attach_summary
from pitchledger.sources.scratch import materialize

_DIGEST_BYTES = 16
_NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
# `key` is set for boundary nodes, and `parent_key` for their children. `rims` is a bitmask of a node's boundary paths.
_SHARD_NODE_SCHEMA = (
    f"{' long, '.join(_NODE_COLUMNS)} long, ending array<long>, parent_key binary,"
    " key binary, shard long, rims long, words long, childless boolean"
)
_FIRST_RIM, _LAST_RIM = 1, 2


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the minimum id of the conversations sharing the prefix.

    ``nodes`` also has ``parent_conv_id``, the conversation count ``n_convs``, ``n_children``, and the subtree totals
    ``n_leaves`` and ``saved_tokens``. Each node saves the word count of its last turn times ``n_convs - 1``.

    ``endings`` has the ``conv_ids`` that end at each node, in sorted, non-overlapping chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1 << 16
) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows, comparing turns by role and text.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. The ``conv_id`` column of
    ``conversations`` may add conversations with no turns, which end at the root. Empty input produces no nodes.

    A shard holds at most about ``shard_turns`` turns plus one conversation, at 20 bytes per turn.
    """

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(
                batch["path"], shard_turns * _DIGEST_BYTES
            ):
                yield _build_shard_nodes(batch[row_slice])

    paths_df = _build_paths(turns, conversations).repartitionByRange("path", "conv_id")
    shard_nodes_df = paths_df.sortWithinPartitions("path", "conv_id").mapInArrow(
        build_partition_nodes, _SHARD_NODE_SCHEMA
    )
    shard_nodes_df = materialize(shard_nodes_df, "trie-shards")
    interior_df = shard_nodes_df.filter("rims = 0")
    boundary_df = shard_nodes_df.filter("rims > 0")
    summary_df = boundary_df.groupBy("key").agg(
        F.min("conv_id").alias("smallest"),
        F.sum("n_convs").alias("members"),
        every("childless").alias("is_leaf"),
    )
    boundary_df = attach_summary(boundary_df, summary_df, ["key"], "members")

    merged_df = materialize(_merge_boundary_nodes(boundary_df), "trie-rims")
    nodes_df = interior_df.select(*_NODE_COLUMNS, "parent_key").unionByName(
        merged_df, allowMissingColumns=True
    )
    parents_df = summary_df.selectExpr("key AS parent_key", "smallest", "members")
    children_df = attach_summary(
        nodes_df.filter("parent_key IS NOT NULL"), parents_df, ["parent_key"], "members"
    )
    children_df = children_df.withColumn("parent_conv_id", col("smallest")).select(
        nodes_df.columns
    )
    endings_df = interior_df.select("conv_id", "depth", "ending").union(
        boundary_df.select("smallest", "depth", "ending")
    )
    return PrefixTrie(
        nodes_df.filter("parent_key IS NULL").union(children_df).drop("parent_key"),
        endings_df.filter("size(ending) > 0").withColumnRenamed("ending", "conv_ids"),
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's concatenated turn digests (``path``) and per-turn word counts (``words``)."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digest = sha2(concat_ws(":", octet_length(role).cast("string"), role, text), 256)
    digest = unhex(digest.substr(1, 2 * _DIGEST_BYTES))
    step = struct(
        "turn", digest.alias("digest"), word_count(text).cast("int").alias("words")
    )
    conv_id = col("conv_id").cast("long")
    steps_df = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps_df = steps_df.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    grouped_df = (
        steps_df.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("s"))
    )
    return grouped_df.selectExpr(
        "conv_id",
        "unhex(array_join(transform(s.digest, d -> hex(d)), '')) AS path",
        "s.words",
    )


def _build_shard_nodes(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build nodes from conversations in trie order. Child counts, leaf counts and savings exclude boundary nodes."""
    conv_ids = shard["conv_id"].to_numpy()
    offsets = list_offsets(shard["words"])
    digests = pa.py_buffer(b"".join(shard["path"].to_numpy(zero_copy_only=False)))
    digests = pa.Array.from_buffers(
        pa.binary(_DIGEST_BYTES), offsets[-1], [None, digests]
    )
    turn_ids = digests.dictionary_encode().indices.to_numpy()
    trie = DoubleArray(turn_ids, offsets)
    turn_nodes = trie.walk(turn_ids, offsets)
    n_slots = len(trie.check)
    parents = np.maximum(trie.check, ROOT)

    conv_counts = np.bincount(turn_nodes, minlength=n_slots)
    min_conv_ids = np.full(n_slots, conv_ids.max())
    np.minimum.at(min_conv_ids, turn_nodes, conv_ids[segment_ids(offsets)])
    conv_counts[ROOT], min_conv_ids[ROOT] = len(conv_ids), conv_ids.min()
    depths, word_counts, boundary_flags = np.zeros((3, n_slots), np.int64)
    depths[turn_nodes] = np.arange(len(turn_nodes)) - offsets[segment_ids(offsets)] + 1
    word_counts[turn_nodes] = shard["words"].flatten().to_numpy()

    keys = np.full(n_slots, None)
    for row, flag in ((0, _FIRST_RIM), (len(conv_ids) - 1, _LAST_RIM)):
        turn_slice = slice(offsets[row], offsets[row + 1])
        path = np.append(ROOT, turn_nodes[turn_slice])
        keys[path] = np.array(
            list(
                accumulate(
                    digests[turn_slice].to_pylist(), _extend_prefix_hash, initial=b""
                )
            ),
            object,
        )
        boundary_flags[path] |= flag

    is_interior = (conv_counts > 0) & (boundary_flags == 0)
    is_leaf = np.bincount(parents[turn_nodes], minlength=n_slots) == 0
    leaf_counts = (is_leaf & is_interior).astype(np.int64)
    saved_tokens = (conv_counts - 1) * word_counts * is_interior
    for _, positions in reversed(list(levels(offsets))):
        level_nodes = np.unique(turn_nodes[positions])
        np.add.at(leaf_counts, parents[level_nodes], leaf_counts[level_nodes])
        np.add.at(saved_tokens, parents[level_nodes], saved_tokens[level_nodes])

    nodes = np.flatnonzero(conv_counts)
    terminal_nodes = np.append(ROOT, turn_nodes)[offsets[1:] * (np.diff(offsets) > 0)]
    ending_offsets = lengths_to_offsets(
        np.bincount(terminal_nodes, minlength=n_slots)[nodes]
    )
    return pa.record_batch(
        {
            "conv_id": min_conv_ids[nodes],
            "depth": depths[nodes],
            "parent_conv_id": pa.array(
                min_conv_ids[parents[nodes]], mask=nodes == ROOT
            ),
            "n_convs": conv_counts[nodes],
            "n_children": np.bincount(parents[is_interior], minlength=n_slots)[nodes],
            "n_leaves": leaf_counts[nodes],
            "saved_tokens": saved_tokens[nodes],
            "ending": to_list_array(
                conv_ids[stable_argsort(terminal_nodes)], ending_offsets
            ),
            "parent_key": pa.array(
                keys[parents[nodes]], pa.binary(), mask=nodes == ROOT
            ),
            "key": pa.array(keys[nodes], pa.binary()),
            "shard": np.full(len(nodes), conv_ids[0]),
            "rims": boundary_flags[nodes],
            "words": word_counts[nodes],
            "childless": is_leaf[nodes],
        }
    )


def _extend_prefix_hash(key: bytes, digest: bytes) -> bytes:
    return hashlib.sha256(key + digest).digest()[:_DIGEST_BYTES]


def _merge_boundary_nodes(boundary_df: DataFrame) -> DataFrame:
    """Merge the per-shard rows of each boundary node into a single row.

    To count each node once, only the shard with its minimum ``conv_id`` adds it to the child counts, leaf counts and
    savings along its path. Each total is then a simple sum across shards. A window partition holds at most the two
    boundary paths of one shard.
    """

    def sum_owned_nodes(value: Column, frame_start: int, frame_end: int) -> Column:
        owned_sum = F.sum(when(col("conv_id") == col("smallest"), value.cast("long")))
        shard_sum, path_sum = (
            owned_sum.over(
                Window.partitionBy(*keys)
                .orderBy(desc("depth"))
                .rangeBetween(frame_start, frame_end)
            )
            for keys in (["shard"], ["shard", "rims"])
        )
        return zeroifnull(
            when(col("rims") == _FIRST_RIM + _LAST_RIM, shard_sum).otherwise(path_sum)
        )

    subtree_frame = (Window.unboundedPreceding, Window.currentRow)
    totals = {
        "n_convs": col("n_convs"),
        "n_children": col("n_children") + sum_owned_nodes(lit(1), -1, -1),
        "n_leaves": col("n_leaves") + sum_owned_nodes(col("is_leaf"), *subtree_frame),
        "saved_tokens": col("saved_tokens")
        + sum_owned_nodes(expr("(members - 1) * words"), *subtree_frame),
    }
    by_node = boundary_df.withColumns(totals).groupBy(
        col("smallest").alias("conv_id"), "depth", "parent_key"
    )
    return by_node.agg(*(F.sum(name).alias(name) for name in totals))
