"""SHA-256 digests for comparing large results across runs without storing the results themselves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby, islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from pitchledger.llm.frames import Summary
from pitchledger.llm.prefix_trie import PrefixTrie
from pitchledger.llm.words import to_list_array, lengths_to_offsets, list_offsets


def round_trip_digests() -> Summary:
    """Summarise ``encode_texts`` as ``n_tokens`` and digests of the ids (little-endian uint32) and the decoded text."""
    return Summary(
        _compute_round_trip_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def alignment_digests() -> Summary:
    """Summarise ``align_tokens`` as links, four counts and a digest of any groups, serialised as ``1,2|7;3|8,9``."""
    count_fields = "n_a long, n_b long, n_groups long, n_links long"
    return Summary(
        _compute_alignment_digests,
        f"{count_fields}, groups_sha256 string, links binary",
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: a digest of the ascending, comma-separated ids of conversations ending there.

    Partial digests cannot be merged, so a single task streams all of a node's id chunks, one at a time.
    """
    sorted_endings = trie.endings.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "conv_ids"
    )
    serialized = sorted_endings.withColumn(
        "conv_ids", array_join(col("conv_ids").cast("array<string>"), ",")
    )
    digests = serialized.mapInArrow(
        _compute_ending_digests, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _compute_round_trip_digests(encoded: Mapping[str, Any]) -> dict[str, Any]:
    ids = encoded["ids"].flatten().to_numpy().astype("<u4")
    bounds = list_offsets(encoded["ids"])
    return {
        "n_tokens": np.diff(bounds),
        "ids_sha256": [
            hashlib.sha256(ids[start:stop]).hexdigest()
            for start, stop in pairwise(bounds)
        ],
        "decoded_sha256": [
            hashlib.sha256(text.encode()).hexdigest() for text in encoded["decoded"]
        ],
    }


def _compute_alignment_digests(aligned: Mapping[str, Any]) -> dict[str, Any]:
    (left, bounds), (right, _) = (
        _serialize_groups(aligned[f"ids_{side}"], aligned[f"groups_{side}"])
        for side in "ab"
    )
    texts = pc.binary_join(
        to_list_array(pc.binary_join_element_wise(left, right, "|"), bounds), ";"
    ).cast(pa.binary())
    return {
        "n_a": aligned["ids_a"].value_lengths(),
        "n_b": aligned["ids_b"].value_lengths(),
        "n_groups": np.diff(bounds),
        "n_links": np.diff(bounds),
        "groups_sha256": [
            hashlib.sha256(text).hexdigest() if text else ""
            for text in texts.to_pylist()
        ],
        "links": aligned["links"],
    }


def _serialize_groups(ids: pa.Array, groups: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each group's comma-separated ids for one side of the alignment, and the row offsets into those groups."""
    group_ids = groups.flatten().to_numpy()
    bounds = list_offsets(groups)
    is_group_start = np.diff(group_ids, prepend=0, append=0) != 0
    is_group_start[bounds] = True
    ids_by_group = to_list_array(
        ids.flatten().cast(pa.string()), np.flatnonzero(is_group_start)
    )
    return pc.binary_join(ids_by_group, ","), lengths_to_offsets(is_group_start)[bounds]


def _compute_ending_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_digest(node_rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(node_rows)[2].encode())
        for _, _, ids in node_rows:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (*node, compute_digest(node_rows))
        for node, node_rows in groupby(rows, lambda row: row[:2])
    )
    while output_rows := list(islice(digests, 10_000)):
        yield pa.record_batch(
            list(map(pa.array, zip(*output_rows))),
            names=["conv_id", "depth", "ends_sha256"],
        )
