"""Compare a bounded number of sets exactly within one task, and summarise the links without emitting every pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit

from pitchledger.llm.chosen_path import find_component_roots
from pitchledger.llm.words import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_by_size,
    mix64,
    hash_shingles,
    split_words,
    is_run_start,
)

# The (node, hub) edges form the same connected components as the linked pairs.
# Summing `links` for a node gives the total `copies` of its neighbours.
LINKS_SCHEMA = "node long, hub long, links long"

# Approximate limit on sets per block, however small they are. This bounds the size of a tile's matrix.
_SETS_PER_BLOCK = 1024
_COLUMN_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 20
# Approximate cost of enumerating one pair relative to computing one cell of a matrix product.
_PRODUCT_GAIN = 256


def block_load(size_bytes: Column, block_bytes: int) -> Column:
    """Return the fraction of a block occupied by a set of ``size_bytes`` bytes."""
    return least(greatest(size_bytes / block_bytes, lit(1 / _SETS_PER_BLOCK)), lit(1.0))


def build_link_rows(sets: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Build ``LINKS_SCHEMA`` rows from distinct row pairs of ``sets``, which must have ``node`` and ``copies``."""
    copies = sets["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(sets)) + np.bincount(
        right, copies[left], len(sets)
    )
    roots = sets["node"].take(find_component_roots(len(sets), left, right))
    return pa.table(
        {"node": sets["node"], "hub": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def build_shingle_index(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index: distinct shingle hashes, concatenated posting lists of row indices, and list offsets."""
    hashes, offsets = hash_shingles(split_words(texts), width)
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    entries = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | segment_ids(offsets)
    )
    entries = entries[is_run_start(entries)]
    return (
        encoded.dictionary.to_numpy(),
        entries & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(entries >> 32)),
    )


def compute_jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the shingle sets of the ``left`` and ``right`` texts."""
    _, postings, offsets = build_shingle_index(texts, width)
    # Merge shingles with identical posting lists, such as those of a shared passage, into one weighted column.
    posting_hashes = np.add.reduceat(mix64(postings.view(np.uint64)), offsets[:-1])
    _, first_indices, weights = np.unique(
        posting_hashes, return_index=True, return_counts=True
    )
    counts = np.diff(offsets)[first_indices]
    overlaps = compute_weighted_overlaps(
        segment_ids(lengths_to_offsets(counts)),
        postings[concat_ranges(offsets[first_indices], counts)],
        weights,
        left,
        right,
    )
    sizes = np.bincount(postings)
    return overlaps / (sizes[left, None] + sizes[right] - overlaps)


def compute_weighted_overlaps(
    columns: np.ndarray,
    postings: np.ndarray,
    weights: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the total weight of the columns shared by each pair of ``left`` and ``right`` sets.

    ``columns``, ``left`` and ``right`` must be sorted in ascending order.
    """

    def select_postings(
        set_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_selected = np.isin(postings, set_ids)
        counts = np.bincount(columns[is_selected], minlength=len(weights))
        return (
            np.searchsorted(set_ids, postings[is_selected]),
            lengths_to_offsets(counts),
            counts,
        )

    def build_indicator_matrix(
        num_sets: int,
        batch: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        matrix = np.zeros((num_sets, len(batch)))
        matrix[
            rows[concat_ranges(offsets[batch], counts[batch])],
            segment_ids(lengths_to_offsets(counts[batch])),
        ] = 1
        return matrix

    (left_rows, left_offsets, left_counts), (
        right_rows,
        right_offsets,
        right_counts,
    ) = sides = select_postings(left), select_postings(right)
    overlaps = np.zeros((len(left), len(right)))
    pair_counts = left_counts * right_counts
    is_dense = pair_counts * _PRODUCT_GAIN > overlaps.size
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for start in range(0, len(dense_columns), _COLUMN_BATCH_SIZE):
        batch = dense_columns[start : start + _COLUMN_BATCH_SIZE]
        overlaps += (
            build_indicator_matrix(len(left), batch, *sides[0]) * weights[batch]
        ) @ build_indicator_matrix(len(right), batch, *sides[1]).T
    for batch in (
        sparse_columns[batch_slice]
        for batch_slice in slice_by_size(pair_counts[sparse_columns], _PAIR_BATCH_SIZE)
    ):
        rows, batch = left_rows[
            concat_ranges(left_offsets[batch], left_counts[batch])
        ], np.repeat(batch, left_counts[batch])
        cells = (
            np.repeat(rows, right_counts[batch]),
            right_rows[concat_ranges(right_offsets[batch], right_counts[batch])],
        )
        np.add.at(overlaps, cells, np.repeat(weights[batch], right_counts[batch]))
    return overlaps
