"""Counts keyed by 64-bit hash, stored as sorted arrays in a few large shared files that tasks write and memory-map.

A shard is small enough for a task to aggregate in memory. A file holds consecutive shards followed by an offset index,
so one vectorised search covers all of its shards. A shard's bucket directory encodes the leading bits of each hash, so
only the following bits are stored, and the few distinct rows of counts are dictionary-encoded. This takes five or six
bytes per n-gram. See Pauls and Klein, "Faster and smaller n-gram language models" (2011).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from pitchledger.llm.shared_files import memory_map_file, write_file
from pitchledger.llm.words import (
    lengths_to_offsets,
    hash_columns,
    mix64,
    stable_argsort,
)

# The directory stores one offset per bucket of about 2 ** _BUCKET_BITS entries.
_BUCKET_BITS = 5


class _Offsets(NamedTuple):
    """File offsets of a shard's arrays, and the item sizes in bytes of ``rows`` and ``counts``."""

    directory_bits: Any
    directory: Any
    keys: Any
    rows: Any
    counts: Any
    row_bytes: Any
    count_bytes: Any


@dataclass(frozen=True)
class HashArrays:
    """A table of ``columns`` counts per hash, partitioned into ``shards`` shards under the URI ``folder``.

    With 32 ``key_bits``, the false positive rate for missing hashes is below one in a hundred million, regardless of
    table size. With 64 there are no false positives.
    """

    folder: str
    columns: int
    shards: int
    shards_per_file: int
    key_bits: int = 32

    @property
    def files(self) -> int:
        return -(-self.shards // self.shards_per_file)

    def uri(self, file_id: int) -> str:
        return f"{self.folder}/{file_id}.bin"

    @contextmanager
    def writer(
        self, file_id: int
    ) -> Iterator[Callable[[np.ndarray, Sequence[np.ndarray]], None]]:
        """Yield a function that writes a shard's ascending hashes and count columns. Call it per shard, in order."""
        index = []

        def write_array(values: np.ndarray) -> int:
            start = sink.tell()
            sink.write(values.tobytes() + bytes(-values.nbytes % 8))
            return start

        def write_shard(hashes: np.ndarray, counts: Sequence[np.ndarray]) -> None:
            codes = pa.array(hash_columns(counts)).dictionary_encode()
            unique_indices = np.empty(len(codes.dictionary), np.int64)
            unique_indices[codes.indices.to_numpy()] = np.arange(len(hashes))
            bits = max(len(hashes).bit_length() - _BUCKET_BITS, 1)
            buckets, keys = _split_hashes(hashes, bits, self.key_bits)
            directory = lengths_to_offsets(
                np.bincount(buckets, minlength=1 << bits)
            ).astype(np.uint32)
            # Row 0 of the counts table is reserved for missing hashes.
            rows = downcast_unsigned(codes.indices.to_numpy() + 1)
            table = downcast_unsigned(
                np.column_stack(
                    [np.pad(column[unique_indices], (1, 0)) for column in counts]
                )
            )
            index.append(
                _Offsets(
                    bits,
                    *map(write_array, (directory, keys, rows, table)),
                    rows.itemsize,
                    table.itemsize,
                )
            )

        with write_file(self.uri(file_id)) as sink:
            yield write_shard
            write_array(np.array([write_array(np.array(index).T)]))


class MappedArrays:
    """A per-task reader for ``HashArrays`` that memory-maps the files on the first lookup."""

    def __init__(self, stored: HashArrays) -> None:
        self._stored = stored
        self._files: list[np.ndarray] = []

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for ``hashes``, with one row per stored column and zeros for missing hashes."""
        for file_id in range(len(self._files), self._stored.files):
            self._files.append(
                np.frombuffer(memory_map_file(self._stored.uri(file_id)), np.int64)
            )
        shards = assign_shards(hashes, self._stored.shards)
        order = stable_argsort(shards)
        file_ids, shards = np.divmod(shards[order], self._stored.shards_per_file)
        splits = np.cumsum(np.bincount(file_ids, minlength=len(self._files)))
        counts = np.hstack(
            list(
                map(
                    self._search,
                    self._files,
                    np.split(hashes[order], splits),
                    np.split(shards, splits),
                )
            )
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return counts.take(inverse_order, axis=1)

    def _search(
        self, buffer: np.ndarray, hashes: np.ndarray, shards: np.ndarray
    ) -> np.ndarray:
        def read_uints(
            starts: np.ndarray, indices: np.ndarray, item_bytes: np.ndarray
        ) -> np.ndarray:
            uint64_view = np.ndarray(buffer.nbytes - 7, "<u8", buffer, strides=1)
            return uint64_view[starts + indices * item_bytes] & ~np.uint64(0) >> (
                64 - 8 * item_bytes
            ).view(np.uint64)

        offsets = _Offsets(
            *buffer[buffer[-1] // 8 : -1]
            .reshape(len(_Offsets._fields), -1)
            .take(shards, axis=1)
        )
        buckets, query_keys = _split_hashes(
            hashes, offsets.directory_bits.view(np.uint64), self._stored.key_bits
        )
        directory = buffer.view(np.uint32)
        keys = buffer.view(query_keys.dtype)
        buckets = buckets + offsets.directory // 4
        base = offsets.keys // keys.itemsize
        first = base + directory[buckets]
        last = base + directory[buckets + 1] - 1
        positions = first
        for bit in reversed(range(int((last - first).max(initial=0)).bit_length())):
            probe = np.minimum(positions + (1 << bit), last)
            positions = positions + (probe - positions) * (keys[probe] <= query_keys)
        is_present = (first <= last) & (keys[positions] == query_keys)
        rows = (
            read_uints(offsets.rows, positions - base, offsets.row_bytes).view(np.int64)
            * is_present
        )
        columns = np.arange(self._stored.columns)[:, None]
        return downcast_unsigned(
            read_uints(
                offsets.counts, rows * len(columns) + columns, offsets.count_bytes
            )
        )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return ((mix64(hashes) >> 32) * num_shards >> 32).view(np.int64)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _split_hashes(
    hashes: np.ndarray, directory_bits: int | np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = hashes << directory_bits >> (64 - key_bits)
    return (hashes >> (64 - directory_bits)).view(np.int64), keys.astype(
        f"uint{key_bits}"
    )
