"""Sum counts by key using a Spark shuffle of compressed blocks.

Most n-grams in a corpus occur once, so map-side aggregation barely reduces them, and shuffling one row per n-gram takes
several times the size of the text. Instead, each task pre-aggregates its counts, hash-partitions them on the full key,
and sends one block to each shard. A word or n-gram adds at most one entry per block, regardless of its frequency.

With very many shards the blocks would be tiny, and their number would grow quadratically with corpus size. To bound the
fan-out, each sender partitions by shard range, and relay shards within each range aggregate and repartition the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from pitchledger.llm.hash_arrays import HashArrays, downcast_unsigned, assign_shards
from pitchledger.llm.words import (
    hash_columns,
    stable_argsort,
    is_run_start,
    iter_text_slices,
)

# Besides its blocks, every shard has one summary row. Each step appends a few totals to that row's `tallies`.
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "columns": pa.list_(pa.list_(pa.binary())),
        "tallies": pa.list_(pa.int64()),
    }
)
_TEXT_BATCH_BYTES = 8 << 20


class Counts(NamedTuple):
    """Key and value columns, stored as equal-length unsigned integer arrays."""

    keys: Sequence[np.ndarray]
    values: Sequence[np.ndarray]


class Routing(NamedTuple):
    """Shuffle routing across ``shards`` shards, emitting at most ``fan_out`` blocks per text slice or input shard."""

    shards: int
    fan_out: int

    def spans(self) -> list[int]:
        """Return the number of shards per target range at each hop, decreasing to 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def count_texts(
    texts: DataFrame, count_fn: Callable[[pa.Array], Counts], routing: Routing
) -> DataFrame:
    """Apply ``count_fn`` to slices of the ``text`` column and encode the resulting ``Counts`` as blocks."""

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _TEXT_BATCH_BYTES):
                yield pa.RecordBatch.from_pylist(
                    _encode_blocks(count_fn(batch["text"][row_slice]), routing),
                    _BLOCK_SCHEMA,
                )

    blocks = texts.select("text").mapInArrow(
        count_slices, from_arrow_schema(_BLOCK_SCHEMA)
    )
    return blocks.union(
        texts.sparkSession.range(0, routing.shards, 1, 1).selectExpr(
            "id", "NULL", "array()"
        )
    )


def sum_shards(
    blocks: DataFrame,
    key_columns: int,
    value_columns: int,
    finalize_fn: Callable[
        [int, Counts], tuple[Sequence[np.ndarray], list[int], Counts | None]
    ],
    arrays: HashArrays,
    routing: Routing,
) -> DataFrame:
    """Sum each shard's blocks by key, and pass the shard id and counts to ``finalize_fn``.

    ``finalize_fn`` returns the columns to store in ``arrays``, the shard's tallies and the counts for the next step, if
    any. Each task writes one file and holds one shard in memory at a time.
    """
    decode = partial(
        _decode_blocks, key_columns=key_columns, value_columns=value_columns
    )

    def relay_blocks(
        hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for summary_row, shard_blocks in _group_by_shard(batches):
            yield pa.RecordBatch.from_pylist(
                [summary_row, *_encode_blocks(decode(shard_blocks), routing, hop)],
                _BLOCK_SCHEMA,
            )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, shards in groupby(
            _group_by_shard(batches),
            lambda shard: shard[0]["shard"] // arrays.shards_per_file,
        ):
            with arrays.writer(file_id) as add_shard:
                for summary_row, shard_blocks in shards:
                    hashes, counts = _sum_by_key(decode(shard_blocks))
                    output_columns, tallies, next_counts = finalize_fn(
                        summary_row["shard"], counts
                    )
                    add_shard(hashes, output_columns)
                    summary_row["tallies"] += tallies
                    yield pa.RecordBatch.from_pylist(
                        [
                            summary_row,
                            *(
                                _encode_blocks(next_counts, routing)
                                if next_counts
                                else []
                            ),
                        ],
                        _BLOCK_SCHEMA,
                    )

    def repartition_by_file(df: DataFrame) -> DataFrame:
        # Blocks are many times larger once decoded, so partition explicitly instead of sizing tasks by shuffle bytes.
        file_id = expr(f"int(shard div {arrays.shards_per_file})")
        return df.repartitionById(arrays.files, file_id).sortWithinPartitions("shard")

    for hop in range(1, len(routing.spans())):
        blocks = repartition_by_file(blocks).mapInArrow(
            partial(relay_blocks, hop), blocks.schema
        )
    return repartition_by_file(blocks).mapInArrow(write_files, blocks.schema)


def total_tallies(blocks: DataFrame) -> list[int]:
    """Trigger execution of all steps and sum their tallies element-wise across shards."""
    totals_df = blocks.select(posexplode("tallies")).groupBy("pos").sum("col")
    return [total for _, total in sorted(totals_df.collect())]


def _group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list]]:
    """Yield each shard's summary row and the encoded columns of its blocks."""
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), 64)
        for row in batch.slice(offset, 64).to_pylist()
    )
    for _, shard_rows in groupby(rows, itemgetter("shard")):
        summary_row, *blocks = sorted(
            shard_rows, key=lambda row: row["tallies"] is None
        )
        yield summary_row, [block["columns"] for block in blocks]


def _sum_by_key(counts: Counts) -> tuple[np.ndarray, Counts]:
    hashes = hash_columns(counts.keys)
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(is_run_start(hashes[order]))
    values = [
        downcast_unsigned(np.add.reduceat(column[order], group_starts, dtype=np.uint64))
        for column in counts.values
    ]
    distinct_rows = order[group_starts]
    return hashes[distinct_rows], Counts(
        [column[distinct_rows] for column in counts.keys], values
    )


def _encode_blocks(counts: Counts, routing: Routing, hop: int = 0) -> list[dict]:
    """Sum counts by key and encode one block per target shard range.

    Each byte plane of a column is compressed separately. The first column is sorted and delta-encoded.
    """
    hashes, counts = _sum_by_key(counts)
    first_column, *other_columns = [*counts.keys, *counts.values]
    span = routing.spans()[hop]
    range_ids = assign_shards(hashes, routing.shards) // span
    high_bits = first_column >> max(
        int(first_column.max(initial=0)).bit_length() - 26, 0
    )
    order = stable_argsort(range_ids << 26 | high_bits.astype(np.int64))
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_byte_planes(column: np.ndarray) -> list[bytes]:
        return [
            compress((column >> bit).astype(np.uint8))
            for bit in range(0, int(column.max()).bit_length() or 1, 8)
        ]

    blocks = []
    for range_id, rows in enumerate(np.split(order, np.cumsum(np.bincount(range_ids)))):
        if len(rows):
            columns = [
                np.diff(first_column[rows], prepend=np.uint64(0)),
                *(column[rows] for column in other_columns),
            ]
            # Any shard in the range can relay the block. Choosing by hash spreads the load and is deterministic on retry.
            shard = range_id * span + int(hashes[rows].sum()) % min(
                span, routing.shards - range_id * span
            )
            blocks.append(
                {"shard": shard, "columns": list(map(compress_byte_planes, columns))}
            )
    return blocks


def _decode_blocks(
    blocks: list[list[list[bytes]]], key_columns: int, value_columns: int
) -> Counts:
    decompress = zstandard.ZstdDecompressor().decompress
    columns = [[np.empty(0, np.uint8)] for _ in range(key_columns + value_columns)]
    for block in blocks:
        for index, planes in enumerate(block):
            dtype = np.min_scalar_type(256 ** len(planes) - 1)
            plane_values = (
                np.frombuffer(decompress(plane), np.uint8).astype(dtype)
                for plane in planes
            )
            values = sum(plane << 8 * byte for byte, plane in enumerate(plane_values))
            columns[index].append(
                values
                if index
                else downcast_unsigned(np.cumsum(values, dtype=np.uint64))
            )
    columns = [np.concatenate(parts) for parts in columns]
    return Counts(columns[:key_columns], columns[key_columns:])
