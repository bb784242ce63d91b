"""Detect and remove benchmark passages from the training corpus, using one FM-index per shard.

A shard is a few megabytes of whole documents. The task that scans a shard indexes it and looks up every benchmark window
in that index, so the corpus is never shuffled and passages shared by many documents cause no skew. A separate job
hashes the benchmark's words once and writes them to files that each task memory-maps and streams through its index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from pitchledger.llm.fm_index import FMIndex
from pitchledger.llm.frames import make_text_udf, with_fields
from pitchledger.llm.shared_files import memory_map_file, write_file
from pitchledger.llm.words import (
    PUNCTUATION_TABLE,
    Words,
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    segment_ids,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from pitchledger.sources.files import absolute_path, join_path
from pitchledger.sources.scratch import new_scratch_path

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, stop: long>>, clean_text string"
_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: float = 5,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Search whole documents for every n-gram of ``window`` words in the benchmark's ``(item_id, text)`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An item shorter than
    ``window`` forms a single window, and an item with no words is ignored. An item with a null id still produces hits
    but is omitted from ``item_ids``. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``spans``: the matches merged into zero-based word ranges, with ``stop`` exclusive;
    - ``clean_text``: the text with those spans removed;
    - ``contaminated``: whether there is a hit and the hits cover at least ``min_hit_percent`` of the words.

    The documents are scanned once and each shard is indexed once, regardless of how many blocks of ``block_bytes`` the
    benchmark has.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    block_files = _write_blocks(benchmark, block_bytes)

    def load_blocks() -> list[pa.RecordBatch]:
        return [
            pa.ipc.open_file(memory_map_file(uri)).get_batch(0) for uri in block_files
        ]

    def search_shard(
        blocks: Sequence[pa.RecordBatch], texts: pa.Array
    ) -> dict[str, Any]:
        return _compute_contamination(blocks, window, texts)

    result = with_fields(
        documents,
        make_text_udf(search_shard, _CONTAMINATION_SCHEMA, load_blocks, shard_bytes)(
            "text"
        ),
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    return result.withColumns(
        {"clean_text": coalesce("clean_text", "text"), "contaminated": is_contaminated}
    )


def _write_blocks(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Write each item's id and word hashes to shared storage. Only the file URIs are collected to the driver."""
    output_dir = absolute_path(
        benchmark.sparkSession, new_scratch_path(benchmark.sparkSession, "benchmark")
    )

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"], block_bytes)
        ):
            words = split_words(items["text"], PUNCTUATION_TABLE)
            block = pa.record_batch(
                {
                    "item_id": items["item_id"],
                    "hashes": to_list_array(words.hashes(), words.bounds),
                }
            )
            uri = join_path(
                output_dir, f"{xxhash.xxh3_128_hexdigest(block.serialize())}.arrow"
            )
            with write_file(uri) as sink, pa.ipc.new_file(sink, block.schema) as writer:
                writer.write(block)
            yield pa.record_batch({"uri": [uri]})

    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where("text != ''")
        .distinct()
    )
    return [uri for (uri,) in items.mapInArrow(write_blocks, "uri string").collect()]


def _compute_contamination(
    blocks: Sequence[pa.RecordBatch], window: int, texts: pa.Array
) -> dict[str, Any]:
    words = split_words(texts, PUNCTUATION_TABLE)
    shard = _IndexedShard(words)
    item_ids = [set() for _ in range(len(texts))]
    hits = [[] for _ in range(len(texts))]
    for ids, length, rows, starts in (
        match for block in blocks for match in shard.occurrences(block, window)
    ):
        for row, start in zip(rows, starts):
            hits[row].append((start, start + length))
        for row in set(rows):
            item_ids[row] |= ids
    doc_spans = [_merged(row_hits) for row_hits in hits]
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": [sum(stop - start for start, stop in spans) for spans in doc_spans],
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "spans": doc_spans,
        "clean_text": [
            _remove_spans(spans, texts, words, row) if spans else None
            for row, spans in enumerate(doc_spans)
        ],
    }


class _IndexedShard:
    def __init__(self, words: Words) -> None:
        encoded = pa.array(words.hashes()).dictionary_encode()
        self._vocabulary = pd.Index(encoded.dictionary.to_numpy())
        self._index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT
            )
        )
        self._text_starts = words.bounds + np.arange(len(words.bounds))

    def occurrences(
        self, items: pa.RecordBatch, window: int
    ) -> Iterator[tuple[set, int, list[int], list[int]]]:
        """Yield the item ids, length, text indices and word offsets of each distinct window found in the shard."""
        codes = self._vocabulary.get_indexer(items["hashes"].flatten().to_numpy())
        bounds = list_offsets(items["hashes"])
        sizes = np.diff(bounds)
        counts = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        starts = concat_ranges(bounds[:-1], counts)
        item_indices = segment_ids(lengths_to_offsets(counts))
        lengths = np.minimum(sizes, window)[item_indices]
        oov_prefix_sums = lengths_to_offsets(codes < 0)
        in_vocabulary = oov_prefix_sums[starts] == oov_prefix_sums[starts + lengths]
        starts = starts[in_vocabulary]
        lengths = lengths[in_vocabulary]
        item_indices = item_indices[in_vocabulary]
        first_rows, end_rows = self._index.search(codes + _FIRST_WORD, starts, lengths)

        ids_by_phrase = defaultdict(set)
        matches = np.flatnonzero(first_rows < end_rows)
        for match, item_id in zip(
            matches, items["item_id"].take(item_indices[matches]).to_pylist()
        ):
            ids_by_phrase[
                first_rows[match], end_rows[match] - first_rows[match], lengths[match]
            ].add(item_id)
        range_starts, counts, lengths = (
            np.array(list(ids_by_phrase), np.int64).reshape(-1, 3).T
        )
        phrase_positions = np.split(
            self._index.locate(concat_ranges(range_starts, counts)), np.cumsum(counts)
        )
        for ids, length, positions in zip(
            ids_by_phrase.values(), lengths.tolist(), phrase_positions
        ):
            rows = np.searchsorted(self._text_starts, positions, "right") - 1
            yield ids, length, rows.tolist(), (
                positions - self._text_starts[rows]
            ).tolist()


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(
    spans: list[tuple[int, int]], texts: pa.Array, words: Words, row: int
) -> str:
    starts, stops = np.array(spans).T + words.bounds[row]
    byte_starts = words.starts[starts] - words.text_starts[row]
    byte_ends = words.ends[stops - 1] - words.text_starts[row]
    encoded = texts[row].as_buffer().to_pybytes()
    clean_segments = (
        encoded[start:stop]
        for start, stop in zip([0, *byte_ends], [*byte_starts, len(encoded)])
    )
    return b"".join(clean_segments).decode(errors="replace")
