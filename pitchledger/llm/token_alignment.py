"""Align the tokens of two tokenizers by byte span, for cross-tokenizer model distillation.

Tokens that overlap, directly or transitively, form a group that ends at a boundary shared by both tokenizers. Each
token points to the last token it overlaps in the other sequence. Pointer doubling resolves all tokens to the end of
their group in a logarithmic number of steps, even when there is no shared boundary for thousands of tokens.

A link is the pair of tokens that ends a group. One token's bytes are a suffix of the other's, so the number of distinct
linked id pairs is roughly bounded by the total bytes in the two vocabularies, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_validate_utf8
from sentencepiece import SentencePieceProcessor

from pitchledger.llm.bpe import ENCODE_BATCH_BYTES, BytePairTokenizer, read_vocabulary
from pitchledger.llm.bpe_words import split_chunks
from pitchledger.llm.frames import Summary, make_text_udf, with_fields
from pitchledger.llm.words import (
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    iter_text_slices,
)
from pitchledger.sources.scratch import materialize

# Maximum number of id pairs to broadcast, at 17 bytes each. Two 250,000-token vocabularies fit within this limit.
MAX_ID_PAIRS = 1 << 22

_LIST_COLUMNS = ("ids_a", "ids_b", "groups_a", "groups_b")
_ALIGNMENT_BATCH_BYTES = 1 << 18


class TokenizerAdapter(Protocol):
    """A tokenizer that encodes each text with a leading space and exposes the bytes of each token id."""

    token_bytes: pa.Array

    def encode(self, texts: pa.Array) -> pa.Array: ...


class BytePairAdapter:
    """Adapter for a byte-level ``tokenizer.json`` file. Special token strings are encoded as ordinary text."""

    def __init__(self, path: str) -> None:
        self._tokenizer = BytePairTokenizer(path, special_tokens=False)
        self.token_bytes = self._tokenizer.token_bytes

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._tokenizer.encode(_prepend_space(texts))


class SentencePieceAdapter:
    """Adapter for a SentencePiece model file. The model must add the leading space and have no multi-word pieces."""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_proto=read_vocabulary(path))
        pieces = list(map(self._bytes_of, range(len(self._model))))
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"{path} has pieces of several words")
        self.token_bytes = pa.array(pieces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        return split_chunks(_prepend_space(texts)).encode(self._encode_chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words = (
            pc.binary_replace_slice(chunks, 0, 1, "")
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        return pa.array(
            self._model.encode(words.tolist(), num_threads=1), pa.list_(pa.int32())
        )

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if self._model.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )


def align_tokens(
    documents_df: DataFrame,
    adapter_a: TokenizerAdapter,
    adapter_b: TokenizerAdapter,
    summary: Summary | None = None,
) -> DataFrame:
    """Encode the full ``text``, prefixed with a space, with both tokenizers and add these columns:

    - ``ids_a`` and ``ids_b``: the token ids;
    - ``groups_a`` and ``groups_b``: each token's zero-based group index within its text;
    - ``links``: the pair of token ids that ends each group, compressed for ``count_links`` and ``score_links``.

    Null and empty texts produce no tokens. Neither do texts that fail to round-trip through either tokenizer, such as
    those containing invalid UTF-8 or, for SentencePiece, U+2581.
    """

    def align(texts: pa.Array) -> pa.RecordBatch:
        texts = texts.fill_null("")
        ids_a = adapter_a.encode(texts)
        ids_b = adapter_b.encode(texts)
        slices = iter_text_slices(texts, _ALIGNMENT_BATCH_BYTES)
        return pa.concat_batches(
            [
                _align_batch(texts[s], adapter_a, ids_a[s], adapter_b, ids_b[s])
                for s in slices
            ]
        )

    schema = "".join(f"{name} array<int>, " for name in _LIST_COLUMNS) + "links binary"
    align_udf = make_text_udf(
        align, schema, slice_bytes=ENCODE_BATCH_BYTES, summary=summary
    )
    return with_fields(documents_df, align_udf(try_validate_utf8("text")))


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count ``links`` per (``id_a``, ``id_b``) pair in the output of ``align_tokens``.

    ``is_best`` flags the most frequent ``id_a`` for each ``id_b``, including ties, which gives a mapping between the
    two vocabularies.
    """

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["links"]):
                pair_counts = pa.array(
                    _unpack_links(batch["links"][row_slice])[0]
                ).value_counts()
                yield pa.record_batch(pair_counts.flatten(), names=["pair", "links"])

    counts_df = aligned_df.select("links").mapInArrow(
        count_slices, "pair long, links long"
    )
    counts_df = counts_df.groupBy("pair").agg(F.sum("links").alias("links"))
    counts_df = counts_df.selectExpr(
        "int(shiftright(pair, 32)) AS id_a", "int(pair & 4294967295) AS id_b", "links"
    )
    return counts_df.withColumn(
        "is_best", col("links") == F.max("links").over(Window.partitionBy("id_b"))
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Score each row from ``align_tokens`` by the frequency of its links across all rows, including duplicates.

    ``count_sum`` sums the ``count_links`` counts of the row's links, and ``n_best`` counts those flagged ``is_best``.
    The input is materialised first to avoid encoding twice, so drop unneeded array columns before calling this.
    """
    aligned_df = materialize(aligned_df, "alignments")
    counts = count_links(aligned_df).limit(MAX_ID_PAIRS + 1).toArrow()
    if len(counts) > MAX_ID_PAIRS:
        raise ValueError(f"the vocabularies link more than {MAX_ID_PAIRS} pairs of ids")
    id_a, id_b, links, is_best = (column.to_numpy() for column in counts.columns)
    lookup_bc = aligned_df.sparkSession.sparkContext.broadcast(
        (pd.Index(id_a.astype(np.int64) << 32 | id_b), links, is_best)
    )

    def score(packed_links: pa.Array) -> dict[str, Any]:
        (pair_index, *columns), (pairs, offsets) = lookup_bc.value, _unpack_links(
            packed_links
        )
        positions = pair_index.get_indexer(pairs)
        count_sum, n_best = (
            np.diff(lengths_to_offsets(column[positions])[offsets])
            for column in columns
        )
        return {"n_best": n_best, "count_sum": count_sum}

    return with_fields(
        aligned_df, make_text_udf(score, "n_best long, count_sum long")("links")
    )


def label_groups(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Given token end offsets, return the group ids for A and B, then each group's last token index in A and B."""
    last_in_b = np.searchsorted(ends_b, ends_a)
    last_in_a = np.searchsorted(ends_a, ends_b)
    successors = np.append(last_in_b + len(ends_a), last_in_a)
    # Tokens with the same end offset point to each other. Break the cycle by pointing the A token at itself.
    terminals = np.flatnonzero(ends_b[last_in_b] == ends_a)
    successors[terminals] = terminals
    while not np.array_equal(successors, next_successors := successors[successors]):
        successors = next_successors
    group_ids = np.empty(len(ends_a), np.int64)
    group_ids[terminals] = np.arange(len(terminals))
    return (
        *np.split(group_ids[successors], [len(ends_a)]),
        terminals,
        last_in_b[terminals],
    )


def pack_links(
    ids_a: np.ndarray, ids_b: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Pack and compress each text's ``links``. Plain lists would use several times the text's memory in every batch."""
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = (ids_a.astype("<i8") << 32 | ids_b).view(np.uint8).reshape(-1, 8).T
    return [
        compress(chunk.tobytes()) for chunk in np.hsplit(byte_planes, offsets[1:-1])
    ]


def _align_batch(
    texts: pa.Array,
    adapter_a: TokenizerAdapter,
    ids_a: pa.Array,
    adapter_b: TokenizerAdapter,
    ids_b: pa.Array,
) -> pa.RecordBatch:
    """Align the texts as one concatenated sequence, since each ends on a token boundary for both tokenizers."""
    (sizes_a, valid_a), (sizes_b, valid_b) = _measure_tokens(
        texts, adapter_a, ids_a
    ), _measure_tokens(texts, adapter_b, ids_b)
    is_valid = valid_a & valid_b & (pc.binary_length(texts).to_numpy() > 0)

    def filter_tokens(
        ids: pa.Array, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.diff(list_offsets(ids))
        token_mask = np.repeat(is_valid, counts)
        return (
            ids.flatten().to_numpy()[token_mask],
            np.cumsum(sizes[token_mask]),
            lengths_to_offsets(counts * is_valid),
        )

    (flat_a, ends_a, offsets_a), (flat_b, ends_b, offsets_b) = map(
        filter_tokens, (ids_a, ids_b), (sizes_a, sizes_b)
    )
    groups_a, groups_b, last_a, last_b = label_groups(ends_a, ends_b)
    group_offsets = np.searchsorted(last_a, offsets_a)
    lists = (
        (flat_a, offsets_a),
        (flat_b, offsets_b),
        (groups_a - np.repeat(group_offsets[:-1], np.diff(offsets_a)), offsets_a),
        (groups_b - np.repeat(group_offsets[:-1], np.diff(offsets_b)), offsets_b),
    )
    columns = {
        name: to_list_array(values.astype(np.int32), offsets)
        for name, (values, offsets) in zip(_LIST_COLUMNS, lists)
    }
    return pa.record_batch(
        columns | {"links": pack_links(flat_a[last_a], flat_b[last_b], group_offsets)}
    )


def _measure_tokens(
    texts: pa.Array, adapter: TokenizerAdapter, ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's byte length, and whether each text's tokens decode to that text with a leading space."""
    pieces = adapter.token_bytes.take(ids.flatten())
    decoded = pc.binary_join(
        to_list_array(pieces, list_offsets(ids)), pa.scalar(b"", pieces.type)
    )
    return pc.binary_length(pieces).to_numpy(), pc.equal(
        decoded, _prepend_space(texts)
    ).to_numpy(zero_copy_only=False)


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, " ")


def _unpack_links(packed_links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the decompressed links as int64 values with ``id_a`` in the upper 32 bits, and the row offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = [
        np.frombuffer(decompress(buf) if buf else b"", np.uint8).reshape(8, -1)
        for buf in packed_links.to_pylist()
    ]
    return np.hstack(rows).T.copy().view("<i8").ravel(), lengths_to_offsets(
        [row.shape[1] for row in rows]
    )
