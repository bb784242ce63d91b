"""Tokenize Arrow batches of text into NumPy arrays without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps only the separators to zero."""
    table = bytearray(bytes(range(256)).lower())
    table[0] = 0xFF
    for separator in separators:
        table[separator] = 0
    return bytes(table)


WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans words ``bounds[t]:bounds[t + 1]``.

    ``data`` holds the normalized texts, with text ``t`` starting at byte offset ``text_starts[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def split_words(texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE) -> Words:
    """Split texts on the separators defined by ``translation_table``. Null texts produce no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    text_starts = 1 + lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )
    in_word = np.frombuffer(data, np.uint8) != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_starts), text_starts)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most ``size`` bytes (items, for lists) plus one text."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(texts.type) else pc.binary_length
    )
    return slice_by_size(length_fn(texts).fill_null(0).to_numpy() + 1, size)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total size of at most ``limit`` plus one item."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine unsigned integer columns into one 64-bit hash per row. The hash depends on column order."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column)
    return hashes


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and their per-text offsets. A shorter text is one shingle."""
    lengths = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    hashes = hash_columns(
        padded[shift : len(padded) - width + shift] for shift in range(width)
    )
    counts = np.maximum(lengths - width + 1, 1)
    return hashes[concat_ranges(padded_offsets[:-1], counts)], lengths_to_offsets(
        counts
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of Arrow lists into their flattened values. Null lists are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(
    items: np.ndarray | pa.Array,
    offsets: np.ndarray,
    item_type: pa.DataType | None = None,
) -> pa.Array:
    """Build an Arrow list array by splitting ``items`` at ``offsets``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(items, item_type)
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers. Packing positions into the keys makes it much faster."""
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << position_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << position_bits) - 1
    return packed


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others. Empty segments sum to 0."""
    return np.bincount(segment_ids(offsets), values, len(offsets) - 1).astype(
        np.float64
    )
