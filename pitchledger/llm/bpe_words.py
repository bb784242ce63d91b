"""Split batches of texts into chunks and words that a tokenizer encodes independently."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from pitchledger.functions.text import WHITE_SPACE
from pitchledger.llm.words import (
    to_list_array,
    to_binary_array,
    lengths_to_offsets,
    list_offsets,
    is_run_start,
)

# Pre-tokenization patterns used by public vocabularies. The first includes a word's leading space. The second drops
# whitespace and treats each digit as a separate word.
SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE, _BORDER = range(5)


class SplitStrings(NamedTuple):
    """A batch of split strings, where the parts of string ``s`` are ``items[bounds[s]:bounds[s + 1]]``."""

    items: pa.Array
    bounds: np.ndarray

    def encode(self, encode_items: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the token ids of each string, encoding each distinct part only once."""
        distinct = self.items.dictionary_encode()
        token_ids = encode_items(distinct.dictionary).take(distinct.indices)
        return to_list_array(token_ids.flatten(), list_offsets(token_ids)[self.bounds])


def split_chunks(
    texts: pa.Array, protected_pattern: re.Pattern[bytes] | None = None
) -> SplitStrings:
    """Split before each isolated space (always a word boundary). Each ``protected_pattern`` match is its own chunk."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    text_starts = lengths_to_offsets([len(text) for text in encoded])
    data = b"".join(encoded)
    byte_values = np.frombuffer(data, np.uint8)
    splits = (
        np.flatnonzero(
            (byte_values[2:-1] == 32)
            & (byte_values[1:-2] > 32)
            & (byte_values[3:] > 32)
        )
        + 2
    )
    # Detect non-ASCII whitespace by its last two bytes. A false positive only makes a chunk longer.
    suffixes = [
        int.from_bytes(space.encode()[-2:])
        for space in WHITE_SPACE
        if not space.isascii()
    ]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[splits] = ~np.isin(
        byte_values[splits - 2].astype(np.int32) << 8 | byte_values[splits - 1],
        suffixes,
        kind="table",
    )
    is_split[text_starts] = True
    for text, offset in zip(encoded, text_starts) if protected_pattern else ():
        for start, stop in (match.span() for match in protected_pattern.finditer(text)):
            is_split[offset + start : offset + stop] = False
            is_split[[offset + start, offset + stop]] = True
    splits = np.flatnonzero(is_split)
    return SplitStrings(
        to_binary_array(data, splits), np.searchsorted(splits, text_starts)
    )


class PreTokenizer:
    """Normalises chunks and splits them by character class, matching ``SPACED_WORD_PATTERN`` or ``BARE_WORD_PATTERN``."""

    def __init__(self, pattern: str, normalizer: normalizers.Normalizer | None) -> None:
        self._keeps_spaces = pattern == SPACED_WORD_PATTERN
        self._normalizer = normalizer
        # Get the character classes from the tokenizers library, since Python may use a different Unicode version.
        characters = np.delete(
            np.arange(sys.maxunicode + 1, dtype="<u4"), np.s_[0xD800:0xE000]
        ).tobytes()
        self._classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for char_class, complement in (
            (_LETTER, r"\P{L}+"),
            (_NUMBER, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            members = normalizers.Replace(Regex(complement), "").normalize_str(
                characters.decode("utf-32-le")
            )
            self._classes[_code_points(members)] = char_class

    def cut(self, chunks: pa.Array) -> SplitStrings:
        data, classes, separators = self._normalised(chunks)
        byte_values = np.frombuffer(data + b"\0", np.uint8)
        is_start = is_run_start(classes) | (classes == _BORDER)
        if self._keeps_spaces:
            last_spaces = np.flatnonzero(
                (classes[:-1] == _SPACE) & (classes[1:] < _SPACE)
            )
            is_start[last_spaces[byte_values[last_spaces] == 32] + 1] = False
            while (is_continuation := byte_values[last_spaces] >> 6 == 2).any():
                last_spaces -= is_continuation
            is_start[last_spaces] = True
        else:
            is_start |= (classes == _NUMBER) & (byte_values[:-1] >> 6 != 2)
        apostrophes = np.flatnonzero(is_start & (byte_values[:-1] == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes[:, None] + np.arange(1, len(suffix) + 1)
            positions = positions[(byte_values[positions] == list(suffix)).all(axis=1)]
            is_start[positions], is_start[positions[:, -1] + 1] = False, True
        starts = np.flatnonzero(is_start)
        is_word = classes[starts] < (_BORDER if self._keeps_spaces else _SPACE)
        words = to_binary_array(data, np.append(starts, len(data))).filter(is_word)
        return SplitStrings(
            words, np.append(0, np.searchsorted(starts[is_word], separators))
        )

    def _normalised(self, chunks: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Return the normalised, NUL-terminated chunks, each byte's character class, and the separator positions."""
        text = b"\0".join([*chunks.to_numpy(zero_copy_only=False), b""]).decode()
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        data = text.encode()
        byte_values = np.frombuffer(data, np.uint8)
        classes = self._classes[_code_points(text)][
            np.cumsum(byte_values >> 6 != 2) - 1
        ]
        # Normalisation preserves NULs, so counting them distinguishes the separators from NULs in the input.
        separators = np.flatnonzero(byte_values == 0)[
            np.cumsum(pc.count_substring(chunks, "\0").to_numpy() + 1) - 1
        ]
        classes[separators] = _BORDER
        return data, classes, separators


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
