"""Extract words from texts and undo common obfuscations.

Invisible characters are removed, and full-width letters, styled letters and leetspeak digits become plain letters.
Letters separated only by punctuation, or spelled out one at a time, are also emitted as a single merged word.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchledger.llm.string_kernel import flatten_string_bytes
from pitchledger.llm.words import (
    PUNCTUATION_TABLE,
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    split_words,
    is_run_start,
    sums,
    iter_text_slices,
)

_IDENTITY_TABLE = bytes(range(256))
# Maps digits to the letters they resemble.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457", b"oieast"), np.uint8)
# The Unicode blocks of letterlike, circled, full-width and mathematical letters.
_STYLED_LETTER = (
    r"[\x{2100}-\x{214F}\x{2460}-\x{24FF}\x{FF00}-\x{FFEF}\x{1D400}-\x{1D7FF}]"
)


class WordVariants(NamedTuple):
    """Dictionary-encoded word occurrences.

    ``strings`` holds the distinct lowercase words. For each occurrence, ``numbers`` is its index into ``strings``,
    ``rows`` is its text's row index, and ``sentences`` identifies its sentence within that text. ``follows`` is true
    when the previous occurrence is the preceding word in the same sentence.
    """

    strings: pa.Array
    numbers: np.ndarray
    rows: np.ndarray
    sentences: np.ndarray
    follows: np.ndarray


def extract_word_variants(texts: pa.Array) -> WordVariants:
    token_chunks, *columns = zip(
        *(_extract_tokens(texts[s], s.start) for s in iter_text_slices(texts))
    )
    tokens = pa.concat_arrays(token_chunks).dictionary_encode()
    normalized = _decode_leetspeak(tokens.dictionary).dictionary_encode()
    word_ids = normalized.indices.to_numpy()[tokens.indices.to_numpy()]
    return WordVariants(normalized.dictionary, word_ids, *map(np.concatenate, columns))


def _decode_leetspeak(strings: pa.Array) -> pa.Array:
    """Replace leetspeak digits with letters, except in numbers and codes (strings of at least two-thirds digits)."""
    data, offsets = flatten_string_bytes(strings)
    is_number = 3 * sums(
        (data >= ord("0")) & (data <= ord("9")), offsets
    ) >= 2 * np.diff(offsets)
    return to_binary_array(
        np.where(is_number[segment_ids(offsets)], data, _LEETSPEAK_TABLE[data]), offsets
    )


def _normalize_unicode(texts: pa.Array) -> pa.Array:
    # NFKC normalisation is slow, so apply it only to the few texts that contain styled letters.
    is_styled = pc.match_substring_regex(texts, _STYLED_LETTER).fill_null(False)
    normalized = [
        unicodedata.normalize("NFKC", text)
        for text in texts.filter(is_styled).to_pylist()
    ]
    texts = pc.replace_with_mask(texts, is_styled, pa.array(normalized, texts.type))
    return pc.utf8_lower(pc.replace_substring_regex(texts, r"\p{Cf}+", ""))


def _extract_tokens(
    texts: pa.Array, first_row: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Extract all words, then append a merged token for each whitespace-free run and each run of single characters."""
    texts = _normalize_unicode(texts)
    words = split_words(texts, PUNCTUATION_TABLE)
    raw = np.frombuffer(split_words(texts, _IDENTITY_TABLE).data, np.uint8)
    token_bytes = np.frombuffer(words.data.replace(b"\0", b""), np.uint8)
    sizes, rows = words.ends - words.starts, segment_ids(words.bounds)
    # Check the span from each word's start to the next for whitespace and sentence boundaries.
    is_space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    is_eos = np.isin(raw, list(b".!?")) & np.roll(is_space, -1)
    has_space, has_eos, has_newline = (
        np.logical_or.reduceat(mask, words.starts)
        for mask in (is_space, is_eos, raw == 10)
    )
    follows = ~is_run_start(rows) & ~np.roll(has_newline | (has_eos & (sizes > 1)), 1)

    spelled_out = (sizes[1:] == 1) & (sizes[:-1] == 1) & (rows[1:] == rows[:-1])
    run_edges = [
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        for mask in (~has_space[:-1], spelled_out)
    ]
    run_starts, run_ends = (
        np.concatenate([edges[parity::2] for edges in run_edges]) for parity in (0, 1)
    )
    offsets = lengths_to_offsets(sizes)
    merged_sizes = offsets[run_ends + 1] - offsets[run_starts]
    token_bytes = np.append(
        token_bytes, token_bytes[concat_ranges(offsets[run_starts], merged_sizes)]
    )
    rows, sentences = (
        np.append(ids, ids[run_starts]).astype(np.int32)
        for ids in (rows + first_row, np.cumsum(~follows))
    )
    tokens = to_binary_array(
        token_bytes, lengths_to_offsets(np.append(sizes, merged_sizes))
    )
    return tokens, rows, sentences, np.pad(follows, (0, len(run_starts)))
