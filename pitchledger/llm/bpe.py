"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library.

Each task deduplicates the chunks in a few megabytes of text, then the words in those chunks, so a frequent word is
encoded once per batch. A ``MergeTable`` encodes all the words together. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from pitchledger.llm.bpe_merges import MergeTable
from pitchledger.llm.bpe_words import (
    BARE_WORD_PATTERN,
    SPACED_WORD_PATTERN,
    PreTokenizer,
    split_chunks,
)
from pitchledger.llm.frames import Summary, make_text_udf, with_fields
from pitchledger.llm.words import to_list_array, lengths_to_offsets, list_offsets

# The vocabulary is shipped with every task, so cap its file size.
MAX_VOCABULARY_BYTES = 64 << 20
ENCODE_BATCH_BYTES = 2 << 20

# Normalisers whose output for a chunk does not depend on its position in the text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BARE_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


def encode_texts(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    round_trip: bool = False,
    summary: Summary | None = None,
) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, without extra tokens, truncation or padding. Null text yields no tokens.

    If ``round_trip`` is set, also add ``decoded`` as ``decode_ids`` would, but in the same Python worker.
    """

    def encode(texts: pa.Array) -> dict[str, Any]:
        ids = tokenizer.encode(texts)
        return (
            {"ids": ids, "decoded": tokenizer.decode(ids)}
            if round_trip
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    encode_udf = make_text_udf(
        encode, schema, slice_bytes=ENCODE_BATCH_BYTES, summary=summary
    )
    return with_fields(df, encode_udf(make_valid_utf8("text")))


def decode_ids(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Null and unknown ids are skipped."""

    def decode(ids: pa.Array) -> dict[str, Any]:
        return {"decoded": tokenizer.decode(ids)}

    return with_fields(df, make_text_udf(decode, "decoded string")("ids"))


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, which only needs to exist on the machine that submits the job."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file, with or without an end-of-word suffix.

    Special token strings in the input are encoded as those tokens, or as ordinary text if ``special_tokens`` is false.
    ``token_bytes`` maps each id to its bytes. Files with unsupported options that would change the output are rejected.
    """

    def __init__(self, path: str, special_tokens: bool = True) -> None:
        hf_tokenizer = Tokenizer.from_buffer(read_vocabulary(path))
        settings = json.loads(hf_tokenizer.to_str())
        _validate_tokenizer_settings(settings)
        self._cutter = PreTokenizer(
            _get_word_pattern(settings), hf_tokenizer.normalizer
        )
        self._decodes_bytes = settings["decoder"] is not None

        vocab = settings["model"]["vocab"]
        suffix = settings["model"]["end_of_word_suffix"] or ""
        added_vocab = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        tokens = {token_id: token for token, token_id in (vocab | added_vocab).items()}
        tokens = [tokens.get(token_id) for token_id in range(max(tokens) + 1)]
        alphabet = _byte_alphabet()
        self._names = pa.array(tokens, pa.large_binary())
        self.token_bytes = pa.array(
            [token and _token_to_bytes(token, alphabet) for token in tokens],
            pa.large_binary(),
        )
        self._inner_ids, self._final_ids = (
            np.array([vocab[char + end] for char in alphabet]) for end in ("", suffix)
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in settings["model"]["merges"]
        ]
        self._merges = MergeTable(merges, len(tokens))

        literals = [
            token["content"]
            for token in settings["added_tokens"]
            if special_tokens or not token["special"]
        ]
        literals.sort(key=len, reverse=True)
        self._fixed = pa.array(literals, pa.large_binary())
        self._fixed_ids = pa.array(
            [[added_vocab[content]] for content in literals], pa.list_(pa.int32())
        )
        self._fixed_pattern = (
            re.compile("|".join(map(re.escape, literals)).encode())
            if literals
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return split_chunks(texts, self._fixed_pattern).encode(self._encode_chunks)

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of ids to text. If the file defines no decoder, join the token strings with spaces."""
        lookup, separator = (
            (self.token_bytes, b"") if self._decodes_bytes else (self._names, b" ")
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = lookup.take(pa.array(ids, mask=(ids < 0) | (ids >= len(lookup))))
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            list_offsets(id_lists)
        ]
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets),
            pa.scalar(separator, lookup.type),
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        id_lists = self._cutter.cut(chunks).encode(self._encode_words)
        indices = pa.array(np.arange(len(chunks)) + len(self._fixed))
        return pa.concat_arrays([self._fixed_ids, id_lists]).take(
            pc.coalesce(pc.index_in(chunks, self._fixed), indices)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        byte_values = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        )
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        symbols = self._inner_ids[byte_values]
        symbols[offsets[1:] - 1] = self._final_ids[byte_values[offsets[1:] - 1]]
        return to_list_array(*self._merges.encode(symbols, offsets), pa.int32())


def _byte_alphabet() -> str:
    """Return the byte-to-character alphabet: printable bytes map to themselves, the rest to U+0100 onwards in order."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _token_to_bytes(token: str, alphabet: str) -> bytes:
    byte_values = list(map(alphabet.find, token))
    return token.encode() if -1 in byte_values else bytes(byte_values)


def _get_component_steps(
    component: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return component.get(steps_key, [component]) if component else []


def _get_word_pattern(settings: dict[str, Any]) -> str | None:
    match _get_component_steps(settings["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACED_WORD_PATTERN
        case [
            split,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            split == _BARE_WORD_SPLIT
        ):
            return BARE_WORD_PATTERN
    return None


def _validate_tokenizer_settings(settings: dict[str, Any]) -> None:
    model = settings["model"]
    normalizers = _get_component_steps(settings["normalizer"], "normalizers")
    model_options = ["dropout", "ignore_merges", "continuing_subword_prefix"]
    token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if normalizers else []),
    ]
    byte_tokens = {
        char + end
        for char in _byte_alphabet()
        for end in ("", model.get("end_of_word_suffix") or "")
    }
    checks = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, model_options)),
        "a token for every byte": all(token in model["vocab"] for token in byte_tokens),
        "a known word pattern": _get_word_pattern(settings) is not None,
        "known normalisers": all(step in _LOCAL_NORMALIZERS for step in normalizers),
        "literal added tokens": not any(
            any(map(token.get, token_options)) for token in settings["added_tokens"]
        ),
        "a byte-level decoder or none": settings["decoder"] is None
        or settings["decoder"]["type"] == "ByteLevel",
    }
    if missing := [requirement for requirement, passed in checks.items() if not passed]:
        raise ValueError(f"the tokenizer must have {' and '.join(missing)}")
