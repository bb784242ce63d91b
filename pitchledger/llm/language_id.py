"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from pitchledger.llm.frames import sample_by_label, make_text_udf, with_fields
from pitchledger.llm.words import PUNCTUATION_TABLE

UNDETERMINED = "und"

# Limit on the combined size of the dictionaries, which are broadcast.
MAX_MODEL_BYTES = 64 << 20

# Compress texts in chunks. In a single frame, a long text would mostly match itself rather than the dictionary.
_CHUNK_BYTES = 4096
# Very short texts are stored uncompressed, so all languages would tie. This suffix makes compression worthwhile.
_PADDING = b"\xff" * 32


def learn_dictionaries(
    examples: DataFrame, dictionary_bytes: int = 256 << 10
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each non-null ``lang`` by sampling up to ``dictionary_bytes`` of its texts."""
    samples = sample_by_label(examples, "lang", dictionary_bytes, MAX_MODEL_BYTES)
    max_bytes = min(dictionary_bytes, MAX_MODEL_BYTES // max(len(samples), 1))
    return {
        language: b"".join(_normalise_texts(pa.array(texts)))[:max_bytes]
        for language, texts in samples.items()
    }


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, the language whose zstandard dictionary compresses the whole text best.

    ``score`` (0 to 1) is the fraction of bytes saved relative to the second-best language, or 1 if there is only one.
    ``rejected`` flags unreliable predictions, whose score is below ``min_margin``. Ties are broken by language name
    and score 0. Texts without letters are labelled ``und``, scored 0 and rejected, as are all texts if there are no
    dictionaries.
    """
    if sum(map(len, dictionaries.values())) > MAX_MODEL_BYTES:
        raise ValueError(f"the dictionaries hold more than {MAX_MODEL_BYTES} bytes")
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )
    classify_udf = make_text_udf(
        _classify,
        "lang_pred string, score double",
        lambda: _build_compressors(broadcast_dictionaries.value),
    )
    is_rejected = (col("score") < min_margin) | (col("lang_pred") == UNDETERMINED)
    return with_fields(documents, classify_udf(make_valid_utf8("text"))).withColumn(
        "rejected", is_rejected
    )


def _build_compressors(
    dictionaries: Mapping[str, bytes],
) -> dict[str, zstandard.ZstdCompressor]:
    compressors = {}
    # Use identical parameters and omit optional frame fields, so size differences come only from the dictionary.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_CHUNK_BYTES,
        dict_size=max(map(len, dictionaries.values()), default=0),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    for language, content in sorted(dictionaries.items()):
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors[language] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
    return compressors


def _classify(
    compressors: Mapping[str, zstandard.ZstdCompressor], texts: pa.Array
) -> dict[str, Any]:
    languages = [UNDETERMINED] * len(texts)
    scores = [0.0] * len(texts)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_pylist()
    for row, text in enumerate(_normalise_texts(texts)):
        if has_letter[row] and compressors:
            chunks = [
                text[start : start + _CHUNK_BYTES] + _PADDING
                for start in range(0, len(text), _CHUNK_BYTES)
            ]
            (best_size, languages[row]), *alternatives = sorted(
                (sum(len(compressor.compress(chunk)) for chunk in chunks), language)
                for language, compressor in compressors.items()
            )
            scores[row] = 1 - best_size / alternatives[0][0] if alternatives else 1.0
    return {"lang_pred": languages, "score": scores}


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lower-case each text and delimit its words with single separators, since case and punctuation hide matches."""
    normalised = []
    for text in pc.utf8_lower(texts).cast(pa.large_binary()).fill_null(b"").to_pylist():
        translated = np.frombuffer(
            (b" %b " % text).translate(PUNCTUATION_TABLE), np.uint8
        )
        in_or_after_word = (translated[1:] | translated[:-1]) != 0
        normalised.append(b"\0" + translated[1:][in_or_after_word].tobytes())
    return normalised
