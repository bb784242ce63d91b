"""Strict text parsers. Unparseable input returns null and never fails the job, even in ANSI mode."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

# All Unicode whitespace characters; the highest is U+3000. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """Check whether the text contains any of the terms. Matching is case-insensitive but accent-sensitive.

    Matching both cases of each letter avoids a lowercased copy of the text, and saves the seconds each executor
    would spend loading the case-mapping tables for Spark's ``lower``.
    """

    def to_char_class(char: str) -> str:
        return f"[{re.escape(char + char.upper() if len(char.upper()) == 1 else char)}]"

    pattern = "|".join("".join(map(to_char_class, term.lower())) for term in terms)
    return text.rlike(pattern) if terms else lit(False)


def to_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer. Unlike a plain cast, this rejects surrounding whitespace."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def to_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-M-d`` format; leading zeros in the month and day are optional."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )
