"""Detect licences by sentence matching.

See German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source code files"
(2010). Legal sentences are normalised and mapped to identifiers, and rules then match sequences of identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_sort,
    coalesce,
    col,
    expr,
    get,
    lit,
    make_valid_utf8,
    transform,
    when,
)

from pitchledger.llm import license_rules as rules
from pitchledger.llm.frames import make_text_udf, with_fields
from pitchledger.llm.license_sentences import WORD, find_identifiers

_FIELDS = "sentence_ids array<string>, notices array<struct<license: string, start: long, stop: long>>"
# Notices are line-wrapped inside comments, so a line break ends a sentence only if the next line has no words.
_SENTENCE_END = re.compile(
    r"[.!?](?<!\b[vV]\.)(?<!\bInc\.)(?<!\bLtd\.)(?=\s)|\n[^\w\n]*+\n"
)
_LEGAL = re.compile(rules.LEGAL_TERMS)
_RULES = [(name, steps.split()) for name, steps in rules.RULES]
_COPYRIGHT_LINE = ("Copyright", "AllRightsReserved")


class _Sentence(NamedTuple):
    identifier: str
    parameters: Mapping[str, str]
    start: int
    stop: int


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Scan each document's full text and add licence columns. Mere mentions and negated grants do not count.

    - ``sentence_ids``: the identifiers of the legal sentences in order, with one per licence listed in a grant;
    - ``notices``: each matched rule and its character span (0-based, ``stop`` exclusive);
    - ``licenses``: the distinct licence names, sorted;
    - ``license_kind``: the most restrictive of their ``KINDS``, else ``unknown`` if there is legal text, else ``none``.

    "All rights reserved" is not reported separately when it directly precedes a notice or appears in the copyright
    header of a licence text. A choice of licences is classified by the most restrictive option.
    """
    scanned_df = with_fields(
        documents, make_text_udf(_scan, _FIELDS)(make_valid_utf8("text"))
    )
    scanned_df = scanned_df.withColumn(
        "licenses", array_sort(array_distinct(col("notices.license")))
    )
    strictest_kind = get(
        lit(list(rules.KINDS)), array_min(transform("licenses", _kind_rank))
    )
    fallback_kind = expr("if(size(sentence_ids) > 0, 'unknown', 'none')")
    return scanned_df.withColumn(
        "license_kind", coalesce(strictest_kind, fallback_kind)
    )


def recognise(text: str) -> tuple[list[str], list[tuple[str, int, int]]]:
    """Return the ``sentence_ids`` and ``notices`` for a single text."""
    sentences = list(_find_legal_sentences(text))
    identifiers = [sentence.identifier for sentence in sentences]
    notices, previous_end = [], 0
    for name, start, end in match_rules(identifiers):
        name = "-".join(name.format(**sentences[start].parameters).split())
        if identifiers[start] != "AllRightsReserved":
            start, previous_end = (
                _find_notice_start(text, sentences, start, previous_end),
                end,
            )
            while notices and notices[-1][1] >= start:
                notices.pop()
        notices.append((name, start, end))
    return identifiers, [
        (name, sentences[start].start, sentences[end - 1].stop)
        for name, start, end in notices
    ]


def match_rules(identifiers: Sequence[str]) -> list[tuple[str, int, int]]:
    """Return the name and sentence index range (end exclusive) of each rule match, in text order."""
    unmatched: list[str | None] = list(identifiers)
    matches, distinct_ids = [], set(identifiers)
    for name, steps in _RULES:
        for start in range(len(unmatched)) if steps[0] in distinct_ids else ():
            if end := _match_rule_end(steps, unmatched, start):
                matches.append((name, start, end))
                unmatched[start:end] = [None] * (end - start)
    return sorted(matches, key=lambda match: match[1])


def _find_notice_start(
    text: str, sentences: Sequence[_Sentence], start: int, previous_end: int
) -> int:
    """Return the index of a notice's first sentence, including any preceding copyright lines.

    A preamble may separate a full licence text from its copyright lines.
    """

    def is_adjacent_to_previous(index: int) -> bool:
        return not WORD.search(text, sentences[index - 1].stop, sentences[index].start)

    if sentences[start].identifier.endswith("Permission"):
        copyright_indices = (
            i
            for i in reversed(range(previous_end, start))
            if sentences[i].identifier == "Copyright"
        )
        copyright_index = next(copyright_indices, start)
        reserved_indices = (
            i
            for i in range(copyright_index, start)
            if sentences[i].identifier == "AllRightsReserved"
        )
        start = (
            copyright_index
            if all(map(is_adjacent_to_previous, reserved_indices))
            else start
        )
    while (
        start > previous_end
        and sentences[start - 1].identifier in _COPYRIGHT_LINE
        and is_adjacent_to_previous(start)
    ):
        start -= 1
    return start


def _kind_rank(name: Column) -> Column:
    patterns = list(rules.KINDS.values())
    ranks = (
        when(name.rlike(f"^(?:{pattern}){rules.VERSION}$"), rank)
        for rank, pattern in enumerate(patterns)
        if pattern
    )
    return coalesce(*ranks, lit(patterns.index(None)))


def _scan(texts: pa.Array) -> dict[str, Any]:
    legal_mask = pc.match_substring_regex(texts, rules.LEGAL_TERMS).to_pylist()
    results = [
        recognise(text.as_py()) if has_terms else ([], [])
        for text, has_terms in zip(texts, legal_mask)
    ]
    return dict(zip(("sentence_ids", "notices"), zip(*results)))


def _find_legal_sentences(text: str) -> Iterator[_Sentence]:
    stops = [match.end() for match in _SENTENCE_END.finditer(text)]
    for start, stop in zip([0, *stops], [*stops, len(text)]):
        if _LEGAL.search(sentence := text[start:stop].lstrip()):
            start = stop - len(sentence)
            for identifier, parameters in find_identifiers(sentence):
                yield _Sentence(
                    identifier, parameters, start, start + len(sentence.rstrip())
                )


def _match_rule_end(
    steps: Sequence[str], identifiers: Sequence[str | None], position: int
) -> int:
    """Return the exclusive end index of a rule matched at ``position``, or 0 if it does not match there."""
    for step in steps:
        expected = step.strip(".?")
        while (
            step.startswith("...")
            and position < len(identifiers)
            and identifiers[position] != expected
        ):
            if identifiers[position] is None or identifiers[position].endswith("Title"):
                return 0
            position += 1
        if position < len(identifiers) and identifiers[position] == expected:
            position += 1
        elif not step.endswith("?"):
            return 0
    return position
