"""Map a legal sentence to identifiers: one per matching sentence pattern and one per licence granted."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pitchledger.llm import license_rules as rules

UNKNOWN, DENIAL = "Unknown", "Denial"
WORD = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")

_URL = re.compile(r"\bhttps?://\S+")
_LABEL = re.compile(r"(?im)^[^\w\n]*+licen[sc]es?[ \t]*+:|\A\W*+licen[sc]e\b")
_SPDX_TAG = re.compile(
    r"SPDX-License-Identifier:[ \t(]*([\w.+-]+(?:[ )]+(?i:AND|OR|WITH)[ (]+[\w.+-]+)*)"
)
_BRACKET = re.compile(r"[()]")
_PHRASES = [
    (re.compile(pattern), replacement)
    for pattern, replacement in rules.PHRASE_REPLACEMENTS
]
_SENTENCES = {
    identifier: re.compile(rf"\b(?:{pattern})\b")
    for identifier, pattern in rules.SENTENCES.items()
}
_GRANT = re.compile(rf"\b(?:{rules.GRANT})\b")
_JOINERS = re.compile(rf"{rules.CONJUNCTION}+\b")
_NAMES = {
    f"{name}Grant": re.compile(
        rf"{rules.NAME_PREFIX} (?:{pattern}){rules.NAME_SUFFIX}\b"
    )
    for name, pattern in rules.NAMES.items()
}
_DENIAL, _NEW_STATEMENT, _NEW_CLAUSE = map(
    re.compile, (rules.NEGATION, rules.NEW_STATEMENT, rules.NEW_CLAUSE)
)


class _IdentifierMatch(NamedTuple):
    start: int
    identifier: str
    match: re.Match[str]

    def repeats(self, previous: _IdentifierMatch) -> bool:
        """Return whether this match directly follows ``previous`` and duplicates it, e.g. as its abbreviation."""
        follows = (self.identifier, self.start) == (
            previous.identifier,
            previous.match.end(),
        )
        return follows and set(self.match.groups()) <= {None, *previous.match.groups()}


def find_identifiers(sentence: str) -> list[tuple[str, dict[str, str]]]:
    """Return ``(identifier, parameters)`` pairs in order. There may be several, since headers often omit full stops."""
    parts = list(
        map(
            _normalised,
            _split_at_negations(
                _LABEL.sub("; licensed under ", _URL.sub(" ", sentence))
            ),
        )
    )
    normalised = "".join(parts).rstrip()
    part_ends = list(accumulate(map(len, parts)))
    matches = [
        _IdentifierMatch(m.start(), name, m)
        for name, pattern in _SENTENCES.items()
        for m in pattern.finditer(normalised)
    ]
    grants = list(_GRANT.finditer(normalised))
    for grant, next_start in zip(
        grants, [*(next_grant.start() for next_grant in grants[1:]), len(normalised)]
    ):
        matches += _match_license_names(
            normalised,
            grant,
            min(next_start, part_ends[bisect_right(part_ends, grant.end())]),
        )

    identifiers, previous_end = [], 0
    for start, identifier, match in sorted(matches, key=lambda m: m.start):
        if start >= previous_end:
            is_negated = bisect_right(part_ends, start) % 2 and identifier.endswith(
                ("Grant", "PublicDomain")
            )
            parameters = {
                key: value if key == "later" else value.upper()
                for key, value in match.groupdict("").items()
            }
            identifiers.append((DENIAL if is_negated else identifier, parameters))
            previous_end = match.end()
    for expression in _SPDX_TAG.findall(sentence):
        tags = re.split(r"[ )]+(?i:AND|OR)[ (]+", expression)
        identifiers += [
            ("SPDXTag", {"tag": tag.split()[0].rstrip(".)")}) for tag in tags
        ]
    return identifiers or [(UNKNOWN, {})]


def _split_at_negations(sentence: str) -> Iterator[str]:
    """Yield alternating affirmative and negated parts of a sentence.

    A question is treated as entirely negated. A negation inside parentheses does not extend past them.
    """
    if sentence.endswith("?"):
        yield from ("", sentence)
        return
    position, boundaries = 0, {}
    while negation := _DENIAL.search(sentence, position):
        if (
            pattern := _NEW_STATEMENT if negation["subject"] else _NEW_CLAUSE
        ) not in boundaries:
            boundaries[pattern] = [
                *(match.start() for match in pattern.finditer(sentence)),
                len(sentence),
            ]
        end = boundaries[pattern][bisect_left(boundaries[pattern], negation.end())]
        depth = 0
        for bracket in _BRACKET.finditer(sentence, negation.end(), end):
            if (depth := depth + (1 if bracket[0] == "(" else -1)) < 0:
                end = bracket.start()
                break
        yield from (
            sentence[position : negation.start()],
            sentence[negation.start() : end],
        )
        position = end
    yield sentence[position:]


def _normalised(text: str) -> str:
    """Normalise text to lower-case words with canonical phrasing, each followed by a space."""
    normalised = "".join(
        f"{word} " for word in WORD.findall(text.lower().replace("©", " c "))
    )
    for pattern, replacement in _PHRASES:
        normalised = pattern.sub(replacement, normalised)
    return normalised


def _match_license_names(
    normalised: str, grant: re.Match[str], end: int
) -> list[_IdentifierMatch]:
    """Match the licence name directly after a grant, plus any later names that follow another name or a conjunction."""
    names, position = [], grant.end()
    while True:
        matches = (
            (name, pattern.match(normalised, position, end))
            for name, pattern in _NAMES.items()
        )
        if name := next(
            (
                _IdentifierMatch(position, name, match)
                for name, match in matches
                if match
            ),
            None,
        ):
            if not (names and name.repeats(names[-1])):
                names.append(name)
            position = name.match.end()
        elif names and (conjunction := _JOINERS.search(normalised, position, end)):
            position = conjunction.end()
        else:
            return (
                names
                if grant["licensed"]
                or any(name.identifier != "UnlistedGrant" for name in names)
                else []
            )
