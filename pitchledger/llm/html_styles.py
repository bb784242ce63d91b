"""Resolve the CSS properties that control text visibility and layout from a page's style elements and inline styles.

Tag, class, id and attribute selectors are matched against the tree, with all four combinators, and applied in cascade
order. No element is treated as hovered or focused. A rule with a condition that cannot be evaluated, such as screen
width, can reveal text but never hide it, so ambiguous text is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from itertools import compress, groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

from pitchledger.llm.html_tree import Element, Visit, run_visits

_HIDDEN_VALUES = frozenset(["none", "hidden", "collapse"])
_NON_MATCHING_PSEUDO_SELECTORS = tuple(
    ":: :before :after :first-line :first-letter :hover :focus :active :target :visited".split()
)
_STRUCTURAL_PSEUDO_CLASSES = (":root", ":first-child", ":last-child")
_DESCENDANT, _CHILD, _NEXT, _LATER = _COMBINATORS = ("", ">", "+", "~")
# Regex template for each attribute selector operator, matched against the full attribute value.
_VALUE_PATTERNS = {
    "": "{}",
    "~": r"(?:.*\s)?{}(?:\s.*)?",
    "|": "{}(?:-.*)?",
    "^": "{}.*",
    "$": ".*{}",
    "*": ".*{}.*",
}

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)[^;!]*+(!\s*+important)?"
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"([^"\n]*+)"?|'([^'\n]*+)'?|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]?)")
_ALL_SCREENS_MEDIA_QUERY = re.compile(
    r"@media\s*+(?:(?:only\s++)?(?:all|screen)\s*+(?:,.*)?)?", re.IGNORECASE | re.DOTALL
)
_NAME = re.compile(r"[.#]?(?:[\w-]|\\.)++")
_SELECTOR_PART = re.compile(
    rf"\[[^\]]*+\]?|\([^)]*+\)?|:{{0,2}}{_NAME.pattern}|\s*+[>+~,]\s*+|\s++|."
)
_ATTRIBUTE_SELECTOR = re.compile(
    r"\[\s*+([\w-]++)\s*+(?:([~|^$*]?)=\s*+([\w%.~-]++)\s*+)?\]"
)


class _Declaration(NamedTuple):
    """A CSS declaration. Declarations of the same property sort in cascade order, highest precedence last."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    position: int
    value: str


class _CompoundSelector(NamedTuple):
    """The conditions on a single element: names such as ``p``, ``.wide`` or ``:root``, and attribute patterns."""

    names: frozenset[str]
    attributes: tuple[tuple[str, re.Pattern[str]], ...]

    def fits(self, element: Element, element_names: Set[str]) -> bool:
        values = element.attributes
        return self.names <= element_names and all(
            name in values and pattern.fullmatch(values[name])
            for name, pattern in self.attributes
        )


@dataclass(eq=False)
class _SelectorTrieNode:
    """A trie node representing a prefix of one or more selectors.

    ``following`` indexes child nodes by combinator and one name from the compound selector, to prune most non-matches.
    ``declarations`` holds the winning declaration of the rules ending here, keyed by (property, is certain to apply).
    """

    following: dict[str, dict[str, dict[_CompoundSelector, _SelectorTrieNode]]] = field(
        default_factory=dict
    )
    declarations: dict[tuple[str, bool], _Declaration] = field(default_factory=dict)


class StyleSheet:
    """The rules from all style elements under ``root``. External style sheets are not fetched."""

    def __init__(self, root: Element) -> None:
        self._start = _SelectorTrieNode()
        self._position = 0
        self._matched: dict[int, list[_SelectorTrieNode]] = {}
        for style in _iter_style_elements(root):
            for selectors, body, unconditional in _iter_rule_blocks(style):
                self._add(selectors, body, unconditional)
        if self._start.following:
            run_visits(self._match([root], [], {self._start}))

    def properties(self, element: Element) -> dict[str, str]:
        """Return the ``display``, ``visibility`` and ``white-space`` values that the page declares for an element."""
        if id(element) not in self._matched and "style" not in element.attributes:
            return {}
        nodes = self._matched.get(id(element), ())
        candidates = [
            (declaration, *key)
            for node in nodes
            for key, declaration in node.declarations.items()
        ]
        for (name, important), value in _parse_declarations(
            _preprocess_css(element.attributes.get("style", ""))
        ).items():
            candidates.append((_Declaration(important, True, (), 0, value), name, True))
        values: dict[str, str] = {}
        for declaration, name, is_certain in sorted(candidates):
            if is_certain or values.get(name) in _HIDDEN_VALUES:
                values[name] = declaration.value
        return values

    def _add(self, selectors: str, body: str, unconditional: bool) -> None:
        if not (declarations := _parse_declarations(body)):
            return
        self._position += 1
        tokens = (part.strip() for part in _SELECTOR_PART.findall(selectors))
        for parts in (
            list(group)
            for is_comma, group in groupby(tokens, lambda part: part == ",")
            if not is_comma
        ):
            if parts[-1] in _COMBINATORS or any(
                part.lower().startswith(_NON_MATCHING_PSEUDO_SELECTORS)
                for part in parts
            ):
                continue
            node = self._start
            combinator = _DESCENDANT
            is_certain = unconditional
            for is_combinator, group in groupby(
                parts, lambda part: part in _COMBINATORS
            ):
                if is_combinator:
                    combinator = max(group)
                    continue
                compound, is_supported = _parse_compound_selector(list(group))
                edges = node.following.setdefault(combinator, {}).setdefault(
                    min(compound.names, default="*"), {}
                )
                node = edges.setdefault(compound, _SelectorTrieNode())
                is_certain = is_certain and is_supported
            ids, classes = (
                sum(part.startswith(prefixes) for part in parts)
                for prefixes in ("#", (".", "[", ":"))
            )
            specificity = ids, classes, sum(part[:1].isalpha() for part in parts)
            for (name, important), value in declarations.items():
                if is_certain or value not in _HIDDEN_VALUES:
                    decl = _Declaration(
                        important, False, specificity, self._position, value
                    )
                    node.declarations[name, is_certain] = max(
                        decl, node.declarations.get((name, is_certain), decl)
                    )

    def _match(
        self,
        siblings: list[Element | str],
        parent_nodes: list[_SelectorTrieNode],
        ancestor_nodes: set[_SelectorTrieNode],
    ) -> Visit:
        """Match siblings against the trie. Active nodes are deduplicated, so the cost does not grow with tree depth."""
        elements = [sibling for sibling in siblings if not isinstance(sibling, str)]
        active = {
            _DESCENDANT: ancestor_nodes,
            _CHILD: parent_nodes,
            _NEXT: [],
            _LATER: set(),
        }
        for element in elements:
            tag, attributes, children = element
            structural_flags = (
                tag == "html",
                element is elements[0],
                element is elements[-1],
            )
            names = {
                "*",
                tag,
                f"#{attributes.get('id', '')}",
                *compress(_STRUCTURAL_PSEUDO_CLASSES, structural_flags),
            }
            names.update(f".{name}" for name in attributes.get("class", "").split())
            indexes = [
                node.following.get(combinator, {})
                for combinator, nodes in active.items()
                for node in nodes
            ]
            candidates = (
                edge
                for index in indexes
                for name in names & index.keys()
                for edge in index[name].items()
            )
            if matched := [
                node for compound, node in candidates if compound.fits(element, names)
            ]:
                self._matched[id(element)] = matched
            added_nodes = {
                node for node in matched if _DESCENDANT in node.following
            } - ancestor_nodes
            ancestor_nodes |= added_nodes
            yield self._match(children, matched, ancestor_nodes)
            ancestor_nodes -= added_nodes
            active[_NEXT] = matched
            active[_LATER].update(node for node in matched if _LATER in node.following)


def _iter_style_elements(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        if (element := stack.pop()).tag == "style":
            yield element
        elif element.tag != "template":
            stack += [
                child
                for child in reversed(element.children)
                if not isinstance(child, str)
            ]


def _iter_rule_blocks(style: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declarations, and whether it applies to all screens."""
    unconditional = bool(
        _ALL_SCREENS_MEDIA_QUERY.fullmatch(
            f"@media {style.attributes.get('media', '')}"
        )
    )
    open_blocks = []
    for text, brace in _UP_TO_BRACE.findall(_preprocess_css("".join(style.children))):
        if brace == "{":
            open_blocks.append(
                (prelude := text.rpartition(";")[2].strip(), unconditional)
            )
            unconditional &= bool(_ALL_SCREENS_MEDIA_QUERY.fullmatch(prelude))
        elif open_blocks:
            prelude, unconditional = open_blocks.pop()
            if not prelude.startswith("@"):
                yield prelude, text, unconditional


def _preprocess_css(css: str) -> str:
    """Strip comments and percent-encode strings, so that their punctuation is not parsed as CSS syntax."""
    return _COMMENT_OR_STRING.sub(
        lambda match: f" {quote(match[1] or match[2] or '', safe='')} ", css
    )


def _parse_declarations(body: str) -> dict[tuple[str, bool], str]:
    """Return the last declared value for each ``(property, important)`` pair."""
    return {
        (name, bool(important)): value
        for name, value, important in _DECLARATION.findall(body.lower())
    }


def _parse_compound_selector(parts: list[str]) -> tuple[_CompoundSelector, bool]:
    """Parse the supported parts between two combinators. Return the selector and whether all parts were supported."""
    names, attributes = [], []
    for part in parts:
        if _NAME.match(part) or part.lower() in _STRUCTURAL_PSEUDO_CLASSES:
            names.append(part.replace("\\", "") if part[0] in ".#" else part.lower())
        elif match := _ATTRIBUTE_SELECTOR.fullmatch(part):
            pattern = (
                _VALUE_PATTERNS[match[2]].format(re.escape(unquote(match[3])))
                if match[3]
                else ".*"
            )
            attributes.append((match[1].lower(), re.compile(pattern, re.DOTALL)))
    return _CompoundSelector(frozenset(names), tuple(attributes)), len(
        names + attributes
    ) + parts.count("*") == len(parts)
