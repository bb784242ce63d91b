"""Parse a page into an element tree as a browser would, inferring the optional tags that were omitted."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from html import unescape
from typing import NamedTuple

# A generator that processes one element. Instead of recursing, it yields child visits to the `run_visits` trampoline.
Visit = Iterator["Visit"]

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol menu dir".split())
BLOCKS = (HEADINGS | LISTS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer".split(),
    "form header hgroup hr legend li listing main nav p pre search section summary table xmp".split(),
)
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script style title textarea xmp iframe noembed noframes noscript".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
_SCOPES = CELLS | {"table", "caption", "button", "object", "template"}

# Maps a start tag to (open tags that it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, _SCOPES | LISTS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(["rt", "rp"], ({"rt", "rp"}, _SCOPES | {"ruby"})),
    **dict.fromkeys(["option", "optgroup"], ({"option"}, _SCOPES | {"select"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPES | BLOCKS)),
    "a": ({"a"}, _SCOPES | BLOCKS),
    "button": ({"button"}, _SCOPES),
    "table": ({"table"}, _SCOPES),
}

# Matches a tag, comment or declaration. Unterminated markup consumes the rest of the input, to avoid rescanning.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Element(NamedTuple):
    tag: str
    attributes: Mapping[str, str]
    children: list[Element | str]


def run_visits(visit: Visit) -> None:
    """Run nested visits depth-first, using an explicit stack to avoid the recursion limit."""
    stack = [visit]
    while stack:
        if (child_visit := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_visit)


def build_tree(html: str) -> Element:
    """Return an ``html`` element whose ``body`` holds the whole page. In the source, those tags only add attributes."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    top_level_attributes = {"html": {}, "head": {}, "body": {}}
    body = Element("body", top_level_attributes["body"], [])
    tree, position = _OpenElements(body), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            tree.add(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in top_level_attributes:
            top_level_attributes[tag].update(
                _parse_attributes(attributes) | top_level_attributes[tag]
            )
        elif tag and is_end_tag:
            tree.end(tag)
        elif tag:
            element = tree.start(tag, attributes)
            if tag in _RAW_TEXT_END and element is tree.current:
                text = html[
                    position : (
                        position := _RAW_TEXT_END[tag].search(html, position).start()
                    )
                ]
                tree.add(text if tag == "xmp" else _decode_entities(text))
    tree.add(_decode_entities(html[position:]))
    return Element("html", top_level_attributes["html"], [body])


class _OpenElements:
    """The stack of open elements, with depths indexed by tag so that lookups do not scan the stack."""

    def __init__(self, body: Element) -> None:
        # An element that is closed while its descendants remain open leaves a `None` tombstone.
        self._stack: list[Element | None] = [body]
        self._depths: dict[str, list[int]] = {}
        self.current = body

    def add(self, child: Element | str) -> None:
        self.current.children.append(child)

    def start(self, tag: str, attribute_text: str = "") -> Element | None:
        if tag in _TABLE_PARTS:
            parent_tags = [
                "table",
                *(ROW_GROUPS if tag in ("tr", *CELLS) else ()),
                *(["tr"] if tag in CELLS else ()),
            ]
            if not (parent_depth := self._find(parent_tags, ["template"])):
                return None
            self._close_from(parent_depth + 1)
            if tag in CELLS and self.current.tag != "tr":
                self.start("tr")
            elif tag == "tr" and self.current.tag == "table":
                self.start("tbody")
        if tag in BLOCKS:
            self._close(["p"], _SCOPES)
        if tag in _IMPLIED_END_TAG_RULES:
            self._close(*_IMPLIED_END_TAG_RULES[tag])
        self.add(element := Element(tag, _parse_attributes(attribute_text), []))
        if not (
            tag in _VOID_TAGS
            or (attribute_text.endswith("/") and self._find(["svg", "math"], ()))
        ):
            self._depths.setdefault(tag, []).append(len(self._stack))
            self._stack.append(element)
            self.current = element
        return element

    def end(self, tag: str) -> None:
        if tag == self.current.tag:
            self._close_from(len(self._stack) - 1)
        elif tag == "br":
            self.start(tag)
        elif tag == "p" and not self._find(["p"], _SCOPES):
            self.add(Element("p", {}, []))
        elif tag in _TABLE_PARTS or tag in ("table", "template"):
            self._close([tag], ["table", "template"] if tag != "template" else ())
        elif tag in BLOCKS or tag in _SCOPES:
            self._close(
                HEADINGS if tag in HEADINGS else [tag],
                _IMPLIED_END_TAG_RULES["li"][1] if tag == "li" else _SCOPES,
            )
        elif (
            not self._close([tag], _SCOPES | BLOCKS)
            and tag in _FORMATTING_TAGS
            and self._find([tag], _SCOPES)
        ):
            # Closing a formatting element does not close a block that was opened inside it.
            self._stack[self._depths[tag].pop()] = None

    def _find(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> int:
        """Return the depth of the innermost of ``tags``, or 0 if none is open or one of ``boundary_tags`` is deeper."""
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(boundary_tags) else 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            self._close_from(depth)
        return depth > 0

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1] is None:
            if element := self._stack.pop():
                self._depths[element.tag].pop()
        self.current = self._stack[-1]


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _decode_entities(text: str) -> str:
    # Replace oversized character references first: Python rejects integer strings with thousands of digits.
    return (
        unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )
