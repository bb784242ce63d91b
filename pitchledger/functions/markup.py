"""Find elements in HTML that is not well-formed XML, which Spark's ``xpath`` functions reject.

An end tag closes the nearest open element with the same name and everything opened since; unmatched ones are ignored.
Unclosed elements extend to the end of the page. Comments, scripts and styles contribute no text or elements.
The regexes are valid in both Python and Java, and use possessive quantifiers to avoid backtracking.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape

# HTML void elements, which never have an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_NAME = r"[a-zA-Z][^\s/>]*+"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"[^>=/]*+(?:(?:=\s*+{_VALUE}|/(?!>))[^>=/]*+)*+"
_RAW_TEXT = "|".join(
    rf"(?i:{tag}(?=[\s/>]){_ATTRIBUTES}>(?:[^<]++|<(?!/{tag}[\s/>]))*+)"
    for tag in ("script", "style")
)
_HIDDEN = rf"!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(?=[sS])(?:{_RAW_TEXT})"
_TOKEN = re.compile(
    rf"<(?:{_HIDDEN}|(/?{_NAME})({_ATTRIBUTES})(/?>|\Z))", re.ASCII | re.DOTALL
)
_ATTRIBUTE = re.compile(rf"([^\s/>=]++)(?:\s*+=\s*+({_VALUE}))?", re.ASCII)


def class_pattern(css_class: str) -> str:
    """Build an ``rlike`` regex for pages containing an element with this class. Scanning stops at the first match."""
    escaped = re.escape(css_class)
    class_prefix = r"[\s/]*+(?i:class)\s*+=\s*+"
    other_attribute = rf"(?!{class_prefix})[\s/]*+[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+"
    class_value = rf"""(?:"(?:[^"]*\s)?{escaped}[\s"]|'(?:[^']*\s)?{escaped}[\s']|{escaped}[\s>])"""
    target_tag = rf"{_NAME}(?=(?:{other_attribute})*+{class_prefix}{class_value}){_ATTRIBUTES}/?>"
    return (
        rf"(?s)\A(?:[^<]++|<(?!{target_tag})(?:{_HIDDEN}|/?{_NAME}{_ATTRIBUTES})?+)*+<"
    )


def _get_attribute(attributes: str, name: str) -> str | None:
    # Fast path: the attribute is usually first and double-quoted, so no regex is needed.
    parts = attributes.split('"', 2)
    if len(parts) == 3 and parts[0] == f" {name}=":
        return unescape(parts[1])
    for key, value in _ATTRIBUTE.findall(attributes):
        if key.lower() == name:
            return unescape(value[1:-1] if value.startswith(("'", '"')) else value)
    return None


class _ElementIndex:
    """Index of the start and end tag positions of each element. ``texts[n]`` is the text before tag ``n``.

    Takes a quarter of the time of ``html.parser`` because attributes and entities are parsed lazily.
    """

    def __init__(self, html: str):
        parts = _TOKEN.split(html)
        self.texts = parts[0::4]
        names = parts[1::4]
        self.attributes = parts[2::4]
        terminators = parts[3::4]
        self.starts = starts = defaultdict(list)
        self.ends = ends = [len(names)] * len(self.texts)
        self.parents = parents = [-1] * len(self.texts)
        self._of_classes, self._unclosed = {}, {}
        if terminators and not terminators[-1]:
            # Drop a tag truncated by the end of the page.
            names.pop()
        current = -1
        expected_end_tag = ""
        end_tags = [""] * len(self.texts)
        for pos, name in enumerate(names):
            if name == expected_end_tag:
                ends[current] = pos
                current = parents[current]
                expected_end_tag = end_tags[current]
            elif name is None:
                # Skip comments, scripts and styles.
                continue
            elif name[0] != "/":
                tag = name.lower()
                starts[tag].append(pos)
                parents[pos] = current
                if tag in VOID_TAGS or terminators[pos] != ">":
                    ends[pos] = pos
                else:
                    current = pos
                    expected_end_tag = end_tags[pos] = "/" + name
            elif (open_pos := self._nearest_open(name[1:].lower(), pos)) is not None:
                while current >= open_pos:
                    ends[current] = pos
                    current = parents[current]
                expected_end_tag = end_tags[current]

    def starts_with_classes(self, tag: str, classes: tuple[str, ...]) -> list[int]:
        """Return the start positions of the ``tag`` elements that have all ``classes``. Results are cached."""
        positions = self._of_classes.get((tag, classes))
        if positions is None:
            attributes = self.attributes
            required = set(classes)
            first_class = classes[0]
            candidates = [
                pos for pos in self.starts[tag] if first_class in attributes[pos]
            ]
            matching = {
                text
                for text in {attributes[pos] for pos in candidates}
                if all(map(text.__contains__, classes))
                and required.issubset((_get_attribute(text, "class") or "").split())
            }
            positions = self._of_classes[tag, classes] = [
                pos for pos in candidates if attributes[pos] in matching
            ]
        return positions

    def _nearest_open(self, tag: str, pos: int) -> int | None:
        """Return the start of the innermost ``tag`` element open at ``pos``. Closed elements are never rescanned."""
        starts = self.starts[tag]
        unclosed, num_seen = self._unclosed.get(tag, ([], 0))
        unclosed += starts[num_seen:]
        self._unclosed[tag] = unclosed, len(starts)
        while unclosed and self.ends[unclosed[-1]] < pos:
            unclosed.pop()
        return unclosed[-1] if unclosed else None


class Element:
    """An HTML element. Searches cover all of its descendants in document order."""

    __slots__ = ("_outline", "position")

    def __init__(self, index: _ElementIndex, position: int):
        self._outline = index
        self.position = position

    def find_all(self, tag: str, *classes: str) -> list[Element]:
        index, position = self._outline, self.position
        starts = (
            index.starts_with_classes(tag, classes) if classes else index.starts[tag]
        )
        descendants = starts[
            bisect_left(starts, position + 1) : bisect_left(
                starts, index.ends[position]
            )
        ]
        return [Element(index, pos) for pos in descendants]

    def find(self, tag: str, *classes: str) -> Element | None:
        index, position = self._outline, self.position
        starts = (
            index.starts_with_classes(tag, classes) if classes else index.starts[tag]
        )
        first = bisect_left(starts, position + 1)
        is_descendant = first < len(starts) and starts[first] < index.ends[position]
        return Element(index, starts[first]) if is_descendant else None

    def attribute(self, name: str) -> str | None:
        return _get_attribute(self._outline.attributes[self.position], name)

    @property
    def parent_position(self) -> int:
        return self._outline.parents[self.position]

    @property
    def pieces(self) -> list[str]:
        """The non-empty text nodes, each with entities decoded and whitespace trimmed."""
        index, position = self._outline, self.position
        text_nodes = index.texts[position + 1 : index.ends[position] + 1]
        return [
            text
            for node in text_nodes
            if node and (text := (unescape(node) if "&" in node else node).strip())
        ]

    @property
    def text(self) -> str:
        """The full text content, with only leading and trailing whitespace trimmed."""
        index, position = self._outline, self.position
        text_nodes = index.texts[position + 1 : index.ends[position] + 1]
        text = "".join(text_nodes)
        return (
            "".join(map(unescape, filter(None, text_nodes))) if "&" in text else text
        ).strip()

    @property
    def packed_text(self) -> str:
        return "".join(self.pieces)

    @property
    def spaced_text(self) -> str:
        return " ".join(self.pieces)


def parse(html: str) -> Element:
    """Parse a page and return a root element that contains all of its elements."""
    return Element(_ElementIndex(html), -1)


def pair_with_next_sibling(
    elements: list[Element], candidates: list[Element]
) -> list[tuple[Element, Element | None]]:
    """Pair each of ``elements`` with its nearest following sibling in ``candidates``, if any."""
    candidates_by_parent = defaultdict(list)
    for element in candidates:
        candidates_by_parent[element.parent_position].append(element)
    pairs = []
    for element in elements:
        siblings = candidates_by_parent[element.parent_position]
        next_idx = bisect_left(
            siblings, element.position + 1, key=lambda sibling: sibling.position
        )
        pairs.append(
            (element, siblings[next_idx] if next_idx < len(siblings) else None)
        )
    return pairs
