"""Random well-formed HTML and a recursive reference text renderer. A node is a word or ``(tag, class, children)``."""

CHILD_TAGS = {
    "ul": ["li"],
    "ol": ["li"],
    "table": ["tr"],
    "tr": ["td", "th"],
    "p": [None],
}
FLOW_TAGS = [None, None, "div", "p", "ul", "ol", "table"]


def random_block(rng, tag, depth):
    if tag is None:
        return "w" * rng.randint(1, 6)
    allowed_tags = CHILD_TAGS.get(tag, FLOW_TAGS if depth > 0 else [None])
    children = [
        random_block(rng, rng.choice(allowed_tags), depth - 1)
        for _ in range(rng.randint(1, 3))
    ]
    return tag, rng.choice("abcd"), children


def random_selector(rng):
    compounds = rng.choices(
        [".a", ".b", "div.c", "p", "li", "ul", "td"], k=rng.randint(2, 3)
    )
    return [
        part
        for compound in compounds
        for part in (rng.choice(["", "", ">", "+", "~"]), compound)
    ][1:]


def render_html(node, rng):
    if isinstance(node, str):
        return f" {node} "
    tag, class_name, children = node
    end_tag = (
        "" if tag in ("li", "td", "th", "tr") and rng.random() < 0.5 else f"</{tag}>"
    )
    return f"<{tag} class={class_name}>{''.join(render_html(child, rng) for child in children)}{end_tag}"


def matches(selector, path):
    """Match a CSS selector. ``path`` has one sibling list per level, ending with that ancestor or the element itself."""
    if not path or not path[-1]:
        return False
    (tag, _, class_name), element = selector[-1].partition("."), path[-1][-1]
    if tag not in ("", element[0]) or class_name not in ("", element[1]):
        return False
    ancestors = [path[:-levels] for levels in range(1, len(path))]
    preceding_siblings = [
        [*path[:-1], path[-1][:-offset]] for offset in range(1, len(path[-1]))
    ]
    candidates = {
        "": ancestors,
        ">": ancestors[:1],
        "~": preceding_siblings,
        "+": preceding_siblings[:1],
    }
    return len(selector) == 1 or any(
        matches(selector[:-2], candidate) for candidate in candidates[selector[-2]]
    )


def remove_hidden_nodes(path, selectors):
    tag, class_name, children = path[-1][-1]
    path, siblings, visible_children = (
        [*path, *[[("tbody", "", [])]] * (tag == "table")],
        [],
        [],
    )
    for child in children:
        if isinstance(child, str):
            visible_children.append(child)
            continue
        siblings = [*siblings, child]
        if not any(matches(selector, [*path, siblings]) for selector in selectors):
            visible_children.append(remove_hidden_nodes([*path, siblings], selectors))
    return tag, class_name, visible_children


def render_lines(node, in_list=False):
    """Render a node as lines, collapsing consecutive blank margin lines and trimming leading and trailing ones."""
    lines = render_with_margins(node, in_list)
    return [
        line
        for i, line in enumerate(lines)
        if line or (i and lines[i - 1] and any(lines[i:]))
    ]


def render_with_margins(node, in_list):
    tag, _, children = node
    if tag == "table":
        return ["", *render_table_lines(children, in_list), ""]
    lines, after_word = [], False
    for number, child in enumerate(children, 1):
        if isinstance(child, str):
            lines += [f"{lines.pop()} {child}" if after_word else child]
        else:
            marker = {"ul": "- ", "ol": f"{number}. "}.get(tag, "")
            for line in render_with_margins(child, in_list or bool(marker)):
                lines.append(line and marker + line)
                marker = " " * len(marker) if line else marker
        after_word = isinstance(child, str)
    return (
        ["", *lines, ""]
        if tag == "p" or (tag in ("ul", "ol") and not in_list)
        else lines
    )


def render_table_lines(rows, in_list):
    def has_visible_table(node):
        return not isinstance(node, str) and any(
            render_lines(node)
            if node[0] == "table"
            else map(has_visible_table, node[2])
        )

    cells, grid = [cell for row in rows for cell in row[2]], [
        [render_lines(c, in_list) for c in row[2]] for row in rows
    ]
    has_block_content = any("" in cell for row in grid for cell in row) or any(
        map(has_visible_table, cells)
    )
    if (
        has_block_content
        and all(cell[0] == "td" for cell in cells)
        and sum(sum(map(bool, row)) > 1 for row in grid) < 2
    ):
        return [
            TableLine(line)
            for line in render_lines(
                ("div", "", [("p", "", [cell]) for cell in cells]), in_list
            )
        ]
    grid = [[list(filter(None, cell)) for cell in row] + [[]] * 3 for row in grid]
    widths = [
        max((len(line) + 2 for row in grid for line in row[col_idx]), default=0)
        for col_idx in range(3)
    ]
    return [
        TableLine(
            "".join(
                "".join(cell[i : i + 1]).ljust(width)
                for cell, width in zip(row, widths)
            ).rstrip()
        )
        for row in grid
        for i in range(max(map(len, row)))
    ]


class TableLine(str):
    """A table line that is always truthy, so it is preserved even when empty."""

    def __bool__(self):
        return True

    def __radd__(self, prefix):
        return TableLine(f"{prefix}{self}".rstrip())
