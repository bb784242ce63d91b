from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform

from pitchledger.functions import markup
from pitchledger.operators.pages import is_loaded
from tests.support.plain_pages import TreeBuilder

TAGS = ("td", "tr", "a", "img")
# Synthetic fragments that are concatenated into deliberately malformed HTML.
FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    '<TD CLASS="x data-header">',
    "</TD >",
    "<td\nclass = 'x'>",
    '<td class="xx" title="x > 1 class=x">',
    "<td class=x/>",
    "<td class=x />",
    '<a href="/a?b=1&amp;c=2">',
    "<a href>",
    "<!-- <td> -->",
    "<!DOCTYPE html>",
    "<script>'<td class=\"data-header\">'</script>",
    "<STYLE>td > a {}</STYLE>",
    *(" ", "\n", "text", "&nbsp;", "&oacute;", "&#x27;", "&lt;td&gt;", "é>"),
]
PAGES = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@settings(max_examples=500, deadline=None, database=None)
@given(PAGES)
def test_elements_match_stdlib_parser(html):
    page = markup.parse(html)
    tree = TreeBuilder(html).root
    for tag in TAGS:
        actual = [
            (e.text, e.spaced_text, e.attribute("href"), len(e.find_all("td", "x")))
            for e in page.find_all(tag)
        ]
        assert actual == [
            (n.text(), n.joined(" "), n.attributes.get("href"), len(n.all("td.x")))
            for n in tree.all(tag)
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(PAGES)
def test_siblings_match_stdlib_parser(html):
    page = markup.parse(html)
    tree = TreeBuilder(html).root
    cells, nodes = page.find_all("td"), tree.all("td")
    actual = [
        cell and cells.index(cell)
        for _, cell in markup.pair_with_next_sibling(page.find_all("img"), cells)
    ]
    assert actual == [
        (cell := image.next_sibling("td")) and nodes.index(cell)
        for image in tree.all("img")
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(PAGES, min_size=30, max_size=60))
def test_is_loaded_matches_stdlib_parser(spark, pages):
    (flags,) = spark.range(1).select(transform(lit(pages), is_loaded)).first()
    assert flags == [
        TreeBuilder(html).root.first(".data-header") is not None for html in pages
    ]


def test_parsing_stops_at_unterminated_tag_comment_or_script():
    for suffix in ('<td class="x', "<!-- <td>", "<script><td>"):
        assert [
            cell.text for cell in markup.parse(f"<td>1 < 2{suffix}").find_all("td")
        ] == ["1 < 2"]


def test_large_deeply_nested_pages_are_fully_parsed(spark):
    html = "<div>" * 100_000 + "</p>" * 100_000 + '<td class="data-header">last'
    assert markup.parse(html).find("td", "data-header").text == "last"
    assert spark.range(1).select(is_loaded(lit(html))).first()[0]


def test_find_instantiates_only_first_matching_element(monkeypatch):
    page = markup.parse("<td>plain</td>" + '<td class="x y">cell</td>' * 1000)
    calls = []
    element_cls = markup.Element
    monkeypatch.setattr(
        markup, "Element", lambda *args: calls.append(args) or element_cls(*args)
    )
    assert (
        page.find("td").text,
        page.find("td", "y", "x").text,
        page.find("td", "x", "z"),
    ) == ("plain", "cell", None)
    assert len(calls) == 2
