"""Test that malformed HTML is parsed as a browser would parse it. All test pages, valid or not, are synthetic."""

import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.functions.markup import TEXT, parse_pages
from forecourt.operators.extract import extract_listings
from forecourt.operators.selectors import select_nodes, with_matches
from forecourt.site import InvalidSelectorError, xpath_step
from tests.awkward_tables import detail_html
from tests.helpers import assert_same_rows, make_df

TAGS = "a b p li ul div h1 table tr td svg script title body o:p".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{name}>" for slash in ("", "/") for name in TAGS),
    *(
        "<a href='",
        '<a x="',
        "<!--",
        "-->",
        "<![CDATA[",
        "<?xml",
        "&#0;",
        "&#x1;",
        "&#xD800;",
        "&amp",
        "/>",
    ),
    *"<>&\"'=/ x\r\n\x00\x0b\x85\u2028🚗",
]


def render_outline(html):
    """Render the parsed body as a nested string, e.g. 'p(one)p(b(two))'."""
    (nodes,) = parse_pages([html])

    def render_children(parent):
        children = (node for node in nodes if node.parent is parent)
        return "".join(
            node.text if node.name == TEXT else f"{node.name}({render_children(node)})"
            for node in children
        )

    return "".join(render_children(node) for node in nodes if node.name == "body")


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, ""),
        ("<p>one<p>two<div>three", "p(one)p(two)div(three)"),
        (
            "<ul><li>a<ul><li>b</ul><li><span>c<li>d</ul>",
            "ul(li(aul(li(b)))li(span(c))li(d))",
        ),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dl(dt(a)dd(b)dt(c))"),
        ("<H1>a</h2>b", "h1(a)b"),
        ("<h1>a<h2>b", "h1(a)h2(b)"),
        ("<div><span>a</div>b", "div(span(a))b"),
        ("<span><div>a</span>b</div>c", "span(div(ab)c)"),
        ("<div>a</b></td></body>b</div>", "div(ab)"),
        ("a</p>b</br>c", "ap()bbr()c"),
        ("a</>b", "ab"),
        ("<p><b>a<p>b</b>c", "p(b(a))p(b(b)c)"),
        ("<b><i>a</b>b</i>c", "b(i(a))i(b)c"),
        ("<a>one<a>two", "a(one)a(two)"),
        (
            "<table><td>a<td><b>b<tr><th>c</table>d",
            "table(tbody(tr(td(a)td(b(b)))tr(th(c))))d",
        ),
        ("<td>a</td>", "a"),
        ("<a href=1><h1>x</a>y</h1>", "a()h1(a(x)y)"),
        ("<b>1<p>2</b>3</p>", "b(1)p(b(2)3)"),
        ("<a>1<i><span><div>2<p>3</a>4", "a(1i(span()))i(div(a(2)p(a(3)4)))"),
        ("<b><table><td></b>x", "b(table(tbody(tr(td(x)))))"),
        ("<div>a<table>x<tr> <td>1</td>y</table>", "div(axytable(tbody(tr( td(1)))))"),
        (
            "<table><!----><b>x<p>y</b>z<tr><td>1",
            "b(x)p(b(y)z)table(#comment()tbody(tr(td(1))))",
        ),
        ("<table><tr><table>x", "table(tbody(tr()))xtable()"),
        ("<span/>a<br/>b", "span(abr()b)"),
        ("<svg><path/><g/></svg>a", "svg(path()g())a"),
        ("a<script>'<p>' < 1 &amp;</SCRIPT >b", "ascript('<p>' < 1 &amp;)b"),
        ("a<script>never <b>closed", "ascript(never <b>closed)"),
        ("<textarea><b>&lt;</textarea>", "textarea(<b><)"),
        ("a<!-- <p> -- -->b<!-->c<!-- open", "a#comment()b#comment()c#comment()"),
        ("3 < 4 & 5 > 2", "3 < 4 & 5 > 2"),
        ("a<span title='b > c'>d<span class=\"cut", "aspan(d)"),
        ("\ufeff<!DOCTYPE html><title>t</title> a\r\nb\rc", "a\nb\nc"),
        (
            "&nbsp;&copy &#65;&#x42 &#8;&#150;&#0;&#99999999999;&nosuch;",
            "\xa0© AB \x08–\ufffd\ufffd&nosuch;",
        ),
    ],
)
def test_builds_expected_tree(html, expected):
    assert render_outline(html) == expected


def test_parses_attributes():
    (nodes,) = parse_pages(
        [
            """<A HREF=/a/?b=1&copy=2&amp;region&reg; class = 'x "y"' class=late hidden id="">"""
        ]
    )
    assert nodes[-1].attributes == {
        "href": "/a/?b=1&copy=2&region®",
        "class": 'x "y"',
        "hidden": "",
        "id": "",
    }


@settings(database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_arbitrary_input_parses_to_tree_in_document_order(html):
    (nodes,) = parse_pages([html])
    for candidate_parent, node in zip(nodes, nodes[1:]):
        while candidate_parent is not node.parent:
            candidate_parent = candidate_parent.parent
            assert candidate_parent is not None


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b><p>x",
        "<table><td>",
        "<a ",
        "<!--",
        "<script ",
        "</x",
        "&#1",
        "x</i>",
        "<",
    ],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.perf_counter()
    list(parse_pages([piece * 20_000, "&#" + "9" * 20_000]))
    assert time.perf_counter() - start_time < 10


@pytest.mark.parametrize(
    "pieces",
    [
        ("<b>", "<div>", "</b>"),
        ("<li>", "<div>", "<dd></dd>"),
        ("<p><object>", "<i>", "<hr>"),
    ],
)
def test_deeply_nested_pages_parse_in_linear_time(pieces):
    start_time = time.perf_counter()
    list(parse_pages(["".join(fragment * 20_000 for fragment in pieces)]))
    assert time.perf_counter() - start_time < 10


def test_extracts_deeply_nested_content(spark):
    advert = "<div class='ad'>shown<script>hidden</script></div>"
    html = "<div>" * 20_000 + advert + detail_html("Car", "5", [("Make", "A")])
    pages = make_df(spark, "page_id int, url string, html string", [(1, "/deep", html)])
    assert_same_rows(
        extract_listings(pages).select("title", "price", "make"), [("Car", "5", "A")]
    )
    matches = select_nodes(
        pages, {"heading": "//h1/text()", "advert": "//div[@class='ad']/text()"}
    )
    assert_same_rows(matches, [(1, "heading", 0, "Car"), (1, "advert", 0, "shown")])


def test_selects_reserved_xml_names_and_reports_attribute_overflow(spark):
    oversized_tag = f"<a {' '.join(f'a{n}' for n in range(11_000))} href=last>"
    pages = make_df(
        spark,
        "page_id int, html string",
        [(1, "<o:p xml:lang='a:b' xmlns=n @x=y>word"), (2, oversized_tag)],
    )
    selectors = {
        "text": "//o:p[@xml:lang='a:b']/child::text()",
        "space": "//@xmlns",
        "link": "//a/@href",
    }
    expected = [(1, "text", 0, "word"), (1, "space", 0, "n"), (2, "link", 0, "last")]
    assert_same_rows(select_nodes(pages, selectors), expected)
    counts = select_nodes(pages, {"all": "//@*"}).groupBy("page_id", "selector").count()
    assert_same_rows(
        counts, [(1, "all", 3), (2, "all", 10_000), (2, "markup_error", 1)]
    )


def test_xpath_matches_all_text_nodes_and_hrefs(spark):
    rng = Random(1)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(60))) for _ in range(2000)
    ]
    pages += [
        "".join(
            f"<a href='{'é🚗x&' * rng.randrange(3000)}'>{'x' * n}</a>"
            for n in range(40)
        )
    ]
    pages += [
        "<div>" * 2048 + "deep",
        f"<{'n' * 2000} {' '.join(f'a{n}' for n in range(11_000))}>wide",
    ]
    expected = [
        (
            index,
            [node.text for node in nodes if node.name == TEXT],
            [node.attributes["href"] for node in nodes if "href" in node.attributes],
            None,
        )
        for index, nodes in enumerate(parse_pages(pages))
    ]
    matches = with_matches(
        make_df(spark, "page_id int, html string", enumerate(pages)),
        {"texts": "//text()", "hrefs": "//@href"},
    )
    assert_same_rows(matches, expected)


@pytest.mark.parametrize("css_class", ["plain", "it's", "'both' \"kinds\""])
def test_xpath_step_handles_quotes_in_class_names(spark, css_class):
    html = f'<p class="{css_class.replace(chr(34), "&quot;")}">yes<p class="other">no'
    matches = select_nodes(
        make_df(spark, "page_id int, html string", [(1, html)]),
        {"it": f"//{xpath_step('p', css_class)}/text()"},
    )
    assert_same_rows(matches, [(1, "it", 0, "yes")])


@pytest.mark.parametrize(
    "selectors", [{"broken": "//div["}, {"number": "count(//p)"}, {"empty": ""}, {}]
)
def test_invalid_selectors_are_rejected_before_any_page_is_read(spark, selectors):
    with pytest.raises(InvalidSelectorError):
        select_nodes(
            spark.sql("SELECT 1 AS page_id, string(raise_error('was read')) AS html"),
            selectors,
        )
