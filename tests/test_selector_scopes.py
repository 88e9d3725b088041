"""Tests that a selector scoped to the relevant subtrees of a page returns the same matches as on the full page."""

import pytest

from forecourt.functions.pages import to_xml
from forecourt.functions.xml_text import class_scope
from forecourt.operators.selectors import with_matches
from tests.helpers import make_df

SCOPED_XPATHS = [
    "//div[contains(@class,'item')]//span[1]/text()",
    "//div[contains(@class, 'item')]//span[last()]//text()",
    "//div[@class='item']/*[self::h1 or self::span]/text()",
    '//*[@class="item"]/a[@href!="../x"]/@href',
    "//div[@class='item']/span[.='b']/text()",
    "//*[contains(@class,'item')]/@class",
]
UNSCOPED_XPATHS = [
    "//div[@class='item'][2]/span/text()",
    "//div[@class='item']/../h1/text()",
    "//div[@class='item']/following-sibling::p/text()",
    "//div[@class='item']/span[ancestor::main]/text()",
    "//div[@class='item']/span[//h1]/text()",
    "//div[@class='item']/span[lang('en')]/text()",
    "//div[@class='item']/span/text() | //h1/text()",
    "//div[@class='item' or @id]/span/text()",
    "//div[contains(@class,'')]/span/text()",
    "//main//div[@class='item']/span/text()",
]
# Synthetic, intentionally malformed HTML.
PAGES = [
    "<h1>t</h1><div class=item><span>b</span><div class='x items'><span>a</span><span>c<b>d</div><span>e</div><span>b",
    '<p class=item><a href=\'/a\tb\n"\'>x<p><b><div class=item><h1>\t"1"\n&#13;\x01&lt;]]></b>2</h1><a href=../x>',
    "<html class=item><table><div class=item><span>in</span></div><tr><td class=item><span>cell",
    None,
]


@pytest.mark.parametrize("selector", UNSCOPED_XPATHS)
def test_class_scope_is_none_when_selector_may_need_full_page(selector):
    assert class_scope(selector) is None


def test_scoped_and_unscoped_selectors_return_same_matches(spark):
    full_page_xpaths = [f"({xpath})" for xpath in SCOPED_XPATHS]
    assert set(map(class_scope, SCOPED_XPATHS)) == {"item"} and set(
        map(class_scope, full_page_xpaths)
    ) == {None}
    selectors = {
        f"path{index}": xpath
        for index, xpath in enumerate(SCOPED_XPATHS + full_page_xpaths)
    }
    rows = (
        with_matches(make_df(spark, "html string", zip(PAGES)), selectors)
        .select(*selectors)
        .collect()
    )
    assert [row[: len(SCOPED_XPATHS)] for row in rows] == [
        row[len(SCOPED_XPATHS) :] for row in rows
    ]
    assert all(map(any, zip(*rows)))


def test_to_xml_excludes_out_of_scope_content(spark):
    pages_df = make_df(
        spark,
        "html string",
        [(PAGES[0],), ("<div class=menu><span>Home</span></div>" * 500 + PAGES[0],)],
    )
    original_row, padded_row = pages_df.select(to_xml("html", SCOPED_XPATHS)).collect()
    assert original_row == padded_row
