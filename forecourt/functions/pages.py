"""Arrow UDFs that extract columns from HTML pages.

These functions only extract raw text. Trimming, pairing, mapping and filtering are done with Spark
expressions in ``forecourt.operators``. The two layout readers return the same matches as the layout's XPath
selectors, but parse each page once, whereas Spark's ``xpath`` parses it once per selector.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import lru_cache
from itertools import batched, repeat

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.functions.markup import (
    HTML_WHITESPACE,
    TEXT,
    Node,
    Tag,
    build_tree,
    decode_text,
    find_enclosing_elements,
    make_page_parser,
    read_tag,
    split_page,
)
from forecourt.functions.xml_text import xml_name, make_xml_writer
from forecourt.site import IndexLayout, xpath_step

# CSS class fields of a detail layout, in the order ``detail_texts`` expects them.
DETAIL_CLASSES = (
    "title_class",
    "price_box_class",
    "price_class",
    "item_class",
    "label_class",
    "value_class",
)

_TEXTS, _NUMBERS = pa.list_(pa.string()), pa.list_(pa.int32())
# Number of page results held as Python objects at a time.
_PAGES_PER_CHUNK = 32
# Readers cache page fragments, so each is recreated after this many bytes of HTML to bound memory.
_BYTES_PER_READER = 32 << 20
# The template cache is cleared once its total tag count exceeds this limit.
_MAX_CACHED_TEMPLATE_TAGS = 200_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_page_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless the session already sets a limit.

    Spark's default allows up to 64 MB, and a worker uses several times its batch size in memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 << 20)


def detail_texts(html: Column | str, classes: Column) -> Column:
    """Extract a listing page's ``titles``, ``prices``, ``labels`` and ``values``, each in document order.

    ``classes`` is an array of the ``DETAIL_CLASSES`` values and may vary by row. ``label_blocks``
    and ``value_blocks`` hold the index of the item that contains each label and value.
    """
    text_fields = dict.fromkeys(("titles", "prices", "labels", "values"), _TEXTS)
    return_type = pa.struct(
        {**text_fields, "label_blocks": _NUMBERS, "value_blocks": _NUMBERS}
    )
    return _apply_page_udf(_make_detail_reader, return_type, html, classes)


def index_hrefs(html: Column | str, layout: IndexLayout) -> Column:
    """Extract an index page's ``listing_hrefs`` and ``next_hrefs``, each in document order."""
    return_type = pa.struct({"listing_hrefs": _TEXTS, "next_hrefs": _TEXTS})
    return _apply_tree_udf(
        lambda nodes: _find_index_hrefs(nodes, layout), return_type, html
    )


def index_offers(html: Column | str, layout: IndexLayout) -> Column:
    """Extract each listing's ``href`` and ``teaser`` (first paragraph text after its heading) from an index page."""
    return_type = pa.list_(pa.struct({"href": pa.string(), "teaser": pa.string()}))
    return _apply_tree_udf(lambda nodes: _find_offers(nodes, layout), return_type, html)


def texts_with_selectors(html: Column | str) -> Column:
    """Extract every visible ``text`` with an XPath ``selector`` built from its parent and grandparent elements."""
    return_type = pa.list_(pa.struct({"selector": pa.string(), "text": pa.string()}))
    return _apply_tree_udf(_locate_texts, return_type, html)


def to_xml(html: Column | str, selectors: Collection[str]) -> Column:
    """Convert the parts of a page that the selectors can reach to well-formed ``xml``, one document per class scope.

    Scopes come from ``get_class_scopes``. ``error`` is set if the page cannot be fully represented as XML.
    """
    xpaths = list(selectors)
    return_type = pa.struct({"xml": _TEXTS, "error": pa.string()})
    return _apply_page_udf(
        lambda: _make_tree_reader(make_xml_writer(xpaths)), return_type, html
    )


def _apply_tree_udf(
    extract: Callable[[list[Node]], object],
    return_type: pa.DataType,
    html: Column | str,
) -> Column:
    return _apply_page_udf(lambda: _make_tree_reader(extract), return_type, html)


def _make_tree_reader(
    extract: Callable[[list[Node]], object],
) -> Callable[[str | None], object]:
    parse = make_page_parser()
    return lambda page: extract(parse(page))


def _apply_page_udf(
    make_reader: Callable[[], Callable],
    return_type: pa.DataType,
    html: Column | str,
    *extra_cols: Column,
) -> Column:
    def read_html(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        reader, n_bytes = make_reader(), 0
        for columns in (
            batch if isinstance(batch, tuple) else (batch,) for batch in batches
        ):
            yield _read_batch(reader, return_type, columns)
            if (n_bytes := n_bytes + columns[0].nbytes) > _BYTES_PER_READER:
                reader, n_bytes = make_reader(), 0

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst from duplicating the call
    # into filters on its result, which would parse every page twice.
    udf = F.arrow_udf(read_html, from_arrow_type(return_type)).asNondeterministic()
    return udf(html, *extra_cols)


def _read_batch(
    reader: Callable, return_type: pa.DataType, columns: Sequence[pa.Array]
) -> pa.Array:
    """Apply ``reader`` to a batch in small chunks, as Python objects use several times the memory of Arrow data."""
    results = map(reader, *((value.as_py() for value in column) for column in columns))
    chunks = [
        pa.array(chunk, return_type) for chunk in batched(results, _PAGES_PER_CHUNK)
    ]
    return pa.chunked_array(chunks, return_type).combine_chunks()


def _make_detail_reader() -> Callable[[str | None, list[str]], tuple[list, ...]]:
    """Create a reader for templated listing pages that builds one tree per template instead of one per page.

    Two pages share a template if they have the same tags and classes, with text and whitespace at the same positions.
    """

    @lru_cache(maxsize=1024)
    def parse_template_tag(markup: str) -> Tag:
        tag = read_tag(markup)
        return Tag(
            *tag[:3],
            tuple(attribute for attribute in tag.attributes if attribute[0] == "class"),
        )

    decode, template_cache, n_cached_tags = lru_cache(maxsize=4096)(decode_text), {}, 0

    def locate_fields(
        tags: Sequence[Tag], *args: bytes | str
    ) -> tuple[tuple[list, ...], tuple[list, ...]]:
        nonlocal template_cache, n_cached_tags
        if (locations := template_cache.get((tags, args))) is None:
            if (n_cached_tags := n_cached_tags + len(tags)) > _MAX_CACHED_TEMPLATE_TAGS:
                template_cache, n_cached_tags = {}, len(tags)
            locations = template_cache[tags, args] = _locate_in_template(tags, *args)
        return locations

    def read_page(page: str | None, classes: list[str]) -> tuple[list, ...]:
        markups, texts = split_page(page)
        nonempty_mask = bytes(map(bool, texts))
        nonblank_mask = bytes(
            map(bool, map(str.lstrip, texts, repeat(HTML_WHITESPACE)))
        )
        fields, blocks = locate_fields(
            tuple(map(parse_template_tag, markups)),
            nonempty_mask,
            nonblank_mask,
            *classes,
        )
        return (
            *(
                [
                    "".join([decode(texts[index]) for index in indices])
                    for indices in field
                ]
                for field in fields
            ),
            *blocks,
        )

    return read_page


def _locate_in_template(
    tags: Sequence[Tag], nonempty_mask: bytes, nonblank_mask: bytes, *classes: str
) -> tuple[tuple[list, ...], tuple[list, ...]]:
    """Return the text indices of each title, price, label and value, and the item index of each label and value."""
    title_class, price_box_class, price_class, item_class, label_class, value_class = (
        classes
    )
    fields = titles, prices, labels, values = [], [], [], []
    blocks = label_blocks, value_blocks = [], []
    item_indices: dict[Node, int] = {}
    nodes = build_tree(
        tags,
        [
            "x" * is_nonblank or " " * is_nonempty
            for is_nonempty, is_nonblank in zip(nonempty_mask, nonblank_mask)
        ],
    )
    price_box_by_node = find_enclosing_elements(nodes, "div", price_box_class)
    item_by_node = find_enclosing_elements(nodes, "div", item_class)
    for node in nodes:
        if node.name != TEXT:
            continue
        element, text_indices = node.parent, node.parts
        if element.name == "h1" and element.parent.matches("div", title_class):
            titles.append(text_indices)
        if element.matches("span", price_class) and element in price_box_by_node:
            prices.append(text_indices)
        if element.matches("span", label_class) and (item := item_by_node.get(element)):
            labels.append(text_indices)
            label_blocks.append(item_indices.setdefault(item, len(item_indices)))
        if element.matches("span", value_class) and (item := item_by_node.get(element)):
            values.append(text_indices)
            value_blocks.append(item_indices.setdefault(item, len(item_indices)))
    return fields, blocks


def _find_listing_anchors(nodes: list[Node], layout: IndexLayout) -> list[Node]:
    anchors = (node for node in nodes if node.name == "a" and "href" in node.attributes)
    return [
        a
        for a in anchors
        if a.parent.name == "span"
        and a.parent.parent.matches("div", layout.listing_class)
    ]


def _find_index_hrefs(
    nodes: list[Node], layout: IndexLayout
) -> tuple[list[str], list[str]]:
    pager_by_node = find_enclosing_elements(nodes, "div", layout.pager_class)
    last_item_by_parent: dict[Node, Node] = {}
    next_items, next_hrefs = set(), []
    for node in pager_by_node:
        if node.name == "li":
            previous_item = last_item_by_parent.get(node.parent)
            if previous_item and previous_item.matches("li", layout.active_class):
                next_items.add(node)
            last_item_by_parent[node.parent] = node
        elif (
            node.name == "a" and "href" in node.attributes and node.parent in next_items
        ):
            next_hrefs.append(node.attributes["href"])
    return [
        anchor.attributes["href"] for anchor in _find_listing_anchors(nodes, layout)
    ], next_hrefs


def _find_offers(
    nodes: list[Node], layout: IndexLayout
) -> list[tuple[str, str | None]]:
    # In reverse order, the paragraph text last seen under a parent is the first one after the current child.
    next_text_by_parent: dict[Node, str] = {}
    teasers: dict[Node, str | None] = {}
    for node in reversed(nodes):
        if node.name == TEXT and node.parent.name == "p":
            next_text_by_parent[node.parent.parent] = node.text
        elif node.name == "div":
            teasers[node] = next_text_by_parent.get(node.parent)
    return [
        (anchor.attributes["href"], teasers[anchor.parent.parent])
        for anchor in _find_listing_anchors(nodes, layout)
    ]


def _locate_texts(nodes: list[Node]) -> list[tuple[str, str]]:
    def build_step(element: Node) -> str:
        return xpath_step(xml_name(element.name), element.attributes.get("class"))

    return [
        (
            f"//{build_step(node.parent.parent)}/{build_step(node.parent)}/text()",
            node.text,
        )
        for node in nodes
        if node.name == TEXT
        and node.parent.name not in ("script", "style")
        and not node.text.isspace()
    ]
