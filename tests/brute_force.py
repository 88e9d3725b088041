"""Pure Python reference implementations of queries that SQL cannot express. They share no code with the library."""

import re
from collections import defaultdict
from functools import cache
from html.parser import HTMLParser
from statistics import mean, median
from xml.etree.ElementTree import Element, SubElement

from tests.helpers import read_table_rows

BASE_URL = "https://motors.example"
LABELS = (
    "Make",
    "Model",
    "Fuel",
    "Transmission",
    "Color",
    "Class",
    "Km",
    "Used since",
    "Body Style",
    "City",
)
FIELD_NAMES = (
    "make",
    "model",
    "fuel",
    "transmission",
    "color",
    "car_class",
    "km",
    "used_since",
    "body_style",
    "city",
)
CSV_HEADERS = "Title Price Make Model Fuel Transmission Color Class Km Used_since Body_style City Link".split()
CSS_CLASSES = (
    "usedCarTitleWrap",
    "usedUnitPriceNumb",
    "usedUnitCarPrice",
    "DescDataItem",
    "DescDataSubTit",
    "DescDataVal",
)


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Element("root")]

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "p") and self.stack[-1].tag == tag:
            self.stack.pop()
        element = SubElement(
            self.stack[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta", "link", "input"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.stack):
            while self.stack.pop().tag != tag:
                pass

    def handle_comment(self, data):
        SubElement(self.stack[-1], "comment")

    def handle_data(self, data):
        parent = self.stack[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        else:
            parent.text = (parent.text or "") + data


@cache
def tree(html):
    parser = _Parser()
    parser.feed(re.sub("\r\n?", "\n", html or ""))
    parser.close()
    return parser.stack[0]


def find_by_class(root, tag, css_class):
    return [element for element in root.iter(tag) if element.get("class") == css_class]


def extract_text_nodes(elements):
    return [
        text
        for element in elements
        for text in (element.text, *(child.tail for child in element))
        if text
    ]


def parts(html, classes=CSS_CLASSES):
    """Extract a listing page's title, price, labels and values, with surrounding whitespace stripped."""
    title_cls, box_cls, price_cls, item_cls, label_cls, value_cls = classes

    def get_texts(div_cls, span_cls):
        # Deduplicate spans that match more than once through nested divs.
        spans = dict.fromkeys(
            span
            for div in find_by_class(tree(html), "div", div_cls)
            for span in find_by_class(div, "span", span_cls)
        )
        return [text.strip() for text in extract_text_nodes(spans)]

    titles = extract_text_nodes(
        h1
        for div in find_by_class(tree(html), "div", title_cls)
        for h1 in div.findall("h1")
    )
    return (
        (*titles, "")[0].strip(),
        (*get_texts(box_cls, price_cls), "")[0],
        get_texts(item_cls, label_cls),
        get_texts(item_cls, value_cls),
    )


def record(page, classes=CSS_CLASSES, known=LABELS):
    title, price, labels, values = parts(page["html"], classes)
    return (
        title,
        price.split(" ")[0].replace(",", ""),
        *map(dict(zip(labels, values)).get, known),
        page["url"],
    )


def extract_listing_hrefs(page):
    headers = find_by_class(tree(page["html"]), "div", "newCarListUnit_header")
    return [
        a.get("href") for header in headers for a in header.findall("span/a[@href]")
    ]


def extract_next_href(page):
    for pager in find_by_class(
        tree(page["html"]), "div", "pagination pagination-right"
    ):
        for items in (parent.findall("li") for parent in pager.iter()):
            for item, next_item in zip(items, items[1:]):
                if item.get("class") == "active" and next_item.findall("a[@href]"):
                    return next_item.find("a[@href]").get("href")
    return None


def parse_number(text, bits=63):
    digits = (text or "").strip().split(" ")[0].replace(",", "")
    return (
        int(digits)
        if digits.isascii() and digits.isdigit() and int(digits) < 2**bits
        else None
    )


def parse_host(url):
    scheme, separator, rest = url.partition("://")
    host = re.split("[/?#]", rest)[0].rpartition("@")[2].partition(":")[0].lower()
    return host if separator and scheme.isalpha() and host else None


def on_site(url):
    return f".{parse_host(url)}".endswith(".motors.example")


def key(url):
    path, separator, query = url.partition("#")[0].partition("?")
    return path + separator + "&".join(sorted(query.split("&")))


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def get_first_per_group(rows, key_func):
    return {
        group_key: group[0] for group_key, group in group_rows(rows, key_func).items()
    }


def request_of(page):
    return page["run_id"], key(page["url"])


def compute_price_stats(prices):
    non_null = [price for price in prices if price is not None]
    stats = (
        (min(non_null), max(non_null), float(mean(non_null)), float(median(non_null)))
        if non_null
        else (None,) * 4
    )
    return len(prices), len(non_null), *stats


def listings(data_dir):
    rows = get_first_per_group(
        read_table_rows(data_dir, "listing_feed"), lambda row: row["link"]
    ).values()
    return [
        row
        | {
            "price_num": parse_number(row["price"]),
            "km_num": parse_number(row["km"]),
            "year_num": parse_number(row["used_since"], 31),
        }
        for row in rows
    ]


def simulate_pagination(data_dir):
    """Yield each run ID and start URL with its visited pages, requested URL keys and stop reason."""
    pages_by_request = get_first_per_group(
        read_table_rows(data_dir, "index_pages"), request_of
    )
    for run_id in {run_id for run_id, _ in pages_by_request}:
        for start_url in {
            row["url"] for row in read_table_rows(data_dir, "start_urls")
        }:
            visited = {}
            requested_keys = [key(start_url)]
            stop_reason = None
            while stop_reason is None:
                page = pages_by_request.get((run_id, requested_keys[-1]))
                if page is None or page["page_id"] in visited:
                    stop_reason = "cycle" if page else "not_stored"
                    continue
                visited[page["page_id"]] = page
                if (href := extract_next_href(page)) is None:
                    stop_reason = "no_next"
                elif "page" not in href:
                    stop_reason = "not_a_page"
                elif not on_site(BASE_URL + href):
                    stop_reason = "off_site"
                else:
                    requested_keys.append(key(BASE_URL + href))
            yield run_id, start_url, list(visited.values()), requested_keys, stop_reason


def get_detail_requests(data_dir):
    visited = (
        page for _, _, pages, _, _ in simulate_pagination(data_dir) for page in pages
    )
    return {
        (page["run_id"], key(BASE_URL + href))
        for page in visited
        for href in extract_listing_hrefs(page)
        if on_site(BASE_URL + href)
    }


def get_crawled_records(data_dir):
    """Return the run ID and record of every detail page the crawl reaches, ordered by run."""
    pages_by_request = get_first_per_group(
        read_table_rows(data_dir, "detail_pages"), request_of
    )
    return [
        (request[0], *record(pages_by_request[request]))
        for request in sorted(get_detail_requests(data_dir) & set(pages_by_request))
    ]


def parse_csv_rows(text):
    """Yield the cells of each non-blank row, or None for a row with an unclosed quote."""
    cells, state = [""], "row"
    for token in re.findall("\r\n|.", (text or "").removeprefix("\ufeff"), re.DOTALL):
        if state == "quoted":
            state = "closed" if token == '"' else state
            cells[-1] += "" if token == '"' else token
        elif token == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            cells, state = [*cells, ""], "cell"
        elif token in ("\n", "\r\n"):
            if state != "row":
                yield cells
            cells, state = [""], "row"
        else:
            cells[-1], state = cells[-1] + token, "plain"
    if state != "row":
        yield None if state == "quoted" else cells


def parse_export_records(text):
    """Yield the position and record of each data row. The record is None if the row is malformed."""
    header, *rows = [*parse_csv_rows(text)] or [[]]
    for position, cells in enumerate(rows, 1):
        if cells == header:
            continue
        row_dict = (
            dict(reversed([*zip(header, cells)]))
            if cells and len(cells) == len(header)
            else {}
        )
        values = (
            row_dict.get(name) or ("" if name in ("Title", "Price") else None)
            for name in CSV_HEADERS
        )
        yield position, tuple(values) if row_dict.get("Link") else None
