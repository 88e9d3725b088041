"""Test listing page queries against a Python reference implementation run on the same pages."""

from collections import Counter
from itertools import zip_longest

from forecourt.operators.extract import with_page_texts
from forecourt.operators.selectors import with_matches
from forecourt.queries import pages, steps, streams
from forecourt.queries.inputs import load_pages
from forecourt.site import DETAIL_LAYOUT
from tests import brute_force as plain
from tests.helpers import assert_same_rows, read_table_rows

LABEL_TO_FIELD = dict(zip(plain.LABELS, plain.FIELD_NAMES))


def read_detail_pages(data_dir):
    return read_table_rows(data_dir, "detail_pages")


def iter_label_value_pairs(data_dir):
    for page in read_detail_pages(data_dir):
        pairs = list(zip(*plain.parts(page["html"])[2:]))
        for pos, (label, value) in enumerate(pairs):
            yield page["page_id"], pos, label, value, label not in dict(
                pairs[pos + 1 :]
            )


def test_extract_listings(result_of, data_dir):
    expected = [
        (page["page_id"], *plain.record(page)) for page in read_detail_pages(data_dir)
    ]
    assert_same_rows(result_of(pages.extract_listings), expected)
    assert_same_rows(result_of(steps.project_listing), [row[1:] for row in expected])
    assert_same_rows(
        result_of(steps.extract_title), [(row[0], row[-1], row[1]) for row in expected]
    )
    assert_same_rows(
        result_of(steps.extract_price), [(row[0], row[-1], row[2]) for row in expected]
    )
    expected_features = [
        (row[0], *row[3:-1]) for row in expected if set(row[3:-1]) != {None}
    ]
    assert_same_rows(result_of(steps.pivot_features), expected_features)


def test_layout_parser_matches_xpath_selectors(spark, data_dir):
    selectors = DETAIL_LAYOUT.selectors()
    pages_df = load_pages(spark, data_dir)
    xpath_matches = with_matches(pages_df, selectors).select("page_id", *selectors)
    assert_same_rows(
        with_page_texts(pages_df).select("page_id", *selectors), xpath_matches
    )


def test_pages_to_make_prices(result_of, data_dir):
    deduped_pages = plain.get_first_per_group(
        read_detail_pages(data_dir), lambda page: page["url"]
    ).values()
    expected = [
        (
            make,
            *plain.compute_price_stats(
                [plain.parse_number(plain.parts(page["html"])[1]) for page in group]
            ),
        )
        for make, group in plain.group_rows(
            deduped_pages, lambda page: plain.record(page)[2]
        ).items()
    ]
    assert_same_rows(result_of(pages.pages_to_make_prices), expected)


def test_incremental_scrape(result_of, data_dir):
    seen_urls = {row["url"] for row in read_table_rows(data_dir, "seen_urls")}
    expected = []
    for page in sorted(read_detail_pages(data_dir), key=lambda page: page["run_id"]):
        if page["url"] not in seen_urls:
            seen_urls.add(page["url"])
            expected.append((page["run_id"], page["page_id"], *plain.record(page)))
    assert_same_rows(result_of(pages.incremental_scrape), expected)


def test_multi_site_listings(result_of, data_dir):
    profiles = sorted(
        (list(row.values()) for row in read_table_rows(data_dir, "site_profiles")),
        key=lambda row: -len(row[0]),
    )
    expected = []
    for page in read_detail_pages(data_dir):
        for site, *layout in [
            row
            for row in profiles
            if f".{plain.parse_host(page['url'])}".endswith(f".{row[0]}")
        ][:1]:
            expected.append(
                (page["page_id"], site, *plain.record(page, layout[:6], layout[6:]))
            )
    assert_same_rows(result_of(pages.multi_site_listings), expected)


def test_select_nodes(result_of, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        root = plain.tree(page["html"])
        matches = {
            "heading": plain.extract_text_nodes(root.iter("h1")),
            "nav_link": [a.get("href") for a in root.findall(".//nav//a[@href]")],
            "second_nav": [
                a.get("href") for a in root.findall(".//nav//li[2]/a[@href]")
            ],
            "advert": plain.extract_text_nodes(plain.find_by_class(root, "div", "ad")),
        }
        expected += [
            (page["page_id"], name, *match)
            for name, texts in matches.items()
            for match in enumerate(texts)
        ]
    assert_same_rows(result_of(pages.select_nodes), expected)


def test_feature_pairs(result_of, data_dir):
    pairs = list(iter_label_value_pairs(data_dir))
    expected = [
        (*pair[:4], LABEL_TO_FIELD.get(pair[2]), pair[4] and pair[2] in LABEL_TO_FIELD)
        for pair in pairs
    ]
    assert_same_rows(result_of(pages.feature_pairs), expected)
    assert_same_rows(result_of(steps.zip_features), pairs)
    mapped_features = [
        (page_id, pos, field, value)
        for page_id, pos, _, value, field, _ in expected
        if field
    ]
    assert_same_rows(result_of(steps.map_features), mapped_features)


def test_extract_features(result_of, data_dir):
    rows = result_of(steps.extract_features).collect()
    stripped = [
        (*row[:3], *(text and text.strip() for text in row[3:])) for row in rows
    ]
    expected = [
        (page["page_id"], page["url"], pos, *entry)
        for page in read_detail_pages(data_dir)
        for pos, entry in enumerate(zip_longest(*plain.parts(page["html"])[2:]))
    ]
    assert_same_rows(stripped, expected)


def extract_item_texts(item, css_class):
    """Return the stripped text nodes of an item's spans with the given class, excluding nested items."""
    nested = {
        span
        for inner in plain.find_by_class(item, "div", "DescDataItem")[1:]
        for span in inner.iter()
    }
    return [
        text.strip()
        for text in plain.extract_text_nodes(
            span
            for span in plain.find_by_class(item, "span", css_class)
            if span not in nested
        )
    ]


def values_by_item(page):
    values = {}
    for item in plain.find_by_class(plain.tree(page["html"]), "div", "DescDataItem"):
        for value in extract_item_texts(item, "DescDataVal")[:1]:
            values |= dict.fromkeys(extract_item_texts(item, "DescDataSubTit"), value)
    return values


def test_realigned_listings(result_of, data_dir):
    expected = [
        (
            page["page_id"],
            *plain.record(page)[:2],
            *map(values_by_item(page).get, plain.LABELS),
            page["url"],
        )
        for page in read_detail_pages(data_dir)
    ]
    assert_same_rows(result_of(pages.realigned_listings), expected)


def test_misaligned_features(result_of, data_dir):
    expected = []
    for page in read_detail_pages(data_dir):
        by_position, by_block = dict(
            zip(*plain.parts(page["html"])[2:])
        ), values_by_item(page)
        comparisons = [
            (
                page["page_id"],
                label,
                page["url"],
                by_position.get(label),
                by_block.get(label),
            )
            for label in plain.LABELS
        ]
        expected += [row for row in comparisons if row[3] != row[4]]
    assert_same_rows(result_of(pages.misaligned_features), expected)


def test_unknown_labels(result_of, data_dir):
    occurrences = [
        (label, page)
        for page in read_detail_pages(data_dir)
        for label in set(plain.parts(page["html"])[2]) - set(LABEL_TO_FIELD)
    ]
    pairs_by_label = plain.group_rows(
        iter_label_value_pairs(data_dir), lambda pair: pair[2]
    )
    expected = []
    for label, group in plain.group_rows(occurrences, lambda entry: entry[0]).items():
        value_counts = Counter(pair[3] for pair in pairs_by_label[label])
        top_value = min(
            value_counts, key=lambda value: (-value_counts[value], value), default=None
        )
        urls = {page["url"] for _, page in group}
        runs = {page["run_id"] for _, page in group}
        expected.append((label, len(group), len(urls), min(runs), top_value))
    assert_same_rows(result_of(pages.unknown_labels), expected)


def test_selector_health(result_of, data_dir):
    sorted_pages = sorted(read_detail_pages(data_dir), key=lambda page: page["run_id"])
    expected, prev_rate_by_host = [], {}
    for (run_id, host), group in plain.group_rows(
        sorted_pages, lambda page: (page["run_id"], plain.parse_host(page["url"]))
    ).items():
        parsed_pages = [plain.parts(page["html"]) for page in group]
        counts = [
            sum(bool(parts[index]) for parts in parsed_pages) for index in range(3)
        ]
        n_mismatched = sum(len(parts[2]) != len(parts[3]) for parts in parsed_pages)
        rate = counts[1] / len(group)
        expected.append(
            (
                run_id,
                host,
                len(group),
                *counts,
                n_mismatched,
                rate,
                prev_rate_by_host.get(host),
            )
        )
        prev_rate_by_host[host] = rate
    assert_same_rows(result_of(pages.selector_health), expected)


def test_stream_listings(result_of, data_dir):
    records = map(
        plain.record,
        plain.get_first_per_group(
            read_detail_pages(data_dir), lambda page: (page["run_id"], page["url"])
        ).values(),
    )
    expected = [
        (*record[:2], *(text or None for text in record[2:])) for record in records
    ]
    assert_same_rows(result_of(streams.stream_listings), expected)


def test_stream_capture_windows(result_of, data_dir):
    def get_window_key(page):
        return page["run_id"], page["fetched_at"].replace(
            minute=0, second=0, microsecond=0
        )

    expected = []
    for window_key, group in plain.group_rows(
        (page for page in read_detail_pages(data_dir) if page["fetched_at"]),
        get_window_key,
    ).items():
        n_untitled = sum(not plain.record(page)[0] for page in group)
        expected.append(
            (
                *window_key,
                len(group),
                len({page["url"] for page in group}),
                n_untitled,
                n_untitled * 10 > len(group),
            )
        )
    assert_same_rows(result_of(streams.stream_capture_windows), expected)


def test_site_file_scrape(result_of, data_dir):
    expected = []
    for page in plain.get_first_per_group(
        read_detail_pages(data_dir), lambda page: (page["run_id"], page["url"])
    ).values():
        root = plain.tree(page["html"])

        def find_by_partial_class(tag, css_class):
            return [
                element
                for element in root.iter(tag)
                if css_class in element.get("class", "")
            ]

        def find_spans_at(position):
            matched = {
                span
                for item in find_by_partial_class("div", "DescDataItem")
                for span in item.findall(f".//span[{position}]")
            }
            return [span for span in root.iter("span") if span in matched]

        headings = [
            child
            for div in find_by_partial_class("div", "usedCarTitleWrap")
            for child in div
            if child.tag in ("h1", "h2")
        ]
        title, price = (
            (*plain.extract_text_nodes(elements), "")[0].strip()
            for elements in (
                headings,
                find_by_partial_class("span", "usedUnitCarPrice"),
            )
        )
        values = (text.strip() for span in find_spans_at(2) for text in span.itertext())
        pairs = dict(
            zip(map(str.strip, plain.extract_text_nodes(find_spans_at(1))), values)
        )
        record = (
            title,
            price.split(" ")[0].replace(",", ""),
            *map(pairs.get, plain.LABELS),
            page["url"],
        )
        if any(record[:2]):
            expected.append(
                (page["page_id"], page["run_id"], *(value or None for value in record))
            )
    assert_same_rows(result_of(pages.site_file_scrape), expected)
