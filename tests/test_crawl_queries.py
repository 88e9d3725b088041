"""Test link and pagination queries against a sequential reference crawler."""

from collections import Counter
from datetime import timedelta

from forecourt.queries import crawl, steps, streams
from tests import brute_force as plain
from tests.helpers import assert_same_rows, read_table_rows


def get_listing_links(data_dir):
    """Yield the request (run ID, URL key) and source index page for each listing link."""
    for page in read_table_rows(data_dir, "index_pages"):
        for href in plain.extract_listing_hrefs(page):
            yield (page["run_id"], plain.key(plain.BASE_URL + href)), page


def test_crawl_to_feed(result_of, data_dir):
    expected = plain.get_crawled_records(data_dir)
    assert_same_rows(result_of(crawl.crawl_to_feed), expected)
    assert_same_rows(result_of(steps.listings_from_snapshot), expected)


def test_extract_listing_links(result_of, data_dir):
    expected = [
        (page["page_id"], pos, page["url"], plain.BASE_URL + href)
        for page in read_table_rows(data_dir, "index_pages")
        for pos, href in enumerate(plain.extract_listing_hrefs(page))
    ]
    assert_same_rows(result_of(crawl.extract_listing_links), expected)
    assert_same_rows(
        result_of(steps.absolute_url),
        {(row[3].removeprefix(plain.BASE_URL), row[3]) for row in expected},
    )


def test_next_page_edges(result_of, data_dir):
    next_href_rows = [
        (page["page_id"], page["url"], plain.extract_next_href(page))
        for page in read_table_rows(data_dir, "index_pages")
    ]
    expected = [
        (*row, plain.BASE_URL + row[2] if "page" in (row[2] or "") else None)
        for row in next_href_rows
    ]
    assert_same_rows(result_of(crawl.next_page_edges), expected)
    assert_same_rows(result_of(steps.extract_next_page), next_href_rows)
    assert_same_rows(
        result_of(steps.filter_next_page),
        [(*row[:2], row[3]) for row in expected if row[3]],
    )


def test_pagination_closure(result_of, data_dir):
    visits = sorted(
        (page["page_id"], run_id, page["url"], n_hops)
        for run_id, _, pages, _, _ in plain.simulate_pagination(data_dir)
        for n_hops, page in enumerate(pages)
    )
    assert_same_rows(
        result_of(crawl.pagination_closure),
        plain.get_first_per_group(visits, lambda visit: visit[0]).values(),
    )


def test_pagination_chain_ends(result_of, data_dir):
    expected = [
        (run_id, start_url, len(pages), pages[-1]["page_id"] if pages else None, reason)
        for run_id, start_url, pages, _, reason in plain.simulate_pagination(data_dir)
    ]
    assert_same_rows(result_of(crawl.pagination_chain_ends), expected)


def test_route_requests(result_of, data_dir):
    requests_by_kind = {
        "index": {
            (run_id, key)
            for run_id, _, _, keys, _ in plain.simulate_pagination(data_dir)
            for key in keys
        },
        "detail": plain.get_detail_requests(data_dir),
    }
    expected = []
    for kind, requests in requests_by_kind.items():
        page_by_request = plain.get_first_per_group(
            read_table_rows(data_dir, f"{kind}_pages"), plain.request_of
        )
        expected += [
            (*request, kind, page_by_request.get(request, {}).get("page_id"))
            for request in requests
        ]
    assert_same_rows(result_of(crawl.route_requests), expected)


def test_route_pages(result_of, data_dir):
    seeds = read_table_rows(data_dir, "start_urls")
    expected = set()
    for (run_id, _), page in plain.get_first_per_group(
        read_table_rows(data_dir, "index_pages"), plain.request_of
    ).items():
        links = [
            (plain.BASE_URL + href, "detail")
            for href in plain.extract_listing_hrefs(page)
        ]
        if "page" in (plain.extract_next_href(page) or ""):
            links.append((plain.BASE_URL + plain.extract_next_href(page), "index"))
        expected |= {
            (run_id, plain.key(url), kind) for url, kind in links if plain.on_site(url)
        }
        expected |= {(run_id, plain.key(seed["url"]), "index") for seed in seeds}
    assert_same_rows(result_of(steps.route_pages), expected)


def test_link_coverage(result_of, data_dir):
    n_links = Counter(request for request, _ in get_listing_links(data_dir))
    captures = plain.group_rows(
        read_table_rows(data_dir, "detail_pages"), plain.request_of
    )
    expected = []
    for request in {*n_links, *captures}:
        page_ids = [page["page_id"] for page in captures[request]]
        outcome = (
            "dead" if not page_ids else "followed" if n_links[request] else "unlinked"
        )
        expected.append(
            (
                *request,
                n_links[request],
                len(page_ids),
                min(page_ids, default=None),
                outcome,
            )
        )
    assert_same_rows(result_of(crawl.link_coverage), expected)


def test_follow_links(result_of, data_dir):
    page_by_request = plain.get_first_per_group(
        read_table_rows(data_dir, "detail_pages"), plain.request_of
    )
    linked_requests = {
        request
        for request, _ in get_listing_links(data_dir)
        if plain.on_site(request[1])
    }
    expected = [
        (page["page_id"], page["run_id"], page["url"])
        for request, page in page_by_request.items()
        if request in linked_requests
    ]
    assert_same_rows(result_of(steps.follow_links), expected)


def test_stream_link_arrivals(result_of, data_dir):
    timestamped_pages = [
        page for page in read_table_rows(data_dir, "detail_pages") if page["fetched_at"]
    ]
    captures = plain.group_rows(timestamped_pages, plain.request_of)
    expected = []
    link_events = sorted(
        (request, page["fetched_at"])
        for request, page in get_listing_links(data_dir)
        if page["fetched_at"]
    )
    for request, found_at in plain.get_first_per_group(
        link_events, lambda event: event[0]
    ).values():
        fetch_times = [page["fetched_at"] for page in captures[request]]
        times_in_window = [
            time
            for time in fetch_times
            if found_at <= time <= found_at + timedelta(hours=1)
        ]
        expected.append((*request, found_at, min(times_in_window, default=None)))
    assert_same_rows(result_of(streams.stream_link_arrivals), expected)


def test_refetch_plan(result_of, data_dir):
    teaser_prices = {}
    for page in read_table_rows(data_dir, "index_pages"):
        root = plain.tree(page["html"])
        following_siblings = {
            child: parent[pos + 1 :]
            for parent in root.iter()
            for pos, child in enumerate(parent)
        }
        for header in plain.find_by_class(root, "div", "newCarListUnit_header"):
            teaser = (
                *plain.extract_text_nodes(
                    sibling
                    for sibling in following_siblings[header]
                    if sibling.tag == "p"
                ),
                "",
            )[0]
            price = (
                plain.parse_number(teaser.rpartition("·")[2]) if "·" in teaser else None
            )
            for url in filter(
                plain.on_site,
                (
                    plain.BASE_URL + a.get("href")
                    for a in header.findall("span/a[@href]")
                ),
            ):
                if (
                    teaser_prices.get(request := (page["run_id"], plain.key(url)))
                    is None
                ):
                    teaser_prices[request] = price
    feed_by_key = plain.group_rows(
        read_table_rows(data_dir, "listing_feed"), lambda row: plain.key(row["link"])
    )
    expected = []
    for (run_id, key), price in teaser_prices.items():
        previous_rows = sorted(
            (row for row in feed_by_key[key] if row["run_id"] < run_id),
            key=lambda row: row["run_id"],
        )
        previous_price = (
            plain.parse_number(previous_rows[-1]["price"]) if previous_rows else None
        )
        status = (
            "unsure"
            if None in (price, previous_price)
            else "unchanged" if price == previous_price else "repriced"
        )
        expected.append(
            (run_id, key, price, previous_price, status if previous_rows else "new")
        )
    assert_same_rows(result_of(crawl.refetch_plan), expected)
