"""Test queries over CSV exports and published tables against a character-by-character reference parser."""

from collections import Counter
from itertools import pairwise

import pytest

from forecourt.queries import crawl, feeds, records, steps, streams
from forecourt.records import CATEGORY_FIELDS, FIELDS
from tests import brute_force as plain
from tests.helpers import assert_same_rows, read_table_rows


def get_valid_rows(data_dir):
    return [
        (file["file_id"], position, *record)
        for file in read_table_rows(data_dir, "feed_files")
        for position, record in plain.parse_export_records(file["csv_text"])
        if record
    ]


def test_feed_import(result_of, data_dir):
    expected = get_valid_rows(data_dir)
    assert_same_rows(result_of(steps.scan_listings_csv), expected)
    assert_same_rows(
        result_of(feeds.feed_import), [(row[0], *row[2:]) for row in expected]
    )


def test_exports_to_listing_feed(result_of, data_dir):
    expected, sections = [], []
    for file in read_table_rows(data_dir, "feed_files"):
        data_rows = enumerate(plain.parse_export_records(file["csv_text"]))
        valid_rows = [
            (position - row_index, record)
            for row_index, (position, record) in data_rows
            if record
        ]
        expected += [
            (file["file_id"], pos, None, *record)
            for pos, (_, record) in enumerate(valid_rows)
        ]
        sections += [(file["file_id"], n_headers) for n_headers, _ in valid_rows]
    rows = result_of(feeds.exports_to_listing_feed).orderBy("row_id").collect()
    assert [(*row[:2], *row[4:]) for row in rows] == expected
    for (current_row, next_row), (section, next_section) in zip(
        pairwise(rows), pairwise(sections)
    ):
        assert (
            current_row.row_id < next_row.row_id
            and current_row.run_id <= next_row.run_id
        )
        assert (current_row.run_id == next_row.run_id) == (section == next_section)


def compute_panel_stats(rows):
    entries = []
    for row in plain.get_first_per_group(rows, lambda row: row[-1]).values():
        cells = dict(zip(plain.CSV_HEADERS, (text or None for text in row[-13:])))
        price = plain.parse_number(cells["Price"])
        items = {
            name: cells[name]
            for name in (
                "Make",
                "City",
                "Fuel",
                "Transmission",
                "Body_style",
                "Used_since",
            )
        }
        items |= {
            "Price": None if price is None else str(price // 50_000 * 50_000),
            "All": None,
        }
        entries += [(item, price) for item in items.items()]
    panels = plain.group_rows(entries, lambda entry: entry[0])
    return [
        (*item, *plain.compute_price_stats([price for _, price in group]))
        for item, group in panels.items()
    ]


def test_feed_to_dashboard(result_of, data_dir):
    assert_same_rows(
        result_of(feeds.feed_to_dashboard),
        compute_panel_stats(get_valid_rows(data_dir)),
    )


def test_crawl_to_dashboard(result_of, data_dir):
    assert_same_rows(
        result_of(crawl.crawl_to_dashboard),
        compute_panel_stats(plain.get_crawled_records(data_dir)),
    )


def test_tidy_listings(result_of, data_dir):
    listings = plain.listings(data_dir)
    make_models = {
        (row["make"], row["model"]) for row in listings if row["make"] and row["model"]
    }
    for row in (row for row in listings if not (row["make"] and row["model"])):
        candidates = [
            pair
            for pair in make_models
            if pair == (row["make"] or pair[0], row["model"] or pair[1])
        ]
        if title_matches := [
            pair
            for pair in candidates
            if f"{row['title']} ".startswith(f"{' '.join(pair)} ")
        ]:
            row["make"], row["model"] = max(
                title_matches, key=lambda pair: (len(" ".join(pair)), len(pair[0]))
            )
    for field in CATEGORY_FIELDS:
        counts = Counter(row[field] or "" for row in listings)
        normalized = {
            text: "".join(
                char for char in text.lower() if char.isalpha() or char.isdecimal()
            )
            for text in counts
        }
        canonical = plain.get_first_per_group(
            sorted(
                filter(normalized.get, counts), key=lambda text: (-counts[text], text)
            ),
            normalized.get,
        )
        for row in listings:
            row[field] = canonical.get(normalized.get(row[field]), row[field])
    assert_same_rows(
        result_of(records.tidy_listings), [map(row.get, FIELDS) for row in listings]
    )


def test_stream_feed_import(result_of, data_dir):
    seen_links, expected = set(), []
    for file in read_table_rows(data_dir, "feed_files"):
        if rows := [
            record for _, record in plain.parse_export_records(file["csv_text"])
        ]:
            links = [record[-1] for record in rows if record]
            expected.append(
                (
                    file["file_id"],
                    len(links),
                    rows.count(None),
                    len(set(links) - seen_links),
                )
            )
            seen_links.update(links)
    assert_same_rows(result_of(streams.stream_feed_import), expected)


def test_dashboard_star_schema(result_of, data_dir):
    facts = result_of(feeds.dashboard_star_schema)
    values = facts.drop("vehicle_key", "feature_key", "city_key")
    assert_same_rows(
        values,
        [
            [listing[name] for name in values.columns]
            for listing in plain.listings(data_dir)
        ],
    )
    rows = facts.collect()
    for key, dim_columns in {
        "vehicle_key": slice(4, 7),
        "feature_key": slice(7, 11),
        "city_key": slice(11, 12),
    }.items():
        pairs = {(row[key], row[dim_columns]) for row in rows}
        assert (
            len(pairs)
            == len({key for key, _ in pairs} - {None})
            == len({member for _, member in pairs})
        )


def test_dashboard_sample(result_of, data_dir):
    sample = plain.group_rows(
        result_of(feeds.dashboard_sample).collect(), lambda row: row.make
    )
    listings = plain.listings(data_dir)
    assert set(sample) == set(Counter(listing["make"] for listing in listings))
    for make, group in plain.group_rows(
        listings, lambda listing: listing["make"]
    ).items():
        sampled_rows = {row[:-1] for row in sample[make]}
        assert len(sampled_rows) == len(sample[make]) == min(len(group), 200)
        assert sum(row.sample_weight for row in sample[make]) == pytest.approx(
            len(group)
        )
        for sort_key in ("row_id", "link"):
            records = [
                tuple(map(listing.get, FIELDS))
                for listing in sorted(group, key=lambda listing: listing[sort_key])
            ]
            assert sampled_rows <= set(records)
            assert (
                len(group) <= 200
                or 70 <= len(sampled_rows & set(records[: len(group) // 2])) <= 130
            )
