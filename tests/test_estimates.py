"""Test approximate and numerical queries against exact computations on the full dataset."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from forecourt.analytics.regression import EFFECT_FIELDS
from forecourt.queries import exploration, valuation
from tests import brute_force as plain
from tests.helpers import assert_same_rows, read_table_rows, collect_tuples


def test_approx_distinct_listings(result_of, data_dir):
    groups = plain.group_rows(
        read_table_rows(data_dir, "listing_feed"),
        lambda row: (row["run_id"], row["make"]),
    )
    runs = sorted({run_id for run_id, _ in groups})
    result = collect_tuples(result_of(exploration.approx_distinct_listings))
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for run_id, make, _, *estimates in result:
        for window_size, estimate in zip((1, 4), estimates):
            links = {
                row["link"]
                for run in runs[: runs.index(run_id) + 1][-window_size:]
                for row in groups[run, make]
            }
            assert estimate == pytest.approx(len(links), rel=0.05, abs=2)


def test_approx_frequent_models(result_of, data_dir):
    combinations = (
        (row["make"], row["model"], row["used_since"])
        for row in read_table_rows(data_dir, "listing_feed")
    )
    counts = Counter(filter(all, combinations))
    total = counts.total()
    result = collect_tuples(result_of(exploration.approx_frequent_models))
    assert {row[:3] for row in result} >= {
        key for key, count in counts.items() if count >= 0.005 * total
    }
    for *key, estimate, n_total in result:
        assert n_total == total
        assert counts[tuple(key)] >= 0.004 * total
        assert abs(estimate - counts[tuple(key)]) <= 0.001 * total


def test_approx_price_quantiles(result_of, data_dir):
    entries = [
        (group, row["price_num"])
        for row in plain.listings(data_dir)
        for group in (
            ("model", row["make"], row["model"]),
            ("make", row["make"], None),
            ("all", None, None),
        )
        if row["price_num"] is not None
    ]
    groups = plain.group_rows(entries, lambda entry: entry[0])
    result = collect_tuples(result_of(exploration.approx_price_quantiles))
    assert_same_rows(
        [row[:4] for row in result],
        [(*key, len(group)) for key, group in groups.items()],
    )
    for row in result:
        prices = sorted(price for _, price in groups[row[:3]])
        assert list(row[4:]) == sorted(row[4:])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.01) * len(prices)
            assert bisect_right(prices, estimate) >= (quantile - 0.01) * len(prices)


def test_approx_seen_filter(result_of, data_dir):
    seen_urls = {row["url"] for row in read_table_rows(data_dir, "seen_urls")}
    first_page_by_url = plain.get_first_per_group(
        read_table_rows(data_dir, "detail_pages"), lambda page: page["url"]
    )
    unseen_pages = {
        (url, page["page_id"])
        for url, page in first_page_by_url.items()
        if url not in seen_urls
    }
    result = collect_tuples(result_of(exploration.approx_seen_filter))
    assert len(set(result)) == len(result)
    assert set(result) <= unseen_pages
    assert len(unseen_pages) - len(result) <= max(3, 0.01 * len(unseen_pages))


def test_similar_listings_match_exact_nearest_neighbours(result_of, data_dir):
    feature_cols = ("price_num", "km_num", "year_num")
    cars = [
        car
        for car in plain.listings(data_dir)
        if car["make"] and car["model"] and None not in map(car.get, feature_cols)
    ]
    neighbours_by_link = plain.group_rows(
        collect_tuples(result_of(valuation.similar_listings).orderBy("similar_rank")),
        lambda row: row[0],
    )
    assert set(neighbours_by_link) <= {car["link"] for car in cars}
    for group in plain.group_rows(
        cars, lambda car: (car["make"], car["model"])
    ).values():
        points = np.array([[car[name] for name in feature_cols] for car in group])
        index_by_link = {car["link"]: index for index, car in enumerate(group)}
        for link, index in index_by_link.items():
            distances = np.linalg.norm(
                (points - points[index]) / (50_000, 20_000, 1), axis=1
            )
            nearest_distances = np.sort(distances)[1:6]
            assert [row[2] for row in neighbours_by_link[link]] == list(
                range(1, len(nearest_distances) + 1)
            )
            assert len({row[1] for row in neighbours_by_link[link]} - {link}) == len(
                nearest_distances
            )
            assert np.allclose(
                [row[3] for row in neighbours_by_link[link]],
                nearest_distances,
                rtol=1e-9,
            )
            assert np.allclose(
                [distances[index_by_link[row[1]]] for row in neighbours_by_link[link]],
                nearest_distances,
                rtol=1e-9,
            )


def test_price_feature_effects(result_of, data_dir):
    cars = [
        car
        for car in plain.listings(data_dir)
        if car["price_num"]
        and car["km_num"] is not None
        and 1950 <= (car["year_num"] or 0) <= 2030
    ]
    rows = [
        {
            ("intercept", None): 1,
            ("year", None): car["year_num"] - 2015,
            ("km", None): car["km_num"] / 100_000,
        }
        | {(field, car[field]): 1 for field in EFFECT_FIELDS if car[field]}
        for car in cars
    ]
    terms = list(dict.fromkeys(term for row in rows for term in row))
    design = np.array([[row.get(term, 0.0) for term in terms] for row in rows]).reshape(
        len(rows), len(terms)
    )
    penalty = np.diag([float(feature != "intercept") for feature, _ in terms])
    coefficients = np.linalg.solve(
        design.T @ design + penalty,
        design.T @ np.log([car["price_num"] for car in cars]),
    )
    expected = [
        (*term, float(factor)) for term, factor in zip(terms, np.exp(coefficients))
    ]
    assert_same_rows(result_of(valuation.price_feature_effects), expected)
