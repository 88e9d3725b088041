"""Test the analytics on synthetic listings with known expected results."""

from collections import Counter
from datetime import datetime, timedelta
from math import exp
from random import Random

import numpy as np
import pytest

from forecourt.analytics import (
    dashboard,
    history,
    patterns,
    prices,
    regression,
    relisting,
    shares,
)
from forecourt.operators.linear import ConvergenceError, solve_conjugate_gradient
from forecourt.operators.listings import to_listings
from forecourt.queries import exploration
from tests import brute_force as plain
from tests.helpers import assert_same_rows, make_feed_df, make_df

CAR = {
    "make": "A",
    "model": "B",
    "color": "red",
    "city": "X",
    "used_since": "2015",
    "km": "0",
    "price": "100",
}


def make_listings_df(spark, cars):
    return to_listings(
        make_feed_df(
            spark,
            (CAR | {key: str(value) for key, value in car.items()} for car in cars),
        )
    )


def test_relisting_matches_transitively_within_tolerances(spark):
    chain = [{"km": 2000 * n, "price": (90, 100)[n % 2]} for n in range(2500)]
    unmatched_cars = [
        {"km": 2000 * 2500 + 1},
        {"km": 0, "price": 80},
        {"km": 2000, "price": 112},
        {"km": 0, "color": "blue"},
    ]
    cars = relisting.find_relisted_cars(make_listings_df(spark, chain + unmatched_cars))
    assert_same_rows(cars.groupBy("n_links").count(), [(2500, 2500), (1, 4)])


def test_relisting_in_dense_cells_matches_pairwise_comparison(spark):
    rng = Random(8)
    cars = [
        {"km": rng.randrange(40_000), "price": int(exp(rng.uniform(1, 7)))}
        for _ in range(1200)
    ]
    components = {n: {n} for n in range(len(cars))}
    for i, left in enumerate(cars):
        for j, right in enumerate(cars[:i]):
            low, high = sorted((left["price"], right["price"]))
            if abs(left["km"] - right["km"]) <= 2000 and 10 * (high - low) <= high:
                merged = components[i] | components[j]
                components |= dict.fromkeys(merged, merged)
    expected = [
        (f"/car/{n:06}", f"/car/{min(component):06}", len(component))
        for n, component in components.items()
    ]
    assert_same_rows(
        relisting.find_relisted_cars(make_listings_df(spark, cars)), expected
    )


def test_depreciation_recovers_known_rates_and_returns_null_for_degenerate_fits(spark):
    def make_car(model, age, km, price=None):
        return {
            "model": model,
            "used_since": 2020 - age,
            "km": km,
            "price": price or int(1e15 * exp(-0.1 * age - 2e-6 * km)),
        }

    cars = [make_car("planted", n, 7919 * n * n % 90_000) for n in range(12)]
    cars += [make_car("collinear", n, 13_333 * n + 7) for n in range(12)]
    cars += [make_car("one price", n, n * n, 500) for n in range(12)] + [
        make_car("few", n, n * n) for n in range(9)
    ]
    assert_same_rows(
        regression.fit_depreciation_rates(make_listings_df(spark, cars)).drop("make"),
        [
            ("planted", 12, 0.1, -0.02, 1.0),
            ("collinear", 12, None, None, None),
            ("one price", 12, None, None, None),
        ],
    )


def test_solver_iterates_beyond_exact_block_and_raises_on_non_convergence(spark):
    dense = np.array([[9.0, 2, 1, 1], [2, 5, 0, 1], [1, 0, 3, 1], [1, 1, 1, 2]])
    target = [1.0, -2.0, 3.0, 4.0]
    matrix = make_df(
        spark,
        "i bigint, j bigint, entry double",
        [(*index, entry) for index, entry in np.ndenumerate(dense)],
    )
    unknowns = make_df(spark, "i bigint, target double", enumerate(target))
    expected = zip(range(4), target, np.linalg.solve(dense, target).tolist())
    assert_same_rows(solve_conjugate_gradient(matrix, unknowns, n_coupled=2), expected)
    with pytest.raises(ConvergenceError, match="1 steps"):
        solve_conjugate_gradient(matrix, unknowns, n_coupled=2, max_steps=1)


def test_detects_unpriced_supply_trend_and_three_dimensional_price_gap(spark):
    rng, rows = Random(4), []
    for _ in range(6000):
        day = rng.uniform(0, 180)
        car = {
            name: rng.choice(values)
            for name, values in (("make", "ABCD"), ("city", "WXYZ"), ("color", "rgbk"))
        }
        price = int(
            1e5 * exp(0.3 * ("".join(car.values()) == "AXg") + rng.gauss(0, 0.05))
        )
        unpriced_overrides = (
            {"make": "New", "price": ""} if rng.random() < day / 1500 else {}
        )
        car |= {
            "price": str(price),
            "scraped_at": datetime(2024, 1, 1) + timedelta(days=day),
        }
        rows.append(CAR | car | unpriced_overrides)
    significant_df = patterns.find_significant_patterns(
        to_listings(make_feed_df(spark, rows))
    ).filter("is_significant")
    expected = {
        ("supply_trend", "make=New"),
        ("price_gap", "make=A & city=X & color=g"),
    }
    assert expected <= set(significant_df.select("pattern", "slice").collect())


def test_every_significant_slice_is_returned(spark):
    cars = [{"make": n % 60, "price": (100, 400)[n % 2] + n % 7} for n in range(6000)]
    significant_df = patterns.find_significant_patterns(
        make_listings_df(spark, cars)
    ).filter("is_significant")
    assert_same_rows(
        significant_df.select("pattern", "slice"),
        [("price_level", f"make={n}") for n in range(60)],
    )


def test_detects_patterns_in_stored_feeds(spark, large_dir):
    static_patterns = (
        exploration.notable_patterns(spark, large_dir)
        .filter("is_significant")
        .collect()
    )
    n_priced = Counter(
        f"make={car['make']}" for car in plain.listings(large_dir) if car["price_num"]
    )
    make_price_levels = [
        row
        for row in static_patterns
        if row.pattern == "price_level" and row.slice in n_priced
    ]
    assert len(make_price_levels) > 10 and all(
        row.n_listings == n_priced[row.slice] for row in make_price_levels
    )
    trend_patterns_df = patterns.find_significant_patterns(
        to_listings(spark.read.parquet(f"{large_dir}/trend_feed.parquet"))
    )
    assert {
        row.pattern for row in trend_patterns_df.filter("is_significant").collect()
    } == set(patterns.PATTERNS)


def test_injected_patterns_rank_first_and_are_reported_once(spark):
    rng, rows = Random(9), []
    for _ in range(8000):
        month = rng.uniform(0, 6)
        make = rng.choice("ABCD")
        city = rng.choice("UVWXYZ")
        fuel = (
            "electric"
            if rng.random() < 0.05 * exp(0.3 * month)
            else rng.choice(("gas", "diesel", "hybrid"))
        )
        log_price = (
            0.5 * (make == "D")
            + 0.1 * (city == "X")
            - 0.03 * (month - 3) * (make == "B")
            + rng.gauss(0, 0.1)
        )
        car = {
            "make": make,
            "city": city,
            "fuel": fuel,
            "price": str(int(1e5 * exp(log_price))),
        }
        rows.append(
            CAR
            | car
            | {"scraped_at": datetime(2024, 1, 1) + timedelta(days=30 * month)}
        )
    result = patterns.find_significant_patterns(
        to_listings(make_feed_df(spark, rows))
    ).collect()
    assert {
        row.pattern: row.slice
        for row in result
        if row.pattern_rank == 1 and row.is_significant
    } == {
        "price_level": "make=D",
        "price_gap": "city=X",
        "price_trend": "make=B",
        "supply_trend": "fuel=electric",
    }
    assert not [row for row in result if row.is_significant and " & " in row.slice]


def test_itemset_at_minimum_support_is_included(spark):
    cars = [
        {"make": n // 7 if n < 13 else n, "model": n // 7, "color": "", "city": ""}
        for n in range(700)
    ]
    assert_same_rows(
        shares.find_frequent_itemsets(make_listings_df(spark, cars)).select(
            "make", "model", "lift"
        ),
        [("0", "0", 100.0)],
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    listings = make_listings_df(spark, [{}] * 100)

    def collect_sample(df, seed):
        return set(
            dashboard.sample_listings_by_make(df, 10, seed)
            .select("link", "sample_weight")
            .collect()
        )

    assert (
        collect_sample(listings, 1)
        == collect_sample(listings.repartition(7), 1)
        != collect_sample(listings, 2)
    )


def test_report_parameters(spark):
    listings = make_listings_df(
        spark, [{"price": 9}, {"price": 10}, {"price": 19, "model": "C"}]
    )
    assert_same_rows(
        prices.compute_price_histogram(listings, width=10), [(0, 1), (10, 2)]
    )
    assert_same_rows(shares.get_top_models(listings, k=1), [("A", "B", 2, 1)])
    cube = dashboard.dashboard_cube(listings, ["model"]).select(
        "model", "gid", "median_price"
    )
    assert_same_rows(cube, [("B", 0, 9.5), ("C", 0, 19.0), (None, 1, 10.0)])
    with pytest.raises(ValueError, match="at least 1"):
        prices.compute_price_histogram(listings, width=0)


def test_row_can_appear_in_multiple_monthly_snapshots(spark):
    feed = make_feed_df(spark, [{"scraped_at": datetime(2023, 2, 1)}])
    months = history.compute_monthly_snapshots(
        feed, max_age=timedelta(days=28)
    ).selectExpr("month(as_of)")
    assert_same_rows(months, [(2,), (3,)])
