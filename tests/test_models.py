"""Evaluate models on held-out listings and test scoring with the persisted models."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.models.body_style import train_body_style_model
from forecourt.models.price import train_price_model
from forecourt.models.quick_exit import train_quick_exit_model
from forecourt.models.segments import train_market_segments
from forecourt.models.store import ModelStore
from forecourt.operators.listings import to_listings
from forecourt.queries import learning
from forecourt.queries.inputs import load_feed, load_listings
from tests import brute_force as plain
from tests.helpers import assert_same_rows, make_feed_df, read_table_rows


def score_unseen_cars(spark, model_dir):
    """Return the saved model's predictions for one listing with all features missing and one with unseen values."""
    unseen_listing = {
        "make": "Unseen",
        "model": "?",
        "price": "5",
        "km": str(2**62),
        "used_since": "2020",
    }
    return [
        row[-1]
        for row in ModelStore(spark, model_dir)
        .score(to_listings(make_feed_df(spark, [{}, unseen_listing])))
        .collect()
    ]


def test_price_model_halves_baseline_error(spark, large_dir, tmp_path):
    scored = train_price_model(load_listings(spark, large_dir), tmp_path).toPandas()
    test = scored[scored.is_test]
    training = scored[~scored.is_test & (scored.price_num > 0)]
    error, baseline = (
        (abs(pred / test.price_num - 1)).median()
        for pred in (test.predicted_price, training.price_num.median())
    )
    assert 0.15 <= len(test) / (len(test) + len(training)) <= 0.25
    assert error <= baseline / 2
    assert ModelStore(spark, tmp_path).read("report").first() == pytest.approx(
        (len(test), error, baseline), rel=0.01
    )
    assert all(0 < price < np.inf for price in score_unseen_cars(spark, tmp_path))


def test_body_style_model_beats_majority_class_baseline(spark, large_dir, tmp_path):
    scored = train_body_style_model(
        load_listings(spark, large_dir), tmp_path
    ).toPandas()
    test = scored[scored.is_test]
    style_counts = Counter(filter(None, scored.body_style[~scored.is_test]))
    accuracy, baseline = (
        (test.body_style == pred).mean()
        for pred in (test.predicted_style, style_counts.most_common(1)[0][0])
    )
    assert 0.15 <= len(test) / (len(test) + style_counts.total()) <= 0.25
    assert accuracy >= baseline + 0.25
    assert ModelStore(spark, tmp_path).read("report").first() == pytest.approx(
        (len(test), accuracy, baseline)
    )
    assert set(score_unseen_cars(spark, tmp_path)) <= set(style_counts)


def test_body_style_model_handles_high_cardinality_labels(spark, tmp_path):
    rows = [
        {"make": f"make {n % 8}", "model": f"model {n}", "body_style": f"style {n}"}
        for n in range(160)
    ] * 30
    train_body_style_model(to_listings(make_feed_df(spark, rows)), tmp_path)
    assert ModelStore(spark, tmp_path).read("report").first().test_accuracy == 1


def test_price_model_fits_luxury_make_and_ignores_placeholder_prices(spark, tmp_path):
    make_prices = (
        [("plain", 100_000)] * 500
        + [("plain", 1)] * 25
        + [("jewelled", 90_000_000)] * 40
    )
    listings = to_listings(
        make_feed_df(
            spark, [{"make": make, "price": str(price)} for make, price in make_prices]
        )
    )
    predictions = dict(
        train_price_model(listings, tmp_path)
        .select("price_num", "predicted_price")
        .collect()
    )
    assert predictions == pytest.approx(
        {1: 100_000, 100_000: 100_000, 90_000_000: 90_000_000}, rel=0.05
    )


def test_segments_are_compact(spark, large_dir, tmp_path):
    scored = train_market_segments(load_listings(spark, large_dir), tmp_path).toPandas()
    points = np.column_stack([np.log(scored.price_num), scored.km_num, scored.year_num])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[scored.segment == segment].mean(axis=0) for segment in range(8)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == scored.segment
    ).mean() >= 0.95
    assert ((points - centroids[scored.segment]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert_same_rows(
        ModelStore(spark, tmp_path).read("report").select("segment", "n_listings"),
        Counter(scored.segment).items(),
    )
    assert score_unseen_cars(spark, tmp_path)[0] in range(8)


def test_quick_exit_model_beats_random_baseline(spark, large_dir, tmp_path):
    scored = train_quick_exit_model(load_feed(spark, large_dir), tmp_path).toPandas()
    positive_scores, negative_scores = (
        scored.exit_probability[
            scored.is_test & (scored.left_quickly == label)
        ].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.57
    assert ModelStore(spark, tmp_path).read("report").where(
        "is_test"
    ).first().auc == pytest.approx(auc)
    assert all(
        0 <= probability <= 1 for probability in score_unseen_cars(spark, tmp_path)
    )


def test_held_out_prices_do_not_leak_into_training(spark, small_dir, tmp_path):
    listings = load_listings(spark, small_dir)
    scored = train_price_model(listings, tmp_path)
    with_split = listings.join(scored.select("link", "is_test"), "link")
    perturbed = with_split.withColumn(
        "price_num", F.when(F.col("is_test"), 77_000).otherwise(F.col("price_num"))
    )
    before, after = (
        dict(df.select("link", "predicted_price").collect())
        for df in (scored, train_price_model(perturbed, tmp_path))
    )
    assert after == pytest.approx(before, rel=1e-3)


def test_predicts_price_and_body_style_for_every_listing(result_of, data_dir):
    listings = plain.listings(data_dir)
    prices = result_of(learning.price_model).collect()
    styles = result_of(learning.body_style_model).collect()
    assert_same_rows(
        [row[:2] for row in prices],
        [(listing["link"], listing["price_num"]) for listing in listings],
    )
    assert_same_rows(
        [row[:2] for row in styles],
        [(listing["link"], listing["body_style"]) for listing in listings],
    )
    assert all(0 < row.predicted_price < np.inf for row in prices)
    assert all(row.is_test is False or row[1] for row in prices + styles)
    assert {row.predicted_style for row in styles} <= {
        row.body_style for row in styles if row.body_style and not row.is_test
    }


def test_assigns_segment_to_every_listing_with_valid_features(result_of, data_dir):
    rows = result_of(learning.market_segments).collect()
    points = [
        (row["link"], row["price_num"], row["km_num"], row["year_num"] or 0)
        for row in plain.listings(data_dir)
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [
            row
            for row in points
            if row[1] and row[2] is not None and 1950 <= row[3] <= 2030
        ],
    )
    n_points = len({row[1:4] for row in rows})
    assert n_points == len({row[1:] for row in rows})
    assert n_points < 100 or {row.segment for row in rows} == set(range(8))


def test_quick_exits_are_labelled_and_split_by_run(result_of, data_dir):
    feed = read_table_rows(data_dir, "listing_feed")
    runs = sorted({row["run_id"] for row in feed})
    expected = []
    for link, rows in plain.group_rows(feed, lambda row: row["link"]).items():
        link_runs = {row["run_id"] for row in rows}
        if min(link_runs) in runs[1:-2]:
            expected.append(
                (link, len(link_runs) == 1, min(link_runs) in runs[-7:], True)
            )
    result = result_of(learning.quick_exit_model)
    assert_same_rows(
        result.withColumn("exit_probability", F.col("exit_probability").between(0, 1)),
        expected,
    )


@pytest.mark.parametrize("train", [train_price_model, train_body_style_model])
def test_predicts_null_without_training_data(spark, tmp_path, train):
    assert_same_rows(
        train(to_listings(make_feed_df(spark, [{}])), tmp_path),
        [("/car/000000", None, False, None)],
    )


@pytest.mark.parametrize("price", ["", "100"])
def test_quick_exit_model_predicts_base_rate_for_constant_features(
    spark, tmp_path, price
):
    observations = [
        ("/old", 1),
        ("/a", 2),
        ("/b", 2),
        ("/c", 2),
        ("/d", 2),
        ("/d", 3),
        ("/d", 4),
    ]
    feed = make_feed_df(
        spark,
        [
            {"link": link, "run_id": run_id, "price": price}
            for link, run_id in observations
        ],
    )
    probabilities = (
        train_quick_exit_model(feed, tmp_path, test_runs=2).toPandas().exit_probability
    )
    assert list(probabilities) == pytest.approx([0.75] * 4, abs=1e-3)


def test_identical_listings_share_one_segment(spark, tmp_path):
    listings = to_listings(
        make_feed_df(spark, [{"price": "5", "km": "0", "used_since": "2020"}] * 3)
    )
    assert_same_rows(
        train_market_segments(listings, tmp_path).select("segment"), [(0,)] * 3
    )
