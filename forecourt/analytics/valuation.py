"""Price analysis based on comparable listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import has_text
from forecourt.operators.joins import lookup_join, salted_lookup_join
from forecourt.operators.listings import NUMERIC_COLUMNS
from forecourt.operators.neighbours import nearest_neighbours
from forecourt.operators.quantiles import (
    describe,
    exact_sum,
    group_quantiles,
    value_counts,
)
from forecourt.sources.scratch import materialize

MODEL_KEYS = ["make", "model"]

# Feature scales: the difference in each feature that equals a distance of 1 between two listings.
DISTANCE_SCALES = {"price_num": 50_000, "km_num": 20_000, "year_num": 1}


def with_peer_price(listings: DataFrame, min_peers: int = 3) -> DataFrame:
    """Return priced listings with ``peer_price``, the median price for their make, model and year.

    Groups with fewer than ``min_peers`` listings are dropped.
    """
    peer_keys = [*MODEL_KEYS, "year_num"]
    is_valid = (
        (F.col("price_num") > 0) & F.col("year_num").isNotNull() & has_text(*MODEL_KEYS)
    )
    valid_listings = materialize(listings.filter(is_valid), "priced-listings")
    medians = group_quantiles(
        valid_listings, peer_keys, "price_num", {"peer_price": 0.5}
    )
    peer_prices = medians.filter(F.col("n_values") >= min_peers).select(
        *peer_keys, "peer_price"
    )
    return salted_lookup_join(
        valid_listings, materialize(peer_prices, "peer-prices"), peer_keys
    )


def compute_city_price_premium(listings: DataFrame) -> DataFrame:
    """Compute each city's price premium as the median ratio of listing price to peer price."""
    with_peers = with_peer_price(
        listings.select(*MODEL_KEYS, "year_num", "price_num", "city")
    )
    ratios = value_counts(
        with_peers.withColumn("ratio", F.col("price_num") / F.col("peer_price")),
        ["city"],
        "ratio",
    )
    above_peer_counts = ratios.groupBy("city").agg(
        F.sum(F.when(F.col("value") > 1, F.col("n")).otherwise(0)).alias("n_above")
    )
    city_stats = lookup_join(
        describe(ratios, ["city"], {"median_ratio": 0.5}), above_peer_counts, ["city"]
    )
    return city_stats.select(
        "city", F.col("n_rows").alias("n_listings"), "n_above", "median_ratio"
    )


def find_price_outliers(
    listings: DataFrame, min_listings: int = 5, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return listings priced more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3 for their model."""
    is_valid = F.col("price_num").isNotNull() & has_text(*MODEL_KEYS)
    priced = materialize(
        listings.filter(is_valid).select("link", *MODEL_KEYS, "price_num"),
        "priced-listings",
    )
    quartiles = group_quantiles(
        priced, MODEL_KEYS, "price_num", {"q1": 0.25, "q3": 0.75}
    )
    eligible_models = materialize(
        quartiles.filter(F.col("n_values") >= min_listings).select(
            *MODEL_KEYS, "q1", "q3"
        ),
        "quartiles",
    )
    price = F.col("price_num")
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    side = F.when(price < F.col("q1") - margin, "low").when(
        price > F.col("q3") + margin, "high"
    )
    return (
        salted_lookup_join(priced, eligible_models, MODEL_KEYS)
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
    )


def compute_comparable_prices(
    listings: DataFrame, max_years: int = 1, max_km: int = 20_000
) -> DataFrame:
    """Compare each listing's price with the mean of other listings of the same model and similar year and mileage.

    Totals over a mileage range are computed as differences of running sums, which avoids a pairwise self-join.
    """
    point_keys = [*MODEL_KEYS, "year_num", "km_num"]
    is_valid = (F.col("price_num") > 0) & has_text(*MODEL_KEYS)
    cars = materialize(
        listings.filter(is_valid).select("link", "price_num", *point_keys).dropna(),
        "comparable-cars",
    )
    points = cars.groupBy(*point_keys).agg(
        F.count("*").alias("n"), exact_sum("price_num").alias("total")
    )
    n_comparables = F.col("n_near") - 1
    mean_price = F.try_divide(
        (F.col("total_near") - F.col("price_num")).cast("double"), n_comparables
    )
    return salted_lookup_join(
        cars, _sum_neighbourhoods(points, max_years, max_km), point_keys
    ).select(
        "link",
        "price_num",
        n_comparables.alias("n_comparables"),
        mean_price.alias("avg_comparable_price"),
        (F.col("price_num") / mean_price).alias("price_ratio"),
    )


def _sum_neighbourhoods(points: DataFrame, max_years: int, max_km: int) -> DataFrame:
    """Sum ``n`` and ``total`` over the points within ``max_years`` and ``max_km`` of each point, including itself.

    Mileage is bucketed into tiles, and each point is replicated to every year and tile within range. This bounds
    the number of distinct points per window partition, regardless of how many listings a model has.
    """
    width = 5 * max_km + 1
    base_tile = F.expr(f"km_num div {width}")
    offset = F.col("km_num") % width
    tile_steps = F.sequence(
        F.when(offset < max_km, -1).otherwise(0),
        F.when(offset >= width - max_km, 1).otherwise(0),
    )
    replicated = (
        points.withColumn(
            "year_step", F.explode(F.sequence(F.lit(-max_years), F.lit(max_years)))
        )
        .withColumn("tile_step", F.explode(tile_steps))
        .withColumns(
            {
                "year": F.col("year_num").cast("bigint") + F.col("year_step"),
                "tile": base_tile + F.col("tile_step"),
                "offset": offset - F.col("tile_step") * width,
            }
        )
    )
    km_window = Window.partitionBy(*MODEL_KEYS, "year", "tile").orderBy("offset")

    def sum_in_range(column: str) -> Column:
        upper_sum, lower_sum = (
            F.sum(column).over(km_window.rangeBetween(Window.unboundedPreceding, end))
            for end in (max_km, -max_km - 1)
        )
        return upper_sum - F.zeroifnull(lower_sum)

    with_sums = replicated.withColumns(
        {"n_near": sum_in_range("n"), "total_near": sum_in_range("total")}
    )
    original_points = with_sums.filter(
        (F.col("year_step") == 0) & (F.col("tile_step") == 0)
    )
    return original_points.select(
        *MODEL_KEYS, "year_num", "km_num", "n_near", "total_near"
    )


def find_similar_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """Find each listing's ``k`` nearest neighbours of the same model by price, mileage and year."""
    cars = listings.filter(has_text(*MODEL_KEYS)).dropna(subset=list(NUMERIC_COLUMNS))
    features = (
        (F.col(name) / scale).alias(name) for name, scale in DISTANCE_SCALES.items()
    )
    neighbours = nearest_neighbours(
        cars.select(F.col("link").alias("id"), *MODEL_KEYS, *features),
        MODEL_KEYS,
        [*DISTANCE_SCALES],
        k,
    )
    return neighbours.toDF("link", "similar_link", "similar_rank", "distance")
