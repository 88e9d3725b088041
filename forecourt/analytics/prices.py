"""Price statistics by make, location, year and feature. Every function takes typed listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.reshape import stack_columns
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import describe, value_counts
from forecourt.records import FEATURE_FIELDS

BAND_WIDTH = 50_000


def compute_price_stats(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts and exact price statistics per group. Null prices count only towards ``n_listings``."""
    return compute_stats_from_counts(value_counts(listings, keys, "price_num"), keys)


def compute_stats_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same statistics as ``compute_price_stats`` from pre-aggregated price ``value_counts``."""
    return describe(counts, keys, {"median_price": 0.5}).withColumnsRenamed(
        {
            "n_rows": "n_listings",
            "n_values": "n_priced",
            "min_value": "min_price",
            "max_value": "max_price",
            "mean_value": "avg_price",
        }
    )


def price_band(width: int = BAND_WIDTH) -> Column:
    """Round the price down to a multiple of ``width``."""
    if width < 1:
        raise ValueError(f"a price band must be at least 1 wide, not {width}")
    return F.col("price_num") - F.col("price_num") % width


def compute_price_histogram(listings: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Count the listings in each price band, excluding null prices."""
    priced = listings.filter(F.col("price_num").isNotNull())
    return priced.groupBy(price_band(width).alias("band_start")).agg(
        F.count("*").alias("n_listings")
    )


def feature_breakdown(
    listings: DataFrame, features: Sequence[str] = FEATURE_FIELDS
) -> DataFrame:
    """Compute price statistics and market share for each feature value in one pass over the listings."""
    keys = ["feature", "feature_value"]
    unpivoted = listings.select(
        "price_num",
        stack_columns({feature: F.col(feature) for feature in features}, *keys),
    )
    counts = value_counts(unpivoted, keys, "price_num")
    totals = counts.groupBy("feature").agg(F.sum("n").alias("n_all"))
    stats = lookup_join(compute_stats_from_counts(counts, keys), totals, ["feature"])
    return stats.withColumn("listing_share", F.col("n_listings") / F.col("n_all")).drop(
        "n_all"
    )


def price_by_year(listings: DataFrame) -> DataFrame:
    """Compute price statistics per make and year of first use, with the change in mean from the make's prior year."""
    make_window = Window.partitionBy("make", F.col("year_num").isNull()).orderBy(
        "year_num"
    )
    stats = compute_price_stats(listings, ["make", "year_num"])
    return stats.withColumn(
        "avg_change", F.col("avg_price") - F.lag("avg_price").over(make_window)
    )
