"""Queries that train a model, publish it with its test score and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.body_style import train_body_style_model
from forecourt.models.price import train_price_model
from forecourt.models.quick_exit import train_quick_exit_model
from forecourt.models.segments import train_market_segments
from forecourt.queries.inputs import load_feed, load_listings
from forecourt.sources.scratch import scratch_dir


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair asking price for every listing, including those without a price."""
    return train_price_model(
        load_listings(spark, data_dir), scratch_dir(spark, "price-model")
    )


def body_style_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the body style of every listing, including those where it is missing."""
    return train_body_style_model(
        load_listings(spark, data_dir), scratch_dir(spark, "style-model")
    )


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into eight segments by price, mileage and year."""
    return train_market_segments(
        load_listings(spark, data_dir), scratch_dir(spark, "segment-model")
    )


def quick_exit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new listing is delisted by the next crawl."""
    return train_quick_exit_model(
        load_feed(spark, data_dir), scratch_dir(spark, "exit-model")
    )
