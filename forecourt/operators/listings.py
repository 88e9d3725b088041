"""Build deduplicated, typed rows for analysis from the feed, which repeats a link in every run that scraped it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import to_number
from forecourt.operators.dedup import first_per_key

# Numeric column -> (source record field, data type).
NUMERIC_COLUMNS = {
    "price_num": ("price", "bigint"),
    "km_num": ("km", "bigint"),
    "year_num": ("used_since", "int"),
}

PLAUSIBLE_YEARS = (1950, 2030)


def with_numeric_columns(records: DataFrame) -> DataFrame:
    """Add ``price_num``, ``km_num`` and ``year_num``, which are null where the source text is not an integer."""
    return records.withColumns(
        {
            name: to_number(field, data_type)
            for name, (field, data_type) in NUMERIC_COLUMNS.items()
        }
    )


def to_listings(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by link, keeping the earliest row, and add the numeric columns."""
    return with_numeric_columns(first_per_key(feed, ["link"], ["row_id"]))


def to_observations(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by link and run, keeping the earliest row, and add the numeric columns."""
    return with_numeric_columns(first_per_key(feed, ["link", "run_id"], ["row_id"]))


def has_price_model_inputs() -> Column:
    """Check that a listing has the inputs price models need: a positive price, a mileage and a plausible year."""
    return (
        (F.col("price_num") > 0)
        & F.col("km_num").isNotNull()
        & F.col("year_num").between(*PLAUSIBLE_YEARS)
    )
