"""Shared input loaders for the queries."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.extract import with_page_texts
from forecourt.operators.links import with_hrefs
from forecourt.operators.listings import to_listings
from forecourt.site import Site
from forecourt.sources.exports import land_exports
from forecourt.sources.scratch import scratch_dir
from forecourt.sources.tables import SCHEMAS, read_pages, read_table, table_path

SITE = Site(base_url="https://motors.example", allowed_domains=("motors.example",))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full listing feed."""
    return read_table(spark, data_dir, "listing_feed")


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first feed row for each link, with typed columns."""
    return to_listings(load_feed(spark, data_dir))


def load_pages(
    spark: SparkSession, data_dir: str, table: str = "detail_pages"
) -> DataFrame:
    """Load a table of stored pages for parsing."""
    return read_pages(spark, table_path(data_dir, table), SCHEMAS[table])


def load_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detail pages and extract their raw titles, prices, labels and values."""
    return with_page_texts(load_pages(spark, data_dir), SITE.detail)


def load_index_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index pages and extract their listing and next-page hrefs."""
    return with_hrefs(load_pages(spark, data_dir, "index_pages"), SITE.index)


def stage_exports(spark: SparkSession, data_dir: str) -> str:
    """Write the archived exports as CSV files to a new staging directory and return its path."""
    staging_dir = scratch_dir(spark, "exports")
    land_exports(read_table(spark, data_dir, "feed_files"), staging_dir)
    return staging_dir
