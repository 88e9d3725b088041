"""Queries that ingest feeds and maintain the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import dashboards, listing_tables
from forecourt.plans.feed_import import import_exports
from forecourt.plans.feed_table import exports_to_feed_table
from forecourt.queries import sql
from forecourt.queries.inputs import stage_exports, load_feed, load_listings
from forecourt.records import FIELDS
from forecourt.sources.scratch import scratch_dir


def feed_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import archived CSV exports, matching columns by name, and return the valid records."""
    imported = import_exports(
        spark, stage_exports(spark, data_dir), scratch_dir(spark, "imported")
    )
    return imported.read().select("file_id", *FIELDS)


def exports_to_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived CSV exports into a feed table with row and run IDs, for market reports and models."""
    return exports_to_feed_table(
        spark, stage_exports(spark, data_dir), scratch_dir(spark, "feed-table")
    ).read()


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analytics pipeline from CSV exports to dashboard panels."""
    return dashboards.feed_to_dashboard(
        spark, stage_exports(spark, data_dir), scratch_dir(spark, "dashboard")
    )


def listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed batch by batch and return the latest state of each listing."""
    table = listing_tables.LatestListings(spark, scratch_dir(spark, "latest"))
    table.catch_up(load_feed(spark, data_dir))
    return table.read()


LISTINGS_UPSERT_SQL = f"""
SELECT row_id, {sql.RECORD_COLUMNS},
    min(scraped_at) OVER (PARTITION BY link) AS first_seen, max(scraped_at) OVER (PARTITION BY link) AS last_seen
FROM listing_feed
QUALIFY row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC NULLS LAST, row_id) = 1
"""


def feed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed by deduplicating on link, keeping the first row."""
    return listing_tables.compact_feed(
        load_feed(spark, data_dir), scratch_dir(spark, "compacted")
    )


FEED_COMPACTION_SQL = f"""
SELECT row_id, run_id, {sql.RECORD_COLUMNS}, count(*) OVER (PARTITION BY link) AS n_copies
FROM listing_feed QUALIFY row_id = min(row_id) OVER (PARTITION BY link)
"""


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings into a star schema with vehicle, feature and city dimensions, and return the joined result."""
    star_schema = dashboards.StarSchema(spark, scratch_dir(spark, "star-schema"))
    star_schema.load(load_listings(spark, data_dir))
    return star_schema.joined()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update totals per make and city, without rescanning the feed."""
    totals = dashboards.DashboardTotals(spark, scratch_dir(spark, "totals"))
    totals.catch_up(load_feed(spark, data_dir))
    return totals.read()


DASHBOARD_REFRESH_SQL = f"""
SELECT make, city, count(*) AS n_listings, count(price_num) AS n_priced, avg(price_num) AS avg_price
FROM (SELECT *, {sql.NUMERIC_COLUMNS} FROM listing_feed QUALIFY row_id = max(row_id) OVER (PARTITION BY link))
GROUP BY make, city
"""


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a weighted sample of up to 200 listings per make for scatter plots."""
    return dashboards.publish_sample(
        load_listings(spark, data_dir), scratch_dir(spark, "sample")
    )
