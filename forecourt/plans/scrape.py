"""Scrape stored pages into the CSV feed and compute basic summary statistics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics.prices import compute_price_stats
from forecourt.functions.text import to_number
from forecourt.functions.urls import url_key
from forecourt.operators.cleaning import Stage
from forecourt.operators.crawl import REQUEST_KEY, crawl_listings
from forecourt.operators.dedup import first_per_key
from forecourt.operators.extract import (
    extract_by_profile,
    extract_listings,
    to_records,
    with_page_texts,
    with_site_profiles,
)
from forecourt.operators.selectors import validate_layout
from forecourt.site import DETAIL_LAYOUT, DetailLayout, Site
from forecourt.sources.feed import CrawlFeed
from forecourt.sources.scratch import materialize
from forecourt.sources.stores import AppendTable, BatchFolder, Releases
from forecourt.sources.tables import URL_SCHEMA, read_pages, read_parquet


def crawl_to_feed(
    spark: SparkSession,
    start_urls_path: str,
    index_pages_path: str,
    detail_pages_path: str,
    feed_dir: str,
    site: Site,
    stages: Stage | None = None,
) -> DataFrame:
    """Replay each run that has new pages, append its missing records to the feed and return them with ``run_id``.

    Records pass through ``stages`` first, if given. Each run's new records are appended atomically, so the job can
    safely be rerun after a failure or a resumed crawl.
    """
    feed = CrawlFeed(spark, feed_dir)
    validate_layout(spark, site.index)
    validate_layout(spark, site.detail)
    page_tables = [
        read_pages(spark, path) for path in (index_pages_path, detail_pages_path)
    ]
    runs = feed.changed_runs(*page_tables)
    pending_pages = (table.filter(F.col("run_id").isin(*runs)) for table in page_tables)
    crawled_records = crawl_listings(
        read_parquet(spark, start_urls_path, URL_SCHEMA), *pending_pages, site
    )
    processed_keys = feed.links(runs).select("run_id", url_key("link").alias("url_key"))
    new_records = crawled_records.withColumn("url_key", url_key("link")).join(
        processed_keys, REQUEST_KEY, "left_anti"
    )
    return _append_runs_to_feed(feed, runs, new_records.drop("url_key"), stages)


def scrape_runs(
    pages: DataFrame,
    feed_dir: str,
    layout: DetailLayout = DETAIL_LAYOUT,
    stages: Stage | None = None,
) -> DataFrame:
    """Append the record from the first page per run and URL, skipping those already processed.

    Return the appended records with ``page_id`` and ``run_id``.
    """
    feed = CrawlFeed(pages.sparkSession, feed_dir)
    validate_layout(pages.sparkSession, layout)
    runs = feed.changed_runs(pages)
    records = extract_listings(
        pages.filter(F.col("run_id").isin(*runs)), layout, keep=["page_id", "run_id"]
    )
    deduplicated = first_per_key(records, ["run_id", "link"], ["page_id"])
    new_records = deduplicated.join(feed.links(runs), ["run_id", "link"], "left_anti")
    return _append_runs_to_feed(
        feed, runs, new_records.select(*records.columns), stages
    )


def scrape_new_listings(
    pages: DataFrame,
    seen_before: DataFrame,
    feed_dir: str,
    seen_dir: str,
    layout: DetailLayout = DETAIL_LAYOUT,
    stages: Stage | None = None,
) -> DataFrame:
    """Append records for previously unseen URLs, run by run, and return them with ``run_id`` and ``page_id``.

    The seen set is the union of ``seen_before`` and the table in ``seen_dir``, which grows with every feed batch.
    That table is copied from the feed's link tables, so it can be resynchronized after a failure at any point.
    """
    spark = pages.sparkSession
    feed = CrawlFeed(spark, feed_dir)
    seen_store = BatchFolder(spark, seen_dir, series="run")
    validate_layout(spark, layout)

    def sync_seen_urls(run_id: int) -> None:
        run_table = AppendTable(spark, seen_store.path_of(run_id), URL_SCHEMA)
        for batch_id, path in feed.link_tables(run_id).items():
            if batch_id not in run_table:
                run_table.append(
                    batch_id, spark.read.schema("link string").parquet(path).toDF("url")
                )

    for run_id in feed.batches():
        sync_seen_urls(run_id)
    seen_store.folder.create()
    seen_urls = seen_before.select("url").union(
        spark.read.schema(URL_SCHEMA).parquet(seen_dir, recursiveFileLookup=True)
    )

    # Each URL is assigned to the first run that contains it, so all pending runs can be processed in one pass.
    runs = feed.changed_runs(pages)
    records = extract_listings(
        pages.filter(F.col("run_id").isin(*runs)), layout, keep=["run_id", "page_id"]
    )
    deduplicated = first_per_key(records, ["link"], ["run_id", "page_id"])
    new_records = deduplicated.join(
        seen_urls.toDF("link").distinct(), "link", "left_anti"
    )
    return _append_runs_to_feed(
        feed, runs, new_records.select(*records.columns), stages, sync_seen_urls
    )


def _append_runs_to_feed(
    feed: CrawlFeed,
    runs: Mapping[int, int],
    new_records: DataFrame,
    stages: Stage | None,
    after_run: Callable[[int], None] | None = None,
) -> DataFrame:
    """Apply ``stages`` and append the result. Records dropped by a stage count as processed and are not retried."""
    new_records = materialize(new_records, "new-records")
    output_records = (
        materialize(stages(new_records), "staged-records") if stages else new_records
    )
    feed.extend_runs(runs, new_records, output_records, after_run)
    return output_records


def scrape_sites(
    pages: DataFrame, profiles: DataFrame, unmatched_dir: str
) -> DataFrame:
    """Extract a record from each page with a site profile, and publish unmatched pages as a release's ``pages`` table."""
    pages_with_profiles = with_site_profiles(pages, profiles)
    unmatched = pages_with_profiles.filter(F.col("site_host").isNull()).select(
        "page_id", "url", "page_host"
    )
    Releases(pages.sparkSession, unmatched_dir).publish({"pages": unmatched})
    return extract_by_profile(pages_with_profiles, keep=["page_id", "site_host"])


def publish_pending_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Publish the routed requests that have no page yet, partitioned by run, so an interrupted crawl can resume."""
    requests = materialize(requests, "requests")
    with Releases(requests.sparkSession, output_dir).publishing() as release_path:
        pending = requests.filter(F.col("page_id").isNull()).drop("page_id")
        pending.write.partitionBy("run_id").parquet(f"{release_path}/pending")
    return requests


def publish_fetch_lists(plan: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``refetch_plan`` links not marked 'unchanged', partitioned by run; return the full plan."""
    plan = materialize(plan, "refetch-plan")
    with Releases(plan.sparkSession, output_dir).publishing() as release_path:
        plan.filter(F.col("verdict") != "unchanged").write.partitionBy(
            "run_id"
        ).parquet(f"{release_path}/fetch")
    return plan


def compute_price_stats_by_make(
    spark: SparkSession, pages_path: str, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Compute price statistics per make from each URL's first capture. Only make and price are shuffled, not HTML."""
    page_texts = with_page_texts(read_pages(spark, pages_path), layout)
    pages_with_prices = page_texts.withColumn(
        "price_num", to_number(F.get("prices", 0))
    )
    records = to_records(
        pages_with_prices, layout.labels, keep=["page_id", "price_num"]
    )
    return compute_price_stats(first_per_key(records, ["link"], ["page_id"]), ["make"])
