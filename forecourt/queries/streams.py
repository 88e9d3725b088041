"""Queries that backfill a streaming job from a stored table, stopping and restarting it after every batch."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import sql
from forecourt.queries.inputs import SITE, load_feed, load_pages
from forecourt.sources.scratch import scratch_dir
from forecourt.sources.tables import read_table
from forecourt.streaming.imports import ExportStream
from forecourt.streaming.job import StreamJob
from forecourt.streaming.monitors import CaptureWindowStream, LinkArrivalStream
from forecourt.streaming.prices import PriceDropStream, PriceTrendStream
from forecourt.streaming.replay import deliver_exports, deliver_rows, replay
from forecourt.streaming.seen_sets import (
    ExpiringDedupStream,
    FirstCaptureStream,
    ListingStream,
    RequestQueueStream,
)


def stream_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listing pages into a CSV feed, deduplicating by URL within each run."""
    job = _create_scratch_job(spark, ListingStream)
    return replay(
        job, deliver_rows(load_pages(spark, data_dir), "page_id", job.input_dir)
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate captures by listing URL across all runs, keeping the first."""
    job = _create_scratch_job(spark, FirstCaptureStream)
    return replay(
        job, deliver_rows(_load_captures(spark, data_dir), "page_id", job.input_dir)
    )


STREAM_DEDUP_SQL = """
SELECT url, page_id, run_id, fetched_at FROM detail_pages QUALIFY page_id = min(page_id) OVER (PARTITION BY url)
"""


def stream_expiring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate captures with expiring state, emitting each URL at most once every ten days."""
    job = _create_scratch_job(spark, ExpiringDedupStream)
    return replay(
        job, deliver_rows(_load_captures(spark, data_dir), "page_id", job.input_dir)
    )


STREAM_EXPIRING_DEDUP_SQL = """
WITH RECURSIVE emitted(page_id, url, fetched_at) AS (
    SELECT min(page_id), url, arg_min(fetched_at, page_id) FROM detail_pages WHERE fetched_at IS NOT NULL GROUP BY url
    UNION ALL
    SELECT min(p.page_id), p.url, arg_min(p.fetched_at, p.page_id)
    FROM emitted e JOIN detail_pages p
        ON p.url = e.url AND p.page_id > e.page_id AND p.fetched_at >= e.fetched_at + INTERVAL 240 HOUR
    GROUP BY p.url
)
SELECT * FROM emitted
"""


def stream_request_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fetch queue from discovered links, dropping off-site and duplicate requests."""
    job = _create_scratch_job(spark, RequestQueueStream, SITE)
    return replay(
        job,
        deliver_rows(
            read_table(spark, data_dir, "link_requests"), "request_id", job.input_dir
        ),
    )


STREAM_REQUEST_QUEUE_SQL = f"""
SELECT run_id, {sql.key("url")} AS url_key, request_id, url, page_kind FROM link_requests WHERE {sql.is_on_site("url")}
QUALIFY row_number() OVER (PARTITION BY run_id, url_key ORDER BY request_id) = 1
"""


def stream_link_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing link's discovery time, and its capture time if it was fetched within an hour."""
    job = _create_scratch_job(spark, LinkArrivalStream, SITE)
    return replay(
        job,
        deliver_rows(
            load_pages(spark, data_dir, "index_pages"),
            "page_id",
            f"{job.input_dir}/index",
        ),
        deliver_rows(
            _load_captures(spark, data_dir), "page_id", f"{job.input_dir}/detail"
        ),
    )


def stream_capture_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl throughput, duplicates and empty pages per hourly window."""
    job = _create_scratch_job(spark, CaptureWindowStream)
    return replay(
        job, deliver_rows(load_pages(spark, data_dir), "page_id", job.input_dir)
    )


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a listing's price drops by 5% or more."""
    job = _create_scratch_job(spark, PriceDropStream)
    prices = load_feed(spark, data_dir).select("row_id", "link", "scraped_at", "price")
    return replay(job, deliver_rows(prices, "row_id", job.input_dir))


STREAM_PRICE_DROPS_SQL = f"""
WITH accepted AS (
    SELECT row_id, link, scraped_at, {sql.number("price")} AS new_price
    FROM listing_feed WHERE new_price > 0 AND scraped_at IS NOT NULL
    WINDOW earlier AS (PARTITION BY link ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(scraped_at > max(scraped_at) OVER earlier, true)
)
SELECT row_id, link, scraped_at, lag(new_price) OVER (PARTITION BY link ORDER BY row_id) AS old_price, new_price
FROM accepted QUALIFY 100 * new_price::HUGEINT <= 95 * old_price::HUGEINT
"""


def stream_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per make over four-week sliding windows that start every Monday."""
    job = _create_scratch_job(spark, PriceTrendStream)
    prices = load_feed(spark, data_dir).select("row_id", "make", "scraped_at", "price")
    return replay(job, deliver_rows(prices, "row_id", job.input_dir))


STREAM_PRICE_TREND_SQL = f"""
WITH windowed AS (
    SELECT date_trunc('week', scraped_at)::DATE - unnest([0, 7, 14, 21]) AS window_start, make,
        {sql.number("price")} AS price_num
    FROM listing_feed WHERE scraped_at IS NOT NULL
)
SELECT window_start, make, count(*) AS n_records, count(price_num) AS n_priced,
    min(price_num) AS min_price, max(price_num) AS max_price, avg(price_num) AS avg_price
FROM windowed GROUP BY window_start, make
"""


def stream_feed_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports from a watched directory and return the load log."""
    job = _create_scratch_job(spark, ExportStream)
    replay(
        job, deliver_exports(read_table(spark, data_dir, "feed_files"), job.input_dir)
    )
    return job.output.read("log").drop("file")


def _create_scratch_job(
    spark: SparkSession, kind: type[StreamJob], *arguments: object
) -> StreamJob:
    """Create a job with scratch directories. Jobs using Spark's state store get one state partition per core."""
    work_dir = scratch_dir(spark, "stream")
    n_partitions = (
        spark.sparkContext.defaultParallelism if kind.output_mode == "update" else None
    )
    return kind(
        spark,
        f"{work_dir}/input",
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        *arguments,
        state_partitions=n_partitions,
    )


def _load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_pages").drop("html")
