"""Queries for links, requests, pagination and the end-to-end crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import crawl, links, refetch
from forecourt.plans import dashboards, scrape
from forecourt.quality import crawls
from forecourt.queries import sql
from forecourt.queries.inputs import SITE, load_feed, load_index_hrefs, load_pages
from forecourt.sources.scratch import scratch_dir
from forecourt.sources.tables import read_table, table_path


def crawl_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full crawl: traverse index pages, follow listing links, extract records and append to a CSV feed."""
    return _run_crawl_to_feed(spark, data_dir, scratch_dir(spark, "feed"))


def crawl_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the stored pages into a CSV feed and publish dashboard panels from it."""
    feed_dir = scratch_dir(spark, "feed")
    _run_crawl_to_feed(spark, data_dir, feed_dir)
    return dashboards.feed_to_dashboard(
        spark, feed_dir, scratch_dir(spark, "dashboard")
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fetch lists of the new or repriced listings on each run's index pages."""
    plan = refetch.refetch_plan(
        load_pages(spark, data_dir, "index_pages"), load_feed(spark, data_dir), SITE
    )
    return scrape.publish_fetch_lists(plan, scratch_dir(spark, "fetch-lists"))


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing links from every index page as absolute URLs."""
    listing_links = links.listing_links(
        load_index_hrefs(spark, data_dir), SITE.base_url
    )
    return listing_links.select("page_id", "pos", F.col("url").alias("src"), "dst")


def next_page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index page's next-page href, with its target URL if the crawl would follow it."""
    target = links.next_page_url(SITE.base_url).alias("dst")
    return load_index_hrefs(spark, data_dir).select(
        "page_id", F.col("url").alias("src"), "next_href", target
    )


def filter_allowed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter queued requests to the site's allowed domains."""
    allowed = links.filter_allowed_domains(
        read_table(spark, data_dir, "link_requests"), SITE.allowed_domains
    )
    return allowed.select("request_id", "run_id", "url", "url_host")


FILTER_ALLOWED_DOMAINS_SQL = f"""
SELECT request_id, run_id, url, {sql.host("url")} AS url_host FROM link_requests WHERE {sql.is_on_site("url")}
"""


def dedup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each run's requests by URL, ignoring fragments and query parameter order."""
    return links.dedup_links(read_table(spark, data_dir, "link_requests"))


DEDUP_LINKS_SQL = f"""
SELECT run_id, url_key, min(url) AS url, min(request_id) AS first_request_id,
    count(DISTINCT request_id) AS n_requests
FROM (SELECT *, {sql.key("url")} AS url_key FROM link_requests)
GROUP BY run_id, url_key
"""


def pagination_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the index pages reachable from the start URLs via next-page links, with their depth."""
    return crawl.find_reachable_index_pages(
        *_load_graph_and_start_urls(spark, data_dir)
    ).select("page_id", "run_id", "url", "n_hops")


def pagination_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pagination depth and stop reason for each run and start URL."""
    return crawl.pagination_chain_ends(*_load_graph_and_start_urls(spark, data_dir))


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's requests with their role and page, and store those without a page as pending."""
    detail_pages = read_table(spark, data_dir, "detail_pages")
    requests = crawl.route_requests(
        *_load_graph_and_start_urls(spark, data_dir), detail_pages, SITE
    )
    return scrape.publish_pending_requests(requests, scratch_dir(spark, "pending"))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listing links with stored detail pages, classifying each URL as followed, dead or unlinked."""
    listing_links = links.listing_links(
        load_index_hrefs(spark, data_dir), SITE.base_url
    )
    return crawls.link_coverage(
        listing_links, read_table(spark, data_dir, "detail_pages")
    )


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's duration and its request, page, record and duplicate counts."""
    table_names = (
        "crawl_runs",
        "link_requests",
        "index_pages",
        "detail_pages",
        "listing_feed",
    )
    return crawls.crawl_run_report(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


CRAWL_RUN_REPORT_SQL = """
WITH runs AS (
    SELECT run_id FROM crawl_runs UNION SELECT run_id FROM link_requests UNION SELECT run_id FROM index_pages
    UNION SELECT run_id FROM detail_pages UNION SELECT run_id FROM listing_feed
)
SELECT run_id, finish_reason, (epoch_us(finished_at) - epoch_us(started_at)) / 3600e6 AS duration_hours,
    (SELECT count(DISTINCT request_id) FROM link_requests t WHERE t.run_id = runs.run_id) AS n_requests,
    (SELECT count(*) FROM index_pages t WHERE t.run_id = runs.run_id) AS n_index_pages,
    (SELECT count(*) FROM detail_pages t WHERE t.run_id = runs.run_id) AS n_detail_pages,
    (SELECT count(*) - count(DISTINCT url) FROM detail_pages t WHERE t.run_id = runs.run_id) AS n_repeat_pages,
    (SELECT count(*) FROM listing_feed t WHERE t.run_id = runs.run_id) AS n_records,
    (SELECT count(DISTINCT link) FROM listing_feed t WHERE t.run_id = runs.run_id) AS n_links
FROM runs LEFT JOIN crawl_runs USING (run_id)
"""


def _run_crawl_to_feed(spark: SparkSession, data_dir: str, feed_dir: str) -> DataFrame:
    input_paths = (
        table_path(data_dir, name)
        for name in ("start_urls", "index_pages", "detail_pages")
    )
    return scrape.crawl_to_feed(spark, *input_paths, feed_dir, SITE)


def _load_graph_and_start_urls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    graph = crawl.build_index_graph(load_pages(spark, data_dir, "index_pages"), SITE)
    return graph, read_table(spark, data_dir, "start_urls")
