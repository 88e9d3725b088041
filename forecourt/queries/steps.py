"""Queries that run a single scrape step over a whole table so its output can be inspected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import text, urls
from forecourt.operators import crawl, dedup, extract, links
from forecourt.operators.runs import number_runs
from forecourt.plans.feed_import import select_valid_records
from forecourt.queries import sql
from forecourt.queries.inputs import (
    SITE,
    stage_exports,
    load_feed,
    load_index_hrefs,
    load_pages,
    load_page_texts,
)
from forecourt.sources.exports import parse_export_rows, read_exports
from forecourt.sources.feed import CsvFeed
from forecourt.sources.scratch import scratch_dir
from forecourt.sources.tables import read_table


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored listing pages with the declared schema, replacing the HTML with its size in bytes."""
    return (
        read_table(spark, data_dir, "detail_pages")
        .withColumn("n_bytes", F.octet_length("html"))
        .drop("html")
    )


SCAN_PAGES_SQL = "SELECT page_id, run_id, url, fetched_at, strlen(html)::INTEGER AS n_bytes FROM detail_pages"


def extract_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the href after the active pagination entry on each index page."""
    return load_index_hrefs(spark, data_dir).select(
        "page_id", F.col("url").alias("src"), "next_href"
    )


def filter_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-page links that the crawler follows."""
    edges = load_index_hrefs(spark, data_dir).select(
        "page_id",
        F.col("url").alias("src"),
        links.next_page_url(SITE.base_url).alias("dst"),
    )
    return edges.dropna(subset=["dst"])


def absolute_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct listing href with its absolute URL."""
    hrefs = (
        load_index_hrefs(spark, data_dir)
        .select(F.explode("listing_hrefs").alias("href"))
        .distinct()
    )
    return hrefs.withColumn("url", urls.absolute_url(SITE.base_url, "href"))


def route_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify start URLs and index page link targets by page type, whether or not the crawl reaches them."""
    graph = crawl.build_index_graph(load_pages(spark, data_dir, "index_pages"), SITE)
    return crawl.route_pages(
        graph, read_table(spark, data_dir, "start_urls"), number_runs(graph), SITE
    )


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listing pages linked from any index page in the same run."""
    requests = crawl.detail_requests(load_index_hrefs(spark, data_dir), SITE)
    return crawl.follow_links(
        requests,
        read_table(spark, data_dir, "detail_pages").select("page_id", "run_id", "url"),
    )


def listings_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each run's stored pages and return the records without writing a feed."""
    index_pages = load_pages(spark, data_dir, "index_pages")
    detail_pages = load_pages(spark, data_dir)
    return crawl.crawl_listings(
        read_table(spark, data_dir, "start_urls"), index_pages, detail_pages, SITE
    )


def skip_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages whose URL is not in ``seen_urls``."""
    pages = read_table(spark, data_dir, "detail_pages").select(
        "page_id", "run_id", "url"
    )
    return dedup.filter_unseen_urls(pages, read_table(spark, data_dir, "seen_urls"))


SKIP_SEEN_SQL = "SELECT page_id, run_id, url FROM detail_pages WHERE url NOT IN (SELECT url FROM seen_urls)"


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listing pages by URL, keeping the first capture."""
    return dedup.first_per_key(
        read_table(spark, data_dir, "detail_pages").drop("html"), ["url"], ["page_id"]
    )


DEDUP_LISTINGS_SQL = """
SELECT page_id, run_id, url, fetched_at FROM detail_pages QUALIFY page_id = min(page_id) OVER (PARTITION BY url)
"""


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title from each listing page."""
    return _select_from_pages(spark, data_dir, extract.page_title().alias("title"))


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price from each listing page."""
    return _select_from_pages(spark, data_dir, extract.page_price().alias("price"))


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip and explode each listing page's raw label and value arrays, padding the shorter one with nulls."""
    entries = F.posexplode(
        F.arrays_zip(
            F.col("labels").alias("raw_label"), F.col("values").alias("raw_value")
        )
    )
    return _select_from_pages(spark, data_dir, entries.alias("pos", "entry")).select(
        "page_id", "link", "pos", "entry.*"
    )


def zip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each listing page's labels and values and pair them by position."""
    return extract.zip_features(load_page_texts(spark, data_dir))


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels to field names, dropping pairs with unknown labels."""
    pairs = extract.map_features(zip_features(spark, data_dir))
    return pairs.select("page_id", "pos", "field_name", "value_text").dropna(
        subset=["field_name"]
    )


def pivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each page's label-value pairs into the ten labelled fields."""
    return extract.pivot_features(map_features(spark, data_dir))


def project_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each listing page's extracted text onto the thirteen-field feed schema."""
    return extract.to_records(load_page_texts(spark, data_dir))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each raw title."""
    return _select_from_raw_records(
        spark, data_dir, text.strip_text("title").alias("title")
    )


STRIP_TEXT_SQL = f"SELECT record_id, {sql.stripped('title')} AS title FROM raw_records"


def first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each raw price and return its first space-delimited token."""
    return _select_from_raw_records(
        spark, data_dir, text.first_token(text.strip_text("price")).alias("price")
    )


FIRST_TOKEN_SQL = f"SELECT record_id, split_part({sql.stripped('price')}, ' ', 1) AS price FROM raw_records"


def remove_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove commas from each raw price."""
    return _select_from_raw_records(
        spark, data_dir, text.remove_commas("price").alias("price")
    )


REMOVE_COMMAS_SQL = (
    "SELECT record_id, replace(price, ',', '') AS price FROM raw_records"
)


def default_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first make of each raw record, defaulting to an empty string."""
    return _select_from_raw_records(
        spark, data_dir, text.default_empty(F.get("make", 0)).alias("make")
    )


DEFAULT_EMPTY_SQL = "SELECT record_id, coalesce(make[1], '') AS make FROM raw_records"


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all feed rows to a new CSV feed in a single append and read them back."""
    feed = CsvFeed(spark, scratch_dir(spark, "feed"))
    feed.append(load_feed(spark, data_dir))
    return feed.read()


SINK_CSV_SQL = f"SELECT {sql.CSV_ROUND_TRIP_COLUMNS} FROM listing_feed"


def sink_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all feed rows to a new CSV feed with one append per run and read them back."""
    feed = CsvFeed(spark, scratch_dir(spark, "feed"), series="run")
    feed.append_runs(load_feed(spark, data_dir))
    return feed.read()


SINK_CSV_APPEND_SQL = SINK_CSV_SQL


def scan_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records and their file positions from archived CSV exports, without loading them into a table."""
    return select_valid_records(
        parse_export_rows(read_exports(spark, stage_exports(spark, data_dir)))
    ).drop("file")


def _select_from_pages(spark: SparkSession, data_dir: str, column: Column) -> DataFrame:
    return load_page_texts(spark, data_dir).select(
        "page_id", F.col("url").alias("link"), column
    )


def _select_from_raw_records(
    spark: SparkSession, data_dir: str, column: Column
) -> DataFrame:
    return read_table(spark, data_dir, "raw_records").select("record_id", column)
