"""Queries that extract data from listing pages."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import extract, selectors
from forecourt.operators.cleaning import RecordStages, blanks_to_null, drop_blank
from forecourt.plans import scrape
from forecourt.quality import layouts
from forecourt.queries.inputs import load_feed, load_pages, load_page_texts
from forecourt.site import Site
from forecourt.sources.scratch import scratch_dir
from forecourt.sources.tables import read_table, table_path

# Site config whose selectors tolerate extra class names, either heading tag and values in nested elements.
TOLERANT_SITE_FILE = Path(__file__).with_name("tolerant_site.json")

ARTICLE_SELECTORS = {
    "heading": "//h1/text()",
    "nav_link": "//nav//a/@href",
    "second_nav": "//nav//li[1]/following-sibling::li[1]/a/@href",
    "advert": "//div[@class='ad']/text()",
}


def pages_to_make_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per make directly from raw listing pages."""
    return scrape.compute_price_stats_by_make(
        spark, table_path(data_dir, "detail_pages")
    )


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record from each stored listing page."""
    return extract.extract_listings(load_pages(spark, data_dir), keep=["page_id"])


def incremental_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape runs incrementally, skipping URLs already emitted by an earlier run."""
    work_dir = scratch_dir(spark, "incremental")
    pages = load_pages(spark, data_dir)
    seen_urls = read_table(spark, data_dir, "seen_urls")
    return scrape.scrape_new_listings(
        pages, seen_urls, f"{work_dir}/feed", f"{work_dir}/seen"
    )


def site_file_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape each run with a site config's XPath layout, apply two cleaning stages and write a CSV feed."""
    stages = (
        RecordStages()
        .register(400, drop_blank)
        .register(300, partial(blanks_to_null, leave=()))
    )
    layout = Site.from_file(TOLERANT_SITE_FILE).detail
    return scrape.scrape_runs(
        load_pages(spark, data_dir), scratch_dir(spark, "feed"), layout, stages
    )


def multi_site_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from multiple sites into a common schema, using each site's profile."""
    profiles = read_table(spark, data_dir, "site_profiles")
    return scrape.scrape_sites(
        load_pages(spark, data_dir), profiles, scratch_dir(spark, "unmatched")
    )


def select_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches of four XPath selectors on generic web pages."""
    return selectors.select_nodes(
        load_pages(spark, data_dir, "pages"), ARTICLE_SELECTORS
    )


def feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing page's label-value pairs with the fields they map to."""
    return extract.map_features(extract.zip_features(load_page_texts(spark, data_dir)))


def misaligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fields misaligned by positional pairing, with the value that actually appears next to the label."""
    return layouts.misaligned_features(load_page_texts(spark, data_dir))


def realigned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per listing page, pairing each label with the value in the same item element."""
    return extract.to_records(
        extract.realign_features(load_page_texts(spark, data_dir)), keep=["page_id"]
    )


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing page labels that do not map to a record field."""
    return layouts.unknown_labels(load_page_texts(spark, data_dir))


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each selector matches, per host and run."""
    return layouts.selector_health(load_page_texts(spark, data_dir))


def selector_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer replacement selectors from pages whose values were recorded in earlier runs."""
    return layouts.suggest_replacement_selectors(
        load_pages(spark, data_dir), load_feed(spark, data_dir)
    )
