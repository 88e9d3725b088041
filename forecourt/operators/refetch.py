"""Determine which listing pages need refetching, using only their index page entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.pages import index_offers
from forecourt.functions.text import to_number
from forecourt.functions.urls import absolute_url, url_key
from forecourt.operators.crawl import REQUEST_KEY
from forecourt.operators.links import filter_allowed_domains
from forecourt.operators.runs import with_last_known_values
from forecourt.site import InvalidSelectorError, Site

# The price follows the last occurrence of this separator in a listing's teaser.
TEASER_SEPARATOR = "\N{MIDDLE DOT}"


def refetch_plan(index_pages: DataFrame, feed: DataFrame, site: Site) -> DataFrame:
    """Return each run's on-site listing links with ``index_price``, ``known_price`` (from earlier runs) and ``verdict``.

    The verdict is 'new' if no earlier run recorded the link, 'unsure' if either price cannot be parsed, and otherwise
    'repriced' or 'unchanged'. Both sides are first aggregated to one row per run and link to avoid skew from hot keys.
    """
    if "listing_hrefs" in site.index.xpaths:
        raise InvalidSelectorError(
            "prices are found beside the listing_class, so the links cannot be given as XPath"
        )
    offer = F.posexplode(index_offers("html", site.index)).alias("pos", "offer")
    offers = index_pages.select("run_id", "page_id", offer).withColumn(
        "url", absolute_url(site.base_url, "offer.href")
    )
    links = filter_allowed_domains(offers, site.allowed_domains)
    teaser = F.col("offer.teaser")
    price = F.when(
        teaser.contains(TEASER_SEPARATOR),
        to_number(F.substring_index(teaser, TEASER_SEPARATOR, -1)),
    )
    first_price = F.min_by(
        "price", F.when(F.col("price").isNotNull(), F.struct("page_id", "pos"))
    ).alias("index_price")
    index_prices = (
        links.withColumns({"url_key": url_key("url"), "price": price})
        .groupBy(*REQUEST_KEY)
        .agg(first_price)
    )

    latest_record = F.max(F.struct("row_id", to_number("price").alias("price"))).alias(
        "known"
    )
    price_history = feed.groupBy("run_id", url_key("link").alias("url_key")).agg(
        latest_record
    )
    is_same_price = F.col("index_price") == F.col("known.price")
    verdict = (
        F.when(F.col("known").isNull(), "new")
        .when(is_same_price, "unchanged")
        .when(~is_same_price, "repriced")
    )
    return with_last_known_values(index_prices, price_history, "url_key").select(
        *REQUEST_KEY,
        "index_price",
        F.col("known.price").alias("known_price"),
        verdict.otherwise("unsure").alias("verdict"),
    )
