"""Extract links from index pages and filter requests before they are fetched."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.pages import index_hrefs
from forecourt.functions.urls import absolute_url, in_domains, url_host, url_key
from forecourt.operators.selectors import with_matches
from forecourt.site import INDEX_LAYOUT, IndexLayout

# The pagination link after the active one is followed only if its href contains this substring.
NEXT_PAGE_MARKER = "page"


def with_hrefs(pages: DataFrame, layout: IndexLayout = INDEX_LAYOUT) -> DataFrame:
    """Replace ``html`` with the page's ``listing_hrefs`` and ``next_href`` (null if absent)."""
    if layout.xpaths:
        parsed = with_matches(pages, layout.selectors())
    else:
        parsed = (
            pages.withColumn("html", index_hrefs("html", layout))
            .select("*", "html.*")
            .drop("html")
        )
    return parsed.withColumn("next_href", F.get("next_hrefs", 0)).drop("next_hrefs")


def listing_links(hrefs: DataFrame, base_url: str) -> DataFrame:
    """Explode ``listing_hrefs`` into one row per link, with its ``pos`` on the page and absolute URL ``dst``."""
    links = hrefs.select("*", F.posexplode("listing_hrefs").alias("pos", "href"))
    return links.withColumn("dst", absolute_url(base_url, "href")).drop("listing_hrefs")


def next_page_url(base_url: str) -> Column:
    """Resolve ``next_href`` to an absolute URL, or null if it does not look like a pagination link."""
    return F.when(
        F.col("next_href").contains(NEXT_PAGE_MARKER),
        absolute_url(base_url, "next_href"),
    )


def filter_allowed_domains(
    requests: DataFrame, domains: Iterable[str], url_column: str = "url"
) -> DataFrame:
    """Keep the rows whose URL belongs to one of ``domains``, adding a ``url_host`` column."""
    return requests.withColumn("url_host", url_host(url_column)).filter(
        in_domains("url_host", domains)
    )


def dedup_links(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by run and ``url_key``, returning the minimum URL, first request ID and request count."""
    return requests.groupBy("run_id", url_key("url").alias("url_key")).agg(
        F.min("url").alias("url"),
        F.min("request_id").alias("first_request_id"),
        F.count_distinct("request_id").alias("n_requests"),
    )
