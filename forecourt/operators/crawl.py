"""Replay a crawl over stored pages to derive its reachable pages, requests and records.

Each run is replayed independently. Requests are joined to pages on ``url_key``, and multiple captures of
a key are deduplicated by keeping the first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.urls import in_domains, url_host, url_key
from forecourt.operators.chains import find_chain_ends, compute_min_hops
from forecourt.operators.dedup import first_per_key
from forecourt.operators.extract import extract_listings
from forecourt.operators.joins import lookup_join
from forecourt.operators.links import (
    filter_allowed_domains,
    listing_links,
    next_page_url,
    with_hrefs,
)
from forecourt.operators.runs import cross_join_runs, number_runs
from forecourt.site import Site
from forecourt.sources.scratch import materialize

REQUEST_KEY = ["run_id", "url_key"]


def build_index_graph(index_pages: DataFrame, site: Site) -> DataFrame:
    """Parse and deduplicate index pages, materializing them with their hrefs to avoid reparsing.

    ``next_key`` is the URL key of the next page. When there is none, ``stop_reason`` says why.
    """
    parsed = with_hrefs(
        index_pages.select("page_id", "run_id", "url", "html"), site.index
    )
    deduplicated = first_per_key(
        parsed.withColumn("url_key", url_key("url")), REQUEST_KEY, ["page_id"]
    )
    stop_reason = (
        F.when(F.col("next_href").isNull(), "no_next")
        .when(F.col("dst").isNull(), "not_a_page")
        .when(
            ~in_domains(url_host("dst"), site.allowed_domains).eqNullSafe(True),
            "off_site",
        )
    )
    graph = (
        deduplicated.withColumn("dst", next_page_url(site.base_url))
        .withColumn("stop_reason", stop_reason)
        .withColumn("next_key", F.when(F.col("stop_reason").isNull(), url_key("dst")))
    )
    return materialize(graph.drop("dst", "next_href"), "index-graph")


def _start_keys(start_urls: DataFrame) -> DataFrame:
    return start_urls.select(url_key("url").alias("url_key")).distinct()


def _chain_nodes(graph: DataFrame, start_urls: DataFrame) -> DataFrame:
    targets = graph.select(
        "run_id",
        F.col("url_key").alias("next_key"),
        F.col("page_id").alias("successor"),
    )
    starts = _start_keys(start_urls).withColumn("is_start", F.lit(True))
    # Pages with no next page join on their own key to avoid skew from a run's null keys.
    keyed = graph.withColumn("next_key", F.coalesce("next_key", "url_key"))
    linked = lookup_join(
        lookup_join(keyed, targets, ["run_id", "next_key"], "left"),
        starts,
        ["url_key"],
        "left",
    )
    successor = F.when(F.col("stop_reason").isNull(), F.col("successor")).alias(
        "successor"
    )
    return materialize(
        linked.select(F.col("page_id").alias("node"), successor, "is_start"),
        "page-chains",
    )


def find_reachable_index_pages(graph: DataFrame, start_urls: DataFrame) -> DataFrame:
    """Return the ``build_index_graph`` pages reachable by pagination from any start URL, with their ``n_hops``."""
    hops = compute_min_hops(_chain_nodes(graph, start_urls))
    return graph.join(
        hops.select(F.col("node").alias("page_id"), F.col("n_hops").cast("int")),
        "page_id",
    )


def pagination_chain_ends(graph: DataFrame, start_urls: DataFrame) -> DataFrame:
    """Return the page count, last page and end reason of the pagination chain for each run and start URL."""
    starts = start_urls.select(
        F.col("url").alias("start_url"), url_key("url").alias("url_key")
    ).distinct()
    first_pages = graph.select(*REQUEST_KEY, F.col("page_id").alias("node")).join(
        starts, "url_key", "left_semi"
    )
    reasons = graph.select(F.col("page_id").alias("last_node"), "stop_reason")
    chains = first_pages.join(
        find_chain_ends(_chain_nodes(graph, start_urls)), "node"
    ).join(reasons, "last_node")
    return lookup_join(
        cross_join_runs(starts, number_runs(graph)), chains, REQUEST_KEY, "left"
    ).select(
        "run_id",
        "start_url",
        F.coalesce("n_nodes", F.lit(0)).alias("n_pages"),
        F.col("last_node").alias("last_page_id"),
        F.coalesce(
            "stop_reason", F.when(F.col("loops"), "cycle"), F.lit("not_stored")
        ).alias("end_reason"),
    )


def detail_requests(index_pages: DataFrame, site: Site) -> DataFrame:
    """Return the distinct on-site requests generated by the listing links of the parsed index pages."""
    links = filter_allowed_domains(
        listing_links(index_pages, site.base_url), site.allowed_domains, "dst"
    )
    return links.select("run_id", url_key("dst").alias("url_key")).distinct()


def follow_links(
    requests: DataFrame, pages: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Return the first page, or page-derived row, matching each request. Dead links and unlinked pages are dropped."""
    deduplicated = first_per_key(
        pages.withColumn("url_key", url_key(url_column)), REQUEST_KEY, ["page_id"]
    )
    return deduplicated.join(requests, REQUEST_KEY, "left_semi").select(*pages.columns)


def route_pages(
    graph: DataFrame, start_urls: DataFrame, runs: DataFrame, site: Site
) -> DataFrame:
    """Return the distinct requests from the start URLs and ``build_index_graph`` pages for the numbered runs.

    ``page_kind`` is 'detail' for targets of listing links and 'index' otherwise.
    """
    starts = cross_join_runs(_start_keys(start_urls), runs).select(*REQUEST_KEY)
    next_pages = graph.filter(F.col("next_key").isNotNull()).select(
        "run_id", "next_key"
    )
    return _union_with_page_kind(
        starts.union(next_pages).distinct(), detail_requests(graph, site)
    )


def route_requests(
    graph: DataFrame, start_urls: DataFrame, detail_pages: DataFrame, site: Site
) -> DataFrame:
    """Return every run's requests with their ``page_kind`` and ``page_id``, which is null for pending requests."""
    requests = route_pages(
        find_reachable_index_pages(graph, start_urls),
        start_urls,
        number_runs(graph),
        site,
    )
    captures = detail_pages.groupBy("run_id", url_key("url").alias("url_key")).agg(
        F.min("page_id").alias("page_id")
    )
    return requests.join(
        _union_with_page_kind(graph.select(*captures.columns), captures),
        [*REQUEST_KEY, "page_kind"],
        "left",
    )


def _union_with_page_kind(index: DataFrame, detail: DataFrame) -> DataFrame:
    return index.withColumn("page_kind", F.lit("index")).unionByName(
        detail.withColumn("page_kind", F.lit("detail"))
    )


def crawl_listings(
    start_urls: DataFrame, index_pages: DataFrame, detail_pages: DataFrame, site: Site
) -> DataFrame:
    """Return the ``run_id`` and extracted record of every reachable listing page.

    Nearly every stored page was requested by the crawl, so extraction runs before the join with the requests.
    This way only the records, a tenth of the size of the pages, are shuffled.
    """
    requests = detail_requests(
        find_reachable_index_pages(build_index_graph(index_pages, site), start_urls),
        site,
    )
    records = extract_listings(detail_pages, site.detail, keep=["run_id", "page_id"])
    return follow_links(requests, records, "link").drop("page_id")
