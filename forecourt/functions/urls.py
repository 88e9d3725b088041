"""URL expressions. They accept any string, since scraped links are often not valid URLs."""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import empty_to_null

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*+://(?:[^/?#]*@)?([^/?#:]*)"


def absolute_url(base_url: str, href: Column | str) -> Column:
    """Append the href to the base URL unchanged, even if it is empty or already absolute."""
    return F.concat(F.lit(base_url), href)


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host without user info or port. Return null if the URL has no host."""
    host = F.regexp_extract(url, _HOST, 1)
    # The first ``lower`` call on an executor takes seconds to load Unicode tables, which few URLs need.
    is_ascii = F.octet_length(url) == F.length(url)
    return empty_to_null(
        F.when(is_ascii, F.translate(host, ascii_uppercase, ascii_lowercase)).otherwise(
            F.lower(host)
        )
    )


def in_domains(host: Column | str, domains: Iterable[str]) -> Column:
    """Return whether the host is one of the domains or a subdomain of one, or null for a null host."""
    dotted_host = F.concat(F.lit("."), host)
    return reduce(
        or_,
        (dotted_host.endswith(f".{domain.lower()}") for domain in domains),
        F.lit(False),
    )


def domain_suffixes(host: Column | str) -> Column:
    """Return the host and all its parent domains, longest first: 'a.b.c', 'b.c', 'c'."""
    labels = F.split(host, r"\.")
    return F.transform(
        labels,
        lambda _, index: F.array_join(F.slice(labels, index + 1, F.size(labels)), "."),
    )


def url_key(url: Column | str) -> Column:
    """Build a request deduplication key by dropping the URL's fragment and sorting its query parameters."""
    request_url = F.substring_index(url, "#", 1)
    query_params = F.split(F.substr(request_url, F.instr(request_url, "?") + 1), "&")
    canonical_url = F.concat(
        F.substring_index(request_url, "?", 1),
        F.lit("?"),
        F.array_join(F.sort_array(query_params), "&"),
    )
    return F.when(request_url.contains("?"), canonical_url).otherwise(request_url)
