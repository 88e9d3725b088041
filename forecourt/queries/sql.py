"""DuckDB SQL fragments shared by the SQL equivalents of the queries."""

from collections.abc import Iterable

from forecourt.records import FIELDS, HEADLINE_FIELDS

_WHITE_SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def stripped(text: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def number(text: str, data_type: str = "BIGINT") -> str:
    """Build SQL that parses the first token as an integer, or yields null if it is invalid."""
    token = f"replace(split_part({stripped(text)}, ' ', 1), ',', '')"
    return f"try_cast(regexp_extract({token}, '^[0-9]+$') AS {data_type})"


def host(url: str) -> str:
    """Build SQL that extracts the URL's lowercase host, or yields null if it has none."""
    authority = f"regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)"
    return f"nullif(lower(split_part(string_split({authority}, '@')[-1], ':', 1)), '')"


def is_on_site(url: str) -> str:
    """Build SQL that checks whether the URL is on the site's domain or a subdomain."""
    return (
        f"({host(url)} = 'motors.example' OR ends_with({host(url)}, '.motors.example'))"
    )


def key(url: str) -> str:
    """Build SQL that canonicalizes the URL by removing its fragment and sorting its query parameters."""
    without_fragment = f"split_part({url}, '#', 1)"
    sorted_params = f"list_sort(string_split(substr({without_fragment}, strpos({without_fragment}, '?') + 1), '&'))"
    canonical_url = f"split_part({without_fragment}, '?', 1) || '?' || array_to_string({sorted_params}, '&')"
    return f"CASE WHEN contains({without_fragment}, '?') THEN {canonical_url} ELSE {without_fragment} END"


def union_all(statements: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(statements)


RECORD_COLUMNS = ", ".join(FIELDS)
CSV_ROUND_TRIP_COLUMNS = ", ".join(
    name if name in HEADLINE_FIELDS else f"nullif({name}, '') AS {name}"
    for name in FIELDS
)

NUMERIC_COLUMNS = f"{number('price')} AS price_num, {number('km')} AS km_num, {number('used_since', 'INTEGER')} AS year_num"

LISTINGS_CTE = f"""listings AS (
    SELECT *, {NUMERIC_COLUMNS} FROM listing_feed
    WHERE row_id IN (SELECT min(row_id) FROM listing_feed GROUP BY link)
)"""

OBSERVATIONS_CTE = f"""runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id) AS run_number
    FROM (SELECT DISTINCT run_id FROM listing_feed)
), sightings AS (
    SELECT *, {NUMERIC_COLUMNS} FROM listing_feed JOIN runs USING (run_id)
    WHERE row_id IN (SELECT min(row_id) FROM listing_feed GROUP BY run_id, link)
)"""

PRICE_STATS = """count(link) AS n_listings, count(price_num) AS n_priced,
    min(price_num) AS min_price, max(price_num) AS max_price,
    avg(price_num) AS avg_price, median(price_num::DOUBLE) AS median_price"""
