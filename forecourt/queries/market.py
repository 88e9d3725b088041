"""Dashboard queries that aggregate listings by make, city, price and feature."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import dashboard, prices, shares
from forecourt.queries import sql
from forecourt.queries.inputs import load_listings
from forecourt.records import FEATURE_FIELDS
from forecourt.sources.tables import read_table


def price_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing counts and price statistics by make."""
    return prices.compute_price_stats(load_listings(spark, data_dir), ["make"])


PRICE_BY_MAKE_SQL = f"WITH {sql.LISTINGS_CTE} SELECT make, {sql.PRICE_STATS} FROM listings GROUP BY make"


def price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing counts and price statistics by city."""
    return prices.compute_price_stats(load_listings(spark, data_dir), ["city"])


PRICE_BY_CITY_SQL = f"WITH {sql.LISTINGS_CTE} SELECT city, {sql.PRICE_STATS} FROM listings GROUP BY city"


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings in price bins of width 50,000."""
    return prices.compute_price_histogram(load_listings(spark, data_dir))


PRICE_HISTOGRAM_SQL = f"""
WITH {sql.LISTINGS_CTE}
SELECT price_num // 50000 * 50000 AS band_start, count(*) AS n_listings
FROM listings WHERE price_num IS NOT NULL GROUP BY 1
"""


def feature_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market share and price statistics by fuel, transmission, colour, class and body style."""
    return prices.feature_breakdown(load_listings(spark, data_dir))


FEATURE_BREAKDOWN_SQL = f"WITH {sql.LISTINGS_CTE}" + sql.union_all(f"""
    SELECT '{name}' AS feature, {name} AS feature_value, {sql.PRICE_STATS},
        count(*) / (SELECT count(*) FROM listings) AS listing_share
    FROM listings GROUP BY {name}
    """ for name in FEATURE_FIELDS)


def price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by make and year of first use."""
    return prices.price_by_year(load_listings(spark, data_dir))


PRICE_BY_YEAR_SQL = f"""
WITH {sql.LISTINGS_CTE}, years AS (SELECT make, year_num, {sql.PRICE_STATS} FROM listings GROUP BY make, year_num)
SELECT *, avg_price - (
    SELECT avg_price FROM years earlier
    WHERE earlier.make IS NOT DISTINCT FROM years.make AND earlier.year_num < years.year_num
    ORDER BY year_num DESC LIMIT 1
) AS avg_change
FROM years
"""


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models per make by listing count."""
    return shares.get_top_models(load_listings(spark, data_dir))


TOP_MODELS_SQL = f"""
WITH {sql.LISTINGS_CTE}
SELECT make, model, count(*) AS n_listings,
    (row_number() OVER (PARTITION BY make ORDER BY count(*) DESC, model NULLS LAST))::INTEGER AS model_rank
FROM listings GROUP BY make, model QUALIFY model_rank <= 3
"""


def make_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each make's market share and rank per city, and its lift relative to the overall market."""
    return shares.compute_make_share_by_city(load_listings(spark, data_dir))


MAKE_SHARE_BY_CITY_SQL = f"""
WITH {sql.LISTINGS_CTE}, pairs AS (
    SELECT city, make, count(*) AS n_listings FROM listings WHERE city <> '' AND make <> '' GROUP BY city, make
)
SELECT *, n_listings / sum(n_listings) OVER (PARTITION BY city) AS city_share,
    city_share / (sum(n_listings) OVER (PARTITION BY make) / sum(n_listings) OVER ()) AS lift,
    (rank() OVER (PARTITION BY city ORDER BY n_listings DESC))::INTEGER AS make_rank
FROM pairs
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of price statistics over make, city and fuel."""
    return dashboard.dashboard_cube(load_listings(spark, data_dir))


DASHBOARD_CUBE_SQL = f"""
WITH {sql.LISTINGS_CTE}
SELECT make, city, fuel, grouping(make, city, fuel)::INTEGER AS gid, {sql.PRICE_STATS}
FROM listings GROUP BY CUBE (make, city, fuel) HAVING count(*) > 0
"""


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each saved dashboard filter."""
    return dashboard.dashboard_slices(
        load_listings(spark, data_dir), read_table(spark, data_dir, "dashboard_filters")
    )


DASHBOARD_SLICES_SQL = f"""
WITH {sql.LISTINGS_CTE}
SELECT filter_id, {sql.PRICE_STATS}
FROM dashboard_filters LEFT JOIN listings
    ON (coalesce(len(makes), 0) = 0 OR list_contains(makes, make))
    AND (coalesce(len(cities), 0) = 0 OR list_contains(cities, city))
    AND (coalesce(len(fuels), 0) = 0 OR list_contains(fuels, fuel))
    AND (coalesce(len(body_styles), 0) = 0 OR list_contains(body_styles, body_style))
    AND (price_min IS NULL OR price_num >= price_min) AND (price_max IS NULL OR price_num <= price_max)
    AND (year_min IS NULL OR year_num >= year_min) AND (year_max IS NULL OR year_num <= year_max)
    AND (km_max IS NULL OR km_num <= km_max)
GROUP BY filter_id
"""


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for automatic cars from 2015 or later with at most 150,000 km."""
    ranges = {"year_num": (2015, None), "km_num": (None, 150_000)}
    return dashboard.compute_slice_stats(
        load_listings(spark, data_dir), {"transmission": ["automatic"]}, ranges
    )


DASHBOARD_SLICE_SQL = f"""
WITH {sql.LISTINGS_CTE}
SELECT {sql.PRICE_STATS} FROM listings WHERE transmission = 'automatic' AND year_num >= 2015 AND km_num <= 150000
"""
