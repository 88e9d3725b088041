"""Queries that value cars against comparable listings."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import regression, relisting, valuation
from forecourt.queries import sql
from forecourt.queries.inputs import load_listings


def city_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's price premium over the median for the same make, model and year."""
    return valuation.compute_city_price_premium(load_listings(spark, data_dir))


CITY_PRICE_PREMIUM_SQL = f"""
WITH {sql.LISTINGS_CTE}, ratios AS (
    SELECT city, price_num / median(price_num::DOUBLE) OVER peers AS ratio
    FROM listings WHERE price_num > 0 AND year_num IS NOT NULL AND make <> '' AND model <> ''
    WINDOW peers AS (PARTITION BY make, model, year_num) QUALIFY count(*) OVER peers >= 3
)
SELECT city, count(*) AS n_listings, count(*) FILTER (ratio > 1) AS n_above, median(ratio) AS median_ratio
FROM ratios GROUP BY city
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asking price outliers for each model using the 1.5 * IQR rule."""
    return valuation.find_price_outliers(load_listings(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH {sql.LISTINGS_CTE}, quartiles AS (
    SELECT make, model, quantile_cont(price_num::DOUBLE, 0.25) AS q1, quantile_cont(price_num::DOUBLE, 0.75) AS q3
    FROM listings WHERE make <> '' AND model <> '' GROUP BY make, model HAVING count(price_num) >= 5
)
SELECT link, make, model, price_num, q1, q3, if(price_num < q1, 'low', 'high') AS side
FROM listings JOIN quartiles USING (make, model)
WHERE price_num NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car's price with other listings of the same model within one year and 20,000 km."""
    return valuation.compute_comparable_prices(load_listings(spark, data_dir))


COMPARABLE_PRICES_SQL = f"""
WITH {sql.LISTINGS_CTE}, cars AS (
    SELECT * FROM listings
    WHERE price_num > 0 AND km_num IS NOT NULL AND year_num IS NOT NULL AND make <> '' AND model <> ''
)
SELECT a.link, a.price_num, count(b.link) AS n_comparables, avg(b.price_num) AS avg_comparable_price,
    a.price_num / avg(b.price_num) AS price_ratio
FROM cars a LEFT JOIN cars b ON a.make = b.make AND a.model = b.model AND a.link <> b.link
    AND abs(a.year_num - b.year_num) <= 1 AND abs(a.km_num - b.km_num) <= 20000
GROUP BY a.link, a.price_num
"""


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest neighbors of the same model."""
    return valuation.find_similar_listings(load_listings(spark, data_dir))


def relisted_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that are likely the same car posted under different links."""
    return relisting.find_relisted_cars(load_listings(spark, data_dir))


RELISTED_CARS_SQL = f"""
WITH RECURSIVE {sql.LISTINGS_CTE}, matches AS (
    SELECT a.link, b.link AS other
    FROM listings a JOIN listings b USING (make, model, color, city, year_num)
    WHERE '' NOT IN (make, model, color, city) AND abs(a.km_num - b.km_num) <= 2000
        AND a.price_num > 0 AND b.price_num > 0
        AND 10 * abs(a.price_num - b.price_num)::HUGEINT <= greatest(a.price_num, b.price_num)
), reached(link, other) AS (
    SELECT link, link FROM listings
    UNION
    SELECT reached.link, matches.other FROM reached JOIN matches ON matches.link = reached.other
)
SELECT link, min(other) AS car_link, count(*) AS n_links FROM reached GROUP BY link
"""


def depreciation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's depreciation per year of age and per 10,000 km."""
    return regression.fit_depreciation_rates(load_listings(spark, data_dir))


# Each slope is a partial regression coefficient: log price regressed on one predictor residualized on the other.
DEPRECIATION_RATES_SQL = f"""
WITH {sql.LISTINGS_CTE}, cars AS (
    SELECT make, model, ln(price_num) AS p, year_num - 2015 AS y, km_num / 10000 AS k FROM listings
    WHERE price_num > 0 AND km_num IS NOT NULL AND year_num BETWEEN 1950 AND 2030 AND make <> '' AND model <> ''
), parts AS (
    SELECT *, y - k * regr_slope(y, k) OVER m AS own_y, k - y * regr_slope(k, y) OVER m AS own_k,
        min(p) OVER m < max(p) OVER m AND abs(corr(y, k) OVER m) < 1 - 1e-13 AS fits
    FROM cars WINDOW m AS (PARTITION BY make, model)
)
SELECT make, model, count(*) AS n_listings,
    regr_slope(p, own_y) FILTER (fits) AS per_year, regr_slope(p, own_k) FILTER (fits) AS per_10000_km,
    regr_r2(p, y) FILTER (fits) + regr_r2(p, own_k) FILTER (fits) AS r_squared
FROM parts GROUP BY make, model HAVING count(*) >= 10
"""


def price_feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price effects of make, fuel, transmission, body style, year and mileage, all else being equal."""
    return regression.fit_price_feature_effects(load_listings(spark, data_dir))
