"""Exploratory analysis queries: distributions, correlations, patterns and approximate aggregates."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics import patterns, shares, sketches, statistics
from forecourt.operators.bloom import BloomFilter
from forecourt.plans.listing_tables import publish_table
from forecourt.queries import sql
from forecourt.queries.inputs import load_feed, load_listings
from forecourt.records import CATEGORY_FIELDS
from forecourt.sources.scratch import scratch_dir
from forecourt.sources.tables import read_table


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for price, mileage and year."""
    return statistics.compute_numeric_summary(load_listings(spark, data_dir))


NUMERIC_SUMMARY_SQL = f"WITH {sql.LISTINGS_CTE}" + sql.union_all(f"""
    SELECT '{name}' AS measure_name, count(x) AS n_values, count(*) - count(x) AS n_missing,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
        quantile_cont(x::DOUBLE, 0.25) AS q1, quantile_cont(x::DOUBLE, 0.5) AS q2, quantile_cont(x::DOUBLE, 0.75) AS q3
    FROM (SELECT {column}::BIGINT AS x FROM listings)
    """ for name, column in statistics.MEASURES.items())


def price_vs_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on mileage for each make."""
    return statistics.regress_price_on_km(load_listings(spark, data_dir))


PRICE_VS_KM_SQL = f"""
WITH {sql.LISTINGS_CTE}
SELECT make, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT price_num) > 1 AND count(DISTINCT km_num) > 1
        THEN corr(price_num, km_num) END AS correlation,
    CASE WHEN count(DISTINCT km_num) > 1 THEN regr_slope(price_num, km_num) END AS slope
FROM listings WHERE price_num IS NOT NULL AND km_num IS NOT NULL GROUP BY make
"""


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between price, mileage and year."""
    return statistics.compute_numeric_correlations(load_listings(spark, data_dir))


NUMERIC_CORRELATIONS_SQL = f"WITH {sql.LISTINGS_CTE}" + sql.union_all(f"""
    SELECT '{name_a}' AS measure_a, '{name_b}' AS measure_b, count(*) AS n_pairs,
        nullif(corr({a}, {b}), 'NaN') AS pearson, nullif(corr(rank_a, rank_b), 'NaN') AS spearman
    FROM (
        SELECT {a}, {b},
            rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2 AS rank_a,
            rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2 AS rank_b
        FROM listings WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    )
    """ for (name_a, a), (name_b, b) in combinations(statistics.MEASURES.items(), 2))


def feature_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of categorical fields."""
    return statistics.compute_feature_association(load_listings(spark, data_dir))


FEATURE_ASSOCIATION_SQL = f"WITH {sql.LISTINGS_CTE}" + sql.union_all(f"""
    SELECT '{a}' AS field_a, '{b}' AS field_b, coalesce(sum(n), 0)::BIGINT AS n_listings,
        count(DISTINCT a) AS n_values_a, count(DISTINCT b) AS n_values_b,
        CASE WHEN least(n_values_a, n_values_b) > 1
            THEN greatest(n_listings * (sum(n * n / (n_a * n_b)) - 1), 0) END AS chi_square,
        sqrt(chi_square / (n_listings * (least(n_values_a, n_values_b) - 1))) AS cramers_v
    FROM (
        SELECT {a} AS a, {b} AS b, count(*) AS n,
            sum(count(*)) OVER (PARTITION BY {a}) AS n_a, sum(count(*)) OVER (PARTITION BY {b}) AS n_b
        FROM listings WHERE {a} <> '' AND {b} <> '' GROUP BY {a}, {b}
    )
    """ for a, b in combinations(sorted(CATEGORY_FIELDS), 2))


def feature_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of make, city and features with at least 1% support."""
    return shares.find_frequent_itemsets(load_listings(spark, data_dir))


_CATEGORIES = ", ".join(CATEGORY_FIELDS)
_VALUE_SHARES = " * ".join(
    f"coalesce((SELECT support FROM bundles s WHERE s.n_fields = 1 AND s.{name} = b.{name}), 1)"
    for name in CATEGORY_FIELDS
)
FEATURE_BUNDLES_SQL = f"""
WITH {sql.LISTINGS_CTE}, bundles AS (
    SELECT {_CATEGORIES}, (8 - bit_count(grouping({_CATEGORIES})))::INTEGER AS n_fields,
        count(*) AS n_listings, count(*) / (SELECT count(*) FROM listings) AS support
    FROM (SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in CATEGORY_FIELDS)} FROM listings)
    GROUP BY CUBE ({_CATEGORIES})
    HAVING 100 * count(*) >= (SELECT count(*) FROM listings) AND n_fields = list_count([{_CATEGORIES}])
)
SELECT *, support / ({_VALUE_SHARES}) AS lift FROM bundles b WHERE n_fields > 1
"""


def notable_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the market slices with the most significant price deviations and trends."""
    return patterns.find_significant_patterns(load_listings(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per make from stored sketches, for each run and over a four-run window."""
    link_sketches = sketches.build_link_sketches(load_feed(spark, data_dir))
    return sketches.estimate_distinct_links(
        publish_table(link_sketches, scratch_dir(spark, "sketches"), "links")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per model, per make and overall."""
    return sketches.estimate_price_quantiles(load_listings(spark, data_dir))


def approx_frequent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the make, model and year combinations that account for at least 0.5% of the feed."""
    return sketches.find_frequent_combinations(load_feed(spark, data_dir))


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured URLs that do not match a stored Bloom filter of seen URLs."""
    path = f"{scratch_dir(spark, 'seen-filter')}/blocks"
    BloomFilter.of(read_table(spark, data_dir, "seen_urls"), "url").save(path)
    urls = (
        read_table(spark, data_dir, "detail_pages")
        .groupBy("url")
        .agg(F.min("page_id").alias("page_id"))
    )
    return BloomFilter.load(spark, path).drop_members(urls, "url")
