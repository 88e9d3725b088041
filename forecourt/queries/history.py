"""Queries that track market changes across crawl runs."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import history
from forecourt.plans.listing_tables import publish_table
from forecourt.queries import sql
from forecourt.queries.inputs import load_feed
from forecourt.records import FIELDS
from forecourt.sources.scratch import scratch_dir
from forecourt.sources.tables import read_table


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the listings added, removed or changed in each run."""
    return history.detect_run_changes(load_feed(spark, data_dir))


RUN_CHANGES_SQL = f"""
WITH {sql.OBSERVATIONS_CTE}
SELECT runs.run_id, coalesce(a.link, b.link) AS link,
    CASE WHEN a.link IS NULL THEN 'new' WHEN b.link IS NULL THEN 'gone' ELSE 'changed' END AS change_kind,
    a.price AS old_price, b.price AS new_price
FROM sightings a FULL JOIN sightings b ON a.link = b.link AND a.run_number + 1 = b.run_number
JOIN runs ON runs.run_number = coalesce(b.run_number, a.run_number + 1)
WHERE runs.run_number > 1 AND ({" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in FIELDS)})
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each listing's price history as a table of validity intervals (SCD Type 2)."""
    return publish_table(
        history.build_price_history(load_feed(spark, data_dir)),
        scratch_dir(spark, "history"),
        "periods",
    )


PRICE_HISTORY_SQL = f"""
WITH {sql.OBSERVATIONS_CTE}, numbered AS (
    SELECT link, run_id, price_num, row_number() OVER (PARTITION BY link ORDER BY run_id)
        - row_number() OVER (PARTITION BY link, price_num ORDER BY run_id) AS series
    FROM sightings WHERE price_num IS NOT NULL
)
SELECT link, min(run_id) AS from_run_id, lead(min(run_id)) OVER periods AS until_run_id, price_num,
    count(*) AS n_sightings, price_num - lag(price_num) OVER periods AS price_change
FROM numbered GROUP BY link, price_num, series WINDOW periods AS (PARTITION BY link ORDER BY min(run_id))
"""


def inventory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing counts and median price per make and run."""
    return history.compute_inventory_trend(
        load_feed(spark, data_dir), read_table(spark, data_dir, "crawl_runs")
    )


INVENTORY_TREND_SQL = f"""
WITH {sql.OBSERVATIONS_CTE}, marked AS (
    SELECT *, run_id = min(run_id) OVER (PARTITION BY link) AS is_new FROM sightings
), grid AS (SELECT run_id, unnest((SELECT list(DISTINCT make) FROM sightings)) AS make FROM runs)
SELECT g.run_id, g.make, started_at, count(link) AS n_listings, count(*) FILTER (is_new) AS n_new,
    median(price_num::DOUBLE) AS median_price,
    avg(count(link)) OVER (PARTITION BY g.make ORDER BY g.run_id ROWS 3 PRECEDING) AS moving_listings
FROM grid g LEFT JOIN crawl_runs c ON c.run_id = g.run_id
LEFT JOIN marked m ON m.run_id = g.run_id AND m.make IS NOT DISTINCT FROM g.make
GROUP BY g.run_id, g.make, started_at
"""


def market_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market snapshot per city as of the start of each month."""
    return history.compute_monthly_snapshots(load_feed(spark, data_dir))


MARKET_AS_OF_SQL = f"""
WITH months AS (
    SELECT DISTINCT date_trunc('month', scraped_at + INTERVAL 14 DAY)::DATE AS as_of FROM listing_feed
), latest AS (
    SELECT as_of, link, city, scraped_at, {sql.number("price")} AS price_num
    FROM months JOIN listing_feed ON scraped_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, link ORDER BY scraped_at DESC, row_id) = 1
)
SELECT as_of, city, {sql.PRICE_STATS} FROM latest WHERE scraped_at >= as_of - INTERVAL 336 HOUR GROUP BY as_of, city
"""


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained asking price index from listings matched across consecutive runs."""
    return history.compute_price_index(load_feed(spark, data_dir))


PRICE_INDEX_SQL = f"""
WITH {sql.OBSERVATIONS_CTE}, moves AS (
    SELECT b.run_id, a.price_num AS old_price, b.price_num AS new_price
    FROM sightings a JOIN sightings b ON a.link = b.link AND a.run_number + 1 = b.run_number
    WHERE a.price_num > 0 AND b.price_num > 0
), ratios AS (
    SELECT run_id, count(new_price) AS n_matched, count(*) FILTER (new_price < old_price) AS n_cuts,
        count(*) FILTER (new_price > old_price) AS n_rises, coalesce(geomean(new_price / old_price), 1) AS price_ratio
    FROM runs LEFT JOIN moves USING (run_id) GROUP BY run_id
)
SELECT *, 100 * product(price_ratio) OVER (ORDER BY run_id) AS index_value FROM ratios
"""


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves per make, treating active listings as right-censored."""
    return history.estimate_listing_survival(load_feed(spark, data_dir))


LISTING_SURVIVAL_SQL = f"""
WITH {sql.OBSERVATIONS_CTE}, lives AS (
    SELECT first(make ORDER BY row_id) AS make, (max(run_number) - min(run_number) + 1)::INTEGER AS n_runs,
        max(run_id) < (SELECT max(run_id) FROM runs) AS has_left
    FROM sightings GROUP BY link
), endings AS (
    SELECT make, n_runs, (sum(count(*)) OVER (PARTITION BY make ORDER BY n_runs DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (has_left) AS n_left, count(*) FILTER (NOT has_left) AS n_still_listed
    FROM lives GROUP BY make, n_runs
)
SELECT *, product(1 - n_left / n_at_risk) OVER (PARTITION BY make ORDER BY n_runs) AS survival FROM endings
"""
