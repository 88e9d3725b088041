"""Market trends across crawl runs. Every function takes the full feed.

Windows partitioned by link operate on observations (at most one per link and run), never on raw feed rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.analytics.prices import compute_price_stats
from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import to_observations, with_numeric_columns
from forecourt.operators.runs import cross_join_runs, number_runs
from forecourt.records import FIELDS
from forecourt.sources.scratch import materialize


def _link_history_window() -> WindowSpec:
    return Window.partitionBy("link").orderBy("run_id")


def detect_run_changes(feed: DataFrame) -> DataFrame:
    """Return the links that are 'new', 'gone' or 'changed' in each run compared with the previous run."""
    runs = number_runs(feed)
    link_window = _link_history_window()
    run_number = F.col("run_number")
    record = F.struct(*(field for field in FIELDS if field != "link"))
    observations = (
        to_observations(feed)
        .join(runs, "run_id")
        .select("link", *runs.columns, record.alias("record"))
    )
    compared = observations.withColumns(
        {
            "before": F.when(
                F.lag(run_number).over(link_window) == run_number - 1,
                F.lag("record").over(link_window),
            ),
            "stays": F.lead(run_number).over(link_window).eqNullSafe(run_number + 1),
        }
    )
    price = F.col("record.price")
    null_price = F.lit(None).cast("string")
    upsert_kind = F.when(F.col("before").isNull() & (run_number > 1), "new").when(
        F.col("before") != F.col("record"), "changed"
    )
    delete_kind = F.when(~F.col("stays"), "gone")
    events = F.stack(
        F.lit(2),
        run_number,
        upsert_kind,
        F.col("before.price"),
        price,
        run_number + 1,
        delete_kind,
        price,
        null_price,
    )
    return (
        compared.select(
            "link", events.alias("run_number", "change_kind", "old_price", "new_price")
        )
        .filter(F.col("change_kind").isNotNull())
        .join(runs, "run_number")
        .select("run_id", "link", "change_kind", "old_price", "new_price")
    )


def build_price_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per link. Each price is valid from its first run until the run it changes."""
    link_window = _link_history_window()
    price = F.col("price_num")
    priced = to_observations(feed).filter(price.isNotNull())
    with_changes = priced.withColumns(
        {
            "price_change": price - F.lag(price).over(link_window),
            "n_from_here": F.count("*").over(Window.partitionBy("link"))
            - F.row_number().over(link_window)
            + 1,
        }
    )
    return with_changes.filter(~F.col("price_change").eqNullSafe(0)).select(
        "link",
        F.col("run_id").alias("from_run_id"),
        F.lead("run_id").over(link_window).alias("until_run_id"),
        price,
        (F.col("n_from_here") - F.lead("n_from_here", 1, 0).over(link_window)).alias(
            "n_sightings"
        ),
        "price_change",
    )


def compute_inventory_trend(
    feed: DataFrame, crawl_runs: DataFrame, window_size: int = 4
) -> DataFrame:
    """Compute inventory, its ``window_size``-run moving average, new listings and median price per make and run."""
    keys = ["run_id", "make"]
    observations = materialize(
        to_observations(feed).select("link", *keys, "price_num"), "sightings"
    )
    new_counts = (
        first_per_key(observations, ["link"], ["run_id"])
        .groupBy(*keys)
        .agg(F.count("*").alias("n_new"))
    )
    runs = number_runs(feed).join(
        crawl_runs.select("run_id", "started_at"), "run_id", "left"
    )
    spine = cross_join_runs(observations.select("make").distinct(), runs)
    trend = lookup_join(
        lookup_join(spine, compute_price_stats(observations, keys), keys, "left"),
        new_counts,
        keys,
        "left",
    )
    rolling_window = (
        Window.partitionBy("make").orderBy("run_id").rowsBetween(1 - window_size, 0)
    )
    return trend.fillna(0, ["n_listings", "n_new"]).select(
        *keys,
        "started_at",
        "n_listings",
        "n_new",
        "median_price",
        F.avg("n_listings").over(rolling_window).alias("moving_listings"),
    )


def compute_monthly_snapshots(
    feed: DataFrame, max_age: timedelta = timedelta(days=14)
) -> DataFrame:
    """Compute month-start price statistics per city, using each link's latest row no older than ``max_age``.

    Each row is exploded into the snapshot dates it is valid for, which avoids a range join.
    """
    scraped_at = F.col("scraped_at")
    first_month = F.date_add(
        F.last_day((scraped_at - timedelta(microseconds=1)).cast("date")), 1
    )
    snapshot_dates = F.array(
        *(F.add_months(first_month, offset) for offset in range(max_age.days // 28 + 1))
    )
    eligible = feed.withColumn("as_of", F.explode(snapshot_dates)).filter(
        F.col("as_of").cast("timestamp_ntz") <= scraped_at + max_age
    )
    latest = first_per_key(eligible, ["link", "as_of"], [scraped_at.desc(), "row_id"])
    return compute_price_stats(with_numeric_columns(latest), ["as_of", "city"])


def compute_price_index(feed: DataFrame) -> DataFrame:
    """Compute a chained price index (first run = 100) from links present in consecutive runs."""
    runs = number_runs(feed)
    link_window = _link_history_window()
    run_number = F.col("run_number")
    price = F.col("price_num")
    old_price = F.col("old_price")
    priced = to_observations(feed).filter(price > 0).join(runs, "run_id")
    matched = priced.withColumn(
        "old_price",
        F.when(
            F.lag(run_number).over(link_window) == run_number - 1,
            F.lag(price).over(link_window),
        ),
    )
    price_changes = matched.groupBy("run_id").agg(
        F.count(old_price).alias("n_matched"),
        F.count_if(price < old_price).alias("n_cuts"),
        F.count_if(price > old_price).alias("n_rises"),
        F.avg(F.log(price / old_price)).alias("log_ratio"),
    )
    per_run = runs.select("run_id").join(price_changes, "run_id", "left").fillna(0)
    index = 100 * F.exp(F.sum("log_ratio").over(Window.orderBy("run_id")))
    return per_run.withColumns(
        {"price_ratio": F.exp("log_ratio"), "index_value": index}
    ).drop("log_ratio")


def estimate_listing_survival(feed: DataFrame) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve per make: the share of links still listed after each number of runs."""
    runs = number_runs(feed)
    durations = (
        feed.groupBy("link")
        .agg(
            F.min_by("make", "row_id").alias("make"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("run_id"),
        )
        .join(
            runs.select(
                F.col("run_id").alias("first_run_id"),
                F.col("run_number").alias("first_number"),
            ),
            "first_run_id",
        )
        .join(runs, "run_id")
        .select(
            "make",
            (F.col("run_number") - F.col("first_number") + 1).alias("duration"),
            (F.col("run_number") < F.col("n_runs")).alias("has_left"),
        )
    )
    event_counts = durations.groupBy("make", F.col("duration").alias("n_runs")).agg(
        F.count_if("has_left").alias("n_left"),
        F.count_if(~F.col("has_left")).alias("n_still_listed"),
    )
    make_window = Window.partitionBy("make")
    n_at_risk = F.sum(F.col("n_left") + F.col("n_still_listed")).over(
        make_window.orderBy(F.desc("n_runs"))
    )
    survival = F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(
        make_window.orderBy("n_runs")
    )
    at_risk = event_counts.select(
        "make", "n_runs", n_at_risk.alias("n_at_risk"), "n_left", "n_still_listed"
    )
    return at_risk.withColumn("survival", survival)
