"""Approximate aggregations using bounded-memory sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import has_text
from forecourt.operators.runs import number_runs

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers: at most 16 KB for a standard error of 0.8%.
_HLL_PRECISION = 14
# A rank error of about 0.2%. Unlike ``percentile_approx``, a KLL sketch keeps large integers exact.
_KLL_SIZE = 1600
# Number of hash buckets to pre-aggregate into before the final single-task merge.
_MERGE_GROUPS = 64


def build_link_sketches(feed: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog ``sketch`` of links for each run and make."""
    sketch = F.hll_sketch_agg(F.xxhash64("link"), _HLL_PRECISION)
    return feed.groupBy("run_id", "make").agg(
        F.count("*").alias("n_records"), sketch.alias("sketch")
    )


def estimate_distinct_links(sketches: DataFrame, window_size: int = 4) -> DataFrame:
    """Estimate distinct links per make, for each run and over a rolling window of ``window_size`` runs.

    Only the output of ``build_link_sketches`` is needed.
    """
    numbered = sketches.join(number_runs(sketches), "run_id")
    exploded = numbered.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_size - 1)))
    )
    current_run_stats = F.when(
        F.col("age") == 0,
        F.struct(
            "run_id", "n_records", F.hll_sketch_estimate("sketch").alias("approx_links")
        ),
    )
    window_stats = exploded.groupBy("make", F.col("run_number") + F.col("age")).agg(
        F.max(current_run_stats).alias("own"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_span"),
    )
    return window_stats.filter(F.col("own").isNotNull()).select(
        "own.run_id",
        "make",
        "own.n_records",
        "own.approx_links",
        F.col("in_span").alias(f"approx_links_{window_size}_runs"),
    )


def find_frequent_combinations(
    feed: DataFrame,
    fields: Sequence[str] = ("make", "model", "used_since"),
    min_support: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Return approximate counts of the value combinations whose support is at least ``min_support``.

    Support is the fraction of rows with that combination, among rows with all ``fields`` populated. Counts are off
    by less than ``error / 2`` times the row count, so nothing below ``min_support - error`` is reported.
    """
    # A frequent-items sketch with M slots is off by at most 3.5 / M of the rows.
    n_slots = int(8 / error)
    top_k = int(2 / (min_support - error))
    items = feed.filter(has_text(*fields)).select(
        F.to_json(F.struct(*fields)).alias("item")
    )
    partial_counts = items.groupBy(F.pmod(F.xxhash64("item"), _MERGE_GROUPS)).agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k(item, {top_k}, {max(n_slots, top_k)})").alias("top"),
    )
    merged = partial_counts.agg(
        F.sum("n").alias("n_total"), F.flatten(F.collect_list("top")).alias("top")
    )
    combination = F.from_json("item", ", ".join(f"{field} string" for field in fields))
    return (
        merged.select("n_total", F.inline("top"))
        .filter(F.col("count") >= F.col("n_total") * (min_support - error / 2))
        .select(
            combination.alias("combination"),
            F.col("count").alias("approx_records"),
            "n_total",
        )
        .select("combination.*", "approx_records", "n_total")
    )


def estimate_price_quantiles(
    listings: DataFrame, quantiles: Mapping[str, float] = PRICE_QUANTILES
) -> DataFrame:
    """Estimate price quantiles per model, per make and overall by rolling up one KLL sketch per model."""
    model_sketches = (
        listings.filter(F.col("price_num").isNotNull())
        .groupBy("make", "model")
        .agg(F.kll_sketch_agg_bigint("price_num", _KLL_SIZE).alias("sketch"))
    )
    grain = (
        F.when(F.grouping("make") == 1, "all")
        .when(F.grouping("model") == 1, "make")
        .otherwise("model")
    )
    merged = model_sketches.rollup("make", "model").agg(
        grain.alias("grain"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    estimates = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(name)
        for name, p in quantiles.items()
    )
    return merged.select(
        "grain",
        "make",
        "model",
        F.kll_sketch_get_n_bigint("sketch").alias("n_priced"),
        *estimates,
    )
