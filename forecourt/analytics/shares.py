"""Market share analysis: top models, make share by city and frequent feature combinations."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import empty_to_null, has_text
from forecourt.operators.dedup import top_k_per_key
from forecourt.operators.joins import lookup_join
from forecourt.records import CATEGORY_FIELDS
from forecourt.sources.scratch import materialize


def get_top_models(listings: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` models per make by listing count, breaking ties by name with nulls last."""
    counts = listings.groupBy("make", "model").agg(F.count("*").alias("n_listings"))
    return top_k_per_key(
        counts,
        ["make"],
        [F.desc("n_listings"), F.asc_nulls_last("model")],
        k,
        "model_rank",
    )


def compute_make_share_by_city(listings: DataFrame) -> DataFrame:
    """Compute each make's share and rank per city. ``lift`` is its city share divided by its overall market share."""
    valid_listings = listings.filter(has_text("city", "make"))
    city_make_counts = materialize(
        valid_listings.groupBy("city", "make").agg(F.count("*").alias("n_listings")),
        "city-makes",
    )
    make_totals = city_make_counts.groupBy("make").agg(
        F.sum("n_listings").alias("n_make")
    )

    # Rank distinct counts rather than makes: n listings produce fewer than sqrt(2n) distinct counts.
    higher_counts_window = (
        Window.partitionBy("city")
        .orderBy(F.desc("n_listings"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_frequencies = city_make_counts.groupBy("city", "n_listings").agg(
        F.count("*").alias("n_makes")
    )
    ranks = count_frequencies.withColumns(
        {
            "make_rank": (
                F.zeroifnull(F.sum("n_makes").over(higher_counts_window)) + 1
            ).cast("int"),
            "n_city": F.sum(F.col("n_makes") * F.col("n_listings")).over(
                Window.partitionBy("city")
            ),
        }
    )
    city_share = F.col("n_listings") / F.col("n_city")
    market_share = F.col("n_make") / city_make_counts.agg(F.sum("n_listings")).scalar()
    return lookup_join(
        lookup_join(city_make_counts, ranks, ["city", "n_listings"]),
        make_totals,
        ["make"],
    ).select(
        "city",
        "make",
        "n_listings",
        city_share.alias("city_share"),
        (city_share / market_share).alias("lift"),
        "make_rank",
    )


def find_frequent_itemsets(
    listings: DataFrame,
    min_support: float = 0.01,
    fields: Sequence[str] = CATEGORY_FIELDS,
) -> DataFrame:
    """Find all itemsets of two or more field values that occur in at least ``min_support`` of the listings.

    ``lift`` is the itemset's support divided by its expected support if the values were independent.
    """
    items = F.array_compact(
        F.array(
            *(F.concat(F.lit(f"{field}="), empty_to_null(field)) for field in fields)
        )
    )
    baskets = materialize(listings.select(items.alias("items")), "baskets")
    n_baskets = max(baskets.count(), 1)
    # FP-growth converts support back to a count in floating point, so subtract 0.5 to avoid rounding errors.
    min_count = max(ceil(Fraction(str(min_support)) * n_baskets), 1)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=listings.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = materialize(fp_growth.fit(baskets).freqItemsets, "bundles")

    item_supports = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), (F.col("freq") / n_baskets).alias("share")
    )
    exploded_items = (
        itemsets.filter(F.size("items") > 1)
        .withColumn("item", F.explode("items"))
        .join(item_supports, "item")
    )
    field = F.substring_index("item", "=", 1)
    value = F.substr("item", F.instr("item", "=") + 1)
    itemset_stats = exploded_items.groupBy("items", "freq").agg(
        *(F.max(F.when(field == name, value)).alias(name) for name in fields),
        F.product("share").alias("expected"),
    )
    support = F.col("freq") / n_baskets
    return itemset_stats.select(
        *fields,
        F.size("items").alias("n_fields"),
        F.col("freq").alias("n_listings"),
        support.alias("support"),
        (support / F.col("expected")).alias("lift"),
    )
