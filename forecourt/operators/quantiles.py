"""Exact quantiles and ranks that never collect all of a group's values into a single task.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task's memory. This module
instead aggregates value counts into narrow log-scale buckets (bands), whose number per group is bounded
regardless of row count. Cumulative counts identify the bands that contain the target ranks, and only those
bands are sorted. A band can contain arbitrarily many distinct doubles, so it is first split into slices.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.operators.running import with_running_sum

# Integer bands are 1.6% wide: 2,800 of them cover all positive bigints, and a band near one million
# contains at most 16,000 distinct values. Doubles are denser, so their bands are 0.006% wide.
_BANDS_PER_LOG_UNIT = {"int": 2**6, "bigint": 2**6, "double": 2**14}
_SLICES_PER_BAND = 2**12
_SALTS = 256


def exact_sum(column: Column | str) -> Column:
    """Sum integers as ``decimal(38,0)`` so that extreme prices do not overflow."""
    return F.sum(
        (F.col(column) if isinstance(column, str) else column).cast("decimal(38,0)")
    )


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per group, including nulls."""
    return df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("n")
    )


def describe(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics from ``value_counts`` output, one row per group.

    The columns are ``n_rows``, ``n_values`` (non-null count), ``min_value``, ``max_value``, ``mean_value``
    and one for each named quantile. Quantile p is interpolated at position p(n-1) of the sorted values.
    """
    banded_counts = counts.withColumn("band", _band(counts))
    target_bands = _find_quantile_bands(banded_counts, keys, list(quantiles.values()))
    ranked = _ranked_values(banded_counts, target_bands, keys)

    def interpolate_quantile(probability: float) -> Column:
        position = _quantile_position(probability, F.col("totals.n_values"))
        lower, upper = (
            F.min(F.when(F.col("n_through") > rank, F.col("value"))).cast("double")
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    # Don't group by the mean: a retried task may sum doubles in a different order, which would split the group.
    grouped = ranked.groupBy(
        *keys, F.col("totals").dropFields("mean_value").alias("exact")
    )
    mean = F.max("totals.mean_value").alias("mean_value")
    summary = grouped.agg(
        mean, *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )
    return summary.select(*keys, "exact.*", "mean_value", *quantiles)


def group_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``describe`` statistics for a column of unaggregated rows."""
    return describe(value_counts(df, keys, value_col), keys, quantiles)


def mean_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the 1-based ``rank`` of each ``value_counts`` value within its group; ties get their average rank."""
    cumulative_counts = with_running_sum(
        counts, keys, "value", _band(counts), F.col("n"), "n_below"
    )
    return cumulative_counts.select(
        *keys, "value", (F.col("n_below") + (F.col("n") + 1) / 2).alias("rank")
    )


def _band(counts: DataFrame) -> Column:
    value = F.col("value").cast("double")
    return F.floor(
        F.signum(value)
        * F.log1p(F.abs(value))
        * _BANDS_PER_LOG_UNIT[dict(counts.dtypes)["value"]]
    )


def _ranked_values(
    banded_counts: DataFrame, target_bands: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the values in the target bands with ``n_through``, their inclusive cumulative count within the group."""
    band_keys = [*keys, "band"]
    if dict(banded_counts.dtypes)["value"] != "double":
        n_in_band = F.sum("n").over(Window.partitionBy(*band_keys).orderBy("value"))
        return (
            lookup_join(banded_counts, target_bands, band_keys)
            .repartition(*keys)
            .withColumn("n_through", F.col("n_below") + n_in_band)
        )
    salted_counts = banded_counts.withColumn("salt", F.pmod(F.hash("value"), _SALTS))
    replicated_bands = target_bands.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    # Slice the band's observed min-max range, however narrow it is.
    slice_id = F.floor(
        F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low"))
        * _SLICES_PER_BAND
    )
    cumulative_counts = with_running_sum(
        lookup_join(salted_counts, replicated_bands, [*band_keys, "salt"]),
        band_keys,
        "value",
        slice_id,
        F.col("n"),
        "n_earlier",
    )
    return cumulative_counts.withColumn(
        "n_through", F.col("n_below") + F.col("n_earlier") + F.col("n")
    )


def _quantile_position(probability: float, n_values: Column) -> Column:
    return (n_values - 1) * float(probability)


def _find_quantile_bands(
    banded_counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the bands that contain the quantiles, each with the count of lower values and its group's ``totals``."""
    # Sum integers as decimals so that the mean does not depend on partitioning.
    sum_value = F.col("value").cast(
        "double" if dict(banded_counts.dtypes)["value"] == "double" else "decimal(19,0)"
    )
    band_stats = banded_counts.groupBy(*keys, "band").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum(sum_value * F.col("n")).alias("total"),
    )
    ordered_window = Window.partitionBy(*keys).orderBy("band")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_values = F.sum("n").over(group_window)
    totals = F.struct(
        F.sum("n_rows").over(group_window).alias("n_rows"),
        n_values.alias("n_values"),
        F.min("low").over(group_window).alias("min_value"),
        F.max("high").over(group_window).alias("max_value"),
        F.try_divide(F.sum("total").over(group_window).cast("double"), n_values).alias(
            "mean_value"
        ),
    )
    n_below = F.sum("n").over(ordered_window) - F.col("n")
    ranked_bands = band_stats.select(
        *keys,
        "band",
        "n",
        "low",
        "high",
        n_below.alias("n_below"),
        totals.alias("totals")
    )

    def contains_quantile(probability: float) -> Column:
        position = _quantile_position(probability, F.col("totals.n_values"))
        return (F.col("n_below") <= F.ceil(position)) & (
            F.col("n_below") + F.col("n") > F.floor(position)
        )

    # An all-null group keeps its single null band so that it still appears in the output.
    return ranked_bands.filter(
        reduce(
            or_, map(contains_quantile, probabilities), F.col("totals.n_values") == 0
        )
    ).drop("n")
