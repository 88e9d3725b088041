"""Skew-resistant deduplication and top-k selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import salted_lookup_join

Columns = Sequence[Column | str]

# Largest k for which Spark applies the per-key limit map-side, before the shuffle.
_MAX_MAP_SIDE_TOP_K = 1000
_SALTS = 256


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row for each key. A hot key shuffles only one row per map task."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_k_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows for each key, numbered from 1 in ``rank_column``.

    No task has to process all rows of a key: Spark's partial ``WindowGroupLimit`` keeps only ``k`` per map
    task. If ``k`` is too large for that optimization, the limit is first applied to salted partitions of the key.
    """

    def take_top_k(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_column, row_number).filter(
            F.col(rank_column) <= k
        )

    if k > _MAX_MAP_SIDE_TOP_K:
        df = take_top_k(df, *keys, F.pmod(F.xxhash64(*df.columns), _SALTS))
    return take_top_k(df, *keys)


def filter_unseen_urls(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the rows whose exact ``url`` is not in ``seen``. Hot URLs are salted to avoid skew."""
    return salted_lookup_join(
        pages, seen.select("url").distinct(), ["url"], "left_anti"
    )
