"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it accounts for at least 1% of the rows, so there can be at most this many.
_MAX_HOT_KEYS = 100
_SALTS = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` using a null-safe join on ``keys``.

    No broadcast hint is used: adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime,
    and otherwise splits skewed partitions. AQE can only split a join whose two sides come directly from
    shuffles. Null-safe keys ensure this, whereas a plain join would reuse the partitioning of the
    aggregation that produced ``lookup_df`` and leave a hot key in a single task.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join``, salting hot keys regardless of their size in bytes. ``df`` should be cheap to scan twice.

    Unless ``lookup_df`` is known to be small enough to broadcast, a top-k sketch detects the hot keys. Their rows
    are salted by source partition ID, and the matching lookup rows are replicated for every salt value.
    """
    if _will_be_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, how)
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    top_keys = F.call_function(
        "approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS), F.lit(10 * _MAX_HOT_KEYS)
    )
    n_rows, key_counts = df.agg(F.count("*"), top_keys).first()
    is_hot = key_hash.isin(
        [
            hash_value
            for hash_value, count in key_counts
            if count * _MAX_HOT_KEYS >= n_rows
        ]
    )
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % _SALTS).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, _SALTS - 1).otherwise(0))),
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, this is based on its file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _will_be_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
