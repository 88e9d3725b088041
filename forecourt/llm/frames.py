"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import from_blobs, to_blobs
from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import estimated_bytes
from forecourt.sources.scratch import materialize, materialize_result

# Limits the broadcast hash table to at most 200 MB.
MAX_BROADCAST_IDS = 4_000_000

_SMALL_BYTES_PER_CORE = 16 << 20
_NUMBERS_PER_CHUNK = 4096
_LITTLE_DISK = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Without this, shuffle files from completed steps stay on disk until the JVM runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce disk usage by enabling zstd compression and shuffle file cleanup after each action."""
    previous_conf = {key: spark.conf.get(key) for key in _LITTLE_DISK}
    try:
        for key, value in _LITTLE_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def write_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory, where it survives executor loss, and read it back."""
    with sparing_disk(df.sparkSession):
        return materialize(df, purpose)


def store_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` like ``write_scratch``, then delete its intermediate scratch tables."""
    with sparing_disk(spark):
        return materialize_result(spark, compute, purpose)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is small and has fewer input files than cores; otherwise return it unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < n_cores * _SMALL_BYTES_PER_CORE
    return (
        df.repartition(n_cores) if is_small and len(df.inputFiles()) < n_cores else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter a wide DataFrame with a semi or anti join on the single-column ``ids`` DataFrame.

    ``ids`` is counted first, so it should be cheap to read twice. Up to ``MAX_BROADCAST_IDS`` ids are broadcast to
    avoid shuffling ``df``; larger sets use a shuffle join.
    """
    return df.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, ids.columns, how
    )


def deduplicate_by_id(df: DataFrame, id_column: str, content: str) -> DataFrame:
    """Keep the row with the greatest ``content`` value for each id. All rows with a null id are kept."""
    counts_df = df.select(id_column).dropna().groupBy(id_column).count()
    duplicate_ids = counts_df.filter(F.col("count") > 1).select(id_column)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = write_scratch(duplicate_ids, "repeated-ids")
    packed_df = df.select(id_column, content, F.struct("*").alias("row"))
    deduped_df = first_per_key(
        filter_by_ids(packed_df, duplicate_ids),
        [id_column],
        [F.desc(content), F.to_json("row")],
    )
    return (
        filter_by_ids(packed_df, duplicate_ids, "left_anti")
        .union(deduped_df)
        .select("row.*")
    )


def sum_vectors(
    df: DataFrame, batch_to_vector: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Map each Arrow batch to a vector of length ``size`` and return the element-wise sum.

    Each task computes a partial sum, and a shuffle merges these by chunk, so the driver collects only one vector.
    """
    offsets = np.append(np.arange(0, size, _NUMBERS_PER_CHUNK), size)
    schema = "start bigint, numbers binary"

    def make_aggregator(to_vector: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                total += to_vector(batch)
            chunks = pa.record_batch(
                {"start": offsets[:-1], "numbers": to_blobs(total, offsets)}
            )
            yield chunks.filter(np.logical_or.reduceat(total != 0, offsets[:-1]))

        return sum_partition

    def merge_chunks(chunks: pa.RecordBatch | pa.Table) -> np.ndarray:
        total, (values, chunk_offsets) = np.zeros(size), from_blobs(
            chunks["numbers"], float
        )
        for start, chunk in zip(
            chunks["start"].to_pylist(), np.split(values, chunk_offsets[1:-1])
        ):
            total[start : start + len(chunk)] += chunk
        return total

    partials_df = df.mapInArrow(make_aggregator(batch_to_vector), schema)
    with sparing_disk(df.sparkSession):
        return merge_chunks(
            partials_df.repartition("start")
            .mapInArrow(make_aggregator(merge_chunks), schema)
            .toArrow()
        )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it in each lambda using it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
