"""Read and write bucketed Parquet directories to avoid a shuffle when joining on the bucket key.

Spark stores bucketing metadata in its catalog, so a directory is temporarily registered as an external table while it is
written or its scan is planned. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.folders import AtomicFolder

_ROWS_PER_BUCKET = 2_000_000


def write_bucketed(
    df: DataFrame, path: str, key_columns: Sequence[str], n_rows: int = 0
) -> None:
    """Write one sorted file per bucket, using one bucket per core or more for large ``n_rows``."""
    n_buckets = max(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_PER_BUCKET
    )
    writer = (
        df.repartition(n_buckets, *key_columns)
        .write.bucketBy(n_buckets, *key_columns)
        .sortBy(*key_columns)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=f"{path}/buckets={n_buckets}"
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key_columns: Sequence[str]
) -> DataFrame:
    """Read a directory written by ``write_bucketed``, preserving its bucketing."""
    (n_buckets,) = AtomicFolder(spark, path).numbers("buckets=")
    location = f"{path}/buckets={n_buckets}".replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(key_columns)}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"forecourt_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
