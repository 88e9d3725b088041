"""Parquet tables updated in numbered batches, each committed atomically as a ``batch=N`` folder.

Writing an existing batch is a no-op, and reads can exclude a given batch and all later ones.
Together these let a job retry a partially completed batch after a restart and produce the same tables.
Data is never overwritten; cleanup of superseded batches is left to the storage retention policy.
"""

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.dedup import first_per_key
from forecourt.sources.buckets import read_bucketed, write_bucketed
from forecourt.sources.constants import empty_dataframe
from forecourt.sources.folders import AtomicFolder


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders as one DataFrame, which is empty if there are no paths."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def write_tables(output_dir: str, tables: Mapping[str, DataFrame]) -> None:
    """Write each table to a subfolder named after it. Writes run concurrently because most tables are small.

    A table named '' is written first, directly to ``output_dir``.
    """
    if "" in tables:
        tables[""].write.parquet(output_dir)
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(df.write.parquet),
                f"{output_dir}/{name}",
            )
            for name, df in tables.items()
            if name
        ]
    for future in futures:
        future.result()


class BatchFolder:
    """A folder of numbered batches, named ``<series>=<number>``."""

    def __init__(self, spark: SparkSession, path: str, series: str = "batch") -> None:
        self.spark = spark
        self.folder = AtomicFolder(spark, path)
        self.prefix = f"{series}="

    def __contains__(self, batch: int) -> bool:
        return f"{self.prefix}{batch}" in self.folder

    def batches(self, before: int | None = None, after: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order. Both bounds are exclusive."""
        candidates = (
            batch
            for batch in self.folder.numbers(self.prefix)
            if after is None or batch > after
        )
        return [batch for batch in candidates if before is None or batch < before]

    def last_batch(self) -> int | None:
        """Return the highest committed batch number, if any."""
        return max(self.batches(), default=None)

    def next_batch(self) -> int:
        """Return the next batch number, or 0 if there are no batches."""
        return max(self.batches(), default=-1) + 1

    def path_of(self, batch: int) -> str:
        """Return the path of a batch's folder."""
        return self.folder.child(f"{self.prefix}{batch}")

    def publishing(self, batch: int | None = None) -> AbstractContextManager[str]:
        """Provide a staging path for ``batch`` (default: the next one), committed only if the block succeeds."""
        return self.folder.publishing(
            f"{self.prefix}{self.next_batch() if batch is None else batch}"
        )

    def adopt(self, source_path: str, batch: int) -> None:
        """Commit a fully written folder as ``batch``, unless that batch already exists."""
        if batch not in self:
            self.folder.create()
            self.folder.adopt(source_path, f"{self.prefix}{batch}")


class _BatchTable(BatchFolder):
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)

    def _write(self, batch: int, df: DataFrame) -> None:
        if batch not in self:
            with self.publishing(batch) as path:
                df.select(*self.schema.names).to(self.schema).write.parquet(path)

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        return read_folders(
            self.spark, [self.path_of(batch) for batch in batches], self.schema
        )


class AppendTable(_BatchTable):
    """An append-only table in which each batch adds rows."""

    def append(self, batch: int, df: DataFrame) -> None:
        """Append rows, unless the batch already exists."""
        self._write(batch, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those written ``before`` a given batch."""
        return self.read_batches(self.batches(before))


class SnapshotTable(_BatchTable):
    """A table in which each batch is a full snapshot. Readers see the latest committed one."""

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Write a full snapshot as ``batch`` (default: the next one), unless that batch already exists."""
        self._write(self.next_batch() if batch is None else batch, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one ``before`` a given batch."""
        return self.read_batches(self.batches(before)[-1:])


class PartitionedTable:
    """A table partitioned by an integer column, one ``AppendTable`` per value, so readers list only what they need."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_col: str
    ) -> None:
        self._parts = BatchFolder(spark, path, series="part")
        self._schema, self._column = schema, partition_col

    def values(self, after: int | None = None) -> list[int]:
        """Return the values of the non-empty partitions in ascending order."""
        return self._parts.batches(after=after)

    def append(self, batch: int, df: DataFrame) -> None:
        """Append rows, skipping partitions that already contain this batch."""
        schema = StructType.fromDDL(self._schema)
        spark = self._parts.spark
        with self._parts.folder.staging() as path:
            output_df = (
                df.select(*schema.names)
                .to(schema)
                .withColumn("part", F.col(self._column))
            )
            output_df.write.parquet(path, partitionBy="part")
            staged = BatchFolder(spark, path, series="part")
            for value in staged.batches():
                self._part(value).adopt(staged.path_of(value), batch)

    def read(
        self, partition_values: Iterable[int], before: int | None = None
    ) -> DataFrame:
        """Read the given partitions, optionally limited to rows written ``before`` a given batch."""
        paths = [
            part.path_of(batch)
            for part in map(self._part, partition_values)
            for batch in part.batches(before)
        ]
        return read_folders(self._parts.spark, paths, self._schema)

    def _part(self, value: int) -> BatchFolder:
        return BatchFolder(self._parts.spark, self._parts.path_of(value))


class KeyedTable:
    """A merge-on-read table in which each batch stores only the new state of the keys it changed.

    Batches are bucketed by key, so a lookup shuffles only the incoming rows, regardless of their number. Every
    ``compact_after`` batches are compacted into one batch at the next level, which keeps both write amplification and
    the number of tables opened per read logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self.compact_after = compact_after
        self._schema = StructType.fromDDL(f"{schema}, changed_in bigint")
        self._levels = BatchFolder(spark, path, series="level")

    def __contains__(self, batch: int) -> bool:
        return batch in self._level(0)

    def last_batch(self) -> int | None:
        """Return the highest committed batch number, if any."""
        return self._level(0).last_batch()

    def changes_after(self, batch: int | None) -> DataFrame:
        """Return the rows upserted after ``batch``, or in all batches if ``batch`` is None."""
        paths = [
            f"{self._level(0).path_of(later_batch)}/*"
            for later_batch in self._level(0).batches(after=batch)
        ]
        return read_folders(self.spark, paths, self._schema).drop("changed_in")

    def upsert(self, batch: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. Batches must be written in ascending order."""
        if batch in self:
            return
        if self._level(0).batches(after=batch):
            raise ValueError(
                f"batch {batch} is older than the last one in {self._levels.folder.path}"
            )
        changes_df = (
            df.withColumn("changed_in", F.lit(batch))
            .select(*self._schema.names)
            .to(self._schema)
        )
        with self._level(0).publishing(batch) as path:
            write_bucketed(changes_df, path, self.key)
        level = 0
        while len(batches := self._live(None)[level]) >= self.compact_after:
            versions_df = self._united(self._tables(level, batches))
            level += 1
            with self._level(level).publishing(batch) as path:
                write_bucketed(
                    self._latest(versions_df), path, self.key, versions_df.count()
                )

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally limited to the non-null keys in ``keys_of``."""
        dfs = [
            df
            for level, batches in self._live(before).items()
            for df in self._tables(level, batches)
        ]
        if keys_of is not None:
            keys_df = keys_of.select(*self.key).distinct()
            dfs = [df.join(keys_df, self.key, "left_semi") for df in dfs]
        return self._latest(self._united(dfs)).drop("changed_in")

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        # Spark 4.1 treats a union of bucketed scans as already partitioned, even if it then disables bucketed reads.
        # Wrapping the key in a struct forces a shuffle.
        return first_per_key(versions_df, [F.struct(*self.key)], [F.desc("changed_in")])

    def _united(self, dfs: list[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.unionByName, dfs, empty_dataframe(self.spark, self._schema)
        )

    def _level(self, level: int) -> BatchFolder:
        return BatchFolder(self.spark, self._levels.path_of(level))

    def _live(self, before: int | None) -> dict[int, list[int]]:
        """Return the batches at each level that have not been compacted into a higher level."""
        live_batches, compacted_through = {}, None
        for level in reversed(self._levels.batches()):
            live_batches[level] = self._level(level).batches(
                before, after=compacted_through
            )
            compacted_through = max(live_batches[level], default=compacted_through)
        return live_batches

    def _tables(self, level: int, batches: list[int]) -> list[DataFrame]:
        paths = map(self._level(level).path_of, batches)
        return [
            read_bucketed(self.spark, path, self._schema, self.key) for path in paths
        ]


class Releases(BatchFolder):
    """A versioned set of related tables that are replaced atomically, such as the panels of a dashboard."""

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish the tables as the next release."""
        with self.publishing() as release_path:
            write_tables(release_path, tables)

    def latest(self) -> str:
        """Return the path of the latest committed release."""
        if not (batches := self.batches()):
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self.path_of(batches[-1])

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.spark.read.parquet(f"{self.latest()}/{table_name}")
