"""Base class and helpers for streaming jobs with file sources and exactly-once output.

Spark retries a micro-batch with the same batch ID and rows until it is committed. The jobs write each batch
atomically and idempotently under its ID, so a restart neither loses nor duplicates rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructField, StructType

from forecourt.functions.pages import limit_page_batches
from forecourt.sources.folders import AtomicFolder
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import require_columns

_PARTITIONS = "spark.sql.shuffle.partitions"
# Sentinel value per data type that the Parquet reader fills in when a file is missing a column.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<absent column>'",
    "bigint": "-9223372036854775807L",
    "timestamp_ntz": "TIMESTAMP_NTZ'0001-02-03'",
}


class BatchOutput(Protocol):
    """A sink that tracks which batch IDs have been committed."""

    def __contains__(self, batch: int) -> bool: ...

    def read(self) -> DataFrame: ...


@dataclass
class StreamJob(ABC):
    """Base class for jobs that stream files from ``input_dir`` to tables in ``output_dir``.

    ``max_files_per_batch`` splits a backlog into micro-batches, oldest files first. ``state_partitions``
    overrides the session's shuffle partitions: adaptive query execution cannot coalesce state store partitions,
    each one costs a commit per batch, and their number is fixed for the lifetime of the checkpoint.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    checkpoint_dir: str
    max_files_per_batch: int | None = field(default=None, kw_only=True)
    state_partitions: int | None = field(default=None, kw_only=True)

    # Override with 'update' for stateful aggregations.
    output_mode: ClassVar[str] = "append"

    @property
    @abstractmethod
    def output(self) -> BatchOutput:
        """The output sink. Jobs that manage their own state write to it last, to mark the batch as committed."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write``."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch, or complete a write that was interrupted."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process the available input and stop, or keep running with a trigger ``interval`` such as '1 minute'."""
        if 0 in self.output and "offsets" not in AtomicFolder(
            self.spark, self.checkpoint_dir
        ):
            raise FileExistsError(
                f"{self.output_dir} was written under another checkpoint than {self.checkpoint_dir}"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self._write_once)
            .trigger(**trigger)
        )
        # A streaming query copies the session config on start, so the override can be reverted afterwards.
        original_partitions = self.spark.conf.get(_PARTITIONS)
        try:
            self.spark.conf.set(
                _PARTITIONS, self.state_partitions or original_partitions
            )
            return writer.start()
        finally:
            self.spark.conf.set(_PARTITIONS, original_partitions)

    def reader(self, session: SparkSession | None = None) -> DataStreamReader:
        """Return a file stream reader with recursive file lookup enabled."""
        reader = (session or self.spark).readStream.option("recursiveFileLookup", True)
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )

    def arrivals(self, schema: str, subfolder: str = "") -> DataFrame:
        """Stream the columns in ``schema`` from the Parquet files in the input directory."""
        source_dir = AtomicFolder(self.spark, f"{self.input_dir}/{subfolder}")
        source_dir.create()
        expected = StructType.fromDDL(schema)
        if "html" in expected.names:
            limit_page_batches(self.spark)
        if entries := source_dir.names():
            sample_path = source_dir.child(entries[-1])
            require_columns(
                self.spark.read.parquet(sample_path, recursiveFileLookup=True),
                expected.names,
                sample_path,
            )

        # A missing column would silently read as nulls. Default it to a sentinel to detect it and fail the stream.
        sentinels = {
            column.name: _MISSING_COLUMN_SENTINELS[column.dataType.simpleString()]
            for column in expected
        }
        fields = [
            StructField(
                c.name, c.dataType, metadata={"EXISTS_DEFAULT": sentinels[c.name]}
            )
            for c in expected
        ]
        missing = F.concat_ws(
            ", ",
            *(
                F.when(F.col(name) == F.expr(value), name)
                for name, value in sentinels.items()
            ),
        )
        error_message = F.concat(
            "_metadata.file_path", F.lit(" lacks the columns "), missing
        )
        source_df = self.reader().schema(StructType(fields)).parquet(source_dir.path)
        validated_df = source_df.filter(
            F.assert_true(missing == "", error_message).isNull()
        )
        return validated_df.select(
            *(F.col(name).alias(name, metadata={}) for name in expected.names)
        )

    def _write_once(self, batch_df: DataFrame, batch: int) -> None:
        if batch in self.output:
            # The batch is already written, but Spark's state store only advances if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                self.write(batch_df, batch)


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Keep one row per key: the one with the lowest ``order_column`` in the first batch containing the key.

    Uses an aggregation because ``dropDuplicates`` would keep an arbitrary row of that batch and send all rows of a
    hot key to one task. In update mode, the aggregation emits every key present in a batch. A key is new if all
    its rows have the same batch timestamp, which holds even if the clock moves backwards.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, order_column)
    ]
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    first_rows = timestamped_df.groupBy(*keys).agg(
        F.min(F.struct(order_column, *value_columns)).alias("first"), is_new
    )
    return first_rows.filter("is_new").select(*keys, "first.*").select(*df.columns)
