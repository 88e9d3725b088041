"""Backfill a streaming job by replaying stored tables in their original arrival order."""

from collections.abc import Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame

from forecourt.operators.batches import DEFAULT_BATCHES, iter_id_batches
from forecourt.sources.exports import land_exports
from forecourt.sources.folders import AtomicFolder
from forecourt.streaming.job import StreamJob


def replay(job: StreamJob, *producers: Iterator[int]) -> DataFrame:
    """Repeatedly write one batch from each producer and run the job to completion, then return its output."""
    for _ in zip_longest(*producers):
        job.start().awaitTermination()
    return job.output.read()


def deliver_rows(
    df: DataFrame, id_column: str, landing_dir: str, n_batches: int = DEFAULT_BATCHES
) -> Iterator[int]:
    """Write one ID range per iteration to ``landing_dir`` as Parquet files, yielding its last ID."""
    destination = AtomicFolder(df.sparkSession, landing_dir)
    destination.create()
    for last_id, batch_df in iter_id_batches(df, id_column, n_batches):
        with destination.publishing(f"up-to-{last_id}") as path:
            batch_df.write.parquet(path)
        yield last_id


def deliver_exports(
    archive: DataFrame, landing_dir: str, n_batches: int = DEFAULT_BATCHES
) -> Iterator[int]:
    """Write one range of archived exports per iteration to ``landing_dir`` as CSV files, yielding its last ID."""
    for last_id, batch_df in iter_id_batches(archive, "file_id", n_batches):
        land_exports(batch_df, landing_dir)
        yield last_id
