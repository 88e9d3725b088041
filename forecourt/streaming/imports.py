"""Streaming ingestion from a folder of CSV exports."""

from pyspark.sql import DataFrame

from forecourt.plans.feed_import import ImportedExports
from forecourt.sources.exports import scan_exports
from forecourt.sources.scratch import cached
from forecourt.sources.small_files import read_small_files
from forecourt.streaming.job import StreamJob


class ExportStream(StreamJob):
    """Loads each incoming CSV file exactly once, writing its records, quarantined rows and a load log entry."""

    @property
    def output(self) -> ImportedExports:
        return ImportedExports(self.spark, self.output_dir)

    def stream(self) -> DataFrame:
        return read_small_files(
            self.spark,
            lambda session: scan_exports(self.reader(session), self.input_dir),
        )

    def write(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df) as files_df:
            self.output.load(files_df, batch)
