"""The CSV feed: an append-only folder of UTF-8, RFC 4180 files, each with a header."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from forecourt.records import CSV_HEADERS, FIELDS, HEADLINE_FIELDS, RECORD_SCHEMA
from forecourt.sources.constants import empty_dataframe
from forecourt.sources.folders import AtomicFolder
from forecourt.sources.stores import BatchFolder, read_folders

# Spark's defaults would escape quotes with a backslash, trim values and treat a NUL before a quote as an
# escape character. An explicit line separator preserves line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A multiline CSV file is not splittable and is read by a single task, so cap the number of records per file.
_RECORDS_PER_FILE = 200_000


def csv_writer(records_df: DataFrame, *extra_cols: str) -> DataFrameWriter:
    """Return a writer for the record fields, aliased to their CSV headers and followed by ``extra_cols``."""
    renamed_df = records_df.select(
        *(F.col(field).alias(header) for field, header in CSV_HEADERS.items()),
        *extra_cols,
    )
    return renamed_df.write.format("csv").options(
        maxRecordsPerFile=_RECORDS_PER_FILE, **_CSV_OPTIONS
    )


class CsvFeed(BatchFolder):
    """A feed that commits each append atomically as a numbered batch. Existing files are never modified.

    Writers that share a feed each number their batches in a separate ``series``, e.g. 'run' for crawl jobs.
    """

    def append(self, records_df: DataFrame, batch: int | None = None) -> None:
        """Append records without deduplicating. The write is idempotent when a ``batch`` number is given."""
        if batch is None or batch not in self:
            with self.publishing(batch) as path:
                csv_writer(records_df).save(path)

    def append_runs(self, records_df: DataFrame) -> None:
        """Append one batch for each ``run_id`` not yet in the series, using a single Spark job."""
        new_records_df = records_df.filter(~F.col("run_id").isin(self.batches()))
        with self.folder.staging() as path:
            csv_writer(new_records_df, "run_id").partitionBy("run_id").save(path)
            for run_id in AtomicFolder(self.spark, path).numbers("run_id="):
                self.adopt(f"{path}/run_id={run_id}", run_id)

    def read(self, batch: int | None = None) -> DataFrame:
        """Read all series, or a single batch. Empty cells become '' in title and price and null elsewhere."""
        if not self.folder.names():
            return empty_dataframe(self.spark, RECORD_SCHEMA)
        df = self.spark.read.csv(
            self.folder.path if batch is None else self.path_of(batch),
            schema=", ".join(f"{header} string" for header in CSV_HEADERS.values()),
            multiLine=True,
            enforceSchema=False,
            recursiveFileLookup=True,
            **_CSV_OPTIONS,
        )
        return df.toDF(*FIELDS).fillna("", HEADLINE_FIELDS)


class CrawlFeed(CsvFeed):
    """A feed whose runs accept late-arriving pages.

    Each run is a series of batches. Each batch commits a hidden table of processed links together with its CSV files.
    That table is keyed by a fingerprint of the run's pages at the time of the write.
    """

    _LINK_SCHEMA = "run_id bigint, link string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, series="run")

    def changed_runs(self, *page_dfs: DataFrame) -> dict[int, int]:
        """Return the fingerprint of each run whose pages changed since its last batch. Reads only the ID columns."""
        indexed_dfs = enumerate(page_dfs)
        hash_dfs = (
            df.select("run_id", F.xxhash64(F.lit(i), "page_id").alias("id"))
            for i, df in indexed_dfs
        )
        runs_df = (
            reduce(DataFrame.union, hash_dfs)
            .groupBy("run_id")
            .agg(F.xxhash64(F.count("*"), F.bit_xor("id")))
        )
        return {
            run_id: fingerprint
            for run_id, fingerprint in sorted(runs_df.collect())
            if not self._is_done(run_id, fingerprint)
        }

    def link_tables(self, run_id: int) -> dict[int, str]:
        """Map each batch of a run to the path of its table of ``run_id`` and ``link`` values."""
        run = BatchFolder(self.spark, self.path_of(run_id))
        link_folders = {
            batch: self._ledger(run.path_of(batch)) for batch in run.batches()
        }
        return {
            batch: folder.path_of(folder.last_batch())
            for batch, folder in link_folders.items()
        }

    def links(self, run_ids: Iterable[int]) -> DataFrame:
        """Return all links processed by the given runs."""
        paths = [
            path for run_id in run_ids for path in self.link_tables(run_id).values()
        ]
        return read_folders(self.spark, paths, self._LINK_SCHEMA)

    def extend_runs(
        self,
        fingerprints: Mapping[int, int],
        links_df: DataFrame,
        records_df: DataFrame,
        on_commit: Callable[[int], None] | None,
    ) -> None:
        """Append a batch to each run in ``fingerprints``. Batches are staged together, then committed run by run."""
        if not fingerprints:
            return
        with self.folder.staging() as path:
            csv_writer(records_df, "run_id").partitionBy("run_id").save(
                f"{path}/records"
            )
            run_links_df = links_df.select(
                "run_id", "link", F.col("run_id").alias("run")
            )
            run_links_df.write.parquet(f"{path}/links", partitionBy="run")
            staged_links = BatchFolder(self.spark, f"{path}/links", series="run")
            for run_id, fingerprint in fingerprints.items():
                run, batch_path = (
                    BatchFolder(self.spark, self.path_of(run_id)),
                    f"{path}/records/run_id={run_id}",
                )
                AtomicFolder(self.spark, staged_links.path_of(run_id)).create()
                self._ledger(batch_path).adopt(
                    staged_links.path_of(run_id), fingerprint
                )
                run.adopt(batch_path, run.next_batch())
                if on_commit:
                    on_commit(run_id)

    def _ledger(self, batch_path: str) -> BatchFolder:
        return BatchFolder(self.spark, f"{batch_path}/_links", series="pages")

    def _is_done(self, run_id: int, fingerprint: int) -> bool:
        """Check whether a run is up to date. A run with files but no batches was fully written by another job."""
        run = BatchFolder(self.spark, self.path_of(run_id))
        return (
            fingerprint in self._ledger(run.path_of(run.last_batch()))
            if run.batches()
            else bool(run.folder.names())
        )
