"""Incrementally load CSV exports into tables with exactly-once semantics."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.dedup import first_per_key
from forecourt.records import FIELDS, RECORD_SCHEMA
from forecourt.sources.exports import (
    CSV_GLOB,
    CURSOR_TYPE,
    export_order,
    parse_file_rows,
    read_exports,
)
from forecourt.sources.scratch import cached, materialize, scratch_scope
from forecourt.sources.stores import BatchFolder, KeyedTable, read_folders, write_tables

_LINEAGE_COLUMNS = ("file", "file_id", "position")
QUARANTINE_SCHEMA = "file string, file_id bigint, position bigint, reason string, raw_row string, piece bigint"
_MANIFEST = "_load/manifest"
_SCHEMAS = {
    "records": f"file string, file_id bigint, position bigint, {RECORD_SCHEMA}",
    "quarantine": QUARANTINE_SCHEMA,
    "log": "file string, file_id bigint, n_loaded bigint, n_rejected bigint, n_new_links bigint",
}


class TruncatedExportError(OSError):
    """Raised when a file has shrunk since it was loaded, meaning it was truncated or replaced."""


def select_valid_records(rows: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_export_rows`` as records with lineage columns."""
    return rows.filter(F.col("reason").isNull()).select(*_LINEAGE_COLUMNS, *FIELDS)


def select_quarantined_rows(rows: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_export_rows`` with lineage columns, rejection reason and full raw text.

    Oversized rows are split into chunks numbered by ``piece``.
    """
    return rows.filter(F.col("reason").isNotNull()).select(
        *_LINEAGE_COLUMNS, "reason", "raw_row", "piece"
    )


class IncrementalExportLoader(BatchFolder, ABC):
    """Base class for loaders that append one batch per load. Each batch includes a manifest of file read offsets."""

    def load_new(
        self, exports_path: str, growing: bool = False, names: str = CSV_GLOB
    ) -> None:
        """Load unprocessed rows from a file or a folder of files. Nothing is written if there is no new data.

        A final row with no line terminator is deferred to a later load if ``growing`` is set or its file has grown
        since an earlier load. Reading of such files resumes from the stored offset.
        """
        files = read_exports(self.spark, exports_path, names)
        manifests = self.part_of_loads(
            _MANIFEST, f"file string, size bigint, cursor {CURSOR_TYPE}, load int"
        )
        loaded_files = first_per_key(
            manifests, ["file"], [F.desc("load")]
        ).withColumnRenamed("size", "known_size")
        is_new = F.col("known_size").isNull()
        size = F.col("size")
        changed_files = (
            files.drop("text", "cursor")
            .join(loaded_files, "file", "left")
            .filter(is_new | (size != F.col("known_size")))
        )
        is_growing = ~is_new | F.lit(growing)
        with scratch_scope():
            read_flags = {
                "is_growing": is_growing,
                "is_whole": F.col("is_whole") & ~is_growing,
            }
            pending_files = materialize(
                changed_files.withColumns(read_flags), "pending-exports"
            )
            loaded_bytes = F.least(F.nullifzero("cursor.offset"), "known_size")
            file_if_truncated = F.when(size < loaded_bytes, F.col("file"))
            earliest_mtime, truncated_file = pending_files.agg(
                F.unix_micros(F.min("modified")), F.min(file_if_truncated)
            ).first()
            if truncated_file:
                raise TruncatedExportError(
                    f"{truncated_file} has become shorter than the position up to which it was loaded"
                )
            if earliest_mtime is not None:
                # Filtering on modification time lets Spark prune files without opening them.
                whole_files = files.filter(
                    F.lit(not growing)
                    & (F.col("modified") >= F.timestamp_micros(F.lit(earliest_mtime)))
                )
                whole_files = (
                    whole_files.join(
                        pending_files.filter("is_whole"), "file", "left_semi"
                    )
                    if self.batches()
                    else whole_files
                )
                self._publish(
                    parse_file_rows(whole_files, pending_files),
                    pending_files,
                    self.next_batch(),
                )

    def load(self, files: DataFrame, batch_id: int) -> None:
        """Load scanned files that are known to be new and fully written."""
        self._publish(parse_file_rows(files, files), files, batch_id)

    def part_of_loads(self, table: str, schema: str) -> DataFrame:
        """Read one table across all committed batches."""
        return read_folders(
            self.spark,
            [f"{self.path_of(batch_id)}/{table}" for batch_id in self.batches()],
            schema,
        )

    @abstractmethod
    def tables(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Build the tables to write for the new rows from ``parse_file_rows``, keyed by subfolder."""

    def _publish(self, rows: DataFrame, files: DataFrame, batch_id: int) -> None:
        with cached(rows), self.publishing(batch_id) as path:
            latest_cursors = rows.groupBy("file").agg(F.max("cursor").alias("reached"))
            cursor = F.coalesce("reached", "cursor").alias("cursor")
            manifest = files.join(latest_cursors, "file", "left").select(
                "file", "size", cursor, F.lit(batch_id).alias("load")
            )
            write_tables(
                path, {**self.tables(rows.filter("is_new")), _MANIFEST: manifest}
            )


class ImportedExports(IncrementalExportLoader):
    """The ``records``, ``quarantine`` and load ``log`` tables, appended to together on each load.

    The log counts a link as new only for the first file that contains it.
    """

    def read(self, table: str = "records") -> DataFrame:
        """Read one of the three tables across all committed batches."""
        return self.part_of_loads(table, _SCHEMAS[table])

    def tables(self, rows: DataFrame) -> dict[str, DataFrame]:
        rows = rows.filter(~F.col("is_header"))
        deduplicated = first_per_key(
            select_valid_records(rows), ["link"], export_order()
        )
        new_links = deduplicated.join(
            self._known_links().read(keys_of=deduplicated), "link", "left_anti"
        )
        is_valid = F.col("reason").isNull()
        is_first_chunk = F.col("piece") == 0
        row_counts = rows.groupBy("file", "file_id").agg(
            F.count_if(is_valid).alias("n_loaded"),
            F.count_if(~is_valid & is_first_chunk).alias("n_rejected"),
        )
        new_link_counts = new_links.groupBy("file").agg(
            F.count("*").alias("n_new_links")
        )
        load_log = row_counts.join(new_link_counts, "file", "left").fillna(
            0, ["n_new_links"]
        )
        return {
            "records": select_valid_records(rows),
            "quarantine": select_quarantined_rows(rows),
            "log": load_log,
        }

    def _known_links(self) -> KeyedTable:
        """Update and return the link index. It is built from committed batches, so a failure cannot leave it ahead."""
        link_index = KeyedTable(
            self.spark, self.folder.child("_links/index"), "link string", key=["link"]
        )
        for batch_id in self.batches(after=link_index.last_batch()):
            batch_links = self.spark.read.schema("link string").parquet(
                f"{self.path_of(batch_id)}/records"
            )
            link_index.upsert(batch_id, batch_links.distinct())
        return link_index


def import_exports(
    spark: SparkSession, exports_path: str, output_dir: str, growing: bool = False
) -> ImportedExports:
    """Load a folder's new files and any rows appended to previously loaded files."""
    imported = ImportedExports(spark, output_dir)
    imported.load_new(exports_path, growing)
    return imported
