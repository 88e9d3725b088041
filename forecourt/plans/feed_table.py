"""Load CSV files into the feed table used by the market reports and models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.text import empty_to_null
from forecourt.operators.running import with_running_sum
from forecourt.plans.feed_import import (
    QUARANTINE_SCHEMA,
    IncrementalExportLoader,
    TruncatedExportError,
    select_quarantined_rows,
)
from forecourt.records import FIELDS
from forecourt.sources.exports import scan_exports
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import FEED_SCHEMA

_LOAD_STATE_SCHEMA = "file string, next_pos bigint, open_run_id bigint, last_row_id bigint, last_run_id bigint"
# Rows within a file are numbered in blocks of 2^20, and files are sorted in groups of 2^10 ids.
_BLOCK_BITS, _FILE_BITS = 20, 10
_UNNUMBERED = 2**63 - 1


class FeedTable(IncrementalExportLoader):
    """A Parquet table of all valid records, with ``row_id`` and ``run_id`` assigned in source write order.

    Each header row starts a new run, except in crawl feeds, where the run id comes from the partition path. ``pos`` is
    the record's index within its file. Ids continue from earlier loads and never change. The CSV has no timestamps, so
    ``scraped_at`` is null. Rows without a link are quarantined if ``require_link`` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, require_link: bool = True
    ) -> None:
        super().__init__(spark, path)
        self.require_link = require_link

    def read(self) -> DataFrame:
        """Read the records of all committed batches. Equivalent to reading the folder with any Parquet reader."""
        return self.part_of_loads("", f"file_id bigint, pos bigint, {FEED_SCHEMA}")

    def quarantine(self) -> DataFrame:
        """Read the rejected rows of all committed batches."""
        return self.part_of_loads("_load/quarantine", QUARANTINE_SCHEMA)

    def tables(self, rows: DataFrame) -> dict[str, DataFrame]:
        if not self.require_link:
            rows = rows.withColumn("reason", F.nullif("reason", F.lit("no_link")))
        is_header = F.col("is_header")
        is_record = ~F.col("is_header") & F.col("reason").isNull()
        rows = rows.withColumn("block", F.shiftright("position", _BLOCK_BITS))
        count_exprs = F.count_if(is_record).alias("n_records"), F.count_if(
            is_header
        ).alias("n_headers")
        blocks = materialize(
            self._with_first_ids(
                rows.groupBy("file", "file_id", "block").agg(*count_exprs)
            ),
            "feed-blocks",
        )

        block_window = Window.partitionBy("file", "block").orderBy("position")
        numbered_rows = rows.join(
            blocks.drop("file_id"), ["file", "block"]
        ).withColumns(
            {
                "n_records": F.count_if(is_record).over(block_window),
                "n_headers": F.count_if(is_header).over(block_window),
            }
        )
        next_pos = F.col("next_pos") + F.col("n_records")
        row_id = F.col("last_row_id") + F.col("n_records")
        last_run_id = F.col("last_run_id") + F.col("n_headers")
        run_id = F.when(F.col("n_headers") > 0, last_run_id).otherwise(
            F.col("open_run_id")
        )
        path_run_id = empty_to_null(
            F.regexp_extract(
                "file", r"/run=(-?[0-9]+)/(?:batch=[0-9]+/)?part-[^/]*\z", 1
            )
        )
        records = numbered_rows.filter(is_record).select(
            "file_id",
            (next_pos - 1).alias("pos"),
            row_id.alias("row_id"),
            F.coalesce(path_run_id.cast("bigint"), run_id).alias("run_id"),
            F.lit(None).cast("timestamp_ntz").alias("scraped_at"),
            *FIELDS,
        )
        load_state = blocks.select("file", next_pos, run_id, row_id, last_run_id).toDF(
            *self._tallies().columns
        )
        return {
            "": records,
            "_load/quarantine": select_quarantined_rows(rows.filter(~is_header)),
            "_load/tallies": load_state,
        }

    def _tallies(self) -> DataFrame:
        return self.part_of_loads("_load/tallies", _LOAD_STATE_SCHEMA)

    def _with_first_ids(self, blocks: DataFrame) -> DataFrame:
        """Add the position, row id and run id counters as of the start of each block."""
        load_state = self._tallies()
        max_id_exprs = (
            F.zeroifnull(F.max(name)) for name in ("last_row_id", "last_run_id")
        )
        last_row_id, last_run_id = load_state.agg(*max_id_exprs).first()
        file_state = load_state.groupBy("file").agg(
            *(F.max(name).alias(name) for name in ("next_pos", "open_run_id"))
        )

        file_number = F.coalesce("file_id", F.lit(_UNNUMBERED))
        blocks = materialize(
            blocks.withColumn("place", F.struct(file_number, "file", "block")),
            "block-counts",
        )
        for count_col, name in (
            ("n_records", "records_before"),
            ("n_headers", "headers_before"),
        ):
            blocks = with_running_sum(
                blocks,
                [],
                "place",
                F.shiftright(file_number, _FILE_BITS),
                F.col(count_col),
                name,
            )
        preceding_blocks = (
            Window.partitionBy("file")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        previous_run_id = F.col("headers_before") + last_run_id
        return blocks.join(file_state, "file", "left").withColumns(
            {
                "next_pos": F.zeroifnull("next_pos")
                + F.zeroifnull(F.sum("n_records").over(preceding_blocks)),
                "open_run_id": F.when(
                    F.sum("n_headers").over(preceding_blocks) > 0, previous_run_id
                ).otherwise(F.col("open_run_id")),
                "last_row_id": F.col("records_before") + last_row_id,
                "last_run_id": previous_run_id,
            }
        )


def exports_to_feed_table(
    spark: SparkSession, exports_path: str, table_dir: str, growing: bool = False
) -> FeedTable:
    """Incrementally load a folder of exports, or a crawl's CSV feed, into a feed table."""
    table = FeedTable(spark, table_dir)
    table.load_new(exports_path, growing)
    return table


def follow_export(spark: SparkSession, file_path: str, table_dir: str) -> FeedTable:
    """Tail one CSV file of any name, loading the records appended since the last call, including those with no link."""
    table = FeedTable(spark, table_dir, require_link=False)
    if table.batches() and scan_exports(spark.read, file_path, names="*").isEmpty():
        raise TruncatedExportError(
            f"{file_path} is empty, and so shorter than the position up to which it was loaded"
        )
    table.load_new(file_path, growing=True, names="*")
    return table
