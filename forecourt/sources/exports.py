"""Read third-party CSV exports, which may have differing columns and malformed rows.

A small, uncompressed file is read whole by a single task. Other files are first split into chunks by ``large_csv``.
Both paths then use the same expressions to parse rows.
"""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from forecourt.functions.csv_text import has_unclosed_quote, split_cells, split_rows
from forecourt.functions.text import default_empty, empty_to_null
from forecourt.records import CSV_HEADERS, FIELDS, HEADLINE_FIELDS
from forecourt.sources import large_csv
from forecourt.sources.folders import AtomicFolder, resolve_arrow_path
from forecourt.sources.scratch import materialize
from forecourt.sources.small_files import read_small_files

# Maximum size of a single text value, whether it holds a file or a row.
MAX_TEXT_BYTES = 64 * 1024 * 1024
CSV_GLOB = "*.[cC][sS][vV]{,.[gG][zZ]}"
# Read progress for a file: the number of complete rows, the byte offset after them (if known), the header, and the
# hash of a trailing row that was ingested without a line terminator.
CURSOR_TYPE = "struct<n_rows: bigint, offset: bigint, header: string, tail: bigint>"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def land_exports(archive_df: DataFrame, output_dir: str) -> None:
    """Write each archive row's ``csv_text`` verbatim to ``export_<file_id>.csv`` in ``output_dir``.

    Executors write to a hidden file and then rename it, so a failed or retried task never exposes a partial file.
    """
    output_folder = AtomicFolder(archive_df.sparkSession, output_dir)
    output_folder.create()
    uri = output_folder.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(uri)
        for batch in batches:
            for export in batch.to_pylist():
                temp_path = f"{root}/_{uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write((export["csv_text"] or "").encode())
                file_system.move(temp_path, f"{root}/export_{export['file_id']}.csv")
            yield batch.select(["file_id"])

    landed_df = archive_df.select("file_id", "csv_text").mapInArrow(
        write_files, "file_id bigint"
    )
    landed_df.write.format("noop").mode("append").save()


def scan_exports(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    whole_file_bytes: int = MAX_TEXT_BYTES,
    names: str = CSV_GLOB,
) -> DataFrame:
    """Return each plain or gzipped CSV ``file`` with its ``size`` and ``modified`` time, in batch or streaming mode.

    Files flagged ``is_whole`` include their ``text``, which is read only when selected. Every file has a null
    ``cursor`` and ``is_growing`` set to false.
    """
    df = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(path, pathGlobFilter=names, recursiveFileLookup=True)
    )
    is_whole = (F.col("length") <= whole_file_bytes) & ~F.col("path").rlike(
        r"(?i)\.gz\z"
    )
    metadata = (
        F.col("_metadata.file_path").alias("file"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
        F.lit(None).cast(CURSOR_TYPE).alias("cursor"),
        F.lit(False).alias("is_growing"),
    )
    whole_df = df.filter(is_whole).select(
        *metadata, F.lit(True).alias("is_whole"), F.expr("string(content) AS text")
    )
    return whole_df.union(
        df.filter(~is_whole).select(*metadata, F.lit(False), F.lit(None).cast("string"))
    )


def read_exports(spark: SparkSession, path: str, names: str = CSV_GLOB) -> DataFrame:
    """Run ``scan_exports`` in batch mode, packing many small files into few tasks."""
    return read_small_files(
        spark, lambda session: scan_exports(session.read, path, names=names)
    )


def parse_export_rows(
    files_df: DataFrame, max_row_bytes: int = MAX_TEXT_BYTES
) -> DataFrame:
    """Parse the data rows of the scanned files, skipping blank lines and repeated headers.

    Each row has its ``file``, its ``position`` in that file and the record fields, mapped by header name. ``file_id``
    is the file name's numeric suffix, if any, or the batch number for a ``CsvFeed`` file. Malformed rows have a
    ``reason`` and keep their text in ``raw_row``. A row exceeding ``max_row_bytes`` (e.g. from an unclosed quote in a
    large file) is treated as malformed and split across several output rows, numbered by ``piece``.
    """
    return (
        parse_file_rows(files_df, files_df, max_row_bytes)
        .filter(~F.col("is_header"))
        .drop("is_header", "is_new", "cursor")
    )


def parse_file_rows(
    contents_df: DataFrame, files_df: DataFrame, max_row_bytes: int = MAX_TEXT_BYTES
) -> DataFrame:
    """Parse rows like ``parse_export_rows``, but keep header rows and track read progress.

    Files flagged ``is_whole`` come from ``contents_df``; the rest come from ``files_df`` and resume at their cursors.
    ``is_new`` flags rows beyond the file's cursor. The maximum ``cursor`` among a file's rows is its next cursor.
    """
    rows_df = _split_whole_files(contents_df.filter("is_whole"))
    if not (chunked_files_df := files_df.filter(~F.col("is_whole"))).isEmpty():
        rows_df = rows_df.unionByName(_split_in_chunks(chunked_files_df, max_row_bytes))

    def extract_field(field: str) -> Column:
        cell = F.get("row.cells", F.col("header.places")[FIELDS.index(field)])
        return default_empty(cell) if field in HEADLINE_FIELDS else empty_to_null(cell)

    parse_error = F.coalesce("fault", F.when(F.col("row.is_open"), "unclosed_quote"))
    reason = F.when(F.size("row.cells") != F.size("header.cells"), "cell_count").when(
        extract_field("link").isNull(), "no_link"
    )
    reason = F.coalesce(parse_error, reason)
    is_repeated_header = parse_error.isNull() & (
        F.col("row.cells") == F.col("header.cells")
    )
    return rows_df.select(
        "file",
        "header.file_id",
        "position",
        *(extract_field(field).alias(field) for field in FIELDS),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("row.text")).alias("raw_row"),
        "piece",
        ((F.col("position") == 0) | is_repeated_header).alias("is_header"),
        "is_new",
        "cursor",
    )


def export_order() -> list[Column]:
    """Return the sort keys that put ``parse_export_rows`` output in write order: file ID, file name, then position."""
    return [F.asc_nulls_last("file_id"), F.asc("file"), F.asc("position")]


def _file_id() -> Column:
    patterns = (
        r"(?i)((?<=_)-[0-9]+|[0-9]+)\.csv(?:\.gz)?\z",
        r"/[a-z]+=(-?[0-9]+)/(?:batch=[0-9]+/)?part-[^/]*\z",
    )
    id_from_name, id_from_folder = (
        empty_to_null(F.regexp_extract("file", pattern, 1)) for pattern in patterns
    )
    return F.coalesce(id_from_folder, id_from_name).try_cast("bigint")


def _split_whole_files(files_df: DataFrame) -> DataFrame:
    chunks_df = files_df.select(
        "file", "cursor", split_rows("text").alias("rows"), _ends_with_newline()
    )
    zero = F.lit(0).cast("bigint")
    null = F.lit(None).cast("string")
    chunk_cols = {
        "header": F.get("rows", 0),
        "first_position": zero,
        "resume_at": zero,
        "piece": zero,
        "fault": null,
    }
    return _parse_chunks(chunks_df.withColumns(chunk_cols))


def _split_in_chunks(files_df: DataFrame, max_row_bytes: int) -> DataFrame:
    files_df = files_df.select(
        "file",
        "size",
        "is_growing",
        "cursor",
        F.zeroifnull("cursor.offset").alias("offset"),
    )
    is_fragment = F.col("fault").isNotNull()
    # Prepend a blank line so the chunk's first character is not mistaken for a byte-order mark.
    rows = (
        F.when(is_fragment, F.array("text"))
        .otherwise(split_rows(F.concat(F.lit("\n"), "text")))
        .alias("rows")
    )
    split_df = (
        large_csv.read_chunks(files_df, max_row_bytes)
        .select("*", rows, _ends_with_newline())
        .drop("text")
    )
    chunks_df = materialize(
        split_df.withColumn(
            "n_rows", F.when(F.col("piece") == 0, F.size("rows")).otherwise(0)
        ),
        "chunks",
    )

    file_window = Window.partitionBy("file").orderBy("start")
    row_offset = F.when(F.col("offset") > 0, F.col("cursor.n_rows")).otherwise(0)
    first_row = F.when(is_fragment, "").otherwise(F.get("rows", 0))
    headers_df = (
        chunks_df.filter(F.col("n_rows") > 0)
        .groupBy("file")
        .agg(F.min_by(first_row, "start").alias("first_row"))
    )
    positions_df = (
        chunks_df.drop("rows").join(files_df, "file").join(headers_df, "file")
    )
    positions_df = positions_df.select(
        "file",
        "start",
        "cursor",
        F.coalesce(
            F.when(F.col("offset") > 0, F.col("cursor.header")), "first_row"
        ).alias("header"),
        (
            row_offset
            + F.sum("n_rows").over(file_window)
            - F.greatest("n_rows", F.lit(1))
        ).alias("first_position"),
        F.when(F.col("is_growing"), F.col("end")).otherwise(0).alias("resume_at"),
    )
    return _parse_chunks(
        chunks_df.join(materialize(positions_df, "chunk-places"), ["file", "start"])
    )


def _ends_with_newline() -> Column:
    return F.col("text").endswith("\n").alias("is_ended")


def _parse_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into parsed ``row`` structs, each with a ``header`` holding the field indexes (-1 if missing)."""
    indexes = F.array(
        *(
            F.array_position("header", name).cast("int") - 1
            for name in CSV_HEADERS.values()
        )
    )
    header = F.struct(
        F.col("header").alias("cells"),
        indexes.alias("places"),
        _file_id().alias("file_id"),
    )
    with_header_df = chunks_df.withColumns(
        {"header_text": F.col("header"), "header": split_cells(F.col("header"))}
    )
    exploded_df = with_header_df.withColumns(
        {"header": header, "last_index": F.size("rows") - 1}
    ).select("*", F.posexplode_outer("rows").alias("index", "text"))

    text = F.col("text")
    is_last = F.col("index") == F.col("last_index")
    cells = F.when(F.col("fault").isNull(), split_cells(text))
    # Wrap the struct in a generator so each row is parsed once. A plain column would be re-evaluated for each filter.
    row = F.explode(
        F.array(
            F.struct(
                text,
                cells.alias("cells"),
                (is_last & has_unclosed_quote(text)).alias("is_open"),
            )
        )
    )
    rows_df = exploded_df.filter(text.isNotNull()).withColumn("row", row)

    position = F.col("first_position") + F.col("index")
    n_read = F.zeroifnull("cursor.n_rows")
    is_complete = F.coalesce(
        F.col("fault") != "unclosed_quote", F.col("is_ended") & ~F.col("row.is_open")
    )
    tail_hash = F.when(~is_complete, F.xxhash64(text)).when(
        position < n_read, F.col("cursor.tail")
    )
    cursor = F.struct(
        position + is_complete.cast("bigint"), "resume_at", "header_text", tail_hash
    ).cast(CURSOR_TYPE)
    already_ingested = F.xxhash64(text).eqNullSafe(F.col("cursor.tail"))
    return rows_df.select(
        "file",
        "header",
        "row",
        "piece",
        "fault",
        position.alias("position"),
        ((position > n_read) | ((position == n_read) & ~already_ingested)).alias(
            "is_new"
        ),
        F.when(is_last, cursor).alias("cursor"),
    )
