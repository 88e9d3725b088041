"""Split large, compressed or still-growing CSV files into row-aligned chunks.

A quoted line break does not end a row, and the quote state depends on all preceding bytes. Each task therefore scans
one block from every possible initial parser state and records the candidate row boundaries. Chaining these results
from block to block gives the actual boundaries, which become the split points. File contents are never shuffled.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from shutil import copyfileobj
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.folders import AtomicFolder, resolve_arrow_path
from forecourt.sources.scratch import scratch_dir

# Prefixes that put the parser in each state: where a quote would open, in an unquoted cell, and in a quoted cell.
_PARSER_STATE_PREFIXES = (b"", b"x", b'"')
_AT_START, _IN_PLAIN, _IN_QUOTES = range(3)
_ROW_PATTERN = rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
_ROW = re.compile(_ROW_PATTERN)
_ROWS = re.compile(rb"(?:%s)*+" % _ROW_PATTERN)
_UTF8_CONTINUATION_PATTERN = re.compile(rb"[\x80-\xbf]{0,3}")

_BLOCK_SCHEMA = (
    "file string, source string, is_growing boolean, start bigint, end bigint"
)
_CHUNK_SCHEMA = (
    "file string, source string, start bigint, end bigint, piece bigint, fault string"
)


def read_chunks(regions_df: DataFrame, max_row_bytes: int) -> DataFrame:
    """Read each ``file`` region from ``offset`` to ``size`` as chunks with ``start``, ``end`` and ``text``.

    If ``is_growing`` is set, an unterminated last row is deferred to a later read. A row exceeding ``max_row_bytes``
    is never assembled: it is returned as separate fragments, numbered by ``piece``, with the parse error in
    ``fault``.
    """
    spark = regions_df.sparkSession
    block_bytes = max_row_bytes // 8
    scratch_uri = AtomicFolder(spark, scratch_dir(spark, "unpacked")).uri()

    def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in (region for batch in batches for region in batch.to_pylist()):
            file, offset = region["file"], region["offset"]
            source, size = (
                _decompress_gzip(file, scratch_uri)
                if file.lower().endswith(".gz")
                else (file, region["size"])
            )
            if offset == 0 and _read(source, 0, len(BOM_UTF8)) == BOM_UTF8:
                offset = len(BOM_UTF8)
            file_metadata = {
                "file": file,
                "source": source,
                "is_growing": region["is_growing"],
            }
            if ranges := list(pairwise([*range(offset, size, block_bytes), size])):
                yield pa.RecordBatch.from_pylist(
                    [
                        file_metadata | {"start": start, "end": end}
                        for start, end in ranges
                    ]
                )

    @F.arrow_udf("array<array<bigint>>")
    def scan_blocks(sources: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        blocks = map(_read, sources.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array(
            map(_find_row_boundaries, blocks), pa.list_(pa.list_(pa.int64()))
        )

    def load_chunk_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, chunk in enumerate(batch.to_pylist()):
                yield batch.slice(index, 1).append_column(
                    "text", pa.array([_read_chunk_bytes(chunk)], pa.binary())
                )

    # These metadata rows are tiny, so set an explicit partition count to stop AQE from coalescing the partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges_df = regions_df.select("file", "offset", "size", "is_growing").repartition(
        n_partitions
    )
    blocks_df = ranges_df.mapInArrow(list_blocks, _BLOCK_SCHEMA).repartition(
        n_partitions
    )
    by_file = blocks_df.withColumn(
        "outcomes", scan_blocks("source", "start", "end")
    ).groupBy("file")
    chunks_df = by_file.applyInArrow(
        lambda scans: _plan_chunks(scans, max_row_bytes), _CHUNK_SCHEMA
    ).repartition(n_partitions)
    loaded_df = chunks_df.mapInArrow(load_chunk_text, f"{_CHUNK_SCHEMA}, text binary")
    return loaded_df.withColumn("text", F.col("text").cast("string")).drop("source")


def _find_row_boundaries(block: bytes) -> list[tuple[int, int, int]]:
    """Return the first and last row-end offsets (0 if none) and the final state for each initial parser state."""
    outcomes = []

    @cache
    def find_last_end(first_end: int) -> int:
        return _ROWS.match(block, first_end).end()

    for prefix in _PARSER_STATE_PREFIXES:
        first_row_end = (
            match.end() - len(prefix) if (match := _ROW.match(prefix + block)) else 0
        )
        tail = (
            block[find_last_end(first_row_end) :] if first_row_end else prefix + block
        )
        state = (
            _IN_QUOTES
            if not _ROW.match(tail + b"\n")
            else _IN_PLAIN if _ROW.match(tail + b'"\n') else _AT_START
        )
        outcomes.append(
            (first_row_end, first_row_end and find_last_end(first_row_end), state)
        )
    return outcomes


def _plan_chunks(block_scans: pa.Table, max_row_bytes: int) -> pa.Table:
    """Compute one file's chunk ranges. A chunk is either a single row spanning blocks or the rows within a block."""
    blocks = block_scans.sort_by("start").to_pylist()
    split_points = [blocks[0]["start"]]
    state = _AT_START
    size = blocks[-1]["end"]
    for block in blocks:
        first_row_end, last_row_end, state = block["outcomes"][state]
        split_points += (
            [block["start"] + first_row_end, block["start"] + last_row_end]
            if first_row_end
            else []
        )
    chunks = []
    for start, end in pairwise(
        split_points if blocks[0]["is_growing"] else [*split_points, size]
    ):
        parse_error = (
            "unclosed_quote" if (end, state) == (size, _IN_QUOTES) else "row_too_long"
        )
        chunk_metadata = blocks[0] | {
            "fault": parse_error if end - start > max_row_bytes else None
        }
        for piece, (piece_start, piece_end) in enumerate(
            pairwise([*range(start, end, max_row_bytes), end])
        ):
            chunks.append(
                chunk_metadata
                | {"start": piece_start, "end": piece_end, "piece": piece}
            )
    schema = block_scans.select(["file", "source", "start", "end"]).schema
    return pa.Table.from_pylist(
        chunks, pa.schema([*schema, ("piece", pa.int64()), ("fault", pa.string())])
    )


def _read_chunk_bytes(chunk: dict) -> bytes:
    """Read a chunk. If a row fragment ends inside a UTF-8 character, it is extended to include the whole character."""
    if not chunk["fault"]:
        return _read(chunk["source"], chunk["start"], chunk["end"])
    data = _read(chunk["source"], chunk["start"], chunk["end"] + 3)
    return data[
        slice(
            *(
                _UTF8_CONTINUATION_PATTERN.match(data, pos).end()
                for pos in (0, chunk["end"] - chunk["start"])
            )
        )
    ]


def _read(uri: str, start: int, end: int) -> bytes:
    file_system, path = resolve_arrow_path(uri)
    with file_system.open_input_file(path) as file:
        return file.read_at(end - start, start)


def _decompress_gzip(uri: str, scratch_uri: str) -> tuple[str, int]:
    """Decompress a file into a scratch folder, since gzip is not splittable. Return the output URI and size."""
    target_uri = f"{scratch_uri}/{uuid4().hex}"
    (source_fs, source_path), (target_fs, target_path) = resolve_arrow_path(
        uri
    ), resolve_arrow_path(target_uri)
    with source_fs.open_input_stream(
        source_path, "gzip"
    ) as src, target_fs.open_output_stream(target_path) as dst:
        copyfileobj(src, dst)
        return target_uri, dst.tell()
