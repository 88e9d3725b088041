"""Exact substring deduplication across documents, using suffix arrays.

A corpus is too large to suffix-sort in one task, so suffixes are partitioned by content. The *anchor* (minimizer) of a
window of ``min_bytes`` is the minimum hash of its substrings of about half that length. Identical windows have the
same anchor, and adjacent windows usually do too, so a text splits into short overlapping *spans* with one anchor each.

Documents are shuffled once into blocks of a few megabytes, and each block is processed in three passes:

1. Emit the block's distinct anchors for a global count, which identifies those that occur at least twice. A window
   with a unique anchor cannot be a duplicate.
2. Send the distinct spans with non-unique anchors to their anchors' buckets. In each bucket, a suffix array and its
   LCP array group identical windows and find the earliest document containing each.
3. Remove the windows that occur in an earlier document.

Spans are deduplicated within each block before the shuffle. To avoid skew, windows with a hot anchor are sent
individually and partitioned by their full content, so a common phrase with many contexts is spread over all buckets.
Hashes are only used for partitioning and pruning; matching always compares the actual bytes.
"""

import zlib
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    from_blobs,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    run_offsets,
    mix64,
    to_blobs,
    to_lists,
)
from forecourt.llm.frames import get_shuffle_partitions
from forecourt.llm.suffix_array import build_lcp_array, build_suffix_array

_RESULT_SCHEMA = (
    "text string, kept_bytes binary, removed array<struct<start: bigint, end: bigint>>"
)
_ANCHORS_SCHEMA = "bucket bigint, block bigint, anchors binary, counts binary"
_SPANS_SCHEMA = "bucket bigint, block bigint, headers binary, content binary"
# A bucket's result for a block: one byte per anchor or window received from that block, in the same order.
_ANSWER = "bucket bigint, block bigint, answer binary"
_HEADER_DTYPE = np.dtype([("first_doc", "<i8"), ("size", "<u2"), ("shelf", "u1")])
_UNIQUE, _SHARED, _HOT = range(3)

_NO_DOC = np.iinfo(np.int64).max
_BLOCKS_PER_COUNT_BUCKET = 8
_WINDOW_BATCH_SIZE = 1 << 16
_SUFFIX_BATCH_SIZE = 1 << 19


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    hot_from: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original input and never crosses document boundaries. Every row is returned
    with two new columns: ``removed``, the maximal removed byte ranges ``[start, end)``, and ``kept_bytes``, the exact
    remaining bytes. ``text`` is replaced by the remaining text, dropping partial characters at range boundaries. An
    anchor is hot if it occurs at least ``hot_from`` times, or eight times the number of blocks if that is larger.
    ``hot_from`` and ``block_bytes`` only affect partitioning, not the result.

    Null text has no bytes and stays null. Duplicates within a document or between rows with the same id are kept,
    and null ids sort last. Other columns are preserved unless their names collide with the two new ones. Empty input
    produces empty output.
    """
    if not 8 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be between 8 and 10,000")
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_blocks = max(
        n_partitions,
        ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes),
    )
    job = _SuffixDedupJob(
        min_bytes,
        n_blocks,
        max(n_partitions, n_blocks // _BLOCKS_PER_COUNT_BUCKET),
        max(hot_from, 8 * n_blocks),
    )

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop("kept_bytes", "removed")
    docs_with_block = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), n_blocks).alias("block"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_DOC)).alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.struct("*").dropFields("text").alias("rest"),
    )

    def group_by_block() -> GroupedData:
        # Give each use fresh column references; Spark still runs the underlying shuffle only once.
        return docs_with_block.toDF(*docs_with_block.columns).groupBy("block")

    anchors = group_by_block().applyInArrow(
        lambda key, rows: job.report_anchors(key[0], rows), _ANCHORS_SCHEMA
    )
    anchor_statuses = anchors.groupBy("bucket").applyInArrow(
        lambda partial_counts: job.count(partial_counts), _ANSWER
    )
    blocks_with_statuses = group_by_block().cogroup(anchor_statuses.groupBy("block"))
    spans = blocks_with_statuses.applyInArrow(
        lambda key, rows, statuses: job.send_stretches(key[0], rows, statuses),
        _SPANS_SCHEMA,
    )
    matches = spans.groupBy("bucket").applyInArrow(
        lambda payloads: job.match(payloads), _ANSWER
    )
    bucket_results = anchor_statuses.withColumn("is_census", F.lit(True)).union(
        matches.withColumn("is_census", F.lit(False))
    )
    blocks_with_results = group_by_block().cogroup(bucket_results.groupBy("block"))
    deduplicated = blocks_with_results.applyInArrow(
        lambda rows, results: job.cut(rows, results),
        StructType([docs_with_block.schema["rest"], *result_schema]),
    )
    original_columns = (
        F.col("text") if name.lower() == "text" else F.col("rest")[name].alias(name)
        for name in docs.columns
    )
    return deduplicated.select(*original_columns, "kept_bytes", "removed")


class _Block(NamedTuple):
    """A block's documents, sorted by id, and their anchor spans."""

    rows: pa.Table
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


class _Candidates(NamedTuple):
    """A block's candidate duplicate spans. ``sent`` indexes each distinct span's first occurrence, in bucket order."""

    starts: np.ndarray
    n_windows: np.ndarray
    docs: np.ndarray
    first_copy: np.ndarray
    sent: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class _SuffixDedupJob:
    """Executor-side deduplication steps, each of which processes one block or one bucket."""

    min_bytes: int
    n_buckets: int
    n_census_buckets: int
    hot_from: int

    def report_anchors(self, block_id: pa.Scalar, rows: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            self._census_names(self._read(rows).anchors), return_counts=True
        )
        offsets = run_offsets(keys >> 32)
        return pa.table(
            {
                "bucket": (keys[offsets[:-1]] >> 32).astype(np.int64),
                "block": pa.repeat(block_id, len(offsets) - 1),
                "anchors": to_blobs(keys.astype(np.uint32), offsets),
                "counts": to_blobs(counts.clip(max=255).astype(np.uint8), offsets),
            }
        )

    def count(self, partial_counts: pa.Table) -> pa.Table:
        (anchors, offsets), (counts, _) = from_blobs(
            partial_counts["anchors"], np.uint32
        ), from_blobs(partial_counts["counts"])
        codes = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(codes, counts)
        status = np.select(
            [totals >= self.hot_from, totals > 1], [_HOT, _SHARED], _UNIQUE
        ).astype(np.uint8)
        return partial_counts.select(["bucket", "block"]).append_column(
            "answer", to_blobs(status[codes], offsets)
        )

    def send_stretches(
        self, block_id: pa.Scalar, rows: pa.Table, anchor_statuses: pa.Table
    ) -> pa.Table:
        block = self._read(rows)
        candidates = self._candidates(block, anchor_statuses)
        starts = candidates.starts[candidates.sent]
        sizes = candidates.n_windows[candidates.sent] + self.min_bytes - 1
        headers = np.empty(len(starts), _HEADER_DTYPE)
        headers["first_doc"], headers["size"], headers["shelf"] = (
            candidates.docs[candidates.sent],
            sizes,
            candidates.routes >> 56,
        )
        buckets = (candidates.routes % self.n_buckets).astype(np.int64)
        offsets = run_offsets(buckets)
        parts = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
        compress = zstandard.ZstdCompressor(1).compress
        contents = [
            compress(block.data[concat_ranges(starts[part], sizes[part])])
            for part in parts
        ]
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "block": pa.repeat(block_id, len(parts)),
                "headers": pa.array(
                    [compress(headers[part].tobytes()) for part in parts], pa.binary()
                ),
                "content": pa.array(contents, pa.binary()),
            }
        )

    def match(self, payloads: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        headers, payload_offsets = from_blobs(
            pa.array(map(decompress, payloads["headers"].to_pylist())), _HEADER_DTYPE
        )
        content = np.frombuffer(
            b"".join(map(decompress, payloads["content"].to_pylist())), np.uint8
        )
        sizes = headers["size"].astype(np.int64)
        spans = to_blobs(content, sizes_to_offsets(sizes))
        n_windows = sizes - self.min_bytes + 1
        window_offsets = sizes_to_offsets(n_windows)
        is_duplicate = np.zeros(window_offsets[-1], bool)
        # Identical windows share a sub-bucket (the "shelf" field), so each suffix array covers just a few sub-buckets.
        sub_bucket_order = np.argsort(headers["shelf"], kind="stable")
        sub_bucket_offsets = sizes_to_offsets(np.bincount(headers["shelf"]))
        for batch in chunk_by_size(
            np.bincount(headers["shelf"], sizes).astype(np.int64), _SUFFIX_BATCH_SIZE
        ):
            indices = sub_bucket_order[
                sub_bucket_offsets[batch.start] : sub_bucket_offsets[batch.stop]
            ]
            doc_ids = headers["first_doc"][indices]
            min_doc_ids = _min_doc_id_per_window(
                spans.take(indices), doc_ids, self.min_bytes
            )
            is_duplicate[concat_ranges(window_offsets[indices], n_windows[indices])] = (
                min_doc_ids < doc_ids.repeat(n_windows[indices])
            )
        results = to_blobs(is_duplicate, window_offsets[payload_offsets])
        return payloads.select(["bucket", "block"]).append_column("answer", results)

    def cut(self, rows: pa.Table, results: pa.Table) -> pa.Table:
        block = self._read(rows)
        is_anchor_status = results["is_census"].to_numpy()
        candidates = self._candidates(block, results.filter(is_anchor_status))
        result_offsets = np.zeros(len(candidates.starts), np.int64)
        result_offsets[candidates.sent] = sizes_to_offsets(
            candidates.n_windows[candidates.sent]
        )[:-1]
        is_duplicate = (
            _merge_bucket_results(results.filter(~is_anchor_status))[
                concat_ranges(
                    result_offsets[candidates.first_copy], candidates.n_windows
                )
            ]
            > 0
        )
        is_duplicate |= np.repeat(
            candidates.docs > candidates.docs[candidates.first_copy],
            candidates.n_windows,
        )
        return _remove_windows(
            block,
            concat_ranges(candidates.starts, candidates.n_windows)[is_duplicate],
            self.min_bytes,
        )

    def _read(self, rows: pa.Table) -> _Block:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        data, offsets = from_blobs(rows["text"])
        return _Block(
            rows, data, offsets, *_find_anchor_spans(data, offsets, self.min_bytes)
        )

    def _census_names(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's bucket and low 32 bits into a count key. A collision only marks both anchors as shared."""
        return ((anchors >> 32) % self.n_census_buckets) << 32 | (anchors & 0xFFFFFFFF)

    def _candidates(self, block: _Block, anchor_statuses: pa.Table) -> _Candidates:
        status = _merge_bucket_results(anchor_statuses)[
            np.unique(self._census_names(block.anchors), return_inverse=True)[1]
        ]
        # Periodic text produces arbitrarily long spans; split into single windows, they deduplicate to just a few.
        should_split = (status == _HOT) | (block.n_windows > self.min_bytes)
        n_parts = np.where(should_split, block.n_windows, 1) * (status != _UNIQUE)
        parent_spans = np.repeat(np.arange(len(status)), n_parts)
        starts = concat_ranges(block.starts, n_parts)
        n_windows = np.where(should_split, 1, block.n_windows)[parent_spans]

        text = block.data.tobytes()
        first_index_by_span = {}
        spans = enumerate(
            zip(memoryview(starts), memoryview(starts + n_windows + self.min_bytes - 1))
        )
        first_occurrence = np.fromiter(
            (
                first_index_by_span.setdefault(text[a:b], index)
                for index, (a, b) in spans
            ),
            np.int64,
        )
        distinct_indices = np.fromiter(first_index_by_span.values(), np.int64)
        partition_keys = block.anchors[parent_spans[distinct_indices]]
        is_hot = status[parent_spans[distinct_indices]] == _HOT
        checksums = (
            zlib.crc32(text[start : start + self.min_bytes])
            for start in starts[distinct_indices[is_hot]].tolist()
        )
        partition_keys[is_hot] = mix64(
            partition_keys[is_hot] + np.fromiter(checksums, np.uint64)
        )
        bucket_order = np.argsort(partition_keys % self.n_buckets, kind="stable")
        doc_ids = block.rows["doc_id"].to_numpy()[
            np.searchsorted(block.offsets, starts, "right") - 1
        ]
        return _Candidates(
            starts,
            n_windows,
            doc_ids,
            first_occurrence,
            distinct_indices[bucket_order],
            partition_keys[bucket_order],
        )


def _merge_bucket_results(results: pa.Table) -> np.ndarray:
    return from_blobs(results.sort_by("bucket")["answer"])[0]


def _find_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> list[np.ndarray]:
    """Return the start, window count and anchor of each run of windows that share an anchor within one document."""
    crosses_boundary = np.zeros(len(data), bool)
    n_crossing = np.minimum(np.diff(offsets), min_bytes - 1)
    crosses_boundary[concat_ranges(offsets[1:] - n_crossing, n_crossing)] = True
    span_batches = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for batch_start in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        min_hashes = (
            _window_min_hashes(
                data[batch_start : batch_start + _WINDOW_BATCH_SIZE + min_bytes - 1],
                min_bytes,
            )
            | 1
        )
        min_hashes[crosses_boundary[batch_start : batch_start + len(min_hashes)]] = 0
        runs = run_offsets(min_hashes)
        valid_runs = np.flatnonzero(min_hashes[runs[:-1]])
        span_batches.append(
            (
                batch_start + runs[valid_runs],
                np.diff(runs)[valid_runs],
                mix64(min_hashes[runs[valid_runs]]),
            )
        )
    return [np.concatenate(column) for column in zip(*span_batches)]


def _window_min_hashes(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the minimum hash of each window's anchor-length substrings, doubling the covered range at each step."""
    anchor_bytes = max(8, min_bytes // 16 * 8)
    chunks = sliding_uint64(data).copy()
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes ^= hashes >> 32
        hashes += chunks[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    width = 1
    target_width = min_bytes - anchor_bytes + 1
    while step := min(width, target_width - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _min_doc_id_per_window(
    spans: pa.Array, doc_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """For each window of each span, return the minimum document id among all spans containing that window."""
    encoded = spans.dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), from_blobs(encoded.dictionary)
    n_windows = np.diff(offsets) - min_bytes + 1
    min_id_by_code = np.full(len(n_windows), _NO_DOC)
    np.minimum.at(min_id_by_code, codes, doc_ids)
    min_id_by_pos = np.full(len(data), _NO_DOC)
    min_id_by_pos[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        min_id_by_code, n_windows
    )

    suffix_array = build_suffix_array(data, min_bytes)
    runs = np.flatnonzero(build_lcp_array(data, suffix_array, min_bytes) < min_bytes)
    min_id_by_pos[suffix_array] = np.repeat(
        np.minimum.reduceat(min_id_by_pos[suffix_array], runs),
        np.diff(runs, append=len(suffix_array)),
    )
    return min_id_by_pos[concat_ranges(offsets[codes], n_windows[codes])]


def _remove_windows(
    block: _Block, window_starts: np.ndarray, min_bytes: int
) -> pa.Table:
    """Remove the windows at ``window_starts`` (sorted ascending) and return the block's output rows."""
    row_indices = np.repeat(
        np.arange(len(block.rows)),
        np.diff(np.searchsorted(window_starts, block.offsets)),
    )
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(window_starts) > min_bytes) | (
        np.diff(row_indices) > 0
    )
    row_indices = row_indices[is_boundary[:-1]]
    starts = window_starts[is_boundary[:-1]] - block.offsets[row_indices]
    ends = window_starts[is_boundary[1:]] + min_bytes - block.offsets[row_indices]
    range_offsets = np.searchsorted(row_indices, np.arange(len(block.rows) + 1))

    texts, kept_bytes = [], []
    for text, (first, last) in zip(
        block.rows["text"].cast(pa.binary()).to_pylist(),
        pairwise(range_offsets.tolist()),
    ):
        kept_ranges = zip(
            [0, *ends[first:last].tolist()], [*starts[first:last].tolist(), None]
        )
        parts = [(text or b"")[start:end] for start, end in kept_ranges]
        kept_bytes.append(b"".join(parts))
        texts.append(
            "".join(part.decode(errors="ignore") for part in parts).encode()
            if last > first
            else text
        )
    return pa.table(
        {
            "rest": block.rows["rest"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
            "removed": to_lists(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                range_offsets,
            ),
        }
    )
