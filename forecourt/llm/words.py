"""Word counting and hashing. A word is a run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    ArrowColumn,
    sliding_uint64,
    from_blobs,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Sentinel word hashes that mark the beginning and end of a text.
BEGIN, END = mix64(np.array([1, 2], np.uint64))

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_hashes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each full word after ASCII lowercasing, and each text's offset into the hashes."""
    data, text_offsets = from_blobs(pc.ascii_lower(texts))
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(~is_space[boundaries[:-1]])
    starts = boundaries[start_indices]
    return _hash_spans(
        data, starts, boundaries[start_indices + 1] - starts
    ), np.searchsorted(starts, text_offsets)


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    chunks = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[positions] & _PREFIX_BYTE_MASKS[np.minimum(n_remaining, 8)])
            + n_remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, sizes[span_indices] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
