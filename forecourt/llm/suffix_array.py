"""Suffix array construction within a single task, using two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np

from forecourt.llm.arrays import (
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They occupy the end of their
    first-byte bucket. L-type suffixes are placed by induced sorting: buckets are scanned in ascending order, and each
    suffix's L-type predecessor is written to the next free slot of its own bucket.
    """
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    is_s_type = _is_s_type(data)
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[is_s_type], minlength=256)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = (
        _sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    )

    next_free = bucket_offsets[:-1].copy()
    has_l_predecessor = np.concatenate([[False], ~is_s_type])

    def induce_from(suffixes: np.ndarray) -> None:
        predecessors = suffixes[has_l_predecessor[suffixes]] - 1
        first_bytes = data[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(next_free, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        np.add(next_free, counts, out=next_free)

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        cursor = bucket_offsets[byte]
        while cursor < (end := next_free[byte]):
            induce_from(suffix_array[cursor:end])
            cursor = end
        induce_from(suffix_array[cursor : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with the previous one, capped at ``depth``."""
    chunks = sliding_uint64(data, depth).copy()
    lcp = np.zeros(len(suffix_array), np.int64)
    matching = np.arange(1, len(suffix_array))
    for offset in range(0, depth, 8):
        diff_bits = (
            chunks[suffix_array[matching] + offset]
            ^ chunks[suffix_array[matching - 1] + offset]
        )
        lcp[matching] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matching = matching[diff_bits == 0]
    min_lengths = len(data) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    return np.minimum(lcp, np.minimum(min_lengths, depth))


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those starting in a run of equal bytes that is followed by a greater byte."""
    runs = run_offsets(data)
    run_bytes = data[runs[:-1]]
    return np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(runs))


def _sort_suffixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their leading bytes, repeatedly breaking ties on the next bytes.

    Each 64-bit sort key packs the tie group id with as many bytes as fit.
    """
    chunks = sliding_uint64(data, depth).copy().byteswap(inplace=True)
    tied_indices = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied_indices) and offset < depth:
        n_bytes = (64 - int(group_ids[-1]).bit_length()) // 8
        keys = (group_ids << 8 * n_bytes) | (
            chunks[suffixes[tied_indices] + offset] >> 64 - 8 * n_bytes
        )
        key_order = np.argsort(keys)
        suffixes[tied_indices] = suffixes[tied_indices[key_order]]
        sizes = np.diff(run_offsets(keys[key_order]))
        tied_indices = tied_indices[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        group_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        offset += n_bytes
    return suffixes
