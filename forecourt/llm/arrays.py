"""NumPy helpers used inside Spark tasks.

Variable-length rows are stored as a flat values array plus an offsets array, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``. This matches Arrow's memory layout, so conversions need little copying.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices. A slice can exceed ``target_size``, but by less than its last row's size."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    ]


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including ``padding`` zero-filled offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def from_blobs(
    column: ArrowColumn, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. Nulls are treated as empty."""
    blobs = _combine_chunks(pc.fill_null(column.cast(pa.large_binary()), b""))
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column. Spark transfers a blob as one value, whereas it converts arrays element by element."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an array column, which must not contain nulls."""
    lists = _combine_chunks(column)
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an array column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text`` to bound the size of derived arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in chunk_by_size(sizes + 1, target_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group is split, yielding each table with its group offsets.

    With many small groups, this is much cheaper than one call per group.
    """
    pending: list[pa.RecordBatch] = []

    def concat_with_offsets(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(chunks)
        return table, run_offsets(table[key].to_numpy())

    for batch in filter(len, batches):
        if last_group_start := int(run_offsets(batch[key].to_numpy())[-2]):
            yield concat_with_offsets([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_with_offsets(pending)


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
