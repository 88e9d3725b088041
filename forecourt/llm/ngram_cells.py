"""Per-task operations on one cell (partition) of an n-gram model, and compact serialization for shuffling n-grams.

N-grams are stored as one array of word hashes per position, in reverse order: last words first, then the preceding ones.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast

from forecourt.llm.arrays import sizes_to_offsets, chunk_by_size, run_offsets
from forecourt.llm.words import BEGIN, END

Ngrams = Sequence[np.ndarray]

# Block header: the column count and the row count.
_SHAPE, _SHAPE_BYTES = "<II", 8
# Values below this take three bytes before compression; all others take eight extra bytes.
_WIDE = (1 << 24) - 1
# Minimum row count at which it pays to compress each byte plane of each column with its own statistics.
_LONG_BLOCK = 512
_MAX_ROWS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class NgramLayout:
    """Partitioning scheme for n-grams and dictionary encoding for their words. Neither affects probabilities.

    ``listed`` holds the most common words by descending frequency. N-grams are partitioned by their second-to-last
    word, which co-locates each with its suffixes and with the other n-grams of its context. A ``hot`` word would cause
    skew, so its n-grams are salted by their last word across the number of cells given in ``spreads``.
    """

    n_cells: int
    listed: Broadcast
    hot: np.ndarray
    spreads: np.ndarray
    n_coded: int | None = None

    def cells(self, ngrams: Ngrams) -> np.ndarray:
        """Return the cell id of each n-gram."""
        n_salts = np.append(self.spreads, np.uint64(1))[
            self._hot_ranks.get_indexer(ngrams[1])
        ]
        return ((ngrams[1] + ngrams[0] % n_salts) % self.n_cells).view(np.int64)

    def is_hot(self, words: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose continuations are salted across several cells."""
        return self._hot_ranks.get_indexer(words) >= 0

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Encode words in ``listed`` (its first ``n_coded``, if set) as ranks. Other words keep their full hash."""
        ranks = self._ranks.get_indexer(words)
        return np.where(ranks >= 0, ranks.view(np.uint64), words)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Convert codes from ``encode`` back to word hashes."""
        vocabulary = self.listed.value
        if not len(vocabulary):
            return codes
        return np.where(
            codes < len(vocabulary),
            vocabulary.take(codes.view(np.int64), mode="clip"),
            codes,
        )

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.listed.value[: self.n_coded])

    @cached_property
    def _hot_ranks(self) -> pd.Index:
        return pd.Index(self.hot)


class NgramCounts:
    """N-gram count statistics by key. ``sums`` holds how many counts are 1, 2 and 3+, and the sum of the 3+ counts.

    ``shared`` marks the ``required_keys`` and the keys that span several cells (``is_split``). Their sums are partial
    until they have been aggregated across all cells.
    """

    def __init__(
        self,
        keys: np.ndarray,
        n: np.ndarray,
        is_split: np.ndarray,
        required_keys: np.ndarray,
    ) -> None:
        key_indices, unique_keys = pd.factorize(np.concatenate([keys, required_keys]))
        self.keys = pd.Index(unique_keys)
        self.owners = key_indices[: len(keys)]
        stats = (n == 1, n == 2, n > 2, n * (n > 2))
        self.sums = np.array(
            [np.bincount(self.owners, stat, len(unique_keys)) for stat in stats], float
        )
        self.shared = np.zeros(len(unique_keys), bool)
        self.shared[self.owners[is_split]] = self.shared[key_indices[len(keys) :]] = (
            True
        )


class Cell:
    """One model partition. ``levels`` holds its n-grams and counts from bigrams up, and ``tallies`` their statistics.

    The highest order uses raw counts, and lower orders use continuation counts (distinct preceding words). The first
    entry of ``tallies`` covers unigrams, and each later entry covers the contexts of one level.
    """

    def __init__(self, block: bytes, layout: NgramLayout, order: int) -> None:
        levels = build_ngram_levels(unpack([block])[0], layout)
        (last_words, prev_words), n = levels[0]
        all_split = np.ones(len(n), bool)
        required_keys = np.append(layout.hot, END)
        required_words = np.concatenate(
            [prev_words[run_offsets(prev_words)[:-1]], required_keys]
        )
        self.tallies = [
            NgramCounts(
                last_words,
                n if order == 1 else np.ones_like(n),
                all_split,
                required_words,
            )
        ]
        self.levels = levels[: order - 1]
        for ngrams, n in self.levels:
            self.tallies.append(
                NgramCounts(
                    hash_ngrams(ngrams[1:]), n, layout.is_hot(ngrams[1]), required_keys
                )
            )
            required_keys = np.append(
                hash_ngrams(ngrams[:, layout.is_hot(ngrams[0])]),
                hash_ngrams(np.full((len(ngrams), 1), BEGIN)),
            )

    def shares(self) -> np.ndarray:
        """Return the shared keys (odd for words, even for contexts) stacked on top of this cell's partial sums."""
        words, *contexts = (
            counts.keys.to_numpy()[counts.shared] for counts in self.tallies
        )
        keys = np.concatenate([words | 1, *(keys >> 1 << 1 for keys in contexts)])
        sums = np.hstack([counts.sums[:, counts.shared] for counts in self.tallies])
        return np.vstack([keys, sums.astype(np.uint64)])

    def complete(self, global_sums: np.ndarray) -> None:
        """Replace the partial sums of the keys from ``shares`` with their totals across all cells."""
        bounds = np.cumsum([counts.shared.sum() for counts in self.tallies])
        for counts, sums in zip(self.tallies, np.hsplit(global_sums, bounds[:-1])):
            counts.sums[:, counts.shared] = sums


def compute_total_counts(sums: np.ndarray) -> np.ndarray:
    """Return the total count per key from ``NgramCounts.sums``."""
    return sums[0] + 2 * sums[1] + sums[3]


def hash_ngrams(ngrams: Ngrams) -> np.ndarray:
    """Hash each n-gram by XORing its word hashes, each rotated left by 21 bits per position from the end."""
    rotations = ((words, 21 * position % 64) for position, words in enumerate(ngrams))
    return reduce(
        np.bitwise_xor,
        (words << bits | words >> -bits % 64 for words, bits in rotations),
    )


def merge_ngram_counts(ngram_counts: np.ndarray, layout: NgramLayout) -> np.ndarray:
    """Merge duplicate encoded n-grams by summing their counts, which are stored in the last row."""
    keys = hash_ngrams(layout.decode(ngram_counts[:-1]))
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    return np.vstack(
        [
            ngram_counts[:-1].take(order[starts], axis=1),
            np.add.reduceat(ngram_counts[-1][order], starts),
        ]
    )


def build_ngram_levels(
    ngram_counts: np.ndarray, layout: NgramLayout
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a cell's ``levels`` from ``merge_ngram_counts`` output, where n-grams sharing a suffix are adjacent."""
    ngrams = layout.decode(ngram_counts[:-1])
    levels = [(ngrams, ngram_counts[-1].astype(np.int64))]
    while len(ngrams) > 2:
        offsets = run_offsets(hash_ngrams(ngrams[:-1]))
        ngrams = ngrams[:-1].take(offsets[:-1], axis=1)
        levels.insert(0, (ngrams, np.diff(offsets)))
    return levels


def group_by_target(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order that groups rows by target, the group offsets, and each group's target."""
    order = np.argsort(targets.astype(np.min_scalar_type(targets.max())), kind="stable")
    offsets = run_offsets(targets[order])
    return order, offsets, targets[order[offsets[:-1]]].astype(np.int32)


def pack(columns: np.ndarray, offsets: np.ndarray | None = None) -> list[bytes]:
    """Losslessly compress columns of mostly small uint64 values into one block, or one block per row group."""
    offsets = np.array([0, columns.shape[1]]) if offsets is None else offsets
    narrow = np.minimum(columns, _WIDE).astype(np.uint32)
    is_wide = columns >= _WIDE
    planes = np.concatenate(
        [(narrow >> shift).astype(np.uint8) for shift in (0, 8, 16)]
    )
    wide = columns.T[is_wide.T]
    wide_offsets = sizes_to_offsets(is_wide.sum(axis=0))[offsets]
    blocks = []
    compressor = zstandard.ZstdCompressor(1)
    for (start, end), wide_bounds in zip(
        pairwise(offsets.tolist()), pairwise(wide_offsets.tolist())
    ):
        block_planes = planes[:, start:end]
        parts = [
            *(block_planes if end - start >= _LONG_BLOCK else [block_planes]),
            wide[slice(*wide_bounds)],
        ]
        stream = compressor.compressobj(sum(part.nbytes for part in parts))
        body = [
            stream.compress(part.tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for part in parts
        ]
        blocks.append(
            b"".join(
                [struct.pack(_SHAPE, len(columns), end - start), *body, stream.flush()]
            )
        )
    return blocks


def unpack(blocks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decompress one or more blocks, returning the concatenated columns and the row offsets of the blocks."""
    planes = []
    wide = []
    decompress = zstandard.ZstdDecompressor().decompress
    for block in blocks:
        (n_columns, n_rows), raw = struct.unpack_from(_SHAPE, block), decompress(
            block[_SHAPE_BYTES:]
        )
        planes.append(
            np.frombuffer(raw, np.uint8, 3 * n_columns * n_rows).reshape(
                3, n_columns, n_rows
            )
        )
        wide.append(raw[planes[-1].size :])
    low, middle, high = np.concatenate(planes, axis=2)
    columns = (
        high.astype(np.uint32) << 16 | middle.astype(np.uint16) << 8 | low
    ).astype(np.uint64)
    columns.T[(columns == _WIDE).T] = np.frombuffer(b"".join(wide), np.uint64)
    return columns, sizes_to_offsets(np.array([plane.shape[2] for plane in planes]))


def unpack_in_chunks(
    blocks: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lazily ``unpack`` any number of blocks, in chunks with a bounded row count."""
    sizes = np.array(
        [struct.unpack_from(_SHAPE, block)[1] for block in blocks], np.int64
    )
    return (
        unpack(blocks[chunk]) for chunk in chunk_by_size(sizes, _MAX_ROWS_PER_CHUNK)
    )


def pack_with_ids(
    ids: np.ndarray, columns: Sequence[np.ndarray], tasks: np.ndarray
) -> pa.RecordBatch:
    """Pack 64-bit columns and their ids into one ``block`` per ``task``. Delta encoding keeps ascending ids small."""
    order, offsets, targets = group_by_target(tasks)
    deltas = np.diff(ids[order], prepend=0)
    deltas[offsets[:-1]] = ids[order[offsets[:-1]]]
    stacked = np.vstack(
        [deltas.view(np.uint64), *(column[order].view(np.uint64) for column in columns)]
    )
    return pa.record_batch({"task": targets, "block": pack(stacked, offsets)})


def unpack_with_ids(blocks: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and columns of blocks from ``pack_with_ids``, in chunks with a bounded row count."""
    for columns, offsets in unpack_in_chunks(blocks):
        prefix_sums = sizes_to_offsets(columns[0].view(np.int64))
        yield prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        ), columns[1:]
