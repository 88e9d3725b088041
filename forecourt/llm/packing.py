"""Bin-pack document pieces into training sequences using linear grouping (de la Vega and Lueker, 1981).

Pieces are hash-partitioned into shards of bounded size, so each shard follows the corpus's length distribution and
wastes about one sequence. Within a shard:

1. Sort large pieces into groups of equal cardinality and round each length up to its group's maximum.
2. Solve a linear programme for how often to use each configuration of those few sizes.
3. Assign the actual pieces to the slots of the rounded ones.
4. Place small pieces using best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import get_shuffle_partitions, write_scratch
from forecourt.llm.tokenizing import tokenize_and_chunk

_PIECE_KEYS = ("doc_id", "piece", "length", "ids_crc32")
# Smaller shards would increase parallelism, but each shard ends with a half-empty sequence.
_MIN_SHARD_PIECES = 4096
_PIVOTS_PER_SIZE = 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Split documents into pieces with ``tokenize_and_chunk``, then pack them with ``pack_pieces``."""
    return pack_pieces(
        tokenize_and_chunk(docs, tokenizer_path, max_tokens, end_id), max_tokens
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    n_groups: int = 48,
    small_share: float = 0.25,
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``tokenize_and_chunk`` rows. A sequence's pieces are contiguous from 0.

    Pieces up to ``small_share`` of the capacity count as small; the rest are rounded to ``n_groups`` sizes. Every row
    is placed exactly once, including duplicates and rows with a null id. Ties are broken by ``doc_id`` and ``piece``,
    so reruns are deterministic. Other columns are preserved; any existing ``sequence_id`` or ``offset`` is replaced.
    """
    row_struct = F.struct("*").alias("row")
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        *_PIECE_KEYS, row_struct, F.monotonically_increasing_id()
    )
    pieces = write_scratch(with_row_ids.toDF(*_PIECE_KEYS, "row", "number"), "pieces")
    n_pieces, max_length = pieces.agg(F.count("*"), F.max("length")).first()
    if n_pieces and max_length > capacity:
        raise ValueError(f"a piece of {max_length} tokens does not fit into {capacity}")
    n_tasks = min(
        get_shuffle_partitions(pieces.sparkSession), n_pieces // _MIN_SHARD_PIECES
    )
    n_shards = max(1, n_tasks, ceil(n_pieces / shard_pieces))

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in _PIECE_KEYS])
        sequence, offset = pack_lengths(
            rows["length"].to_numpy(), capacity, n_groups, small_share
        )
        sequence_id = sequence * n_shards + rows["shard"].to_numpy()
        return pa.table(
            {"number": rows["number"], "sequence_id": sequence_id, "offset": offset}
        )

    # Shuffle only keys and lengths to the shards. The token ids are about 1,000x larger and are joined back afterwards.
    shards = (
        pieces.drop("row")
        .withColumn("shard", F.pmod(F.xxhash64(*_PIECE_KEYS), n_shards))
        .groupBy("shard")
    )
    placements = write_scratch(
        shards.applyInArrow(
            pack_shard, "number bigint, sequence_id bigint, offset bigint"
        ),
        "places",
    )
    return pieces.join(placements, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.token_ids").alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_lengths(
    lengths: np.ndarray, capacity: int, n_groups: int, small_share: float
) -> np.ndarray:
    """Bin-pack one shard and return the sequence index and offset of each piece."""
    sizes = lengths.tolist()
    large_pieces = np.flatnonzero(lengths > small_share * capacity)
    placements = np.full((len(sizes), 2), -1, np.int64)
    sequence_lengths: list[int] = []

    def place_piece(piece: int, sequence: int) -> None:
        if sequence == len(sequence_lengths):
            sequence_lengths.append(0)
        placements[piece] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += sizes[piece]

    unplaced = _SizeIndex()
    for piece in large_pieces.tolist():
        unplaced.add(sizes[piece], piece)
    for slots in _solve_cutting_stock(
        *_round_up_lengths(lengths[large_pieces], n_groups), capacity
    ):
        sequence, available = len(sequence_lengths), capacity - sum(slots)
        for slot in slots:
            # Carry unused space over to the next slot to recover the capacity lost to rounding up.
            available += slot
            if (piece := unplaced.take_at_most(available)) is not None:
                place_piece(piece, sequence)
                available -= sizes[piece]
        while (piece := unplaced.take_at_most(available)) is not None:
            place_piece(piece, sequence)
            available -= sizes[piece]

    free_space = _SizeIndex()
    for sequence, used in enumerate(sequence_lengths):
        free_space.add(capacity - used, sequence)
    for piece in sorted(
        np.flatnonzero(placements[:, 0] < 0).tolist(),
        key=sizes.__getitem__,
        reverse=True,
    ):
        if (sequence := free_space.take_at_least(sizes[piece])) is None:
            sequence = len(sequence_lengths)
        place_piece(piece, sequence)
        free_space.add(capacity - sequence_lengths[sequence], sequence)
    return placements.T


def _round_up_lengths(
    lengths: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply linear grouping and return the distinct rounded sizes in ascending order, with their piece counts."""
    descending = np.sort(lengths)[::-1]
    group_size = max(1, ceil(len(lengths) / n_groups))
    return np.unique(
        descending[np.arange(len(lengths)) // group_size * group_size],
        return_counts=True,
    )


def _solve_cutting_stock(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[list[int]]:
    """Return the slot sizes of each sequence in a minimum cover of ``counts``, ordered by longest pieces first.

    Uses column generation (Gilmore and Gomory, 1961): the simplex basis has one configuration per size, and a knapsack
    finds the entering column. Pieces not covered by the rounded solution are placed later with the small ones.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    # Equal counts make the LP degenerate, so perturb them slightly to keep the simplex method from cycling.
    demand = counts + 1e-4 * np.sqrt(np.arange(len(sizes)) + 2)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        inverse = np.linalg.inv(basis)
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-4:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        basis[
            :,
            candidates[
                np.argmin((inverse @ demand)[candidates] / direction[candidates])
            ],
        ] = entering
    repeats = np.diff(
        np.rint(np.cumsum(np.linalg.solve(basis, demand).clip(0))), prepend=0
    ).astype(int)
    slots = [np.repeat(sizes, column)[::-1].tolist() for column in basis.T]
    return sorted(
        (slots[column] for column in np.repeat(np.arange(len(slots)), repeats)),
        reverse=True,
    )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the optimal unbounded knapsack's count per size. Capacities are solved in batches of the smallest size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(residuals >= 0, best_value[residuals] + prices, 0)
        last_item[capacities], best_value[capacities] = values.argmax(
            axis=1
        ), values.max(axis=1).clip(0)
    configuration = np.zeros(len(sizes), np.int64)
    available = capacity
    while best_value[available] > 0:
        configuration[last_item[available]] += 1
        available -= sizes[last_item[available]]
    return configuration


class _SizeIndex:
    """Item ids indexed by size, for popping the item whose size is closest to an upper or lower bound."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._things: dict[int, list[int]] = {}

    def add(self, size: int, item: int) -> None:
        if size not in self._things:
            insort(self._sizes, size)
        self._things.setdefault(size, []).append(item)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        items = self._things[self._sizes[index]]
        if len(items) == 1:
            del self._things[self._sizes.pop(index)]
        return items.pop()
