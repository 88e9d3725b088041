"""Near-duplicate detection with MinHash, LSH banding and connected components.

1. Each document's set of word shingles gets a MinHash signature from many universal hash functions. Documents with
   identical sets are deduplicated to the one with the smallest id.
2. Documents that match on a whole band share a bucket. Any two documents in a bucket are a candidate pair, but pairs are
   not materialized: each document is first compared with one pivot from its buckets, which connects most of a cluster.
3. Buckets whose documents are all connected by then are skipped. The rest are split into tiles of bounded size, where
   every remaining candidate pair is checked in its first matching band. The number of candidates is never capped.
4. Candidate pairs are filtered by signature similarity, then verified on the full shingle sets. Tiles emit only edges
   between documents that are not yet connected, and large-star/small-star merges those into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import floor, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    ArrowColumn,
    from_lists,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    mix64,
    chunk_text_batches,
    to_blobs,
    to_lists,
    rebatch_by_group,
)
from forecourt.llm.components import find_connected_components
from forecourt.llm.frames import (
    filter_by_ids,
    deduplicate_by_id,
    write_scratch,
    store_result,
)
from forecourt.llm.words import word_hashes
from forecourt.operators.joins import lookup_join

# A band packs 16 bits from each of four MinHash values into one bigint; the bands together form the signature.
_MINHASHES_PER_BAND = 4
_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
_CHUNK_BYTES = 1 << 18
# Per-document overhead added to the shingle count, so that tiles of tiny documents are bounded too.
_ROW_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if their ``n_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    With the defaults, the false negative rate is 1 in 100,000 for pairs at the threshold, and 1 in 20 million at 0.8.
    """

    threshold: float = 0.75
    n_words: int = 5
    n_bands: int = 32
    seed: int = 0

    @property
    def n_minima(self) -> int:
        return self.n_bands * _MINHASHES_PER_BAND

    @property
    def fewest_equal_minima(self) -> int:
        """Minimum number of matching MinHash values: five standard deviations below the mean at the threshold."""
        expected = self.n_minima * self.threshold
        return floor(expected - 5 * sqrt(expected * (1 - self.threshold)))


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``.

    Words are ASCII-lowercased, and shingles are compared by 64-bit hash. A text shorter than a shingle counts as one
    shingle; a text that is null or has no words has none and matches nothing. For duplicate ids, the row whose text
    sorts last is used, and rows with a null id are omitted. Other columns are ignored, and empty input gives empty
    output. ``tile_shingles`` bounds the size of each side of a tile and does not affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).dropna(subset="doc_id")
    return _find_duplicate_components(
        deduplicate_by_id(texts, "doc_id", "text"), config, tile_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row for the smallest id in each ``find_near_duplicates`` component, and all null-id rows."""
    duplicate_ids = (
        find_near_duplicates(docs, config).filter(~F.col("kept")).select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    return filter_by_ids(unique_docs, duplicate_ids, "left_anti").select("row.*")


def _find_duplicate_components(
    docs: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    def compute_components() -> DataFrame:
        sketches = write_scratch(
            docs.mapInArrow(
                lambda batches: _compute_sketches(batches, config), _SKETCH_SCHEMA
            ),
            "sketches",
        )
        nonempty_sketches = sketches.filter(F.col("n_shingles") > 0)
        exact_duplicates = write_scratch(
            _find_exact_duplicates(nonempty_sketches), "copies"
        )
        unique_sketches = filter_by_ids(
            nonempty_sketches, exact_duplicates.select("doc_id"), "left_anti"
        )
        components = find_connected_components(
            _find_verified_edges(docs, unique_sketches, config, tile_shingles)
        ).toDF("original", "component")
        with_original = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
            "original", F.coalesce("original", "doc_id")
        )
        component = F.coalesce("component", "original")
        return lookup_join(with_original, components, ["original"], "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )

    return store_result(docs.sparkSession, compute_components, "near-duplicates")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to its ``original``, the smallest id with the same 128-bit shingle set digest."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    members = lookup_join(
        sketches.select("digest", "doc_id"),
        digest_groups.filter(F.col("n") > 1),
        ["digest"],
    )
    return members.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _find_verified_edges(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return enough verified edges to give the same components as verifying every candidate pair."""
    members = write_scratch(_find_candidate_buckets(sketches), "buckets")
    bucket_size_totals = members.groupBy("doc_id").agg(
        F.sum("bucket_size").alias("crowd")
    )
    candidates = write_scratch(
        sketches.drop("digest").join(bucket_size_totals, "doc_id"), "candidates"
    )
    texts = write_scratch(
        filter_by_ids(docs, candidates.select("doc_id")), "candidate-texts"
    )
    signatures = candidates.select("doc_id", "bands")
    members = members.join(candidates.drop("bands"), "doc_id")

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tiles_with_text = _partition_by_tile(lookup_join(tiles, texts, ["doc_id"]))
        return tiles_with_text.mapInArrow(
            lambda batches: _verify_candidates(batches, config),
            "label bigint, doc_id bigint",
        )

    pivot_edges = write_scratch(
        verify_tiles(
            _build_pivot_tiles(members, tile_shingles).join(signatures, "doc_id")
        ),
        "pivot-links",
    )
    labelled = members.join(pivot_edges, "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )
    tiles = _partition_by_tile(
        _build_bucket_tiles(labelled, tile_shingles).join(signatures, "doc_id")
    )
    return pivot_edges.union(
        verify_tiles(
            tiles.mapInArrow(
                lambda batches: _filter_candidates(batches, config), tiles.schema
            )
        )
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    bands = sketches.select("doc_id", F.posexplode("bands").alias("band", "minima"))
    members = bands.select(
        "doc_id", "band", F.xxhash64("band", "minima").alias("bucket")
    )
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return lookup_join(
        members, bucket_sizes.filter(F.col("bucket_size") > 1), ["bucket"]
    )


def _build_pivot_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles with one pivot on the left and documents assigned to that pivot on the right.

    A bucket's pivot is the member with the most bucket collisions overall, taken as the most representative of its
    cluster. Each document is assigned the most frequent pivot among its buckets.
    """
    bucket_pivots = members.groupBy("bucket").agg(
        F.max(F.struct("crowd", "doc_id"))["doc_id"].alias("pivot")
    )
    assignments = (
        lookup_join(members, bucket_pivots, ["bucket"])
        .groupBy("doc_id", "n_shingles")
        .agg(F.mode("pivot", deterministic=True).alias("pivot"))
    )
    assignments = write_scratch(
        assignments.filter(F.col("pivot") != F.col("doc_id")), "pivots"
    )
    n_tiles = F.ceil(F.sum(F.col("n_shingles") + _ROW_WEIGHT) / tile_shingles).alias(
        "n_tiles"
    )
    pivots = assignments.groupBy("pivot").agg(n_tiles)
    left = pivots.select(
        "pivot", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)), "pivot"
    )
    right = lookup_join(assignments, pivots, ["pivot"]).select(
        "pivot", F.pmod(F.xxhash64("doc_id"), "n_tiles"), "doc_id"
    )
    is_pivot = F.col("doc_id") == F.col("pivot")
    return (
        left.union(right)
        .toDF("pivot", "part", "doc_id")
        .select(
            F.xxhash64("pivot", "part").alias("tile"),
            F.lit(0).alias("band"),
            "doc_id",
            F.col("doc_id").alias("label"),
            is_pivot.alias("is_left"),
            (~is_pivot).alias("is_right"),
        )
    )


def _build_bucket_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles covering every pair of bucket members with different labels. Equal labels are already connected.

    Large buckets are split into blocks. Blocks of the dominant label are numbered last and never paired with each
    other, so a huge cluster of near-duplicates with a few outliers costs at most the outliers times the cluster size.
    """
    label_weights = members.groupBy("bucket", "label").agg(
        F.sum(F.col("n_shingles") + _ROW_WEIGHT).alias("weight")
    )
    is_large = F.sum("weight") > tile_shingles
    main_weight = F.when(is_large, F.max("weight")).otherwise(0)
    buckets = label_weights.groupBy("bucket").agg(
        F.count("*").alias("n_labels"),
        F.when(is_large, F.max(F.struct("weight", "label"))["label"]).alias("main"),
        F.ceil((F.sum("weight") - main_weight) / tile_shingles).alias("n_open"),
        F.ceil(main_weight / tile_shingles).alias("n_main"),
    )
    is_main = F.col("label").eqNullSafe(F.col("main"))
    doc_hash = F.xxhash64("doc_id")
    n_other_blocks = F.col("n_open")
    n_main_blocks = F.col("n_main")
    block_pairs = (
        lookup_join(members, buckets.filter(F.col("n_labels") > 1), ["bucket"])
        .withColumn(
            "block",
            F.when(is_main, n_other_blocks + F.pmod(doc_hash, n_main_blocks)).otherwise(
                F.pmod(doc_hash, n_other_blocks)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    n_other_blocks - 1 + F.when(is_main, 0).otherwise(n_main_blocks),
                )
            ),
        )
    )
    return block_pairs.select(
        F.xxhash64(
            "bucket", F.least("block", "other"), F.greatest("block", "other")
        ).alias("tile"),
        "band",
        "doc_id",
        "label",
        (F.col("block") <= F.col("other")).alias("is_left"),
        (F.col("block") >= F.col("other")).alias("is_right"),
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "doc_id")


def compute_shingle_sets(
    texts: ArrowColumn, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words, word_offsets = word_hashes(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that shingles never cross into the next text and a short text still yields one shingle.
    padded = np.insert(words, np.repeat(word_offsets[1:], n_words), 0)
    hashes = np.zeros(len(padded) - n_words, np.uint64)
    for shift in range(n_words):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    shingles = mix64(
        hashes[
            concat_ranges(
                word_offsets[:-1] + n_words * np.arange(len(word_counts)), n_shingles
            )
        ]
    )
    offsets = sizes_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, shingle set digest and MinHash signature.

    The hash functions are multiply-add-shift on 32-bit keys, a strongly universal family (Dietzfelbinger, 1996).
    """
    hash_params = np.random.default_rng(config.seed).integers(
        1 << 64, size=(config.n_minima, 2), dtype=np.uint64
    )
    for batch in chunk_text_batches(batches, _CHUNK_BYTES):
        shingles, offsets = compute_shingle_sets(batch["text"], config.n_words)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        starts, keys, hashes = (
            offsets[nonempty_rows],
            shingles >> 32,
            np.empty_like(shingles),
        )
        minhashes = np.empty((config.n_minima, len(nonempty_rows)), np.uint64)
        for minhash_row, (multiplier, increment) in zip(minhashes, hash_params):
            np.multiply(keys, multiplier, out=hashes)
            hashes += increment
            np.minimum.reduceat(hashes, starts, out=minhash_row)
        signatures = np.zeros((len(batch), len(minhashes)), np.uint16)
        digests = np.zeros((len(batch), 2), np.uint64)
        signatures[nonempty_rows] = mix64(minhashes.T) >> 48
        digests[nonempty_rows] = np.transpose(
            [np.add.reduceat(terms, starts) for terms in (shingles, mix64(shingles))]
        )
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": to_blobs(digests.ravel(), 2 * row_offsets),
                "bands": to_lists(
                    signatures.view(np.int64).ravel(), config.n_bands * row_offsets
                ),
            }
        )


class _TileBatch:
    """A batch of complete tiles that generates the candidate pairs with similar signatures."""

    def __init__(
        self, table: pa.Table, offsets: np.ndarray, config: SimilarityConfig
    ) -> None:
        self.labels = table["label"].to_numpy().copy()
        self._bands = from_lists(table["bands"])[0].reshape(len(table), -1)
        self._band, self._is_left, self._is_right = (
            table[name].to_numpy() for name in ("band", "is_left", "is_right")
        )
        self._offsets = offsets.tolist()
        self._fewest_equal = config.fewest_equal_minima

    def candidates(self) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Yield (tile slice, left row, candidate rows), respecting labels that the caller merges during iteration."""
        bands = self._bands
        minhashes = self._bands.view(np.uint16)
        for start, end in pairwise(self._offsets):
            right_rows = start + np.flatnonzero(self._is_right[start:end])
            earlier_bands = slice(self._band[start])
            for row in (start + np.flatnonzero(self._is_left[start:end])).tolist():
                candidates = (
                    right_rows[right_rows > row] if self._is_right[row] else right_rows
                )
                candidates = candidates[self.labels[candidates] != self.labels[row]]
                if len(candidates):
                    candidates = candidates[
                        (minhashes[candidates] == minhashes[row]).sum(
                            axis=1, dtype=np.int16
                        )
                        >= self._fewest_equal
                    ]
                if len(candidates):
                    candidates = candidates[
                        (
                            bands[candidates, earlier_bands]
                            != bands[row, earlier_bands]
                        ).all(axis=1)
                    ]
                if len(candidates):
                    yield slice(start, end), row, candidates


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that belong to a candidate pair in their tile, so that only their texts need to be joined."""
    for table, offsets in rebatch_by_group(batches, "tile"):
        is_candidate = np.zeros(len(table), bool)
        for _, row, candidates in _TileBatch(table, offsets, config).candidates():
            is_candidate[row] = is_candidate[candidates] = True
        yield from table.filter(is_candidate).to_batches()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity, emitting one edge per pair of labels merged in a tile."""
    threshold = Fraction(config.threshold).limit_denominator(10_000)
    for table, offsets in rebatch_by_group(batches, "tile"):
        tiles = _TileBatch(table, offsets, config)
        doc_ids = table["doc_id"].to_numpy()
        texts = table["text"]
        shingle_sets, edges = [], []
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
            shingles, set_offsets = compute_shingle_sets(texts[chunk], config.n_words)
            shingle_sets += np.split(shingles, set_offsets[1:-1])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        for tile, row, candidates in tiles.candidates():
            row_shingles = shingle_sets[row]
            candidate_shingles = np.concatenate(
                [shingle_sets[i] for i in candidates.tolist()]
            )
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection_sizes = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            matches = candidates[
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            ]
            matched_labels, first_indices = np.unique(
                tiles.labels[matches], return_index=True
            )
            tiles.labels[tile][np.isin(tiles.labels[tile], matched_labels)] = (
                tiles.labels[row]
            )
            edges += [
                (row, matched_row) for matched_row in matches[first_indices].tolist()
            ]
        left_ids, right_ids = doc_ids[np.array(edges, np.int64).reshape(-1, 2).T]
        yield pa.record_batch({"label": left_ids, "doc_id": right_ids})
