"""Near-duplicate detection that clusters embeddings into cells with spherical k-means and compares within each cell.

Each vector is assigned to several of its nearest cells (multi-probe), so neighbours across a cell boundary are still
compared. A pair is counted only in its lowest-numbered shared cell. Exact duplicates are collapsed first. Large cells
are compared in tiles of bounded size, which emit a count and one link per vector instead of every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    ArrowColumn,
    from_lists,
    concat_ranges,
    to_lists,
    rebatch_by_group,
)
from forecourt.llm.components import find_connected_components
from forecourt.llm.frames import (
    deduplicate_by_id,
    write_scratch,
    store_result,
    sum_vectors,
)
from forecourt.operators.components import union_find
from forecourt.operators.joins import lookup_join

_MAX_PRODUCTS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for clustering vectors into cells.

    Cells average at least ``vectors_per_cell`` vectors, and the broadcast centroids fit in ``max_bytes``. Centroids are
    fitted on a sample of ``sample_per_cell`` vectors per cell. Each vector is then assigned to its ``n_probes`` nearest
    cells; more probes improve recall for pairs just above the similarity threshold.
    """

    vectors_per_cell: int = 128
    n_probes: int = 6
    sample_per_cell: int = 64
    n_iterations: int = 4
    max_bytes: int = 64 << 20
    tile_rows: int = 1536
    seed: int = 0

    def count(self, n_vectors: int, dim: int) -> int:
        """Return the number of cells to use for ``n_vectors`` vectors of dimension ``dim``.

        With k cells, assigning n vectors takes nk dot products and comparing them takes about (n * n_probes)^2 / k.
        Balancing the two gives O(n^1.5) work; with fixed-size cells, assignment alone would be O(n^2).
        """
        balanced_n_cells = self.n_probes * sqrt(n_vectors)
        return max(
            1,
            ceil(
                min(
                    n_vectors / self.vectors_per_cell,
                    balanced_n_cells,
                    self.max_bytes // (8 * dim),
                )
            ),
        )


def find_embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    cells: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Group near-duplicate vectors and return one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two ``embedding`` arrays that share a cell are linked if their cosine similarity, in double precision, is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component. Vectors that are null, empty or zero,
    or contain a null or non-finite element, are never linked; shorter vectors are zero-padded. Duplicate ids resolve to
    the greatest vector, and rows with a null id are dropped. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    input_df = vectors_df.select(F.col("vec_id").cast("bigint"), "embedding").dropna(
        subset="vec_id"
    )

    def compute() -> DataFrame:
        hashes = (F.xxhash64(F.lit(salt), "embedding") for salt in (0, 1))
        digest = F.when(_is_finite_nonzero(F.col("embedding")), F.array(*hashes))
        hashed_df = deduplicate_by_id(input_df, "vec_id", "embedding").withColumn(
            "digest", digest
        )
        digest_groups = hashed_df.dropna(subset="digest").groupBy("digest")
        aggregated_df = digest_groups.agg(
            F.min("vec_id"), F.count("*"), F.first("embedding")
        )
        distinct_df = write_scratch(
            aggregated_df.toDF("digest", "node", "n_copies", "embedding"), "vectors"
        )
        links_df = write_scratch(
            _compare_in_cells(distinct_df.drop("digest"), threshold, cells),
            "vector-links",
        )
        nodes_df = (
            distinct_df.drop("embedding")
            .join(
                links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(
                find_connected_components(links_df.select("node", "root")),
                "node",
                "left",
            )
        )
        component = F.coalesce("component", "node", "vec_id")
        return lookup_join(
            hashed_df.drop("embedding"), nodes_df, ["digest"], "left"
        ).select(
            "vec_id",
            (F.zeroifnull("n_links") + F.zeroifnull(F.col("n_copies") - 1)).alias(
                "n_links"
            ),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )

    return store_result(vectors_df.sparkSession, compute, "embedding-duplicates")


def fit_spherical_k_means(
    vectors_df: DataFrame,
    max_similarity: float,
    cells: ClusteringConfig = ClusteringConfig(),
) -> np.ndarray:
    """Fit unit-length centroids to the ``embedding`` column using Lloyd's algorithm on Spark.

    Centroids with a cosine similarity of ``max_similarity`` or more are deduplicated, so a large group of
    near-duplicates is not split across many cells.
    """
    n_vectors, dim = vectors_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_vectors:
        return np.ones((1, 1))
    n_cells = cells.count(n_vectors, dim)
    sample_hash = F.xxhash64(F.lit(cells.seed), "embedding")
    sample_df = vectors_df.select("embedding").filter(
        F.pmod(sample_hash, n_vectors) < n_cells * cells.sample_per_cell
    )
    sample_df = write_scratch(sample_df, "k-means-sample")
    centroids = _normalise_embeddings(
        sample_df.orderBy(sample_hash).limit(n_cells).toArrow()["embedding"], dim
    )
    for _ in range(cells.n_iterations):
        centroids = _deduplicate_centroids(
            _update_centroids(sample_df, centroids), max_similarity
        )
    return centroids


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _update_centroids(sample_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    broadcast_centroids = sample_df.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_cell(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros_like(broadcast_centroids.value)
        points = _normalise_embeddings(batch["embedding"], sums.shape[1])
        np.add.at(
            sums,
            _find_nearest_centroids(points, broadcast_centroids.value, 1)[:, 0],
            points,
        )
        return sums.ravel()

    sums = sum_vectors(sample_df, sum_by_cell, centroids.size).reshape(centroids.shape)
    broadcast_centroids.destroy()
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 0)


def _deduplicate_centroids(centroids: np.ndarray, max_similarity: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier centroid is at least ``max_similarity``."""
    chunks = _chunk_rows(centroids, centroids)
    duplicate_masks = (
        np.tril(centroids[chunk] @ centroids.T >= max_similarity, chunk.start - 1)
        for chunk in chunks
    )
    return centroids[~np.concatenate([mask.any(axis=1) for mask in duplicate_masks])]


def _compare_in_cells(
    vectors_df: DataFrame, threshold: float, cells: ClusteringConfig
) -> DataFrame:
    """Compare vectors within each cell and return one row per linked node per tile.

    ``n_links`` includes exact duplicates of the node's neighbours; ``root`` is the minimum node reachable in the tile.
    """
    centroids = fit_spherical_k_means(vectors_df, threshold, cells)
    dim = centroids.shape[1]
    n_probes = min(cells.n_probes, len(centroids))
    broadcast_centroids = vectors_df.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        nearest = _find_nearest_centroids(
            _normalise_embeddings(embeddings, dim), broadcast_centroids.value, n_probes
        )
        return to_lists(nearest.ravel(), n_probes * np.arange(len(nearest) + 1))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, "tile"):
            for start, end in pairwise(offsets.tolist()):
                yield _compare_tile(rows[start:end], dim, threshold)

    assigned_df = write_scratch(
        vectors_df.withColumn("cells", find_nearest_cells("embedding")), "cells"
    )
    members_df = assigned_df.withColumn("cell", F.explode("cells"))
    block_counts_df = members_df.groupBy("cell").agg(
        F.ceil(F.count("*") / cells.tile_rows).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64("node"), "n_blocks")
    other = F.col("other")
    tiles_df = (
        lookup_join(members_df, block_counts_df, ["cell"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn(
            "tile", F.xxhash64("cell", F.least(block, other), F.greatest(block, other))
        )
        .select(
            *members_df.columns,
            "tile",
            (block <= other).alias("is_left"),
            (block >= other).alias("is_right")
        )
    )
    sorted_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_df.mapInArrow(
        compare_tiles, "node bigint, n_links bigint, root bigint"
    )


def _compare_tile(tile: pa.Table, dim: int, threshold: float) -> pa.RecordBatch:
    points = _normalise_embeddings(tile["embedding"], dim)
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    left = np.flatnonzero(tile["is_left"].to_numpy())
    right = np.flatnonzero(tile["is_right"].to_numpy())
    is_linked = points[left] @ points[right].T >= threshold
    src, dst = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(left, right) else is_linked
    )
    src = left[src].astype(np.int32)
    dst = right[dst].astype(np.int32)

    cell = tile["cell"][0].as_py()
    probes = from_lists(tile["cells"])[0].reshape(len(tile), -1)
    for probe_cells in probes.T:
        shares_earlier_cell = (probe_cells[src] < cell) & (
            probe_cells[src, None] == probes[dst]
        ).any(axis=1)
        src = src[~shares_earlier_cell]
        dst = dst[~shares_earlier_cell]
    n_links = np.bincount(src, n_copies[dst], len(tile)) + np.bincount(
        dst, n_copies[src], len(tile)
    )
    links = {
        "node": nodes,
        "n_links": n_links.astype(np.int64),
        "root": nodes[union_find(src, dst, len(tile))],
    }
    return pa.record_batch(links).filter(n_links > 0)


def _normalise_embeddings(embeddings: ArrowColumn, dim: int) -> np.ndarray:
    values, offsets = from_lists(embeddings)
    points = np.zeros((len(embeddings), dim))
    points.flat[concat_ranges(dim * np.arange(len(points)), np.diff(offsets))] = values
    # Scale by a power of two first: this is exact and avoids overflow or underflow when squaring extreme values.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    nearest = np.empty((len(points), k), np.int32)
    for chunk in _chunk_rows(points, centroids):
        nearest[chunk] = np.argpartition(points[chunk] @ centroids.T, -k, axis=1)[
            :, -k:
        ]
    return nearest


def _chunk_rows(rows: np.ndarray, columns: np.ndarray) -> list[slice]:
    """Return row slices that bound the size of each chunk's matrix product with ``columns``."""
    chunk_size = max(1, _MAX_PRODUCTS_PER_CHUNK // len(columns))
    return [
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ]
