"""Exact k-nearest-neighbour search within groups of any size, without an all-pairs comparison.

Duplicate points are first capped at the number that can appear in a result. The points are then range
partitioned into similarly sized slabs, and each slab is searched locally. This gives each point an upper bound
on its search radius, and only points whose radius overlaps other slabs are also queried against those slabs.
"""

from collections.abc import Callable, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from forecourt.functions.sampling import uniform_hash
from forecourt.operators.dedup import top_k_per_key
from forecourt.operators.joins import salted_lookup_join
from forecourt.sources.scratch import materialize

# Below this many pairwise distances, brute force is faster than further pruning.
_DISTANCES_PER_BLOCK = 32_768
# Groups are separated by this distance on an extra axis so a slab's many small groups can be searched together.
_GROUP_SPACING = 1e100


def nearest_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    k: int,
    slab_size: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each unique ``id`` among the other rows with the same keys.

    Returns ``id``, ``neighbour``, ``rank`` and the Euclidean ``distance`` over the double columns in ``axes``.
    By default, both slab size and slab count grow with the square root of the number of points.
    """
    point_key = ["group", *axes]
    df = materialize(
        df.select("id", F.to_json(F.struct(*keys)).alias("group"), *axes), "points"
    )
    points = materialize(
        top_k_per_key(df, point_key, ["id"], k + 1, "copy"), "distinct-points"
    )
    get_slab = _build_slab_partitioner(
        points, axes, slab_size or max(4000, 4 * isqrt(points.count()))
    )
    candidates = points.withColumns(
        {"slab": get_slab(F.lit(0.0)), "asks": F.col("copy") == 1}
    ).drop("copy")
    local_matches = materialize(_search_slabs(candidates, axes, k + 1), "neighbours")

    # Points with too few local matches get an unbounded radius. The margin covers floating-point error.
    radius = F.coalesce(F.get("found", k)["distance"] * (1 + 1e-9), F.lit(float("inf")))
    slab_ranges = local_matches.select(
        *point_key,
        F.col("slab").alias("home"),
        get_slab(-radius).alias("low"),
        get_slab(radius).alias("high"),
    )
    queries = slab_ranges.withColumn(
        "slab", F.explode(F.sequence("low", "high"))
    ).filter(F.col("slab") != F.col("home"))
    queries = materialize(
        queries.select(*point_key, "slab", F.lit(True).alias("asks")), "visiting-points"
    )
    targets = candidates.join(
        queries.select("group", "slab").distinct(), ["group", "slab"]
    )
    cross_slab_points = targets.withColumn("asks", F.lit(False)).unionByName(
        queries, allowMissingColumns=True
    )

    nearest = (
        local_matches.unionByName(_search_slabs(cross_slab_points, axes, k + 1))
        .groupBy(*point_key)
        .agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k + 1).alias(
                "found"
            )
        )
    )
    neighbours = F.slice(
        F.filter("found", lambda match: match["id"] != F.col("id")), 1, k
    )
    return (
        salted_lookup_join(df, nearest, point_key)
        .select("id", F.posexplode(neighbours).alias("pos", "match"))
        .select(
            "id",
            F.col("match.id").alias("neighbour"),
            (F.col("pos") + 1).alias("rank"),
            "match.distance",
        )
    )


def _build_slab_partitioner(
    points: DataFrame, axes: Sequence[str], slab_size: int
) -> Callable[[Column], Column]:
    """Build a function that returns a point's slab after shifting its projection by a given offset.

    Points are ordered by group, then by their projection onto a unit vector. The vector is not axis-aligned, so
    points that share a coordinate still spread out. One point in ``slab_size`` is sampled as a boundary, as in
    Spark's range partitioning.
    """
    direction = np.exp(-np.arange(len(axes)) / 2)
    direction /= np.linalg.norm(direction)
    group_hash = F.hash("group")
    projection = sum(
        F.col(axis) * float(weight) for axis, weight in zip(axes, direction)
    )
    sample = (
        points.filter(uniform_hash("id") < 1 / slab_size)
        .select(group_hash, projection)
        .collect()
    )
    # NumPy orders complex numbers by their real part first.
    boundaries = np.sort(np.array([complex(*point) for point in sample], dtype=complex))

    @F.arrow_udf("bigint")
    def find_slab(group_hashes: pa.Array, projections: pa.Array) -> pa.Array:
        sort_keys = np.column_stack([group_hashes, projections]).view(complex).ravel()
        return pa.array(np.searchsorted(boundaries, sort_keys))

    # Mark the UDF as nondeterministic so that Catalyst does not re-evaluate it in filters on its result.
    return lambda offset: find_slab.asNondeterministic()(
        group_hash, projection + offset
    )


def _search_slabs(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Return each query point's ``k`` nearest candidates in the same group and slab as ``found``.

    Query points are flagged by ``asks``. Candidates are the points with a non-null ``id``.
    """
    key_columns = ["group", *axes, "slab"]

    def search(slab: pa.Table) -> pa.Table:
        groups = slab["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        coordinates = np.column_stack(
            [groups * _GROUP_SPACING, *slab.select(axes).columns]
        )
        ids = slab["id"].combine_chunks()
        is_query = np.asarray(slab["asks"])
        indices, distances = _find_k_nearest(
            coordinates[is_query], coordinates[np.asarray(ids.is_valid())], k
        )
        in_group = distances < _GROUP_SPACING / 2
        fields = [
            pa.array(distances[in_group]),
            ids.drop_null().take(indices[in_group]),
        ]
        offsets = pa.array(np.cumsum([0, *in_group.sum(axis=1)]), pa.int32())
        matches = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["distance", "id"])
        )
        return slab.select(key_columns).filter(is_query).append_column("found", matches)

    match_type = (
        StructType().add("distance", "double").add("id", points.schema["id"].dataType)
    )
    schema = StructType(list(points.select(*key_columns).schema)).add(
        "found", ArrayType(match_type)
    )
    return points.groupBy("slab").applyInArrow(search, schema)


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query point's ``k`` nearest candidates, nearest first.

    Queries are repeatedly bisected along their widest axis. Each half prunes the candidates whose distance to
    its bounding box exceeds the k-th smallest distance from a candidate to its farthest corner of the box.
    """
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), dtype=np.int64)
    distances = np.empty((len(queries), k))
    stack = (
        [(np.arange(len(queries)), np.arange(len(candidates)))] if indices.size else []
    )
    while stack:
        query_idx, candidate_idx = stack.pop()
        query_coords, candidate_coords = queries[query_idx], candidates[candidate_idx]
        if (
            len(query_idx) == 1
            or len(query_idx) * len(candidate_idx) <= _DISTANCES_PER_BLOCK
        ):
            sq_dists = sum(
                np.subtract.outer(a, b) ** 2
                for a, b in zip(query_coords.T, candidate_coords.T)
            )
            top_k = np.argpartition(sq_dists, k - 1)[:, :k]
            top_k = np.take_along_axis(
                top_k, np.take_along_axis(sq_dists, top_k, 1).argsort(), 1
            )
            indices[query_idx], distances[query_idx] = candidate_idx[top_k], np.sqrt(
                np.take_along_axis(sq_dists, top_k, 1)
            )
            continue
        by_widest_axis = query_idx[
            np.argsort(query_coords[:, np.ptp(query_coords, axis=0).argmax()])
        ]
        for half in np.array_split(by_widest_axis, 2):
            below = queries[half].min(axis=0) - candidate_coords
            above = candidate_coords - queries[half].max(axis=0)
            min_sq_dists = (np.maximum(below, above).clip(min=0) ** 2).sum(axis=1)
            max_sq_dists = (np.minimum(below, above) ** 2).sum(axis=1)
            stack.append(
                (
                    half,
                    candidate_idx[
                        min_sq_dists <= np.partition(max_sq_dists, k - 1)[k - 1]
                    ],
                )
            )
    return indices, distances
