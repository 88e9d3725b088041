import numpy as np
import pyarrow as pa

from forecourt.llm.embedding_dedup import ClusteringConfig, find_embedding_duplicates
from forecourt.llm.queries import near_duplicate_vectors
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    collect_dicts,
    least_reachable,
    read_table_rows,
    add_conflicting_columns,
)


def table(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return add_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    component_ids = least_reachable(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_matches_brute_force_on_stored_vectors(spark, corpus_dir):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_table_rows("embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    assert_same_rows(
        near_duplicate_vectors(spark, corpus_dir), brute_force_dedup(vectors)
    )


def test_tiling_matches_brute_force_on_skewed_cluster(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(1200, 32)))
    dense_cluster = rotate_vectors(np.tile(base_vectors[0], (700, 1)), 0.95, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                np.tile(dense_cluster[0], (200, 1)),
                3 * base_vectors[1:50],
            ]
        )
    )
    result_df = find_embedding_duplicates(
        table(spark, range(len(vectors)), vectors),
        cells=ClusteringConfig(32, tile_rows=200),
    )
    assert_same_rows(result_df, brute_force_dedup(vectors))


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(8000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[:2000], 0.9001, rng),
            rotate_vectors(base_vectors[2000:4000], 0.8999, rng),
        ]
    )
    rows_by_id = {
        row["vec_id"]: row
        for row in collect_dicts(
            find_embedding_duplicates(table(spark, range(len(vectors)), vectors))
        )
    }
    assert (
        np.mean([rows_by_id[8000 + i]["component_id"] == i for i in range(2000)]) > 0.99
    )
    assert not any(
        rows_by_id[i]["n_links"] for i in (*range(2000, 8000), *range(10_000, 12_000))
    )


def test_cell_count_scales_with_sqrt_of_large_inputs_and_is_capped():
    assert [ClusteringConfig().count(n, 64) for n in (1, 12_800, 10**6, 10**8)] == [
        1,
        100,
        6000,
        60_000,
    ]
    assert (
        ClusteringConfig().count(10**12, 1024) * 1024 * 8
        == ClusteringConfig().max_bytes
    )


def test_high_recall_with_cost_balanced_cell_count(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(8000, 64)))
    vectors_df = table(
        spark,
        range(10_000),
        np.vstack([base_vectors, rotate_vectors(base_vectors[:2000], 0.9001, rng)]),
    )
    matches_df = find_embedding_duplicates(
        vectors_df, cells=ClusteringConfig(vectors_per_cell=1)
    ).filter("vec_id = component_id + 8000")
    assert matches_df.count() > 0.99 * 2000


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    valid_vectors = {10: [1.0, 0.0], 11: [1e300, 1e299], 12: [1e-300], 13: [-1.0, 0.0]}
    ids = [*range(7), *valid_vectors, 10, 10, None]
    vectors = [
        *invalid_vectors,
        *valid_vectors.values(),
        [1.0, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0],
    ]
    expected = [(i, 0, i, True) for i in (*range(7), 13)] + [
        (i, 2, 10, i == 10) for i in (10, 11, 12)
    ]
    assert_same_rows(find_embedding_duplicates(table(spark, ids, vectors)), expected)


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(table(spark, [], [])).count() == 0
