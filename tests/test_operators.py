"""Test distributed algorithms against naive reference implementations, with settings that exercise every level."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators.batches import iter_id_batches
from forecourt.operators.bloom import BloomFilter
from forecourt.operators.chains import find_chain_ends, compute_min_hops
from forecourt.operators.components import connected_components
from forecourt.operators.dedup import top_k_per_key
from forecourt.operators.neighbours import nearest_neighbours
from forecourt.operators.quantiles import group_quantiles, mean_ranks, value_counts
from forecourt.operators.running import with_running_max, with_running_sum
from tests.brute_force import group_rows
from tests.helpers import assert_same_rows, make_df, collect_tuples


@pytest.fixture(scope="module")
def successors():
    """Build a successor map with random node IDs: a long chain, cycles with and without a tail, and random edges."""
    rng = Random(2)
    edges = {n: n + 1 for n in range(1500)} | {
        1100: None,
        1400: 1300,
        1499: 1401,
        1500: 1500,
    }
    edges |= {n: rng.choice((None, *range(2000, 2200))) for n in range(2000, 2200)}
    ids = dict(zip(edges, rng.sample(range(-(10**12), 10**12), len(edges))))
    return {ids[node]: ids.get(successor) for node, successor in edges.items()}


def traverse_successors(successors, node):
    path = {}
    while node is not None and node not in path:
        path[node], node = len(path), successors[node]
    return path, node is not None


def test_compute_min_hops(spark, successors):
    start_nodes = {
        list(successors)[index] for index in (0, 40, 1150, 1450, 1500, 1550, 1600)
    }
    visits = group_rows(
        (
            visit
            for start in start_nodes
            for visit in traverse_successors(successors, start)[0].items()
        ),
        lambda visit: visit[0],
    )
    nodes = make_df(
        spark,
        "node bigint, successor bigint, is_start boolean",
        [(*edge, edge[0] in start_nodes) for edge in successors.items()],
    )
    assert_same_rows(compute_min_hops(nodes), map(min, visits.values()))


def test_find_chain_ends(spark, successors):
    traversals = {node: traverse_successors(successors, node) for node in successors}
    expected = [
        (node, len(path), list(path)[-1], has_cycle)
        for node, (path, has_cycle) in traversals.items()
    ]
    assert_same_rows(
        find_chain_ends(
            make_df(spark, "node bigint, successor bigint", successors.items())
        ),
        expected,
    )


def test_connected_components_across_multiple_tile_levels(spark):
    rng = Random(3)
    nodes = [
        (group, position, slot)
        for group in range(3)
        for position in range(100)
        for slot in range(3)
    ]
    ids = dict(zip(nodes, rng.sample(range(10**6), len(nodes))))
    pairs = [
        (a, b)
        for a in nodes
        for b in nodes
        if a < b and a[0] == b[0] and b[1] - a[1] <= 1
    ]
    edges = [
        (a[0], ids[a], ids[b], a[1], b[1])
        for a, b in pairs
        if rng.random() < 0.2 * (a[0] + 1)
    ]
    components = {}
    for _, a, b, _, _ in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    df = make_df(
        spark,
        "group int, node_a bigint, node_b bigint, position_a bigint, position_b bigint",
        edges,
    )
    assert_same_rows(
        connected_components(df, tile=5),
        [(node, min(members)) for node, members in components.items()],
    )


def test_nearest_neighbours_across_many_slabs(spark):
    rng = np.random.default_rng(4)
    datasets = {
        "spread": np.vstack([rng.normal(size=(900, 2)), [[1e6, -1e6]]]),
        "copies": rng.integers(3, size=(300, 2)).astype(float),
        "line": np.column_stack([np.zeros(200), np.arange(200) ** 1.5]),
        None: rng.normal(size=(3, 2)),
        "alone": np.zeros((1, 2)),
    }
    rows = [
        (f"{name}-{n}", name, *point)
        for name, points in datasets.items()
        for n, point in enumerate(points.tolist())
    ]
    expected = [
        (f"{name}-{n}", rank, float(distance))
        for name, points in datasets.items()
        for n, point in enumerate(points)
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(points - point, axis=1))[1:5], 1
        )
    ]
    df = make_df(spark, "id string, name string, x double, y double", rows)
    result = nearest_neighbours(df, ["name"], ["x", "y"], 4, slab_size=20)
    assert_same_rows(
        result.filter("id <> neighbour")
        .dropDuplicates(["id", "neighbour"])
        .drop("neighbour"),
        expected,
    )


def test_quantiles_and_ranks_within_and_across_buckets(spark):
    rng = np.random.default_rng(5)
    groups = {
        "wide": rng.normal(0, 1e6, 1001),
        "one band": 1e9 + rng.integers(50, size=400),
        None: np.array([7.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = make_df(
        spark, "name string, x double", rows + [("wide", None), ("unknown", None)]
    )
    quantiles = {"q0": 0, "q10": 0.1, "q50": 0.5, "q100": 1}
    expected = [
        (
            name,
            len(x) + (name == "wide"),
            len(x),
            *map(
                float,
                (x.min(), x.max(), x.mean(), *np.quantile(x, list(quantiles.values()))),
            ),
        )
        for name, x in groups.items()
    ]
    assert_same_rows(
        group_quantiles(df, ["name"], "x", quantiles),
        [*expected, ("unknown", 1, 0, *[None] * 7)],
    )

    ranks = {
        (name, x, float((groups[name] < x).sum() + ((groups[name] == x).sum() + 1) / 2))
        for name, x in rows
    }
    assert_same_rows(
        mean_ranks(value_counts(df.dropna(subset="x"), ["name"], "x"), ["name"]), ranks
    )


def test_running_aggregates_across_blocks(spark):
    values = Random(6).choices(range(-50, 50), k=200)
    df = make_df(
        spark,
        "key string, n int, x int",
        [(key, n, x) for key in ("a", None) for n, x in enumerate(values)],
    )
    block = F.floor(F.col("n") / 7)
    result = with_running_max(
        with_running_sum(df, ["key"], "n", block, F.col("x"), "sum"),
        ["key"],
        "n",
        block,
        F.col("x"),
        "max",
    )
    expected = list(
        zip(
            range(200),
            values,
            accumulate(values, initial=0),
            [None, *accumulate(values, max)],
        )
    )
    assert_same_rows(result, [(key, *row) for key in ("a", None) for row in expected])


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_key(spark, k):
    result = top_k_per_key(
        spark.range(9000).withColumn("key", F.col("id") % 2), ["key"], ["id"], k, "rank"
    )
    assert_same_rows(result, [(n, n % 2, n // 2 + 1) for n in range(2 * k)])


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    urls = spark.range(200_000).select(
        "id", F.concat(F.lit("/car/"), "id").alias("url")
    )
    BloomFilter.of(
        urls.filter("id < 100000").union(urls.filter("id < 50000")), "url"
    ).save(f"{tmp_path}/filter")
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        <= 4 * 100_000
    )
    min_id, n_new = (
        BloomFilter.load(spark, f"{tmp_path}/filter")
        .drop_members(urls, "url")
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert min_id >= 100_000
    assert n_new >= 99_900


@pytest.mark.parametrize("n_keys", [0, 1, 100, 1500])
def test_small_bloom_filter_has_low_storage_overhead(spark, tmp_path, n_keys):
    BloomFilter.of(spark.range(n_keys).select(F.col("id").cast("string")), "id").save(
        f"{tmp_path}/filter"
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        <= 4 * n_keys + 4000
    )


def test_batches_cover_each_row_once_in_ascending_id_ranges(spark):
    ids = [-5, 3, 3, 8, *range(2**62, 2**62 + 5)]
    df = make_df(spark, "id bigint", zip(ids))
    for after_id, expected in ((None, ids), (3, ids[3:]), (ids[-1], [])):
        batches = [
            (upper_bound, sorted(row[0] for row in collect_tuples(batch_df)))
            for upper_bound, batch_df in iter_id_batches(df, "id", 4, after_id)
        ]
        assert [n for _, batch in batches for n in batch] == expected
        assert all(max(batch) <= upper_bound for upper_bound, batch in batches)
