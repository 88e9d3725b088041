import random
from collections import Counter, defaultdict

import pytest

from forecourt.llm import frames
from forecourt.llm.components import find_connected_components
from forecourt.llm.minhash import drop_near_duplicates, find_near_duplicates
from forecourt.llm.queries import near_duplicate_documents
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    make_document_rows,
    collect_dicts,
    documents,
    apply_random_edits,
    least_reachable,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    words_of,
)


def brute_force_dedup(rows):
    """Deduplicate by comparing all pairs that share a shingle. For duplicate IDs, use the text that sorts last."""
    shingle_sets, inverted_index, edges = {}, defaultdict(list), []
    for row in sorted(
        (row for row in rows if row["doc_id"] is not None),
        key=lambda row: row["text"] or "",
    ):
        words = words_of(row["text"], fold=True)
        shingle_sets[row["doc_id"]] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    for doc_id, shingles in shingle_sets.items():
        overlap_counts = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        edges += [
            (doc_id, other_id)
            for other_id, n in overlap_counts.items()
            if 100 * n >= 75 * len(shingles | shingle_sets[other_id])
        ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (i, len(shingle_sets[i]), component_id, i == component_id)
        for i, component_id in least_reachable(shingle_sets, edges).items()
    ]


def test_matches_brute_force_on_stored_documents(spark, corpus_dir):
    assert_same_rows(
        near_duplicate_documents(spark, corpus_dir),
        brute_force_dedup(read_table_rows("documents")),
    )


@pytest.mark.parametrize("tile_shingles", [6000, 1 << 19])
def test_matches_brute_force_on_clusters_chains_and_borderline_pairs(
    spark, tile_shingles
):
    dense_cluster = [
        apply_random_edits(generate_text("crowd", 200), i, 1) for i in range(150)
    ]
    outliers = [
        apply_random_edits(generate_text("crowd", 200), i, 4 + i % 5)
        for i in range(150, 200)
    ]
    sparse_cluster = [
        apply_random_edits(generate_text("leaderless", 200), i, 3 + i % 3)
        for i in range(80)
    ]
    chain = [generate_text("chain", 100)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 2))
    # A prefix with 30 of the 40 shingles exactly meets the Jaccard threshold; one with 29 falls just below it.
    borderline_pairs = [
        generate_text(("pair", i), n) for i in range(60) for n in (44, 34 - i % 2)
    ]
    texts = [
        *dense_cluster,
        *outliers,
        *sparse_cluster,
        *chain,
        *borderline_pairs,
        *dense_cluster[:1] * 100,
    ]
    random.Random(0).shuffle(texts)
    rows = make_document_rows(texts)
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), tile_shingles=tile_shingles),
        brute_force_dedup(rows),
    )


def test_handles_edge_case_rows_without_broadcast_joins(spark, monkeypatch, settings):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(
        find_near_duplicates(documents(spark, make_edge_case_rows())),
        brute_force_dedup(make_edge_case_rows()),
    )


def test_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduped_rows = collect_dicts(drop_near_duplicates(docs_df))
    expected_ids = [
        doc_id
        for doc_id, _, _, is_kept in brute_force_dedup(make_edge_case_rows())
        if is_kept
    ]
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(
        [*expected_ids, None, None]
    )
    assert list(deduped_rows[0]) == docs_df.columns and all(
        map(collect_dicts(docs_df).__contains__, deduped_rows)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_handle_paths_hubs_and_cycles(spark):
    rng = random.Random(0)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (1000, 1000),
        (1001, 1002),
        (1002, 1001),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    result_df = find_connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert_same_rows(
        result_df,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )
