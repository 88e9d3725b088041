from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from forecourt.llm.mixing import (
    MixConfig,
    hypergeometric,
    plan_mix,
    assign_cyclic_weights,
)
from forecourt.llm.queries import mixed_sources
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    collect_dicts,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    words_of,
)


def compute_expected_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(words_of(row["text"]))
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped_targets = {}
    while True:
        remaining_budget, remaining_weight = sizes.total() - sum(
            capped_targets.values()
        ), sum(w for s, w in weights.items() if s not in capped_targets)
        targets = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes
            if source not in capped_targets
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source, target in targets.items()
                if target > 3 * sizes[source]
            }
        ):
            return sizes, capped_targets | targets
        capped_targets |= newly_capped


def assert_meets_targets(usage_rows, rows):
    sizes, targets = compute_expected_targets(rows)
    expected = [
        (
            r["doc_id"],
            len(words_of(r["text"])),
            sizes[r["source"]],
            float(targets[r["source"]]),
        )
        for r in rows
    ]
    assert_same_rows([tuple(row.values())[:4] for row in usage_rows], expected)
    for source, target in targets.items():
        source_rows = [row for row in usage_rows if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
        repeat_counts = {
            row["taken"] / row["size"] for row in source_rows if row["size"]
        } or {0}
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )


def test_meets_source_targets_on_stored_documents(spark, corpus_dir):
    usage_df = mixed_sources(spark, corpus_dir)
    assert_meets_targets(collect_dicts(usage_df), read_table_rows("documents"))
    target_ratios = (
        usage_df.groupBy("source").agg(F.sum("taken") / F.max("target")).collect()
    )
    assert [ratio for _, ratio in target_ratios] == pytest.approx(
        [1] * len(target_ratios), abs=0.01
    )


def test_handles_edge_case_rows_and_iteratively_caps_small_sources(spark):
    rows = make_edge_case_rows() + [
        {"doc_id": n, "source": f"é{n}", "text": generate_text(n, n)}
        for n in (0, 5, 300, 1500, 2600, 4000)
    ]
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    usage_rows = collect_dicts(mix.usage())
    mixed_rows = collect_dicts(mix.apply(docs_df))
    assert_meets_targets(usage_rows, rows)
    assert sum(len(words_of(row["text"])) for row in mixed_rows) == sum(
        row["taken"] for row in usage_rows
    )
    assert {row[name] for row in mixed_rows for name in ("row", "doc_key", "a.b")} == {
        "mine"
    }


def test_shards_are_equal_sized_meet_quotas_and_are_independent_of_partitioning(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'two words' AS text", "string(least(id % 6, 2)) AS source"
    )
    weights_df = make_df(
        spark,
        "source string, weight int",
        [("0", 1), ("1", 0), ("2", 2), ("absent", 9)],
    )
    config = MixConfig(block_words=2, min_shards=16)
    mix = plan_mix(docs_df, weights_df, config)
    shards = defaultdict(list)
    for row in collect_dicts(mix.apply(docs_df)):
        shards[row["shard"]].append(row)
    assert Counter(row["source"] for rows in shards.values() for row in rows) == {
        "0": 2000,
        "2": 4000,
    }
    assert [[row["position"] for row in shards[shard]] for shard in range(16)] == [
        list(range(375))
    ] * 16
    first_source_counts = [
        sum(row["source"] == "0" for row in rows) for rows in shards.values()
    ]
    assert len(set(first_source_counts)) > 5 and all(
        abs(n - 125) < 40 for n in first_source_counts
    )
    assert_same_rows(
        plan_mix(docs_df.repartition(7), weights_df, config).places, mix.places
    )


def test_meets_targets_with_many_sources_and_shards(spark):
    rows = [
        {"doc_id": i, "source": f"host{i % 600}", "text": generate_text(i, 1 + i % 7)}
        for i in range(1800)
    ]
    docs_df = documents(spark, rows)
    mix = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, (1, 2, 3)),
        MixConfig(block_words=3, min_shards=512),
    )
    assert_meets_targets(collect_dicts(mix.usage()), rows)


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(n_successes, population_size, n_draws, n_samples):
        params = (
            F.lit(n).cast("bigint") for n in (n_successes, population_size, n_draws)
        )
        return spark.range(n_samples).select(
            hypergeometric(*params, seed=F.col("id")).alias("n")
        )

    frequencies = {
        n: count / 20_000
        for n, count in draw_samples(7, 12, 8, 20_000).groupBy("n").count().collect()
    }
    assert frequencies == pytest.approx(
        {n: comb(7, n) * comb(5, 8 - n) / comb(12, 8) for n in range(3, 8)}, abs=0.01
    )
    mean, variance = (
        draw_samples(10**5, 10**6, 5 * 10**5, 400)
        .agg(F.avg("n"), F.variance("n"))
        .first()
    )
    assert mean == pytest.approx(50_000, abs=30) and variance == pytest.approx(
        22_500, rel=0.25
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    assert mix.usage().count() == mix.apply(docs_df).count() == 0
