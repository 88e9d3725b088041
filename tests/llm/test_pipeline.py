from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    make_document_rows,
    collect_dicts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def run_stages(spark, docs_df, output_dir):
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        stage_dfs.append(docs_df)
    return stage_dfs


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    passage = generate_text("passage", 60)
    clean_texts = [generate_text(i, 200) for i in range(40)]
    overlapping_texts = [
        f"{generate_text('p', 99)}\n{passage}",
        f"{passage}\t{generate_text('q', 99)}",
    ]
    dirty_texts = [
        clean_texts[0],
        apply_random_edits(clean_texts[1], "near", 2),
        *overlapping_texts,
        "42",
    ]
    docs_df = documents(
        spark, make_document_rows(clean_texts + dirty_texts) + make_edge_case_rows()
    )
    *stage_dfs, packed_df = run_stages(spark, docs_df, tmp_path)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    language_filtered, doc_deduped, passage_deduped, mixed = (
        {row["doc_id"]: row for row in collect_dicts(df)} for df in stage_dfs
    )

    assert set(range(45)) - set(language_filtered) == {44}
    assert set(range(44)) - set(doc_deduped) == {40, 41}
    assert [passage_deduped[i]["text"] for i in (*range(40), 42, 43)] == [
        *clean_texts,
        dirty_texts[2],
        dirty_texts[3].removeprefix(passage),
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and row["removed"] == "mine"
        for row in passage_deduped.values()
    )
    assert all(
        row in collect_dicts(stage_dfs[2]) for row in list(mixed.values())[:5]
    ) and set(mixed) <= set(passage_deduped)
    repeat_counts = Counter(row["doc_id"] for row in collect_dicts(stage_dfs[3]))
    assert max(repeat_counts.values()) > 1
    assert (
        Counter(row["doc_id"] for row in collect_dicts(packed_df.filter("piece = 0")))
        == repeat_counts
    )


def test_handles_empty_input(spark, tmp_path):
    assert [df.count() for df in run_stages(spark, documents(spark, []), tmp_path)] == [
        0
    ] * 5


def test_deduplicates_and_packs_stored_documents(spark, small_dir):
    pieces = collect_dicts(corpus_pipeline.run(spark, small_dir))
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows("documents", "sf0.001")
    }
    packed_ids = {piece["doc_id"] for piece in pieces}
    assert (
        len({texts_by_id[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > len(texts_by_id) / 2
    )
    assert all(piece["offset"] + len(piece["token_ids"]) <= 2048 for piece in pieces)
