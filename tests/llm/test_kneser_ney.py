from collections import Counter, defaultdict
from math import log10
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from forecourt.llm.kneser_ney import (
    grade_by_language,
    compute_perplexities,
    train_kneser_ney,
    select_trusted_documents,
)
from forecourt.llm.ngram_cells import pack, unpack
from forecourt.llm.queries import quality_grades
from forecourt.sources.scratch import scratch_dir
from tests.helpers import make_df
from tests.llm.corpus import (
    make_document_rows,
    collect_dicts,
    documents,
    make_edge_case_rows,
    read_table_rows,
    words_of,
)


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.levels = order, {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                0,
                *(
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ),
            ]
            context_totals = Counter()
            backoff_mass = Counter()
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels[n] = counts, discounts, context_totals, backoff_mass
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [" begin"] * (self.order - 1) + words_of(text, fold=True) + [" end"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.levels[1][0]) + 1)
        (counts, discounts, context_totals, backoff_mass), context, lower_order_prob = (
            self.levels[len(ngram)],
            ngram[:-1],
            self.probability(ngram[1:]),
        )
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (
            (discounted_count + backoff_mass[context] * lower_order_prob)
            / context_totals[context]
            if context_totals[context]
            else lower_order_prob
        )


@pytest.mark.parametrize(("order", "n_listed"), [(1, 0), (3, 500)])
def test_scores_match_reference_implementation(spark, order, n_listed):
    rows = read_table_rows("documents", "sf0.001") + make_edge_case_rows()
    train_rows = rows[:120] + rows[200:203]
    reference = ReferenceKneserNey([row["text"] for row in train_rows], order)
    result = collect_dicts(
        compute_perplexities(
            documents(spark, rows),
            train_kneser_ney(documents(spark, train_rows), order),
            n_listed,
        )
    )
    expected = [
        sum(
            log10(reference.probability(ngram))
            for ngram in reference.grams(row["text"])
        )
        for row in rows
    ]
    assert sorted(row["log10_probability"] for row in result) == pytest.approx(
        sorted(expected), abs=1e-5
    )
    assert Counter((row["doc_id"], row["n_tokens"]) for row in result) == Counter(
        (row["doc_id"], len(words_of(row["text"])) + 1) for row in rows
    )


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_with_hot_keys_and_sharding(spark, order):
    # Build skewed synthetic texts by inserting the same bigram after every third word.
    word_lists = [
        words_of(row["text"])[:300] for row in read_table_rows("documents", "sf0.001")
    ]
    texts = [
        " ".join(word + " hot pair" * (i % 3 == 0) for i, word in enumerate(words))
        for words in word_lists
    ]
    train_texts = texts[:120] + texts[:30] + texts[:10] + texts[:4]
    rows = make_document_rows(
        [
            *texts,
            *map(" ".join, word_lists[:20]),
            "hot pair " * 50_000,
            "pair hot hot",
            "",
            None,
        ]
    )
    reference = ReferenceKneserNey(train_texts, order)
    model = train_kneser_ney(documents(spark, make_document_rows(train_texts)), order)
    result = collect_dicts(
        compute_perplexities(documents(spark, rows), model, n_shards=2).orderBy(
            "doc_id"
        )
    )
    expected = [
        sum(
            log10(reference.probability(ngram))
            for ngram in reference.grams(row["text"])
        )
        for row in rows
    ]
    assert [row["log10_probability"] for row in result] == pytest.approx(
        expected, abs=1e-6
    )


def test_unpruned_model_uses_under_ten_bytes_per_word_on_disk(spark, corpus_dir):
    scratch_root = Path(urlparse(scratch_dir(spark, "probe")).path).parent
    existing_paths = set(scratch_root.iterdir())
    train_kneser_ney(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    (model_dir,) = set(scratch_root.glob("*n-gram-model*")) - existing_paths
    n_bytes = sum(file.stat().st_size for file in model_dir.rglob("*.parquet"))
    assert (
        0
        < n_bytes
        / sum(len(words_of(row["text"])) for row in read_table_rows("documents"))
        < 10
    )


def test_pack_unpack_round_trip():
    boundary_values = [
        0,
        1,
        255,
        256,
        2**16,
        2**24 - 2,
        2**24 - 1,
        2**24,
        2**63,
        2**64 - 1,
    ]
    columns = np.random.default_rng(0).choice(
        np.array(boundary_values, np.uint64), (3, 2000)
    )
    unpacked, offsets = unpack(pack(columns, np.array([0, 0, 7, 2000])))
    assert np.array_equal(unpacked, columns)
    assert offsets.tolist() == [0, 0, 7, 2000]


def test_grades_stored_documents_by_per_language_quantiles(spark, corpus_dir):
    rows_by_language = defaultdict(list)
    for row in collect_dicts(quality_grades(spark, corpus_dir)):
        rows_by_language[row["lang"]].append(row)
    assert sum(map(len, rows_by_language.values())) == len(read_table_rows("documents"))
    for rows in rows_by_language.values():
        threshold = np.quantile([row["perplexity"] for row in rows], 0.9)
        assert all(row["threshold"] == pytest.approx(threshold) for row in rows)
        assert all(
            row["kept"] == (row["perplexity"] <= row["threshold"]) for row in rows
        )
        assert sum(row["grade"] == "head" for row in rows) == pytest.approx(
            len(rows) / 3, abs=3
        )


def test_low_quality_held_out_documents_have_higher_perplexity(spark, corpus_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
        for table_name in ("documents", "labels")
    )
    model = train_kneser_ney(
        select_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_rows = collect_dicts(
        compute_perplexities(docs_df, model).join(
            labels_df.filter("doc_id % 2 = 1"), "doc_id"
        )
    )
    low_quality, high_quality = (
        [row for row in held_out_rows if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert (
        np.mean(
            [
                a["perplexity"] > b["perplexity"]
                for a in low_quality
                for b in high_quality
                if a["lang"] == b["lang"]
            ]
        )
        > 0.9
    )


def test_trusted_sample_is_filtered_by_labels_and_capped(spark):
    label_rows = [(doc_id, 1, 0) for doc_id in (0, 2, 5, 9, None)] + [
        (1, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 0, 0),
    ]
    docs_df = documents(spark, make_document_rows(["text"] * 7))
    labels_df = make_df(spark, "doc_id bigint, quality int, toxic int", label_rows)
    assert {
        row["doc_id"]
        for row in collect_dicts(select_trusted_documents(docs_df, labels_df))
    } == {0, 1, 2}
    assert select_trusted_documents(docs_df, labels_df, max_documents=2).count() == 2


def test_trains_on_all_trusted_documents(spark, tmp_path):
    # Each synthetic text is one unique word, so all training documents score the same, and higher than unseen ones.
    docs_df = spark.range(6001).selectExpr(
        "id AS doc_id", "concat('word', id) AS text", "'en' AS lang"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr(
        "doc_id", "int(doc_id > 0) AS quality", "0 AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    scores = {
        row["doc_id"]: row["log10_probability"]
        for row in collect_dicts(quality_grades(spark, str(tmp_path)))
    }
    unseen_score = scores.pop(0)
    assert sum(score > unseen_score for score in scores.values()) == 6000
    assert len(set(scores.values())) == 1


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_kneser_ney(documents(spark, []))
    graded_rows = collect_dicts(
        grade_by_language(
            compute_perplexities(documents(spark, make_edge_case_rows()), model)
        )
    )
    assert len(graded_rows) == len(make_edge_case_rows())
    assert all(
        row["perplexity"] == 1 and row["kept"] is (row["n_tokens"] > 1)
        for row in graded_rows
    )
    assert (
        grade_by_language(compute_perplexities(documents(spark, []), model)).count()
        == 0
    )
