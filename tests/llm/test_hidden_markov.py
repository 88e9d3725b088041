import zlib
from collections import Counter
from itertools import pairwise, product
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm.hidden_markov import (
    HiddenMarkovModel,
    TrainingConfig,
    score_documents,
)
from forecourt.llm.queries import document_likelihoods
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_document_rows,
    collect_dicts,
    documents,
    make_edge_case_rows,
    read_table_rows,
    words_of,
)

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def compute_base_scores(rows, is_held_out):
    tokenized_docs = [
        (
            row["doc_id"],
            is_held_out(row["doc_id"]),
            [*words_of(row["text"], fold=True), None],
        )
        for row in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in tokenized_docs:
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_forward_backward_matches_brute_force_path_sums():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [rng.integers(4, size=n).astype(np.uint16) for n in (2, 1, 6, 4, 6)]
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        path_probs = {
            p: np.prod(
                [
                    model.start[p[0]],
                    *model.transition[p[:-1], p[1:]],
                    *model.emission[symbols, p],
                ]
            )
            for p in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            for index in [
                (0, path[0]),
                *((1 + a, b) for a, b in pairwise(path)),
                *zip(4 + symbols, path),
            ]:
                counts[index] += prob / likelihoods[-1]
    encoded_sequences = pa.array([symbols.tobytes() for symbols in sequences])
    assert model.log_likelihoods(encoded_sequences) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(encoded_sequences) == pytest.approx(counts)


def test_beats_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    scores_df = document_likelihoods(spark, corpus_dir)
    assert_same_rows(
        scores_df.select(*BASE_COLUMNS),
        compute_base_scores(
            read_table_rows("documents"), lambda i: zlib.crc32(b"%d" % i) % 7 == 2
        ),
    )
    gain_per_token = (
        scores_df.filter("held_out")
        .agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens"))
        .first()[0]
    )
    assert gain_per_token > 0.1


def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(spark):
    rows = make_edge_case_rows()
    small_broadcast_df, large_broadcast_df = (
        score_documents(
            documents(spark, rows),
            F.col("doc_id") % 4 == 0,
            TrainingConfig(2, 2, n_symbols=5, n_listed=n),
        )
        for n in (10, 100_000)
    )
    assert_same_rows(
        small_broadcast_df.select(*BASE_COLUMNS),
        compute_base_scores(rows, lambda i: i is not None and i % 4 == 0),
    )
    assert_same_rows(small_broadcast_df, large_broadcast_df)
    assert all(
        isfinite(row["score"]) and row["score"] < 0
        for row in collect_dicts(small_broadcast_df)
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    train_texts = ["a", "a", "b", *[""] * 60]
    enumerated_texts = [
        " ".join(words)
        for n in range(6)
        for words in product(["a", "b", "unknown"], repeat=n)
    ]
    docs_df = documents(spark, make_document_rows(train_texts + enumerated_texts))
    scores_df = score_documents(
        docs_df, F.col("doc_id") >= len(train_texts), TrainingConfig(2, 1)
    )
    assert scores_df.filter("held_out").agg(F.sum(F.pow(10, "score"))).first()[
        0
    ] == pytest.approx(1, abs=2e-3)


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(
        documents(spark, make_edge_case_rows()), F.lit(True), TrainingConfig(2, 1)
    )
    assert [row["score"] for row in collect_dicts(scores_df)] == pytest.approx(
        [0] * len(make_edge_case_rows()), abs=1e-9
    )
    assert (
        score_documents(
            documents(spark, []), F.lit(False), TrainingConfig(2, 1)
        ).count()
        == 0
    )
