import zlib
from collections import Counter
from math import exp, log

import pytest
from pyspark.sql import functions as F

from forecourt.llm.language_id import (
    CharNgramHasher,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from forecourt.llm.queries import predicted_languages
from tests.llm.corpus import (
    make_document_rows,
    collect_dicts,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

ALPHABETS = {"latin": "abcdefghijklmnop", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"lang": lang, "text": generate_text(i, 50, alphabet)}
        for lang, alphabet in ALPHABETS.items()
        for i in range(20)
    ]
    return train_language_model(
        documents(spark, [*rows, {"lang": "mute"}, {"text": "unlabelled"}])
    )


def test_held_out_accuracy(spark, corpus_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows("documents")}
    predictions = collect_dicts(predicted_languages(spark, corpus_dir))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        i: zlib.crc32(b"%d" % i) % 3 == 1 for i in labels
    }
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.99
    assert all(0.25 <= row["score"] <= 1 for row in predictions)


def test_score_matches_naive_bayes_posterior(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[start : start + n]
            for start in range(len(text) + 1)
            for n in (1, 2)
        ]

    train_examples = [("x", "abba cab"), ("x", "baba"), ("y", "cabcc ac")]
    counts = {
        lang: Counter(
            g
            for label, text in train_examples
            if label == lang
            for g in extract_ngrams(text)
        )
        for lang in "xy"
    }
    vocabulary = counts["x"] + counts["y"]
    known_ngrams = [ngram for ngram in extract_ngrams("cabz") if vocabulary[ngram]]
    log_joint = {
        lang: log(prior)
        + sum(
            log((lang_counts[g] + 0.1) / (lang_counts.total() + 0.1 * len(vocabulary)))
            for g in known_ngrams
        )
        for (lang, lang_counts), prior in zip(counts.items(), (2 / 3, 1 / 3))
    }
    docs_df = documents(
        spark, [{"lang": lang, "text": text} for lang, text in train_examples]
    )
    trained_model = train_language_model(docs_df, CharNgramHasher(longest=2))
    prediction = identify_language(
        documents(spark, [{"text": "CABZ"}]), trained_model
    ).first()
    assert prediction.lang_pred == max(log_joint, key=log_joint.get)
    assert prediction.score == pytest.approx(
        1 / (1 + exp(-abs(log_joint["x"] - log_joint["y"]))), rel=1e-4
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["greek", "latin"]
    predictions = collect_dicts(
        identify_language(documents(spark, make_edge_case_rows()), model)
    )
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in ALPHABETS, row["score"] > 0, row["a.b"]) == (
            has_letter,
            has_letter,
            "mine",
        )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 12_000)} {generate_text(2, 40_000, ALPHABETS['greek'])}"
    assert (
        identify_language(documents(spark, make_document_rows([text])), model)
        .first()
        .lang_pred
        == "greek"
    )


def test_filter_drops_unknown_scripts_and_leaves_rows_unchanged(spark, model):
    docs_df = documents(
        spark, make_document_rows([generate_text(3, 20), "中文", "123", None])
    )
    assert collect_dicts(filter_by_language_score(docs_df, model)) == collect_dicts(
        docs_df.filter("doc_id = 0")
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    assert {
        row["lang_pred"]
        for row in collect_dicts(
            identify_language(documents(spark, make_edge_case_rows()), empty_model)
        )
    } == {"und"}
    assert identify_language(documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 3"):
        train_language_model(
            documents(spark, make_edge_case_rows()).withColumn("lang", F.col("doc_id")),
            max_languages=3,
        )
