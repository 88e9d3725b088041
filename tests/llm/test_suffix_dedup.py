import hashlib
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.queries import repeated_passages
from forecourt.llm.suffix_array import build_lcp_array, build_suffix_array
from forecourt.llm.suffix_dedup import remove_duplicate_substrings
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    make_document_rows,
    collect_dicts,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def brute_force_dedup(rows, width):
    """Yield each row's ID, byte length, removed spans and remaining bytes, using an index of all byte windows."""
    texts = [
        (
            float("inf") if row["doc_id"] is None else row["doc_id"],
            (row["text"] or "").encode(),
        )
        for row in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for row, (rank, data) in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield row["doc_id"], len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, width=50, **options):
    result = collect_dicts(
        remove_duplicate_substrings(documents(spark, rows), width, **options)
    )
    actual = [
        (
            row["doc_id"],
            [tuple(span.values()) for span in row["removed"]],
            row["kept_bytes"],
        )
        for row in result
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, spans, kept_bytes)
            for doc_id, _, spans, kept_bytes in brute_force_dedup(rows, width)
        ],
    )
    return result


@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"a" * 9, b"abab"])).map(
        b"".join
    ),
    st.integers(1, 60),
)
@settings(deadline=None, max_examples=300)
def test_two_stage_sort_orders_all_suffixes(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert [prefix.ljust(depth, b"\0") for prefix in prefixes] == sorted(
        p.ljust(depth, b"\0") for p in prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_repeated_passages_match_brute_force_on_stored_documents(spark, corpus_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(
            read_table_rows("documents"), 50
        )
    ]
    assert_same_rows(repeated_passages(spark, corpus_dir), expected)


def test_edge_case_rows_preserve_extra_columns(spark):
    periodic_rows = make_document_rows(
        ["x" * 49, "x" * 70, "ba" * 40, "y" + "x" * 5000 + "y"]
    )
    result = assert_matches_brute_force(spark, make_edge_case_rows() + periodic_rows)
    assert {row[name] for row in result for name in ("rest", "block", "a.b")} == {
        "mine"
    }
    assert sum(row["text"] is None for row in result) == 1


def test_matches_require_min_length_and_respect_document_boundaries(spark):
    passage = generate_text("passage", 30)
    texts = [
        passage[:30],
        passage[30:60],
        passage[:60],
        f"<{passage[:49]}>",
        f"<{passage[5:55]}>",
        passage[60:120] * 2,
    ]
    result = {
        row["doc_id"]: row["text"]
        for row in assert_matches_brute_force(spark, make_document_rows(texts))
    }
    assert result == dict(enumerate(texts)) | {4: "<>"}


def test_partial_utf8_characters_are_dropped_from_text(spark):
    shared_text = generate_text("middle", 20)
    result = assert_matches_brute_force(
        spark, make_document_rows([f"é{shared_text}é", f"1©{shared_text}è2"])
    )
    assert [(row["text"], row["kept_bytes"]) for row in result if row["doc_id"]] == [
        ("12", b"1\xc2\xa82")
    ]


@pytest.mark.parametrize("width", [8, 50, 100])
def test_deduplicates_high_frequency_phrase_in_many_contexts(spark, width):
    phrase = generate_text("phrase", 22)
    texts = [
        f"{generate_text(i % 150, 4)} {phrase[: 30 + i % 110]} {generate_text(-i, 4)}"
        for i in range(400)
    ]
    assert_matches_brute_force(
        spark,
        make_document_rows(texts + texts[:1] * 200),
        width,
        hot_from=1,
        block_bytes=10_000,
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_texts_are_shuffled_once(spark, corpus_dir):
    plan = get_executed_plan(
        remove_duplicate_substrings(
            spark.read.parquet(f"{corpus_dir}/documents.parquet")
        )
    )
    assert len(set(re.findall(r"FileScan parquet \[doc_id#(\d+)", plan))) == 1
