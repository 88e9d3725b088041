"""Example-based and property-based tests for text, URL and CSV column expressions."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions import csv_text, text, urls
from forecourt.functions.sampling import uniform_hash
from tests import brute_force as plain
from tests.helpers import make_df

# Each example triggers a Spark job, so generate a whole column of values per example.
property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def make_column_strategy(*fragments):
    def generate_values(rng):
        return [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)
        ]

    return st.randoms(use_true_random=True).map(generate_values)


def apply(spark, column_fn, values):
    return [
        row[0]
        for row in make_df(spark, "value string", zip(values))
        .select(column_fn(F.col("value")))
        .collect()
    ]


def test_whitespace_matches_str_isspace():
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    assert len(text.WHITE_SPACE) == 29


@property_test_settings
@given(make_column_strategy(*text.WHITE_SPACE, "a", "é", "\u200b", "\ufeff", "🚗"))
def test_strip_text_matches_str_strip(spark, values):
    assert apply(spark, text.strip_text, values) == [value.strip() for value in values]


def test_amount_and_number_parsing(spark):
    cases = {
        "\n 1,250,000 ZUL ": ("1250000", 1_250_000),
        "  ": ("", None),
        "ZUL 450,000": ("ZUL", None),
        "450,000\xa0ZUL": ("450000\xa0ZUL", None),
        "1 250 000": ("1", 1),
        "1,250.50 ZUL": ("1250.50", None),
        "007": ("007", 7),
        "+5": ("+5", None),
        "1e3": ("1e3", None),
        str(2**63 - 1): (str(2**63 - 1), 2**63 - 1),
        str(2**63): (str(2**63), None),
        None: (None, None),
    }
    assert list(
        zip(apply(spark, text.amount_text, cases), apply(spark, text.to_number, cases))
    ) == list(cases.values())


@property_test_settings
@given(make_column_strategy(*"0012399,, \t\n\xa0.-٣"))
def test_to_number_matches_reference(spark, values):
    assert apply(spark, text.to_number, values) == [
        plain.parse_number(value) for value in values
    ]


def test_fold_spelling_keeps_unicode_letters_and_digits(spark):
    normalized = apply(
        spark,
        text.fold_spelling,
        [" Gal-Deoro ", "ÖSKARN", "Sant'Orvel ²", "٣ أبواب", "--"],
    )
    assert normalized == ["galdeoro", "öskarn", "santorvel", "٣أبواب", ""]


@property_test_settings
@given(make_column_strategy("https://", "https://", "A", "É", "b.c", *"/?#&@:= \n"))
def test_url_host_and_key_match_reference(spark, values):
    values = [f"https://{value}" for value in values] + [
        "",
        "/path",
        "//b.c",
        " https://b.c",
        "mailto:a@b.c",
    ]
    assert apply(spark, urls.url_host, values) == [
        plain.parse_host(value) for value in values
    ]
    keys = apply(spark, urls.url_key, values)
    assert (
        keys
        == [plain.key(value) for value in values]
        == apply(spark, urls.url_key, keys)
    )


@pytest.mark.parametrize(
    ("domains", "kept"), [(["B.c", "x"], ["b.c", "a.b.c", "x"]), ([], [])]
)
def test_in_domains(spark, domains, kept):
    hosts = ["b.c", "a.b.c", "ab.c", "b.c.d", "x", None]
    mask = apply(spark, lambda host: urls.in_domains(host, domains), hosts)
    assert [host for host, is_match in zip(hosts, mask) if is_match] == kept


def csv_cells(content):
    return F.transform(
        csv_text.split_rows(content),
        lambda row: F.when(
            ~csv_text.has_unclosed_quote(row), csv_text.split_cells(row)
        ),
    )


@property_test_settings
@given(
    make_column_strategy(
        "a", "b", '"', '"', ",", ",", "\n", "\r\n", "\r", " ", "\\", "\ufeff"
    )
)
def test_csv_expressions_match_reference_parser(spark, files):
    assert apply(spark, csv_cells, files) == [
        list(plain.parse_csv_rows(file)) for file in files
    ]


def test_csv_expressions_handle_very_long_rows(spark):
    cell = 'a"\n,' * 200_000
    escaped = cell.replace('"', '""')
    assert apply(spark, csv_cells, [f'"{escaped}"' + ",x" * 100_000]) == [
        [[cell] + ["x"] * 100_000]
    ]


def test_uniform_hash_is_uniformly_distributed(spark):
    deciles = (
        spark.range(100_000)
        .groupBy(F.floor(uniform_hash("id", 7) * 10).alias("decile"))
        .count()
        .collect()
    )
    assert dict(deciles) == {
        decile: pytest.approx(10_000, abs=500) for decile in range(10)
    }
