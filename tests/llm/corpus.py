"""Helpers for building small test corpora. All generated text is synthetic."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row rest block bucket band label tile score kept removed size shard position epoch host doc_key number line "
    "n count token key offset sequence_id length n_words numbers threshold held_out lang_pred cell digest _rank a.b"
).split()


def words_of(text: str | None, fold: bool = False) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", (text or "").encode().lower().decode() if fold else text or ""
    )


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1, "qrstuvwxyz")
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty and blank texts, special characters, exact duplicates, long words and one very long text."""
    duplicate_text = generate_text("shared", 40)
    return [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "12345 ... 678",
        "one",
        "ONE",
        "a\0b \0",
        "no break é ́x İSTANBUL ΣΟΦΟΣ \U0001f697 中文 it's <|endoftext|>!",
        duplicate_text,
        duplicate_text,
        "x" * 3000,
        "ab" * 700,
        "é" * 200,
        generate_text("long", 30_000) + "\n" + duplicate_text,
    ]


def make_document_rows(texts: list[str | None], first_id: int = 0) -> list[dict]:
    """Build one document row per text. Some rows have a null language or source."""
    return [
        {
            "doc_id": first_id + i,
            "text": text,
            "lang": ("en", "en", None)[i % 3],
            "source": ("a", None)[i % 2],
        }
        for i, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows from ``make_edge_case_texts``, plus a duplicate row, a duplicate ID, an extreme ID and null IDs."""
    rows = make_document_rows(make_edge_case_texts(), first_id=10**12)
    special_ids = [None, None, -(2**63)]
    special_id_rows = [
        row | {"doc_id": doc_id}
        for row, doc_id in zip(
            make_document_rows([generate_text(-n, 30) for n in (1, 2, 3)]), special_ids
        )
    ]
    return [*rows, rows[8], rows[4] | {"text": "other words"}, *special_id_rows]


def read_table_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{table_name}.parquet")
    ).to_pylist()


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a documents DataFrame that also includes ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.repartition(3).select("*", *extra_columns)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
