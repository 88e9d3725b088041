import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from forecourt.llm.quality_rules import QualityRules, apply_quality_rules
from forecourt.llm.queries import rule_verdicts
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    make_document_rows,
    collect_dicts,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    words_of,
)

COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept n_removed_lines".split()


def normalise_line(line):
    return re.sub("[0-9]+", "0", " ".join(words_of(line))).lower()


def compute_expected_quality(rows):
    docs_by_host_line = defaultdict(set)
    docs_by_host = defaultdict(set)
    for row in rows:
        for line in filter(words_of, (row["text"] or "").split("\n")):
            docs_by_host_line[row["source"], normalise_line(line)].add(
                (row["doc_id"], row["text"])
            )
            docs_by_host[row["source"]].add((row["doc_id"], row["text"]))
    for row in rows:
        text = row["text"] or ""
        words, lines = words_of(text), list(filter(words_of, text.split("\n")))
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        n_repeated = len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        )
        base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
        max_doc_freq = min(1000, max(5, 0.005 * len(docs_by_host[row["source"]])))
        clean_lines = [
            line
            for line in lines
            if len(docs_by_host_line[row["source"], normalise_line(line)])
            <= max_doc_freq
        ]
        is_kept = not base_failed and len(words_of(" ".join(clean_lines))) >= max(
            10, len(words) / 3
        )
        metrics = (
            len(words),
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        )
        yield row["doc_id"], *metrics, n_repeated, base_failed, is_kept, len(
            lines
        ) - len(clean_lines)


def test_rule_verdicts_match_reference_on_stored_documents(spark, corpus_dir):
    assert_same_rows(
        rule_verdicts(spark, corpus_dir).select(COLUMNS),
        compute_expected_quality(read_table_rows("documents")),
    )


def test_edge_case_rows(spark):
    at_repeat_threshold = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [
        "a " * 5,
        "a " * 6,
        "x\n\nx\n \n \nx \nX",
        "<#> a|b $5 100% *&",
        at_repeat_threshold,
        at_repeat_threshold + " a",
    ]
    rows = make_edge_case_rows() + make_document_rows(texts)
    result = apply_quality_rules(documents(spark, rows), host=F.col("source"))
    assert_same_rows(result.select(COLUMNS), compute_expected_quality(rows))
    assert all(
        row["clean_text"] == row["text"] and row["host"] == row["a.b"] == "mine"
        for row in collect_dicts(result)
    )


def test_boilerplate_lines_are_removed_per_host(spark):
    def make_page(i, n_words):
        return f"Menu  {i} of THE site\n{generate_text(i, n_words)}\n\n{generate_text('footer', 40)}"

    rows = [
        {"doc_id": i, "source": None, "text": make_page(i, 60 if i else 12)}
        for i in range(8)
    ]
    rows += [
        {"doc_id": 100 + i, "source": "quiet", "text": make_page(100 + i, 12)}
        for i in range(5)
    ] * 3
    result = collect_dicts(
        apply_quality_rules(documents(spark, rows), host=F.col("source"))
    )
    assert len(result) == len(rows)
    for row in result:
        assert row["kept"] == (row["doc_id"] != 0)
        assert row["clean_text"] == (
            row["text"] if row["source"] else row["text"].split("\n")[1] + "\n"
        )
    lenient_df = apply_quality_rules(
        documents(spark, rows), F.col("source"), QualityRules(line_share=1.0)
    )
    assert lenient_df.where("n_removed_lines > 0").isEmpty()


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, []), host=F.col("source")).count() == 0


def test_verdict_plan_has_no_python_udfs_or_text_shuffle(spark, corpus_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    plan = get_executed_plan(
        apply_quality_rules(docs, host=F.col("source")).select("doc_id", "kept")
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert "text#" not in plan[: plan.index("Exchange")]
