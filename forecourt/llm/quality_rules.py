"""Rule-based quality filtering: text metrics and per-host boilerplate line removal. Uses only built-in functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import let, write_scratch, store_result
from forecourt.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from forecourt.operators.joins import lookup_join, salted_lookup_join

_SYMBOLS = r"[#*$%&|<>]+"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_COLUMNS = (
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_removed_words",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``apply_quality_rules``.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    are in repeated n-grams of ``window`` words. A line is boilerplate if it appears in more than ``line_share`` of a
    host's documents, with that limit floored at ``always_allowed`` and capped at ``most_allowed``. A document also
    fails if removing boilerplate leaves fewer than ``min_words`` words, or less than ``min_left_share`` of its words.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    line_share: float = 0.005
    always_allowed: int = 5
    most_allowed: int = 1000
    min_left_share: float = 1 / 3


def apply_quality_rules(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text metrics, remove each host's boilerplate lines, and flag passing documents as ``kept``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, and
    ``base_failed`` flags texts that fail the base checks on them. ``clean_text`` is the text after removing
    ``n_removed_lines`` lines containing ``n_removed_words`` words. Lines are compared by a hash that ignores case,
    spacing and numeric values. Text is shuffled only if the caller selects a text column.

    A null text has no words, so it fails and stays null. A null host is treated as a regular host. Every input row is
    returned; rows with the same id, host and text count as one document, and ids may be null. Other columns are
    preserved unless an output column replaces them. Empty input produces empty output.
    """
    text = F.col("text")
    keyed = docs.select(
        F.struct("*").dropFields(*_METRIC_COLUMNS, *_RESULT_COLUMNS).alias("row"),
        F.xxhash64(F.isnull(host), host).alias("host"),
        F.xxhash64("doc_id", F.isnull(host), host, text).alias("doc_key"),
        "doc_id",
        text,
    )
    boilerplate = store_result(
        docs.sparkSession,
        lambda: _find_boilerplate_lines(keyed, rules),
        "removed-lines",
    )
    with_metrics = keyed.select(
        "row", "doc_id", "doc_key", F.inline(F.array(text_metrics(text, rules.window)))
    )

    n_words = F.col("n_words")
    n_removed = F.zeroifnull("n_removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = n_words - n_removed < F.greatest(
        F.lit(rules.min_words), rules.min_left_share * n_words
    )
    result = lookup_join(
        with_metrics, boilerplate, ["doc_id", "doc_key"], "left"
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & ~too_few_words_left,
            "n_removed_lines": F.zeroifnull(F.array_size("numbers")).cast("bigint"),
            "n_removed_words": n_removed,
            "clean_text": F.coalesce(
                _remove_lines(F.col("row.text"), F.col("numbers")), "row.text"
            ),
        }
    )
    return result.select("row.*", *_METRIC_COLUMNS, *_RESULT_COLUMNS)


def text_metrics(text: Column, ngram_size: int = 5) -> Column:
    """Return a struct of the five quality metrics for a text."""
    text = F.coalesce(text, F.lit(""))
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, "")),
            let(lines_with_words, _count_duplicates),
            F.when(
                F.size(words) > ngram_size, _count_words_in_repeats(words, ngram_size)
            ).otherwise(0),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(_METRIC_COLUMNS, values)
            )
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeats(words: Column, ngram_size: int) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent; most texts have none and skip the sort."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                F.get(sorted_ngrams, index - 1)["words"],
                F.get(sorted_ngrams, index + 1)["words"],
            )

        spans = F.transform(
            F.filter(sorted_ngrams, is_duplicate)["start"],
            lambda start: F.sequence(start, start + ngram_size - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def count_if_repeated(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
        )
        return F.when(
            _count_duplicates(ngrams) > 0,
            let(F.sort_array(entries), count_covered_words),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    return let(
        F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, ngram_size))
        ),
        count_if_repeated,
    )


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line ``numbers`` and ``n_removed_words`` for each document that has such lines."""
    line = F.col("line")
    normalised = F.lower(
        F.trim(
            F.regexp_replace(
                F.regexp_replace(line, WHITESPACE_PATTERN, " "), "[0-9]+", "0"
            )
        )
    )
    exploded = docs.select(
        "host",
        "doc_id",
        "doc_key",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    hashed = exploded.filter(line.rlike(WORD_PATTERN)).withColumns(
        {"line": F.xxhash64(normalised), "n_words": word_count(line)}
    )
    lines = write_scratch(hashed, "lines")

    n_docs = F.count_distinct("doc_key")
    max_docs = F.least(
        F.greatest(n_docs * rules.line_share, F.lit(rules.always_allowed)),
        F.lit(rules.most_allowed),
    )
    host_limits = lines.groupBy("host").agg(max_docs.alias("allowed"))
    doc_frequencies = lines.groupBy("host", "line").agg(n_docs.alias("n_docs"))
    candidates = doc_frequencies.filter(
        F.col("n_docs") > min(rules.always_allowed, rules.most_allowed)
    )
    frequent = (
        lookup_join(candidates, host_limits, ["host"])
        .filter(F.col("n_docs") > F.col("allowed"))
        .select("host", "line")
    )

    boilerplate = salted_lookup_join(
        lines, write_scratch(frequent, "frequent-lines"), ["host", "line"]
    )
    deduplicated = boilerplate.select(
        "doc_id", "doc_key", "number", "n_words"
    ).distinct()
    return deduplicated.groupBy("doc_id", "doc_key").agg(
        F.collect_list("number").alias("numbers"),
        F.sum("n_words").alias("n_removed_words"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(
        line_numbers.isNotNull(), let(F.split(text, "\n"), join_remaining_lines)
    )
