"""Perplexity scoring with an interpolated, modified Kneser-Ney language model (Chen and Goodman, 1998).

For an observed context, a token's probability is its lower-order probability times the context's back-off weight, times
a gain if the full n-gram was observed. In log space both factors are terms that depend on a single n-gram of the text,
so a document's log-probability is a sum that can be computed in any order.

An unpruned model has more n-grams than its corpus has words, and storing a key and a weight per n-gram would take
several times the space of the corpus. The model therefore stores only counts, as compressed blocks in the cells
(partitions) of an ``NgramLayout``. Spark shuffles each document's n-grams to their cells, computes the terms there, and
sums them by document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, pairwise
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    sizes_to_offsets,
    run_offsets,
    mix64,
    chunk_text_batches,
)
from forecourt.llm.frames import (
    filter_by_ids,
    get_shuffle_partitions,
    write_scratch,
    store_result,
)
from forecourt.llm.ngram_cells import (
    Cell,
    Ngrams,
    NgramLayout,
    group_by_target,
    hash_ngrams,
    build_ngram_levels,
    merge_ngram_counts,
    pack,
    pack_with_ids,
    compute_total_counts,
    unpack,
    unpack_in_chunks,
    unpack_with_ids,
)
from forecourt.llm.words import BEGIN, END, word_hashes
from forecourt.operators.joins import salted_lookup_join
from forecourt.operators.quantiles import group_quantiles
from forecourt.sources.scratch import scratch_scope

_CHUNK_BYTES = 1 << 22
_TOKENS_PER_CELL = 1 << 19
_MAX_FREQUENT_WORDS = 1 << 19
# A hot word is spread over enough cells that it takes up at most this fraction of each.
_HOT_SHARE = 0.25
# Every document shard reads the whole model, so use a few large shards.
_MAX_SHARDS = 6
_TOKENS_PER_SHARD = 1 << 22
# Discounts for counts 1, 2 and 3+, used when a small corpus leaves the estimates undefined or out of range.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Counts are ranked with a log-scale histogram that has this many bins per factor of e.
_COUNT_BINS = 1024
_COUNT_STATS_SIZE = 6


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters. ``discounts`` holds the discounts for counts 0, 1, 2 and 3+ at each order.

    A unigram's probability is its discounted count plus the pseudocount ``spare``, divided by ``total``.
    """

    discounts: list[np.ndarray]
    spare: float
    total: int


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``cells`` has one row per ``cell``, with its n-gram ``block`` and its shared ``sums``."""

    order: int
    layout: NgramLayout
    cells: DataFrame
    smoothing: SmoothingParams


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int | None = None
) -> DataFrame:
    """Return all documents labelled as good ``quality`` and not ``toxic``.

    A null quality does not count as good, and a document with several labels must pass on all of them. Set
    ``max_documents`` to take a deterministic random sample instead, for a small trial model.
    """
    is_trusted = F.col("quality").eqNullSafe(1) & ~F.col("toxic").eqNullSafe(1)
    labels_by_doc = labels.join(docs.select("doc_id"), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    trusted_ids = (
        labels_by_doc.agg(F.bool_and(is_trusted).alias("trusted"))
        .where("trusted")
        .select("doc_id")
    )
    if max_documents is not None:
        trusted_ids = trusted_ids.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    return filter_by_ids(docs, write_scratch(trusted_ids, "trusted"))


def train_kneser_ney(docs: DataFrame, order: int = 3) -> NgramModel:
    """Train an unpruned Kneser-Ney model by counting the n-grams of the full texts on Spark.

    Tokens are ASCII-lowercased words, followed by one end token. Out-of-vocabulary words share the probability of one
    extra word. Null and empty texts consist of a single end token. With no training data, every token has probability 1.

    The number of cells grows with the corpus. Distinct n-grams that end in the same two words stay in one cell.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    layout, count_stats = _plan_layout(texts), []

    def build_cells() -> DataFrame:
        counts = write_scratch(_count_ngrams(texts, layout, order), "n-gram-counts")
        sums = write_scratch(
            _aggregate_shared_sums(counts, layout, order), "shared-sums"
        )
        count_stats.extend(
            _sum_count_stats(sums, 1) + _sum_count_stats(counts, order - 1)
        )
        return _join_shared_sums(counts, sums, layout, order)

    cells = store_result(spark, build_cells, "n-gram-model")
    return NgramModel(order, layout, cells, _estimate_smoothing(count_stats))


def compute_perplexities(
    docs: DataFrame,
    model: NgramModel,
    max_encoded_words: int = _MAX_FREQUENT_WORDS,
    n_shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``log10_probability`` and ``perplexity`` for each row's full text.

    Up to ``max_encoded_words`` of the model's most frequent words are dictionary-encoded for the shuffle; the rest are
    sent as full hashes. To handle skew, cells that receive far more lookups than others are replicated across tasks.
    Rows are scored in ``n_shards`` sequential shards (by default derived from the input size), so that only one shard's
    shuffle data is on disk at a time. None of this affects the result.

    Rows are scored independently, so ids may be null or duplicated. A null or empty text is a single end token. Other
    columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("lang").cast("string"),
        F.col("text").cast("string"),
    )
    order = model.order
    smoothing = model.smoothing
    layout = replace(model.layout, n_coded=max_encoded_words)
    tokens_per_cell = _count_tokens_by_cell(texts, layout)
    n_tokens = max(int(tokens_per_cell.sum()), 1)
    n_shards = n_shards or min(ceil(n_tokens / _TOKENS_PER_SHARD), _MAX_SHARDS)
    n_reducers = ceil(n_tokens / n_shards / _TOKENS_PER_CELL)
    n_replicas = (
        np.rint(tokens_per_cell / n_tokens * len(tokens_per_cell))
        .clip(1)
        .astype(np.int64)
    )
    task_offsets = sizes_to_offsets(n_replicas)
    task_ranges = F.from_json(F.lit(str(task_offsets.tolist())), "array<int>")
    tasks = F.explode(
        F.sequence(task_ranges[F.col("cell")], task_ranges[F.col("cell") + 1] - 1)
    )
    replicas = model.cells.select(tasks.alias("task"), "block", "sums")

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, _CHUNK_BYTES):
            codes, cells, sizes = _encode_ngrams(batch["text"], layout, order)
            row_ids = np.repeat(batch["row"].to_numpy(), sizes)
            yield pack_with_ids(
                row_ids, codes, task_offsets[cells] + row_ids % n_replicas[cells]
            )

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_cell = batch["sums"].is_valid().to_numpy(zero_copy_only=False)
            for start, end in pairwise(run_offsets(is_cell).tolist()):
                blocks = batch["block"][start:end].to_pylist()
                if is_cell[start]:
                    scorer = _make_scorer(
                        blocks[-1], batch["sums"][end - 1].as_py(), layout, smoothing
                    )
                    continue
                for row_ids, codes in unpack_with_ids(blocks):
                    offsets = run_offsets(row_ids)
                    row_ids = row_ids[offsets[:-1]]
                    scores = np.add.reduceat(scorer(layout.decode(codes)), offsets[:-1])
                    yield pack_with_ids(
                        row_ids,
                        [np.diff(offsets), scores],
                        mix64(row_ids.view(np.uint64)) % n_reducers,
                    )

    def score_shard(shard: int) -> DataFrame:
        shard_df = texts.where(F.pmod(F.xxhash64("doc_id", "text"), n_shards) == shard)
        shard_df = write_scratch(
            shard_df.withColumn("row", F.monotonically_increasing_id()),
            "numbered-texts",
        )
        queries = shard_df.select("row", "text").mapInArrow(
            partition_ngrams, "task int, block binary"
        )
        colocated = replicas.unionByName(
            queries, allowMissingColumns=True
        ).repartitionById(int(task_offsets[-1]), "task")
        # Sort the model cell first, so that the n-grams can be scored as a stream.
        colocated = colocated.sortWithinPartitions("task", F.isnull("sums"))
        terms = _group_by_partition_id(
            colocated.mapInArrow(score_ngrams, "task int, block binary"),
            "task",
            n_reducers,
        )
        totals = terms.applyInArrow(
            _sum_score_terms, "row bigint, n_tokens bigint, log10_probability double"
        )
        # Round so that summation order cannot put identical texts on opposite sides of a threshold.
        scored = (
            shard_df.drop("text")
            .join(totals, "row")
            .withColumn("log10_probability", F.round("log10_probability", 7))
        )
        return scored.drop("row").withColumn(
            "perplexity", F.pow(10, -F.col("log10_probability") / F.col("n_tokens"))
        )

    shards = (
        store_result(docs.sparkSession, partial(score_shard, shard), "perplexities")
        for shard in range(n_shards)
    )
    return reduce(DataFrame.union, shards)


def grade_by_language(scored: DataFrame, keep_fraction: float = 0.9) -> DataFrame:
    """Add a per-language ``threshold``, a ``grade`` and a ``kept`` flag to the output of ``compute_perplexities``.

    The threshold is the exact ``keep_fraction`` perplexity quantile over the language's texts with at least one word;
    rows equal to it are kept. The grades ``head``, ``middle`` and ``tail`` are the language's tertiles. Null is treated
    as its own language. A text without words has no grade and is not kept.
    """
    has_words = F.col("n_tokens") > 1
    perplexity = F.col("perplexity")
    quantile_levels = {
        "head_end": 1 / 3,
        "middle_end": 2 / 3,
        "threshold": keep_fraction,
    }
    quantiles = group_quantiles(
        scored.where(has_words), ["lang"], "perplexity", quantile_levels
    ).select("lang", *quantile_levels)
    grade = F.when(perplexity <= F.col("head_end"), "head").when(
        perplexity <= F.col("middle_end"), "middle"
    )
    is_kept = has_words & (perplexity <= F.col("threshold"))
    grade_columns = {
        "grade": F.when(has_words, grade.otherwise("tail")),
        "kept": is_kept,
    }
    graded = salted_lookup_join(
        scored.drop(*quantile_levels),
        write_scratch(quantiles, "thresholds"),
        ["lang"],
        "left",
    ).withColumns(grade_columns)
    return graded.drop("head_end", "middle_end")


def _plan_layout(texts: DataFrame) -> NgramLayout:
    """Use word counts to size the cells, dictionary-encode frequent words and spread hot words across cells."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, _CHUNK_BYTES):
            words, word_counts = np.unique(
                _tokens(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"word": words.view(np.int64), "n": word_counts})

    with scratch_scope():
        counts = (
            texts.mapInArrow(count_words, "word bigint, n bigint")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        counts = write_scratch(counts, "word-counts")
        n_tokens = counts.agg(F.sum("n")).first()[0] or 1
        top_words = _select_most_frequent(
            counts.where("n > 1"), _MAX_FREQUENT_WORDS
        ).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    n_cells = max(
        get_shuffle_partitions(texts.sparkSession), ceil(n_tokens / _TOKENS_PER_CELL)
    )
    vocabulary = top_words["word"].to_numpy().view(np.uint64)
    cells_per_word = np.ceil(
        np.minimum(top_words["n"].to_numpy() / n_tokens / _HOT_SHARE, 1) * n_cells
    ).astype(np.uint64)
    is_hot = cells_per_word > 1
    return NgramLayout(
        n_cells,
        texts.sparkSession.sparkContext.broadcast(vocabulary),
        vocabulary[is_hot],
        cells_per_word[is_hot],
    )


def _select_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the largest ``n``, using a histogram cutoff to avoid sorting the rows."""
    count_bin = F.floor(F.log1p("n") * _COUNT_BINS)
    bin_sizes = dict(sorted(counts.groupBy(count_bin).count().collect(), reverse=True))
    excluded_bins = (
        bin_id
        for bin_id, running_total in zip(bin_sizes, accumulate(bin_sizes.values()))
        if running_total > max_rows
    )
    return counts.where(count_bin > next(excluded_bins, -1))


def _count_ngrams(texts: DataFrame, layout: NgramLayout, order: int) -> DataFrame:
    """Return each ``cell`` with a ``block`` of highest-order n-gram counts and per-order statistics in ``census``."""
    empty_counts = np.empty((max(order, 2) + 1, 0), np.uint64)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, _CHUNK_BYTES):
            codes = _encode_ngrams(batch["text"], layout, order)[0]
            counts = merge_ngram_counts(
                np.vstack([*codes, np.ones_like(codes[0])]), layout
            )
            sort_indices, offsets, cells = group_by_target(
                layout.cells(layout.decode(counts[:2]))
            )
            yield pa.record_batch(
                {
                    "cell": cells,
                    "block": pack(counts.take(sort_indices, axis=1), offsets),
                }
            )

    def merge_cell_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = empty_counts
        for batch in batches:
            for chunk, _ in unpack_in_chunks(batch["block"].to_pylist()):
                counts = merge_ngram_counts(np.hstack([counts, chunk]), layout)
        last_word, previous_word, *earlier_words, _ = counts
        counts = counts.take(
            np.lexsort([*earlier_words[::-1], last_word, previous_word]), axis=1
        )
        count_stats = np.concatenate(
            [_compute_count_stats(n) for _, n in build_ngram_levels(counts, layout)]
        )
        yield pa.record_batch(
            {"cell": pa.array(key), "block": pack(counts), "census": [count_stats]}
        )

    n_cells = layout.n_cells
    all_cells = texts.sparkSession.range(n_cells).select(
        F.col("id").cast("int"), F.lit(pack(empty_counts)[0])
    )
    partial_counts = texts.mapInArrow(
        emit_partial_counts, "cell int, block binary"
    ).union(all_cells)
    return _group_by_partition_id(partial_counts, "cell", n_cells).applyInArrow(
        merge_cell_counts, "cell int, block binary, census array<bigint>"
    )


def _aggregate_shared_sums(
    counts: DataFrame, layout: NgramLayout, order: int
) -> DataFrame:
    """Aggregate the partial sums shared between cells, bucketed by key.

    Each ``bucket`` returns one ``block`` per ``cell`` in that cell's key order, so the keys need not be shuffled back.
    One row per bucket holds its unigram count statistics in ``census``.
    """
    n_buckets = layout.n_cells

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, block in zip(batch["cell"], batch["block"]):
                partial_sums = Cell(block.as_py(), layout, order).shares()
                sort_indices, offsets, buckets = _group_by_bucket(
                    partial_sums[0], n_buckets
                )
                blocks = pack(partial_sums.take(sort_indices, axis=1), offsets)
                yield pa.record_batch(
                    {
                        "cell": pa.repeat(cell, len(blocks)),
                        "bucket": buckets,
                        "block": blocks,
                    }
                )

    def aggregate_bucket(table: pa.Table) -> pa.Table:
        partial_sums, offsets = unpack(table["block"].to_pylist())
        key_indices, keys = pd.factorize(partial_sums[0])
        sums = np.array(
            [np.bincount(key_indices, values) for values in partial_sums[1:]], np.uint64
        )
        count_stats = [
            _compute_count_stats(
                compute_total_counts(sums)[keys & 1 == 1].view(np.int64)
            )
        ] + [None] * (len(table) - 1)
        blocks = pack(sums.take(key_indices, axis=1), offsets)
        return pa.table(
            {
                "cell": table["cell"],
                "bucket": table["bucket"],
                "block": blocks,
                "census": count_stats,
            }
        )

    schema = "cell int, bucket int, block binary"
    partial_sums_df = counts.select("cell", "block").mapInArrow(
        emit_partial_sums, schema
    )
    return _group_by_partition_id(partial_sums_df, "bucket", n_buckets).applyInArrow(
        aggregate_bucket, f"{schema}, census array<bigint>"
    )


def _join_shared_sums(
    counts: DataFrame, sums: DataFrame, layout: NgramLayout, order: int
) -> DataFrame:
    """Return one row per cell, with the aggregates from all buckets combined into its ``sums``."""

    def assemble_cell(table: pa.Table) -> pa.Table:
        *sum_blocks, block = table.sort_by("bucket")["block"].to_pylist()
        sort_indices = _group_by_bucket(
            Cell(block, layout, order).shares()[0], layout.n_cells
        )[0]
        global_sums = unpack(sum_blocks)[0].take(np.argsort(sort_indices), axis=1)
        return pa.table(
            {"cell": table["cell"][:1], "block": [block], "sums": pack(global_sums)}
        )

    n_cells = layout.n_cells
    combined = sums.unionByName(counts.withColumn("bucket", F.lit(n_cells))).drop(
        "census"
    )
    return _group_by_partition_id(combined, "cell", n_cells).applyInArrow(
        assemble_cell, "cell int, block binary, sums binary"
    )


def _count_tokens_by_cell(texts: DataFrame, layout: NgramLayout) -> np.ndarray:
    """Return the number of tokens that each cell has to score."""
    n_cells = layout.n_cells

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in chunk_text_batches(batches, _CHUNK_BYTES):
            tokens = _tokens(batch["text"])[0]
            counts += np.bincount(
                layout.cells(_build_ngrams(tokens, 2)), minlength=n_cells
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "cell bigint, n bigint"
    )
    tokens_per_cell = dict(partial_counts.groupBy("cell").sum("n").collect())
    return np.array([tokens_per_cell.get(cell, 0) for cell in range(n_cells)])


def _make_scorer(
    block: bytes, sums: bytes, layout: NgramLayout, smoothing: SmoothingParams
) -> Callable[[Ngrams], np.ndarray]:
    """Build a function that maps this cell's n-grams to terms which, summed over a text, give its log10 probability.

    Two kinds of term are assigned to an adjacent token, whose cell is guaranteed to have the data. A word's unigram gain
    is assigned to the next token, and the back-off of a longer context ending in a hot word is assigned to that word.
    """
    cell = Cell(block, layout, len(smoothing.discounts))
    cell.complete(unpack([sums])[0])
    unigram_stats, *context_stats = cell.tallies
    counts = compute_total_counts(unigram_stats.sums).astype(np.int64)
    discounted = counts - smoothing.discounts[0][np.minimum(counts, 3)]
    unigram_gain = _make_lookup(
        unigram_stats.keys, np.log10(1 + discounted / smoothing.spare)
    )
    lower_order_probs = ((discounted + smoothing.spare) / smoothing.total)[
        unigram_stats.owners
    ]
    gains, backoffs = [], []
    for (ngrams, counts), stats, discounts in zip(
        cell.levels, context_stats, smoothing.discounts[1:]
    ):
        total = compute_total_counts(stats.sums)
        discount_mass = sum(
            n_ngrams * discount for n_ngrams, discount in zip(stats.sums, discounts[1:])
        )
        discounted = counts - discounts[np.minimum(counts, 3)]
        backoff_mass = discount_mass[stats.owners] * lower_order_probs
        gains.append(
            _make_lookup(
                pd.Index(hash_ngrams(ngrams)), np.log10(1 + discounted / backoff_mass)
            )
        )
        backoffs.append(
            _make_lookup(
                stats.keys,
                np.log10(
                    np.divide(
                        discount_mass, total, np.ones_like(total), where=total > 0
                    )
                ),
            )
        )
        if stats is not context_stats[-1]:
            lower_order_probs = np.repeat(
                (discounted + backoff_mass) / total[stats.owners], counts
            )

    def compute_terms(ngrams: Ngrams) -> np.ndarray:
        terms = log10(smoothing.spare / smoothing.total) + unigram_gain(ngrams[1])
        terms[ngrams[0] == END] += unigram_gain(np.array([END]))
        is_context_local = ~layout.is_hot(ngrams[1]) | (ngrams[1] == BEGIN)
        is_next_context_local = layout.is_hot(ngrams[0])
        for n, (gain, backoff) in enumerate(zip(gains, backoffs), 2):
            terms += gain(hash_ngrams(ngrams[:n])) + backoff(
                hash_ngrams(ngrams[1:n])
            ) * (is_context_local | (n == 2))
            if n > 2:
                terms[is_next_context_local] += backoff(
                    hash_ngrams(ngrams[: n - 1])[is_next_context_local]
                )
        return terms

    return compute_terms


def _sum_score_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the cells' partial scores and token counts by row. The input has at most one partial sum per token."""
    totals = pd.DataFrame({"row": [0], "n_tokens": [0], "log10_probability": [0.0]})[:0]
    for batch in batches:
        for row_ids, (n_tokens, scores) in unpack_with_ids(batch["block"].to_pylist()):
            chunk = pd.DataFrame(
                {
                    "row": row_ids,
                    "n_tokens": n_tokens.view(np.int64),
                    "log10_probability": scores.view(float),
                }
            )
            totals = (
                pd.concat([totals, chunk])
                .groupby("row", as_index=False, sort=False)
                .sum()
            )
    yield pa.RecordBatch.from_pandas(totals, preserve_index=False)


def _make_lookup(
    keys: pd.Index, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vectorized key-to-value lookup that returns 0 for missing keys."""
    padded = np.append(values, 0)
    return lambda query_keys: padded[keys.get_indexer(query_keys)]


def _group_by_partition_id(
    df: DataFrame, partition_col: str, n_partitions: int
) -> GroupedData:
    """Group by a zero-based id, one group per task. Hash partitioning would give some tasks several and others none."""
    return df.repartitionById(n_partitions, partition_col).groupBy(partition_col)


def _group_by_bucket(
    keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return group_by_target((keys >> 1) % n_buckets)


def _compute_count_stats(counts: np.ndarray) -> np.ndarray:
    """Return the sum of ``counts``, followed by the counts of counts for 1, 2, 3, 4 and 5+."""
    return np.append(
        counts.sum(),
        np.bincount(
            np.minimum(counts, _COUNT_STATS_SIZE - 1), minlength=_COUNT_STATS_SIZE
        )[1:],
    )


def _sum_count_stats(df: DataFrame, n_levels: int) -> list[list[int]]:
    sums = F.array(
        *(F.sum(F.col("census")[i]) for i in range(n_levels * _COUNT_STATS_SIZE))
    )
    return np.reshape(df.agg(sums).first()[0], (n_levels, _COUNT_STATS_SIZE)).tolist()


def _estimate_smoothing(count_stats: list[list[int]]) -> SmoothingParams:
    """Estimate the smoothing parameters from the count statistics of each order, starting with unigrams."""
    discounts = [_estimate_discounts(stats) for stats in count_stats]
    total, *counts_of_counts = count_stats[0]
    discount_mass = sum(
        n_words * discounts[0][min(n, 3)]
        for n, n_words in enumerate(counts_of_counts, 1)
    )
    return (
        SmoothingParams(discounts, discount_mass / (sum(counts_of_counts) + 1), total)
        if total
        else SmoothingParams(discounts, 1.0, 1)
    )


def _estimate_discounts(count_stats: list[int]) -> np.ndarray:
    """Estimate the modified Kneser-Ney discounts from the number of n-grams with counts 1 to 4."""
    discounts = _FALLBACK_DISCOUNTS
    if all(count_stats[1:5]):
        base = count_stats[1] / (count_stats[1] + 2 * count_stats[2])
        estimates = [
            n - (n + 1) * base * count_stats[n + 1] / count_stats[n] for n in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return np.array([0, *discounts])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes wrapped in ``BEGIN`` and ``END``, and its token count excluding ``BEGIN``."""
    words, offsets = word_hashes(texts)
    return (
        np.insert(
            words, np.repeat(offsets, 2)[1:-1], np.tile([BEGIN, END], len(texts))
        ),
        np.diff(offsets) + 1,
    )


def _build_ngrams(tokens: np.ndarray, order: int) -> Ngrams:
    """Return the n-gram ending at each token except ``BEGIN``, last word first. Tokens may be hashes or codes."""
    ngrams, is_begin = [tokens], tokens == tokens[0]
    for _ in range(1, order):
        ngrams.append(np.where(is_begin, tokens, np.roll(ngrams[-1], 1)))
    return [words[~is_begin] for words in ngrams]


def _encode_ngrams(
    texts: pa.Array, layout: NgramLayout, order: int
) -> tuple[Ngrams, np.ndarray, np.ndarray]:
    """Return the encoded n-grams (of order 2 or higher), their cells, and the number of n-grams per text."""
    tokens, sizes = _tokens(texts)
    return (
        _build_ngrams(layout.encode(tokens), max(order, 2)),
        layout.cells(_build_ngrams(tokens, 2)),
        sizes,
    )
