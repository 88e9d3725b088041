"""Document scoring with a hidden Markov language model trained on the corpus using Baum-Welch.

Each document is tokenized into words, with A-Z lowercased, followed by one end token. States emit *symbols*: one per
frequent token, plus a shared rare symbol whose probability is split among the remaining tokens in proportion to their
add-one smoothed counts. Every training token, however rare, therefore has its own probability, and out-of-vocabulary
tokens are treated as having a count of zero. The vocabulary table grows with the corpus, so only a bounded set of the
most frequent tokens is broadcast, and the long tail is looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import inf, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    ArrowColumn,
    from_blobs,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    chunk_text_batches,
    to_blobs,
    to_lists,
)
from forecourt.llm.frames import spread, write_scratch, store_result, sum_vectors
from forecourt.llm.words import END, word_hashes
from forecourt.operators.joins import lookup_join

_RARE_SYMBOL = 0
_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, symbols binary, n_tokens bigint, n_rare bigint, "
    "log_counts double, rare_log_counts double, unlisted array<bigint>"
)
_BINS_PER_LOG_UNIT = 128
_CHUNK_BYTES = 1 << 20
_MAX_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Tokens seen at least twice get their own symbol, up to ``n_symbols`` symbols in total (at most 65,536). ``n_listed``
    sets how many token counts are broadcast and does not affect results. Each state's emission probabilities are
    interpolated with the overall symbol frequencies, which get a weight of ``smoothing``.
    """

    n_states: int = 8
    n_iterations: int = 5
    n_symbols: int = 1 << 16
    n_listed: int = 1 << 19
    smoothing: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]`` probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log_likelihoods(self, sequences: ArrowColumn) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, encoded as a blob of 16-bit symbols."""
        result = np.zeros(len(sequences))
        for row_indices, symbols, step_offsets in _pack_time_major_batches(sequences):
            scales = self._forward(symbols, step_offsets)[1]
            result[row_indices] = np.bincount(
                concat_ranges(0, np.diff(step_offsets)), np.log10(scales[:, 0])
            )
        return result

    def expected_counts(self, sequences: ArrowColumn) -> np.ndarray:
        """Run forward-backward and return the expected start, transition and emission counts, stacked row-wise."""
        n_states = len(self.start)
        counts = np.zeros((1 + n_states + len(self.emission), n_states))
        starts, transitions, emissions = np.split(counts, [1, 1 + n_states])
        for row_indices, symbols, step_offsets in _pack_time_major_batches(sequences):
            state_probs, scales = self._forward(symbols, step_offsets)
            emission_probs = self.emission[symbols]
            beta = np.ones((len(row_indices), n_states))
            emission_probs /= scales
            for prev_start, start, end in zip(
                step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
            ):
                active_beta = beta[: end - start]
                state_probs[start:end] *= active_beta
                weighted_beta = emission_probs[start:end] * active_beta
                transitions += (
                    state_probs[prev_start : prev_start + end - start].T @ weighted_beta
                )
                np.matmul(weighted_beta, self.transition.T, out=active_beta)
            state_probs[: len(row_indices)] *= beta
            starts += state_probs[: len(row_indices)].sum(axis=0)
            for state in range(n_states):
                emissions[:, state] += np.bincount(
                    symbols, state_probs[:, state], len(emissions)
                )
        transitions *= self.transition
        return counts

    def _forward(
        self, symbols: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass and return each token's filtered state probabilities and scaling factor.

        The factor normalises the state probabilities and equals the token's probability given the preceding tokens.
        """
        alpha = self.emission[symbols]
        scales = np.empty((len(symbols), 1))
        prior = self.start[None, :]
        ones = np.ones((len(self.start), 1))
        for start, end in pairwise(step_offsets):
            step_alpha = alpha[start:end]
            step_alpha *= prior[: end - start]
            step_alpha /= np.matmul(step_alpha, ones, out=scales[start:end])
            prior = step_alpha @ self.transition
        return alpha, scales


def score_documents(
    docs_df: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full text of every row.

    ``score`` is the document's log10 probability under the HMM, and ``base_score`` is the same under a unigram model
    with add-one smoothing. The output also includes ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` and ``perplexity``. Tokens are identified by 64-bit hashes.

    Null or empty text yields a single end token. Each row is a separate document, so ids may be null or duplicated.
    With no training rows, every score is 0. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True),
        F.col("text").cast("string"),
    )
    texts_df = texts_df.toDF("doc_id", "held_out", "text")
    return store_result(
        docs_df.sparkSession,
        lambda: _train_and_score(texts_df, config),
        "hidden-markov-scores",
    )


def fit_baum_welch(
    sequences_df: DataFrame, frequencies: np.ndarray, config: TrainingConfig
) -> HiddenMarkovModel:
    """Fit an HMM to the ``symbols`` column using Baum-Welch, given the overall symbol frequencies.

    States are initialised with high self-transition probabilities and randomly perturbed emissions, so they quickly
    specialise by topic and language.
    """
    n_states = config.n_states
    rng = np.random.default_rng(config.seed)
    model = HiddenMarkovModel(
        np.full(n_states, 1 / n_states),
        0.99 * np.eye(n_states) + 0.01 / n_states,
        _normalise(
            frequencies[:, None] * rng.gamma(2, size=(len(frequencies), n_states)),
            axis=0,
        ),
    )
    for _ in range(config.n_iterations):
        starts, transitions, emissions = np.split(
            _compute_expected_counts(sequences_df, model), [1, 1 + n_states]
        )
        emission_probs = _normalise(emissions + frequencies[:, None], axis=0)
        model = HiddenMarkovModel(
            _normalise(starts[0] + 1 / n_states, axis=0),
            _normalise(transitions + 1 / n_states, axis=1),
            (1 - config.smoothing) * emission_probs
            + config.smoothing * frequencies[:, None],
        )
    return model


def _compute_expected_counts(
    sequences_df: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    n_params = model.start.size + model.transition.size + model.emission.size
    counts = sum_vectors(
        sequences_df,
        lambda batch: model.expected_counts(batch["symbols"]).ravel(),
        n_params,
    )
    return counts.reshape(-1, len(model.start))


def _train_and_score(df: DataFrame, config: TrainingConfig) -> DataFrame:
    partial_counts_df = (
        df.where(~F.col("held_out"))
        .select("text")
        .mapInArrow(_count_tokens, "token bigint, n bigint")
    )
    vocab_df = write_scratch(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("n")), "vocabulary"
    )
    histogram = _build_count_histogram(vocab_df)
    n_tokens = sum(bucket.n_tokens for bucket in histogram)
    n_types = sum(bucket.n_types for bucket in histogram)
    min_count = max(
        2, _find_count_threshold(histogram, min(config.n_symbols, 1 << 16) - 1)
    )
    top_vocab = vocab_df.where(
        F.col("n") >= min(min_count, _find_count_threshold(histogram, config.n_listed))
    ).toArrow()
    top_tokens, counts = (
        col.to_numpy()
        for col in top_vocab.sort_by([("n", "descending"), ("token", "ascending")])
    )
    frequent_counts = counts[counts >= min_count]
    n_rare = n_tokens - int(frequent_counts.sum())
    n_rare_types = n_types - len(frequent_counts)

    encoded_df = _encode(df, top_tokens, counts, len(frequent_counts)).withColumn(
        "row", F.monotonically_increasing_id()
    )
    encoded_df = write_scratch(encoded_df, "symbols")
    frequencies = _normalise(
        np.insert(frequent_counts, _RARE_SYMBOL, n_rare + 1), axis=0
    )
    model = fit_baum_welch(
        spread(encoded_df.where(~F.col("held_out")).select("symbols")),
        frequencies,
        config,
    )

    @F.arrow_udf("double")
    def log_likelihood(symbols: pa.Array) -> pa.Array:
        return pa.array(model.log_likelihoods(symbols))

    matched_df = lookup_join(
        encoded_df.select("row", F.explode("unlisted").alias("token")),
        vocab_df,
        ["token"],
    )
    tail_df = matched_df.groupBy("row").agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("n") + 1)).alias("found_logs"),
    )
    scored_df = encoded_df.withColumns(
        {"symbol_score": log_likelihood("symbols"), "n_unlisted": F.size("unlisted")}
    )
    tail_log_counts = F.zeroifnull("found_logs")
    base_score = (
        F.col("log_counts")
        + tail_log_counts
        - F.col("n_tokens") * log10(n_tokens + n_types + 1)
    )
    rare_token_score = (
        F.col("rare_log_counts")
        + tail_log_counts
        - F.col("n_rare") * log10(n_rare + n_rare_types + 1)
    )
    score = F.col("symbol_score") + rare_token_score
    return scored_df.join(tail_df, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_unlisted") + F.zeroifnull("n_found")).alias(
            "n_known"
        ),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _build_count_histogram(vocab_df: DataFrame) -> list[Row]:
    """Group token counts into a few thousand narrow log-scale buckets, highest counts first.

    This finds the most frequent tokens without sorting the vocabulary.
    """
    aggs = (
        F.min("n").alias("least"),
        F.count("*").alias("n_types"),
        F.sum("n").alias("n_tokens"),
    )
    return sorted(
        vocab_df.groupBy(F.floor(_BINS_PER_LOG_UNIT * F.log("n"))).agg(*aggs).collect(),
        reverse=True,
    )


def _find_count_threshold(histogram: list[Row], max_types: int) -> float:
    """Return a minimum token count that selects at most ``max_types`` distinct tokens."""
    cum_types = accumulate(bucket.n_types for bucket in histogram)
    return min(
        (
            bucket.least
            for bucket, n_types in zip(histogram, cum_types)
            if n_types <= max_types
        ),
        default=inf,
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts)
    return np.insert(hashes, offsets[1:], END).view(np.int64), offsets + np.arange(
        len(offsets)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches, 16 * _CHUNK_BYTES):
        tokens = np.concatenate(
            [
                _tokens(chunk["text"])[0]
                for chunk in chunk_text_batches([batch], _CHUNK_BYTES)
            ]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "n"]
        )


def _encode(
    texts_df: DataFrame, top_tokens: np.ndarray, counts: np.ndarray, n_frequent: int
) -> DataFrame:
    """Encode each document as a symbol sequence.

    Each row also holds sums of log10(count + 1) over its tokens in ``top_tokens``, and lists the rest in ``unlisted``.
    """
    broadcast_vocab = texts_df.sparkSession.sparkContext.broadcast(
        (top_tokens, np.append(np.log10(counts + 1), 0))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_index = pd.Index(broadcast_vocab.value[0])
        log_counts_by_rank = broadcast_vocab.value[1]
        for batch in chunk_text_batches(batches, _CHUNK_BYTES):
            tokens, offsets = _tokens(batch["text"])
            ranks = token_index.get_indexer(tokens)
            is_unlisted = ranks < 0
            log_counts = log_counts_by_rank[ranks]
            is_rare = is_unlisted | (ranks >= n_frequent)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": to_blobs(
                        np.where(is_rare, _RARE_SYMBOL, ranks + 1).astype(np.uint16),
                        offsets,
                    ),
                    "n_tokens": np.diff(offsets),
                    "n_rare": np.add.reduceat(is_rare, offsets[:-1], dtype=np.int64),
                    "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
                    "rare_log_counts": np.add.reduceat(
                        log_counts * is_rare, offsets[:-1]
                    ),
                    "unlisted": to_lists(
                        tokens[is_unlisted], sizes_to_offsets(is_unlisted)[offsets]
                    ),
                }
            )

    return texts_df.mapInArrow(encode, _ENCODED_SCHEMA)


def _pack_time_major_batches(
    sequences: ArrowColumn,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Batch sequences of similar length in time-major order, so one NumPy call advances them all by one token.

    Each batch is a tuple of row indices (longest sequence first), packed symbols (every sequence's first symbol, then
    every second symbol, and so on) and time step offsets.
    """
    symbols, offsets = from_blobs(sequences, np.uint16)
    lengths = np.diff(offsets)
    sorted_indices = np.argsort(-lengths, kind="stable")
    for chunk in chunk_by_size(lengths[sorted_indices], _MAX_TOKENS_PER_BATCH):
        row_indices = sorted_indices[chunk]
        n_active = np.searchsorted(
            -lengths[row_indices], -np.arange(lengths[row_indices[0]])
        )
        positions = offsets[row_indices][concat_ranges(0, n_active)] + np.repeat(
            np.arange(len(n_active)), n_active
        )
        yield row_indices, symbols[positions].astype(np.intp), sizes_to_offsets(
            n_active
        ).tolist()


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
