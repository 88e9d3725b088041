"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    concat_ranges,
    chunk_text_batches,
)

UNDETERMINED = "und"

_CHUNK_BYTES = 1 << 16
# ASCII digits, punctuation and whitespace say little about the language, so map them all to a space.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes all lowercase character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' count matrix in sparse row form: each n-gram's bucket, and the row offsets.

        N-grams that start in the padding between two texts go to the sentinel bucket ``n_buckets``.
        """
        padded = [
            f" {(text or '').lower()}{' ' * self.longest}" for text in texts.to_pylist()
        ]
        offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
        joined = (
            "".join([*padded, " " * self.longest])
            .encode()
            .translate(_LETTERS_ONLY)
            .decode()
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        buckets = np.empty((offsets[-1], self.longest), np.uint64)
        hashes = np.zeros(offsets[-1], np.uint64)
        for n in range(self.longest):
            hashes += code_points[n : n + len(hashes)]
            hashes *= GOLDEN_GAMMA
            np.right_shift(hashes, 64 - self.bits, out=buckets[:, n])
        buckets[
            concat_ranges(
                offsets[1:] - self.longest, np.full(len(padded), self.longest)
            )
        ] = self.n_buckets
        return buckets.view(np.int64).ravel(), offsets * self.longest


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: each language's log prior, and the log-probability of each bucket given a language."""

    languages: list[str]
    grams: CharNgramHasher
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model by counting the n-grams of the full texts by ``lang``. Rows with a null text or label are skipped.

    Each task emits pre-aggregated counts once, so a dominant language does not cause skew. The model takes half a
    megabyte per language regardless of corpus size. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).dropna()
    docs_per_language = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = list(docs_per_language)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(hasher.n_buckets + 1, np.int64))
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                for chunk in chunk_text_batches(
                    [batch.filter(pc.equal(batch["lang"], language))], _CHUNK_BYTES
                ):
                    counts[language.as_py()] += np.bincount(
                        hasher.of(chunk["text"])[0], minlength=hasher.n_buckets + 1
                    )
        for language, row in counts.items():
            observed_buckets = np.flatnonzero(row[:-1])
            yield pa.record_batch(
                {
                    "cell": languages.index(language) * len(row) + observed_buckets,
                    "n": row[observed_buckets],
                }
            )

    sparse_counts = (
        labelled.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    matrix = np.zeros((len(languages), hasher.n_buckets + 1), np.float32)
    matrix.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    # Buckets not observed in any language keep a weight of 0, so they do not bias the prediction.
    is_observed = matrix.any(axis=0)
    smoothed = matrix[:, is_observed] + smoothing
    matrix[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        languages, hasher, np.log(doc_counts / doc_counts.sum()), matrix
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Only ``text`` is read, row by row and without a shuffle. A text that is null or has no letters gets ``und`` and
    a score of 0, as does every text if the model has no languages. Ties go to the first language in code point order.
    Other columns are preserved, but existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    languages = model.languages
    hasher = model.grams
    log_priors = model.log_priors
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def compute_log_likelihoods(texts: pa.Array) -> np.ndarray:
        buckets, offsets = hasher.of(texts)
        return np.array(
            [
                np.add.reduceat(row.take(buckets), offsets[:-1])
                for row in broadcast_log_probs.value
            ],
            float,
        ).T

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        log_joint = (
            np.concatenate([compute_log_likelihoods(chunk["text"]) for chunk in chunks])
            + log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        best_language = pc.if_else(
            has_letter, pa.array(languages).take(log_joint.argmax(axis=1)), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [best_language, pc.if_else(has_letter, posterior, 0.0)], ["lang", "score"]
        )

    # Mark the UDF nondeterministic so that a downstream filter on the prediction does not duplicate it in the plan.
    predicted = docs.withColumn(
        "lang_pred", predict.asNondeterministic()(F.make_valid_utf8("text"))
    )
    return predicted.withColumns(
        {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``."""
    predicted = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return predicted.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
