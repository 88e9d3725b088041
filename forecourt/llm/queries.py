"""Predefined corpus queries that take a SparkSession and a data directory and report an operator's results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.chat import (
    digest_conversations,
    format_conversations,
    parse_conversations,
)
from forecourt.llm.embedding_dedup import find_embedding_duplicates
from forecourt.llm.frames import spread
from forecourt.llm.hidden_markov import score_documents
from forecourt.llm.kneser_ney import (
    grade_by_language,
    compute_perplexities,
    train_kneser_ney,
    select_trusted_documents,
)
from forecourt.llm.language_id import identify_language, train_language_model
from forecourt.llm.minhash import find_near_duplicates
from forecourt.llm.mixing import plan_mix, assign_cyclic_weights
from forecourt.llm.packing import pack_pieces
from forecourt.llm.quality_rules import apply_quality_rules
from forecourt.llm.suffix_dedup import remove_duplicate_substrings
from forecourt.llm.tokenizing import tokenize_and_chunk, resolve_tokenizer_path
from forecourt.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus(
    spark: SparkSession, sf_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table in the data directory, with enough partitions to use all cores."""
    return spread(spark.read.parquet(table_path(sf_dir, table)).select(*columns))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold`` out of ``n_folds`` deterministic folds. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document piece when packed into 2,048-token sequences."""
    docs = read_corpus(spark, sf_dir, "documents", "doc_id", "text")
    return pack_pieces(
        tokenize_and_chunk(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).drop(
            "token_ids"
        )
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining bytes."""
    deduplicated = remove_duplicate_substrings(
        read_corpus(spark, sf_dir, "documents", "doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (F.octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, sf_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", in_fold(3, 1)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clusters of embeddings connected by a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(
        read_corpus(spark, sf_dir, "embeddings", "vec_id", "embedding")
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes once its source's boilerplate lines are removed."""
    docs = read_corpus(spark, sf_dir, "documents", "doc_id", "text", "source")
    return apply_quality_rules(docs, host=F.col("source")).drop(
        "text", "source", "clean_text"
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's likelihood under a hidden Markov model, holding out a seventh of them from training."""
    return score_documents(
        read_corpus(spark, sf_dir, "documents", "doc_id", "text"),
        held_out=in_fold(7, 2),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clusters of near-duplicate documents that share 75% of their five-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, sf_dir, "documents", "doc_id", "text")
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade documents by perplexity under a model trained on trusted text, rejecting the worst 10% per language."""
    docs = read_corpus(spark, sf_dir, "documents", "doc_id", "text", "lang")
    model = train_kneser_ney(
        select_trusted_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    )
    return grade_by_language(compute_perplexities(docs, model))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document in a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_corpus(spark, sf_dir, "documents", "doc_id", "text", "source")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations with loss on assistant content only, parse the token ids back, and return their digests."""
    tokenizer_path = resolve_tokenizer_path(CHAT_TOKENIZER)
    formatted = format_conversations(turns, tokenizer_path, learn_to_stop=False)
    return digest_conversations(parse_conversations(formatted, tokenizer_path))
