"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns, including any extra
ones. Every stage accepts an empty DataFrame; see the individual operators for null and duplicate handling.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.frames import sparing_disk, spread
from forecourt.llm.language_id import filter_by_language_score, train_language_model
from forecourt.llm.minhash import drop_near_duplicates
from forecourt.llm.mixing import plan_mix, assign_cyclic_weights
from forecourt.llm.packing import assemble_sequences, pack_documents
from forecourt.llm.queries import PACKING_TOKENIZER, SOURCE_WEIGHTS
from forecourt.llm.suffix_dedup import remove_duplicate_substrings
from forecourt.llm.tokenizing import resolve_tokenizer_path
from forecourt.llm.words import WORD_PATTERN
from forecourt.session import get_session
from forecourt.sources.scratch import IterationCheckpoint
from forecourt.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' own labels and drop low-confidence documents."""
    docs = spread(docs)
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(spread(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, then drop documents with no words left."""
    deduped = remove_duplicate_substrings(_wrap_rows(docs, "doc_id")).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return _unwrap_rows(deduped).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, returning one row per sampled copy of a document."""
    docs = spread(docs)
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return _unwrap_rows(mix_plan.apply(_wrap_rows(docs, "doc_id", "source")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return chunks of token ids with their positions in 2,048-token sequences."""
    return pack_documents(spread(docs), resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    checkpoint = IterationCheckpoint("corpus")
    with sparing_disk(spark):
        for _, stage in STAGES:
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training sequences of a folder's documents as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="a folder with documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.data)).write.parquet(args.output)


def _wrap_rows(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns and nest the original row in a struct to avoid column name collisions."""
    return docs.select(
        *required_cols, "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unwrap_rows(wrapped: DataFrame) -> DataFrame:
    return wrapped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    main()
