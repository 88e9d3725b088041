"""Tables derived from the feed: latest state, first occurrences, and clean and quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.batches import DEFAULT_BATCHES, iter_id_batches
from forecourt.quality.records import split_by_validity
from forecourt.records import FIELDS, RECORD_SCHEMA
from forecourt.sources.stores import KeyedTable, Releases

_CONTENT_FIELDS = tuple(field for field in FIELDS if field != "link")


def publish_table(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Publish a DataFrame as the only table of a new release, and read it back."""
    releases = Releases(df.sparkSession, output_dir)
    releases.publish({table_name: df})
    return releases.read(table_name)


class LatestListings(KeyedTable):
    """The most recently scraped record for each link, with first-seen and last-seen timestamps."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"row_id bigint, {RECORD_SCHEMA}, first_seen timestamp_ntz, last_seen timestamp_ntz"
        super().__init__(spark, path, schema, key=["link"])

    def merge(self, batch_id: int, feed_rows: DataFrame) -> None:
        """Upsert feed rows. Late-arriving rows never overwrite newer ones, so this is idempotent and order-independent."""
        incoming = feed_rows.select(
            "row_id",
            *FIELDS,
            F.col("scraped_at").alias("first_seen"),
            F.col("scraped_at").alias("last_seen"),
        )
        # Null timestamps sort lowest; ties are broken by the lowest row_id.
        recency = F.struct("last_seen", F.bitwise_not("row_id"))
        merged = (
            self.read(before=batch_id, keys_of=incoming)
            .unionByName(incoming)
            .groupBy("link")
            .agg(
                F.max_by(F.struct("row_id", *_CONTENT_FIELDS), recency).alias("latest"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        self.upsert(batch_id, merged.select("*", "latest.*"))

    def catch_up(self, feed: DataFrame, n_batches: int = DEFAULT_BATCHES) -> None:
        """Merge the feed rows added since the last committed batch."""
        for batch_id, rows in iter_id_batches(
            feed, "row_id", n_batches, after=self.last_batch()
        ):
            self.merge(batch_id, rows)


def compact_feed(feed: DataFrame, output_dir: str) -> DataFrame:
    """Publish the deduplicated ``listings`` table: the first row for each link, with the link's row count."""
    deduplicated = feed.groupBy("link").agg(
        F.min_by(F.struct("row_id", "run_id", *_CONTENT_FIELDS), "row_id").alias(
            "first"
        ),
        F.count("*").alias("n_copies"),
    )
    return publish_table(
        deduplicated.select("first.*", "link", "n_copies"), output_dir, "listings"
    )


def validate_records(records: DataFrame, output_dir: str) -> Releases:
    """Publish every record in exactly one of two tables: ``clean``, or ``quarantine`` with its ``problems``."""
    valid_records, invalid_records = split_by_validity(records)
    releases = Releases(records.sparkSession, output_dir)
    releases.publish({"clean": valid_records, "quarantine": invalid_records})
    return releases
