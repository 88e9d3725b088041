"""Publish the tables that dashboard tools read. A failed job leaves previously published tables unchanged."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics.dashboard import (
    PANELS,
    build_dashboard_panels,
    sample_listings_by_make,
)
from forecourt.operators.batches import DEFAULT_BATCHES, iter_id_batches
from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import salted_lookup_join
from forecourt.operators.listings import NUMERIC_COLUMNS, with_numeric_columns
from forecourt.operators.quantiles import exact_sum
from forecourt.plans.feed_import import select_valid_records, select_quarantined_rows
from forecourt.sources.exports import export_order, parse_export_rows, read_exports
from forecourt.sources.feed import csv_writer
from forecourt.sources.scratch import materialize
from forecourt.sources.stores import KeyedTable, Releases, SnapshotTable, write_tables


def feed_to_dashboard(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Publish a release with one table per panel and a ``quarantine`` table from a CSV folder; return all panels."""
    rows = materialize(parse_export_rows(read_exports(spark, feed_dir)), "export-rows")
    listings = with_numeric_columns(
        first_per_key(select_valid_records(rows), ["link"], export_order())
    )
    panels = materialize(build_dashboard_panels(listings), "panels")
    tables = {panel: panels.filter(F.col("panel") == panel) for panel in PANELS}
    Releases(spark, output_dir).publish(
        {**tables, "quarantine": select_quarantined_rows(rows)}
    )
    return panels


def publish_sample(
    listings: DataFrame, output_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Write the ``sample_listings_by_make`` result as the CSV table ``sample`` of a new release, and return it."""
    sample = materialize(sample_listings_by_make(listings, size, seed), "sample")
    with Releases(listings.sparkSession, output_dir).publishing() as release_path:
        csv_writer(sample, "sample_weight").save(f"{release_path}/sample")
    return sample


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key in the fact table does not match exactly one dimension row."""


class StarSchema(Releases):
    """A ``facts`` table with one row per listing, plus one table for each of the ``DIMENSIONS``.

    Surrogate keys are 64-bit hashes of the dimension attributes, so they are stable across loads and facts need
    no key lookup join. A hash collision fails the integrity check before the release is published.
    """

    DIMENSIONS = {
        "vehicle": ("make", "model", "body_style"),
        "feature": ("fuel", "transmission", "color", "car_class"),
        "city": ("city",),
    }
    _KEYS = tuple(f"{name}_key" for name in DIMENSIONS)
    _MEMBERS = tuple(field for fields in DIMENSIONS.values() for field in fields)

    def load(self, listings: DataFrame) -> None:
        """Publish typed listings as a new release if they pass the referential integrity check."""
        # Hashing JSON distinguishes null from '' and preserves field boundaries.
        surrogate_keys = {
            f"{name}_key": F.xxhash64(F.to_json(F.struct(*fields)))
            for name, fields in self.DIMENSIONS.items()
        }
        keyed_listings = materialize(
            listings.select("link", *self._MEMBERS, *NUMERIC_COLUMNS).withColumns(
                surrogate_keys
            ),
            "star",
        )
        dimensions = {
            name: keyed_listings.select(f"{name}_key", *fields).distinct()
            for name, fields in self.DIMENSIONS.items()
        }
        with self.publishing() as release_path:
            write_tables(
                release_path,
                {
                    "facts": keyed_listings.select(
                        "link", *self._KEYS, *NUMERIC_COLUMNS
                    ),
                    **dimensions,
                },
            )
            self.check_keys(release_path)

    def check_keys(self, release_path: str) -> None:
        """Raise ``ReferentialIntegrityError`` unless each key in the written release has exactly one dimension row."""

        def read_keys(table: str, *key_cols: str) -> DataFrame:
            df = self.spark.read.schema(
                ", ".join(f"{key} bigint" for key in key_cols)
            ).parquet(f"{release_path}/{table}")
            return df.unpivot([], list(key_cols), "name", "key").withColumn(
                "is_member", F.lit(table != "facts")
            )

        dimension_keys = (read_keys(name, f"{name}_key") for name in self.DIMENSIONS)
        all_keys = reduce(
            DataFrame.union, dimension_keys, read_keys("facts", *self._KEYS)
        )
        member_counts = all_keys.groupBy("name", "key").agg(
            F.count_if("is_member").alias("n")
        )
        if violation := member_counts.filter(F.col("n") != 1).first():
            raise ReferentialIntegrityError(
                f"{violation.name} {violation.key} has {violation.n} dimension rows"
            )

    def joined(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        facts = self.read("facts")
        for name in self.DIMENSIONS:
            facts = salted_lookup_join(facts, self.read(name), [f"{name}_key"])
        return facts.select("link", *self._KEYS, *self._MEMBERS, *NUMERIC_COLUMNS)


class DashboardTotals:
    """Listing count and mean price per make and city, maintained incrementally from new feed rows.

    Each link's current and previous contributions are stored alongside the totals. The totals are updated from
    this change log, so the next refresh recovers from a failure between the two writes.
    """

    _CONTRIBUTION = "struct<make: string, city: string, price_num: bigint>"

    def __init__(self, spark: SparkSession, path: str) -> None:
        links_schema = f"link string, row_id bigint, added {self._CONTRIBUTION}, replaced {self._CONTRIBUTION}"
        totals_schema = "make string, city string, n_listings bigint, n_priced bigint, price_sum decimal(38,0)"
        self.links = KeyedTable(spark, f"{path}/links", links_schema, key=["link"])
        self.totals = SnapshotTable(spark, f"{path}/totals", totals_schema)

    def catch_up(self, feed: DataFrame, n_batches: int = DEFAULT_BATCHES) -> None:
        """Apply the feed rows added since the last committed batch."""
        self._advance_totals()
        for batch_id, rows in iter_id_batches(
            feed, "row_id", n_batches, after=self.links.last_batch()
        ):
            self.refresh(batch_id, rows)

    def refresh(self, batch_id: int, feed_rows: DataFrame) -> None:
        """Apply one batch idempotently."""
        latest_records = with_numeric_columns(
            first_per_key(feed_rows, ["link"], [F.desc("row_id")])
        )
        incoming = latest_records.select(
            "link", "row_id", F.struct("make", "city", "price_num").alias("added")
        )
        existing = (
            self.links.read(before=batch_id, keys_of=feed_rows)
            .drop("replaced")
            .toDF("link", "known_id", "replaced")
        )
        is_newer = F.col("known_id").isNull() | (F.col("row_id") > F.col("known_id"))
        self.links.upsert(
            batch_id, incoming.join(existing, "link", "left").filter(is_newer)
        )
        self._advance_totals()

    def read(self) -> DataFrame:
        """Return the totals as of the last completed refresh."""
        avg_price = F.try_divide(F.col("price_sum").cast("double"), F.col("n_priced"))
        return self.totals.read().withColumn("avg_price", avg_price).drop("price_sum")

    def _advance_totals(self) -> None:
        applied_batch_id = self.totals.last_batch()
        latest_batch_id = self.links.last_batch()
        if applied_batch_id == latest_batch_id:
            return
        sign = F.col("sign")
        price = F.col("entry.price_num")
        deltas = (
            self.links.changes_after(applied_batch_id)
            .select(
                F.stack(F.lit(2), F.lit(1), "added", F.lit(-1), "replaced").alias(
                    "sign", "entry"
                )
            )
            .filter(F.col("entry").isNotNull())
            .select(
                "entry.make",
                "entry.city",
                sign,
                F.when(price.isNotNull(), sign).otherwise(0),
                sign * F.zeroifnull(price),
            )
        )
        totals = (
            self.totals.read()
            .union(deltas)
            .groupBy("make", "city")
            .agg(
                F.sum("n_listings").alias("n_listings"),
                F.sum("n_priced").alias("n_priced"),
                exact_sum("price_sum").alias("price_sum"),
            )
        )
        self.totals.replace(totals.filter(F.col("n_listings") > 0), latest_batch_id)
