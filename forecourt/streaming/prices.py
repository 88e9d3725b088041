"""Streaming jobs that monitor prices in the listing feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import to_number
from forecourt.operators.dedup import first_per_key
from forecourt.operators.quantiles import exact_sum
from forecourt.operators.running import with_running_max
from forecourt.sources.scratch import materialize
from forecourt.sources.stores import AppendTable, KeyedTable
from forecourt.streaming.job import StreamJob

# Each link's rows are sorted in blocks of at most 2^20 consecutive row IDs.
_BLOCK_BITS = 20


@dataclass
class PriceDropStream(StreamJob):
    """Emits an alert when a link's price drops by at least ``percent``.

    A row is accepted only if its price is positive and it was scraped later than all preceding rows for the link.
    """

    percent: int = 5

    @property
    def output(self) -> AppendTable:
        schema = "row_id bigint, link string, scraped_at timestamp_ntz, old_price bigint, new_price bigint"
        return AppendTable(self.spark, f"{self.output_dir}/alerts", schema)

    @property
    def last_prices(self) -> KeyedTable:
        schema = "link string, scraped_at timestamp_ntz, new_price bigint"
        return KeyedTable(
            self.spark, f"{self.output_dir}/last_prices", schema, key=["link"]
        )

    def stream(self) -> DataFrame:
        feed = self.arrivals(
            "row_id bigint, link string, scraped_at timestamp_ntz, price string"
        )
        prices = feed.withColumn("new_price", to_number("price")).drop("price")
        return prices.filter((F.col("new_price") > 0) & F.col("scraped_at").isNotNull())

    def write(self, batch_df: DataFrame, batch: int) -> None:
        # Stored prices have a null row_id, so they sort before the rows of the current batch.
        stored_prices = self.last_prices.read(before=batch, keys_of=batch_df)
        history = materialize(
            batch_df.unionByName(stored_prices, allowMissingColumns=True), "price-rows"
        )
        self.last_prices.upsert(
            batch, first_per_key(history, ["link"], [F.desc("scraped_at"), "row_id"])
        )

        # The last accepted row is the one with the latest scraped_at so far; ties go to the earliest row.
        recency = F.struct(
            "scraped_at", F.col("row_id").isNull(), F.bitwise_not("row_id"), "new_price"
        )
        with_last = with_running_max(
            history,
            ["link"],
            "row_id",
            F.shiftright("row_id", _BLOCK_BITS),
            recency,
            "last",
        )
        old_price = F.col("last.new_price")
        new_price = F.col("new_price")
        has_dropped = new_price.cast("decimal(19,0)") * 100 <= old_price.cast(
            "decimal(19,0)"
        ) * (100 - self.percent)
        alerts = with_last.filter(
            (F.col("scraped_at") > F.col("last.scraped_at")) & has_dropped
        )
        self.output.append(batch, alerts.withColumn("old_price", old_price))


@dataclass
class PriceTrendStream(StreamJob):
    """Maintains price statistics per make over sliding windows of ``weeks`` weeks that start every Monday.

    There is no watermark: late rows are never dropped, and the state holds one row per window and make.
    """

    weeks: int = 4
    output_mode = "update"

    @property
    def output(self) -> KeyedTable:
        schema = (
            "window_start date, make string, n_records bigint, n_priced bigint, "
            "min_price bigint, max_price bigint, avg_price double"
        )
        return KeyedTable(
            self.spark, self.output_dir, schema, key=["window_start", "make"]
        )

    def stream(self) -> DataFrame:
        prices = self.arrivals(
            "scraped_at timestamp_ntz, make string, price string"
        ).withColumn("price", to_number("price"))
        # Windows align to the Unix epoch (a Thursday), so offset them by four days to start on Monday.
        window = F.window(
            "scraped_at", f"{7 * self.weeks} days", "7 days", startTime="4 days"
        )
        price_stats = prices.groupBy(window, "make").agg(
            F.count("*").alias("n_records"),
            F.count("price").alias("n_priced"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.try_divide(exact_sum("price").cast("double"), F.count("price")).alias(
                "avg_price"
            ),
        )
        return price_stats.withColumn(
            "window_start", F.col("window.start").cast("date")
        )

    def write(self, batch_df: DataFrame, batch: int) -> None:
        self.output.upsert(batch, batch_df)
