"""Streaming jobs that monitor a running crawl."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.urls import url_key
from forecourt.operators.crawl import REQUEST_KEY
from forecourt.operators.extract import page_title, with_page_texts
from forecourt.operators.joins import salted_lookup_join
from forecourt.operators.links import listing_links, with_hrefs
from forecourt.operators.runs import run_ids
from forecourt.site import DETAIL_LAYOUT, DetailLayout, Site
from forecourt.sources.scratch import materialize
from forecourt.sources.stores import KeyedTable, PartitionedTable
from forecourt.sources.tables import CAPTURE_SCHEMA, PAGE_SCHEMA
from forecourt.streaming.job import StreamJob

_HOUR_KEY = ["run_id", "hour_start"]


@dataclass
class CaptureWindowStream(StreamJob):
    """Counts pages, distinct URLs and untitled pages per run and hourly window. Late data is never dropped."""

    layout: DetailLayout = DETAIL_LAYOUT
    alarm_percent: int = 10
    output_mode = "update"

    @property
    def output(self) -> KeyedTable:
        schema = (
            "run_id bigint, hour_start timestamp_ntz, "
            "n_pages bigint, n_urls bigint, n_untitled bigint, is_alarm boolean"
        )
        return KeyedTable(self.spark, self.output_dir, schema, key=_HOUR_KEY)

    def stream(self) -> DataFrame:
        """Compute hourly totals (keyed by a null URL) and flag newly seen URLs in a single aggregation."""
        fetched_at = F.col("fetched_at")
        hour_start = fetched_at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
            hours=F.hour(fetched_at)
        )
        pages = with_page_texts(
            self.arrivals(PAGE_SCHEMA).filter(fetched_at.isNotNull()), self.layout
        ).select(
            "run_id",
            hour_start.alias("hour_start"),
            (page_title() == "").alias("is_untitled"),
            F.current_timestamp().alias("batch_time"),
            F.explode(F.array("url", F.lit(None))).alias("url"),
        )
        counts = pages.groupBy(*_HOUR_KEY, "url").agg(
            F.count("*").alias("n_pages"),
            F.count_if("is_untitled").alias("n_untitled"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        is_total = F.col("url").isNull()
        return counts.select(
            *_HOUR_KEY,
            F.when(is_total, F.col("n_pages")).alias("n_pages"),
            (~is_total & F.col("is_new")).cast("bigint").alias("n_urls"),
            F.when(is_total, F.col("n_untitled")).alias("n_untitled"),
        )

    def write(self, batch_df: DataFrame, batch: int) -> None:
        def merge_counts(df: DataFrame) -> DataFrame:
            return df.groupBy(*_HOUR_KEY).agg(
                F.max("n_pages").alias("n_pages"),
                F.sum("n_urls").alias("n_urls"),
                F.max("n_untitled").alias("n_untitled"),
            )

        updates = materialize(merge_counts(batch_df), "capture-hours")
        totals = merge_counts(
            updates.unionByName(
                self.output.read(before=batch, keys_of=updates).drop("is_alarm")
            )
        )
        is_alarm = F.col("n_untitled") * 100 > F.col("n_pages") * self.alarm_percent
        self.output.upsert(batch, totals.withColumn("is_alarm", is_alarm))


@dataclass
class LinkArrivalStream(StreamJob):
    """Tracks when each run first discovered a listing link and, if within ``deadline``, when it captured the page.

    Pages arrive in the ``index`` and ``detail`` subdirectories, and either source may lag. A late index page can
    make a link's discovery time earlier, so all captures are retained and the links in each batch are recomputed.
    """

    site: Site
    deadline: timedelta = timedelta(hours=1)

    @property
    def output(self) -> KeyedTable:
        schema = "run_id bigint, url_key string, found_at timestamp_ntz, captured_at timestamp_ntz"
        return KeyedTable(
            self.spark, f"{self.output_dir}/links", schema, key=REQUEST_KEY
        )

    @property
    def captures(self) -> PartitionedTable:
        schema = "run_id bigint, url_key string, captured_at timestamp_ntz"
        return PartitionedTable(
            self.spark, f"{self.output_dir}/captures", schema, "run_id"
        )

    def stream(self) -> DataFrame:
        fetched_at = F.col("fetched_at")
        index_pages = self.arrivals(PAGE_SCHEMA, "index").filter(fetched_at.isNotNull())
        detail_pages = self.arrivals(CAPTURE_SCHEMA, "detail").filter(
            fetched_at.isNotNull()
        )
        links = listing_links(
            with_hrefs(index_pages, self.site.index), self.site.base_url
        )
        discoveries = links.select(
            "run_id", url_key("dst").alias("url_key"), fetched_at.alias("found_at")
        )
        captures = detail_pages.select(
            "run_id", url_key("url").alias("url_key"), fetched_at.alias("captured_at")
        )
        return discoveries.unionByName(captures, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, batch: int) -> None:
        found_at = F.col("found_at")
        captured_at = F.col("captured_at")
        events = materialize(batch_df, "link-events")
        self.captures.append(batch, events.filter(captured_at.isNotNull()))

        runs = run_ids(events)
        existing_links = self.output.read(before=batch, keys_of=events).filter(
            F.col("run_id").isin(runs)
        )
        links = (
            events.filter(found_at.isNotNull())
            .unionByName(existing_links)
            .groupBy(*REQUEST_KEY)
        )
        links = links.agg(F.min(found_at).alias("found_at"))
        is_within_deadline = captured_at.between(found_at, found_at + self.deadline)
        matched_captures = salted_lookup_join(
            self.captures.read(runs), links, REQUEST_KEY
        ).filter(is_within_deadline)
        grouped_links = links.unionByName(
            matched_captures, allowMissingColumns=True
        ).groupBy(*REQUEST_KEY, found_at)
        self.output.upsert(
            batch, grouped_links.agg(F.min(captured_at).alias("captured_at"))
        )
