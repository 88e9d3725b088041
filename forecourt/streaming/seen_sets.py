"""Streaming jobs that deduplicate records across micro-batches."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.urls import url_key
from forecourt.operators.cleaning import Stage
from forecourt.operators.dedup import first_per_key, top_k_per_key
from forecourt.operators.extract import extract_listings
from forecourt.operators.joins import salted_lookup_join
from forecourt.operators.links import filter_allowed_domains
from forecourt.operators.runs import run_ids
from forecourt.site import DETAIL_LAYOUT, DetailLayout, Site
from forecourt.sources.constants import empty_dataframe
from forecourt.sources.feed import CsvFeed
from forecourt.sources.scratch import materialize
from forecourt.sources.stores import AppendTable, PartitionedTable, SnapshotTable
from forecourt.sources.tables import CAPTURE_SCHEMA, PAGE_SCHEMA
from forecourt.streaming.job import StreamJob, deduplicate_stream

_TIMED_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


@dataclass
class ListingStream(StreamJob):
    """Appends records from incoming listing pages to the CSV feed in ``output_dir``, deduplicated by run and URL.

    ``stages`` is applied before writing. The deduplication state stores only links and is kept in the checkpoint
    directory, partitioned by run, so a batch reads only the partitions for its own runs.
    """

    layout: DetailLayout = DETAIL_LAYOUT
    stages: Stage | None = None

    @property
    def output(self) -> CsvFeed:
        return CsvFeed(self.spark, self.output_dir, series="stream")

    @property
    def seen(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.checkpoint_dir}/seen",
            "run_id bigint, link string",
            "run_id",
        )

    def stream(self) -> DataFrame:
        return extract_listings(
            self.arrivals(PAGE_SCHEMA), self.layout, keep=["run_id", "page_id"]
        )

    def write(self, batch_df: DataFrame, batch: int) -> None:
        deduped_df = materialize(
            first_per_key(batch_df, ["run_id", "link"], ["page_id"]), "first-records"
        )
        new_df = deduped_df.join(
            self.seen.read(run_ids(deduped_df), before=batch),
            ["run_id", "link"],
            "left_anti",
        )
        self.seen.append(batch, new_df)
        self.output.append(self.stages(new_df) if self.stages else new_df, batch)


class FirstCaptureStream(StreamJob):
    """Emits the first capture of each URL across all runs. The deduplication state never expires."""

    output_mode = "update"

    @property
    def output(self) -> AppendTable:
        return AppendTable(self.spark, self.output_dir, CAPTURE_SCHEMA)

    def stream(self) -> DataFrame:
        return deduplicate_stream(self.arrivals(CAPTURE_SCHEMA), ["url"], "page_id")

    def write(self, batch_df: DataFrame, batch: int) -> None:
        self.output.append(batch, batch_df)


@dataclass
class RequestQueueStream(StreamJob):
    """Queues the first request per run and URL key, restricted to the allowed domains."""

    site: Site
    output_mode = "update"

    @property
    def output(self) -> AppendTable:
        schema = "run_id bigint, url_key string, request_id bigint, url string, page_kind string"
        return AppendTable(self.spark, self.output_dir, schema)

    def stream(self) -> DataFrame:
        requests = self.arrivals(
            "request_id bigint, run_id bigint, url string, page_kind string"
        )
        allowed_df = filter_allowed_domains(requests, self.site.allowed_domains).drop(
            "url_host"
        )
        return deduplicate_stream(
            allowed_df.withColumn("url_key", url_key("url")),
            ["url_key", "run_id"],
            "request_id",
        )

    def write(self, batch_df: DataFrame, batch: int) -> None:
        self.output.append(batch, batch_df)


@dataclass
class ExpiringDedupStream(StreamJob):
    """Deduplicates URLs with a TTL: a URL is emitted again once ``wait`` has elapsed since its last emitted capture.

    Captures older than the watermark (the latest ``fetched_at`` of earlier batches minus ``max_delay``) are dropped.
    A batch stores only the URLs it emits, partitioned by expiry day. Partitions before the watermark are skipped.
    """

    wait: timedelta = timedelta(hours=240)
    max_delay: timedelta = timedelta(hours=240)

    @property
    def output(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_dir}/emitted", _TIMED_SCHEMA)

    @property
    def waits(self) -> PartitionedTable:
        schema = "url string, due_at timestamp_ntz, day int"
        return PartitionedTable(self.spark, f"{self.output_dir}/waits", schema, "day")

    @property
    def newest(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.output_dir}/newest", "fetched_at timestamp_ntz"
        )

    def horizon(self, before: int | None = None) -> datetime | None:
        """Return the watermark (the earliest ``fetched_at`` still accepted), or None if there are no captures yet."""
        max_fetched_at = self.newest.read(before).agg(F.max("fetched_at")).first()[0]
        return max_fetched_at and max_fetched_at - self.max_delay

    def remembered(
        self, watermark: datetime | None, before: int | None = None
    ) -> DataFrame:
        """Return the ``url`` and ``due_at`` of state entries that expire on or after the watermark's date."""
        last_expired_day = (
            (watermark - datetime(1970, 1, 1)).days - 1 if watermark else None
        )
        return self.waits.read(self.waits.values(after=last_expired_day), before).drop(
            "day"
        )

    def stream(self) -> DataFrame:
        return self.arrivals(_TIMED_SCHEMA).filter(F.col("fetched_at").isNotNull())

    def write(self, batch_df: DataFrame, batch: int) -> None:
        fetched_at = F.col("fetched_at")
        watermark = self.horizon(before=batch)
        is_on_time = (
            fetched_at >= F.lit(str(watermark)).cast("timestamp_ntz")
            if watermark
            else F.lit(True)
        )
        batch_df = materialize(batch_df.filter(is_on_time), "recent-captures")
        state = self.remembered(watermark, before=batch).join(
            batch_df.select("url").distinct(), "url", "left_semi"
        )
        expiries = state.groupBy("url").agg(F.max("due_at").alias("due_at"))
        eligible = salted_lookup_join(batch_df, expiries, ["url"], "left").filter(
            ~(fetched_at < F.col("due_at")).eqNullSafe(True)
        )
        emitted = throttle_per_url(eligible.drop("due_at"), self.wait)

        due_at = fetched_at + self.wait
        self.waits.append(
            batch,
            emitted.withColumns(
                {"due_at": due_at, "day": F.unix_date(due_at.cast("date"))}
            ),
        )
        fetch_times = self.newest.read(before=batch).union(batch_df.select(fetched_at))
        self.newest.replace(
            fetch_times.agg(F.max(fetched_at).alias("fetched_at")), batch
        )
        self.output.append(batch, emitted)


def throttle_per_url(
    pages: DataFrame, min_interval: timedelta, pages_per_pass: int = 500
) -> DataFrame:
    """Keep each URL's first page by ``page_id``, then each one fetched at least ``min_interval`` after the last kept.

    The rule is sequential, so each pass scans at most ``pages_per_pass`` pages per URL. If a URL has more, those
    fetched before its next eligible time are filtered out in bulk and the next pass processes the rest.
    """
    if min_interval <= timedelta(0):
        raise ValueError(f"the wait must be positive, not {min_interval}")

    def append_if_due(acc: Column, page: Column) -> Column:
        is_due = (
            page["fetched_at"] >= F.element_at(acc, -1)["fetched_at"] + min_interval
        )
        return F.when(is_due, F.concat(acc, F.array(page))).otherwise(acc)

    result = empty_dataframe(pages.sparkSession, _TIMED_SCHEMA)
    while True:
        first_pages = top_k_per_key(
            pages, ["url"], ["page_id"], pages_per_pass, "place"
        )
        queues = first_pages.groupBy("url").agg(
            F.sort_array(F.collect_list(F.struct("page_id", "fetched_at"))).alias(
                "queue"
            )
        )
        retained = F.aggregate("queue", F.slice("queue", 1, 1), append_if_due)
        throttled = materialize(
            queues.select(
                "url", retained.alias("kept"), F.size("queue").alias("n_pages")
            ),
            "spaced-pages",
        )
        result = result.unionByName(throttled.select("url", F.inline("kept")))
        pending_urls = throttled.filter(F.col("n_pages") == pages_per_pass)
        if pending_urls.isEmpty():
            return result
        expiries = pending_urls.select(
            "url",
            (F.element_at("kept", -1)["fetched_at"] + min_interval).alias("due_at"),
        )
        remaining = (
            salted_lookup_join(pages, expiries, ["url"])
            .filter(F.col("fetched_at") >= F.col("due_at"))
            .drop("due_at")
        )
        pages = materialize(remaining, "waiting-pages")
