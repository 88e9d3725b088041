"""Failure recovery and idempotency tests: interrupted or rerun jobs must not lose or duplicate data."""

import re
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecourt.operators.listings import to_listings
from forecourt.plans.dashboards import (
    ReferentialIntegrityError,
    DashboardTotals,
    StarSchema,
    feed_to_dashboard,
)
from forecourt.plans.feed_import import TruncatedExportError, import_exports
from forecourt.plans.feed_table import exports_to_feed_table, follow_export
from forecourt.plans.listing_tables import LatestListings, validate_records
from forecourt.plans.scrape import (
    crawl_to_feed,
    publish_pending_requests,
    scrape_new_listings,
    scrape_sites,
)
from forecourt.queries.inputs import SITE
from forecourt.sources.feed import CsvFeed
from forecourt.sources.folders import AtomicFolder
from forecourt.sources.stores import Releases
from forecourt.sources.tables import (
    PAGE_SCHEMA,
    MissingColumnsError,
    read_table,
    table_path,
)
from forecourt.streaming.monitors import CaptureWindowStream, LinkArrivalStream
from forecourt.streaming.prices import PriceDropStream
from forecourt.streaming.seen_sets import (
    ExpiringDedupStream,
    FirstCaptureStream,
    ListingStream,
    throttle_per_url,
)
from tests.awkward_tables import BASE_URL, detail_html, index_html, write_tables
from tests.helpers import assert_same_rows, make_feed_df, make_df


@contextmanager
def stopped_at_write(number):
    """Fail the enclosed job just before it commits its ``number``-th write, and assert that it raises."""
    original_adopt = AtomicFolder.adopt
    write_counter = count(1)

    def adopt_or_fail(folder, *args):
        if "_staging" not in folder.path and next(write_counter) == number:
            raise InterruptedError("stopped by the test")
        original_adopt(folder, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(AtomicFolder, "adopt", adopt_or_fail)
        yield


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def make_timestamp(number):
    return datetime(2024, 1, 1) + timedelta(days=number)


def make_page_row(page_id, run_id, path, fetched_at=None):
    return (
        page_id,
        run_id,
        BASE_URL + path,
        fetched_at,
        detail_html(f"page {page_id}", "1", []),
    )


@pytest.fixture
def folders(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("input", "output", "checkpoint")]


def write_and_process_batch(job, batch_df, subdir=""):
    batch_df.write.mode("append").parquet(f"{job.input_dir}/{subdir}")
    job.start().awaitTermination()


def test_crawl_resumes_with_runs_missing_from_feed(spark, tmp_path):
    tables = {
        "start_urls": [(f"{BASE_URL}/list",)],
        "index_pages": [
            (run_id, run_id, f"{BASE_URL}/list", None, index_html(["/a"], None))
            for run_id in (1, 2, 3)
        ],
        "detail_pages": [make_page_row(run_id, run_id, "/a") for run_id in (1, 2, 3)],
    }
    data_dir = write_tables(tmp_path, tables)
    args = (
        spark,
        *(table_path(data_dir, name) for name in tables),
        f"{tmp_path}/feed",
        SITE,
    )
    with stopped_at_write(2):
        crawl_to_feed(*args)
    assert_same_rows(crawl_to_feed(*args).select("run_id"), [(2,), (3,)])
    assert crawl_to_feed(*args).isEmpty()
    assert_same_rows(
        CsvFeed(spark, f"{tmp_path}/feed").read().select("title"),
        [("page 1",), ("page 2",), ("page 3",)],
    )


def test_scrape_recovers_from_failure_between_feed_and_seen_set_writes(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [
            make_page_row(5, 1, "/a"),
            make_page_row(6, 1, "/old"),
            make_page_row(1, 2, "/a"),
            make_page_row(2, 2, "/b"),
        ],
    )
    args = (
        pages_df,
        make_df(spark, "url string", [(f"{BASE_URL}/old",)]),
        f"{tmp_path}/feed",
        f"{tmp_path}/seen",
    )
    with stopped_at_write(2):
        scrape_new_listings(*args)
    scrape_new_listings(*args)
    assert scrape_new_listings(*args).isEmpty()
    assert_same_rows(
        CsvFeed(spark, f"{tmp_path}/feed").read().select("title"),
        [("page 5",), ("page 2",)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/seen"),
        [(f"{BASE_URL}/a", 1, 0), (f"{BASE_URL}/b", 2, 0)],
    )


def test_resumed_run_appends_only_missing_rows(spark, tmp_path):
    tables = {
        "start_urls": [(f"{BASE_URL}/list",)],
        "index_pages": [
            (1, 1, f"{BASE_URL}/list", None, index_html(["/a", "/b"], "/page/2"))
        ],
        "detail_pages": [make_page_row(1, 1, "/a"), make_page_row(2, 1, "/c")],
    }

    def crawl_and_scrape():
        paths = [table_path(write_tables(tmp_path, tables), name) for name in tables]
        pages_df = spark.read.parquet(paths[2])
        empty_seen_df = make_df(spark, "url string", [])
        crawled_df = crawl_to_feed(spark, *paths, f"{tmp_path}/out/crawled", SITE)
        scraped_df = scrape_new_listings(
            pages_df, empty_seen_df, f"{tmp_path}/out/scraped", f"{tmp_path}/out/seen"
        )
        return [
            sorted(int(row.title.split()[1]) for row in df.collect())
            for df in (crawled_df, scraped_df)
        ]

    assert crawl_and_scrape() == [[1], [1, 2]]
    tables["index_pages"] += [
        (2, 1, f"{BASE_URL}/page/2", None, index_html(["/c"], None))
    ]
    tables["detail_pages"] += [
        make_page_row(3, 1, "/b"),
        make_page_row(4, 1, "/a"),
        make_page_row(5, 1, "/a#again"),
    ]
    assert crawl_and_scrape() == [[2, 3], [3, 5]]
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert (
        crawl_and_scrape() == [[], []]
        and get_file_mtimes(tmp_path / "out") == mtimes_before
    )
    assert [
        CsvFeed(spark, f"{tmp_path}/out/{name}").read().count()
        for name in ("crawled", "scraped")
    ] == [3, 4]


def test_import_loads_appended_rows_and_skips_unchanged_files(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "empty.csv").touch()
    (input_dir / "header.csv").write_text("Link\n")
    for chunk in ("Make,Link\nA,/1\nA,/2", "\nB,/3\nB,/", "4\n"):
        with (input_dir / "cars.csv").open("a") as file:
            file.write(chunk)
        imported = import_exports(spark, str(input_dir), f"{tmp_path}/tables")
    assert_same_rows(
        imported.read().select("position", "link"), [(n, f"/{n}") for n in (1, 2, 3, 4)]
    )
    mtimes_before = get_file_mtimes(tmp_path / "tables")
    import_exports(spark, str(input_dir), f"{tmp_path}/tables")
    assert (
        get_file_mtimes(tmp_path / "tables") == mtimes_before
        and imported.read("quarantine").isEmpty()
    )


def test_follow_export_resumes_from_last_offset(spark, tmp_path):
    content = 'Title,Link\r\n"two\nlinés",/1\r\nbroken\r\nb,/2\r\nTitle,Link\r\nc,\r\n'.encode()
    export_path = tmp_path / "feed"
    args = (spark, f"{tmp_path}/feed", f"{tmp_path}/table")
    for size in (4, content.index("é".encode()) + 1, content.index(b"b,/2") + 5):
        export_path.write_bytes(content[:size])
        follow_export(*args)
    # Overwrite the consumed bytes with quotes, which would break parsing if the import reread them.
    export_path.write_bytes(content[content.index(b"b,/2") :].rjust(len(content), b'"'))
    with stopped_at_write(1):
        follow_export(*args)
    table = follow_export(*args)
    expected = [
        (0, 1, 1, "two\nlinés", "/1"),
        (1, 2, 1, "b", "/2"),
        (2, 3, 2, "c", None),
    ]
    assert_same_rows(
        table.read().select("pos", "row_id", "run_id", "title", "link"), expected
    )
    assert_same_rows(
        table.quarantine().select("reason", "raw_row"), [("cell_count", "broken")]
    )
    for size in (9, 0):
        export_path.write_bytes(content[:size])
        with pytest.raises(TruncatedExportError, match="shorter"):
            follow_export(*args)


def test_feed_table_ids_are_stable_across_incremental_imports(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for new_exports in (
        {10: "Link\n/c\n", 9: "Link\n/a\nLink\n,\n/b\n"},
        {5000: "Link\n/d\n"},
        {},
    ):
        for file_id, text in new_exports.items():
            (input_dir / f"export_{file_id}.csv").write_text(text)
        exports_to_feed_table(
            spark, str(input_dir), table_path(tmp_path, "listing_feed")
        )
    feed_df = read_table(spark, tmp_path, "listing_feed").select(
        "row_id", "run_id", "link"
    )
    assert_same_rows(feed_df, [(1, 1, "/a"), (2, 2, "/b"), (3, 3, "/c"), (4, 4, "/d")])


def test_import_loads_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    args = (spark, str(input_dir), f"{tmp_path}/tables")
    (input_dir / "export-1.csv").write_text("Link\n/a\n/b,surplus\n")
    with stopped_at_write(1):
        import_exports(*args)
    import_exports(*args)
    (input_dir / "export-2.csv").write_text("Link\n/a\n/c\n")
    import_exports(*args)
    imported = import_exports(*args)
    assert_same_rows(
        imported.read().select("file_id", "link"), [(1, "/a"), (2, "/a"), (2, "/c")]
    )
    assert_same_rows(
        imported.read("quarantine").drop("file"),
        [(1, 2, "cell_count", "/b,surplus", 0)],
    )
    assert_same_rows(imported.read("log").drop("file"), [(1, 1, 1, 1), (2, 2, 0, 1)])


def test_dashboard_is_replaced_only_by_successful_run(spark, tmp_path):
    feed = CsvFeed(spark, f"{tmp_path}/feed")
    panels = Releases(spark, f"{tmp_path}/panels")
    args = (spark, feed.folder.path, panels.folder.path)
    feed.append(make_feed_df(spark, [{"link": "/a", "make": "A"}]))
    feed_to_dashboard(*args)
    feed.append(make_feed_df(spark, [{"link": "/b", "make": "B"}]), batch=2)
    feed.append(make_feed_df(spark, [{"link": "/b", "make": "later"}]), batch=10)
    with stopped_at_write(1):
        feed_to_dashboard(*args)
    assert_same_rows(panels.read("Make").select("item"), [("A",)])
    feed_to_dashboard(*args)
    assert_same_rows(panels.read("Make").select("item"), [("A",), ("B",)])


def test_upsert_resumes_and_handles_out_of_order_and_replayed_rows(spark, tmp_path):
    feed_df = make_feed_df(
        spark,
        [
            {"link": "/a", "scraped_at": scraped_at}
            for scraped_at in (
                make_timestamp(2),
                make_timestamp(5),
                make_timestamp(1),
                make_timestamp(5),
                None,
                make_timestamp(3),
            )
        ],
    )
    table = LatestListings(spark, tmp_path)
    with stopped_at_write(2):
        table.catch_up(feed_df)
    assert_same_rows(
        table.read().select("row_id", "first_seen", "last_seen"),
        [(1, make_timestamp(2), make_timestamp(5))],
    )
    table.catch_up(feed_df, n_batches=2)
    table.merge(100, feed_df.filter("row_id IN (0, 3)"))
    assert_same_rows(
        table.read().select("row_id", "first_seen", "last_seen"),
        [(1, make_timestamp(1), make_timestamp(5))],
    )


def test_dashboard_totals_recover_from_failure_between_writes(spark, tmp_path):
    rows = [
        ("/a", "A", "10"),
        ("/b", "A", "20"),
        ("/a", "B", "30"),
        ("/b", "B", ""),
        ("/c", "B", "50"),
        ("/a", "B", "40"),
    ]
    feed_df = make_feed_df(
        spark,
        [{"link": link, "make": make, "price": price} for link, make, price in rows],
    )
    totals = DashboardTotals(spark, tmp_path)
    with stopped_at_write(4):
        totals.catch_up(feed_df)
    assert_same_rows(totals.read(), [("A", None, 2, 2, 15.0)])
    totals.catch_up(feed_df, n_batches=1)
    totals.refresh(100, feed_df)
    assert_same_rows(totals.read(), [("B", None, 3, 2, 45.0)])


def test_star_schema_preserves_keys_and_checks_referential_integrity(spark, tmp_path):
    listings_df = to_listings(
        make_feed_df(spark, [{"make": "A"}, {"model": "A"}, {"make": "A", "model": ""}])
    )
    star_schema = StarSchema(spark, tmp_path)
    star_schema.load(listings_df.filter("row_id = 1"))
    initial_rows = star_schema.joined().collect()
    star_schema.load(listings_df)
    assert set(initial_rows) < set(star_schema.joined().collect())
    assert star_schema.read("vehicle").count() == 3

    star_schema.read("city").withColumn("city", F.lit("twin")).write.mode(
        "append"
    ).parquet(f"{star_schema.latest()}/city")
    with pytest.raises(ReferentialIntegrityError, match="city_key"):
        star_schema.check_keys(star_schema.latest())


def test_validation_routes_each_record_to_clean_or_quarantine(spark, tmp_path):
    valid_record = {"title": "T", "price": "1", "make": "A", "model": "B"}
    feed_df = make_feed_df(
        spark, [valid_record, valid_record | {"title": " ", "km": "far"}]
    )
    tables = validate_records(feed_df, tmp_path)
    assert_same_rows(tables.read("clean").select("row_id"), [(0,)])
    assert_same_rows(
        tables.read("quarantine").select("row_id", "problems.problem"),
        [(1, ["missing", "not_a_number"])],
    )
    with pytest.raises(MissingColumnsError, match="color"):
        validate_records(feed_df.drop("color"), tmp_path)


def test_unmatched_pages_and_pending_requests_are_published(spark, small_dir, tmp_path):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [make_page_row(1, 1, "/a"), make_page_row(2, 1, ".elsewhere/a")],
    )
    assert (
        scrape_sites(
            pages_df,
            read_table(spark, small_dir, "site_profiles"),
            f"{tmp_path}/unmatched",
        ).count()
        == 1
    )
    assert_same_rows(
        Releases(spark, f"{tmp_path}/unmatched").read("pages").select("page_id"), [(2,)]
    )

    schema = "run_id bigint, url_key string, page_kind string, page_id bigint"
    publish_pending_requests(
        make_df(spark, schema, [(1, "/a", "detail", 7), (1, "/b", "index", None)]),
        f"{tmp_path}/next",
    )
    assert_same_rows(
        Releases(spark, f"{tmp_path}/next").read("pending"), [("/b", "index", 1)]
    )


@pytest.mark.parametrize("kind", [ListingStream, FirstCaptureStream])
def test_dedup_state_recovers_from_failures_before_and_after_write(
    spark, folders, kind
):
    job = kind(spark, *folders)
    with stopped_at_write(1):
        write_and_process_batch(
            job,
            make_df(
                spark,
                PAGE_SCHEMA,
                [
                    make_page_row(13, 1, "/a"),
                    make_page_row(12, 1, "/b"),
                    make_page_row(11, 1, "/a"),
                ],
            ),
        )

    def write_then_fail(batch_df, batch_id):
        kind.write(job, batch_df, batch_id)
        raise InterruptedError("stopped before Spark heard of the write")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="before Spark heard"
    ):
        patch.setattr(job, "write", write_then_fail)
        job.start().awaitTermination()
    write_and_process_batch(
        job,
        make_df(
            spark, PAGE_SCHEMA, [make_page_row(1, 1, "/b"), make_page_row(14, 1, "/c")]
        ),
    )

    column, to_expected_value = (
        ("title", "page {}".format) if kind is ListingStream else ("page_id", int)
    )
    assert_same_rows(
        job.output.read().select(column),
        [(to_expected_value(page_id),) for page_id in (11, 12, 14)],
    )


def test_stream_splits_backlog_into_batches_and_rejects_mismatched_checkpoint(
    spark, folders
):
    job = FirstCaptureStream(spark, *folders, max_files_per_batch=1, state_partitions=2)
    make_df(spark, PAGE_SCHEMA, [make_page_row(1, 1, "/a")]).write.parquet(
        job.input_dir
    )
    write_and_process_batch(
        job, make_df(spark, PAGE_SCHEMA, [make_page_row(2, 1, "/a")])
    )
    assert job.output.batches() == [0, 1]
    assert AtomicFolder(spark, f"{job.checkpoint_dir}/state/0").names() == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") != "2"
    assert_same_rows(job.output.read().select("page_id"), [(1,)])
    with pytest.raises(FileExistsError, match="another checkpoint"):
        replace(job, checkpoint_dir=f"{job.checkpoint_dir}-new").start()


def test_stream_fails_if_any_input_file_is_missing_a_column(spark, folders):
    job = ListingStream(spark, *folders)
    pages_df = make_df(spark, PAGE_SCHEMA, [make_page_row(1, 1, "/a")])
    pages_df.drop("html").write.parquet(f"{job.input_dir}/earlier")
    with pytest.raises(Exception, match="earlier/part.* lacks the columns html"):
        write_and_process_batch(job, pages_df, "later")
    assert job.output.read().isEmpty()


def test_clock_rollback_does_not_emit_duplicates(spark, folders):
    job = FirstCaptureStream(spark, *folders)
    with stopped_at_write(1):
        write_and_process_batch(
            job, make_df(spark, PAGE_SCHEMA, [make_page_row(1, 1, "/a")])
        )
    # Spark replays the uncommitted batch with the timestamp in its offset log, set here to the year 2100.
    offset_log = Path(job.checkpoint_dir, "offsets", "0")
    offset_log.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "4102444800000", offset_log.read_text())
    )
    offset_log.with_name(".0.crc").unlink(missing_ok=True)
    write_and_process_batch(
        job,
        make_df(
            spark, PAGE_SCHEMA, [make_page_row(2, 1, "/a"), make_page_row(3, 1, "/b")]
        ),
    )
    assert_same_rows(job.output.read().select("page_id"), [(1,), (3,)])


def test_price_alerts_recover_from_failure_between_state_and_output_writes(
    spark, folders
):
    prices = [
        (0, "100"),
        (1, "95"),
        (1, "10"),
        (0, "10"),
        (2, "0"),
        (3, "91"),
        (4, "50"),
    ]
    feed_df = make_feed_df(
        spark,
        [
            {"link": "/a", "scraped_at": make_timestamp(day), "price": price}
            for day, price in prices
        ],
    )
    job = PriceDropStream(spark, *folders)
    write_and_process_batch(job, feed_df.filter("row_id = 0"))
    with stopped_at_write(2):
        write_and_process_batch(job, feed_df.filter("row_id = 1"))
    write_and_process_batch(job, feed_df.filter("row_id > 1"))
    assert_same_rows(
        job.output.read().select("row_id", "old_price", "new_price"),
        [(1, 100, 95), (6, 91, 50)],
    )


def test_expiring_dedup_expires_state_and_recovers_from_failure(spark, folders):
    job = ExpiringDedupStream(spark, *folders)
    write_and_process_batch(
        job,
        make_df(
            spark,
            PAGE_SCHEMA,
            [
                make_page_row(1, 1, "/a", make_timestamp(0)),
                make_page_row(2, 1, "/old", make_timestamp(0)),
            ],
        ),
    )
    with stopped_at_write(2):
        write_and_process_batch(
            job,
            make_df(
                spark,
                PAGE_SCHEMA,
                [
                    make_page_row(3, 1, "/a", make_timestamp(9)),
                    make_page_row(4, 1, "/a", make_timestamp(10)),
                    make_page_row(5, 1, "/b", make_timestamp(25)),
                ],
            ),
        )
    write_and_process_batch(
        job,
        make_df(
            spark,
            PAGE_SCHEMA,
            [
                make_page_row(6, 1, "/a", make_timestamp(19)),
                make_page_row(7, 1, "/old", make_timestamp(1)),
            ],
        ),
    )
    assert_same_rows(job.output.read().select("page_id"), [(1,), (2,), (4,), (5,)])
    assert_same_rows(
        job.remembered(job.horizon()).select("url"),
        [(f"{BASE_URL}/a",), (f"{BASE_URL}/b",)],
    )


def test_throttle_per_url_handles_url_requiring_multiple_passes(spark):
    days = [0, 9, 3, 12, 5, 21, 22, 22, 50, 31, 33, 60]
    pages_df = make_df(
        spark,
        "page_id bigint, url string, fetched_at timestamp_ntz",
        [(page_id, "/a", make_timestamp(day)) for page_id, day in enumerate(days)],
    )
    assert_same_rows(
        throttle_per_url(pages_df, timedelta(days=10), pages_per_pass=4).select(
            "page_id"
        ),
        zip((0, 3, 6, 8, 11)),
    )


def test_capture_windows_do_not_double_count_after_restart(spark, folders):
    job = CaptureWindowStream(spark, *folders)
    write_and_process_batch(
        job, make_df(spark, PAGE_SCHEMA, [make_page_row(1, 1, "/a", make_timestamp(0))])
    )
    with stopped_at_write(1):
        write_and_process_batch(
            job,
            make_df(
                spark,
                PAGE_SCHEMA,
                [
                    make_page_row(2, 1, "/a", make_timestamp(0)),
                    (3, 1, "/b", make_timestamp(0), None),
                ],
            ),
        )
    job.start().awaitTermination()
    assert_same_rows(job.output.read(), [(1, make_timestamp(0), 3, 2, 1, True)])


def test_late_index_page_backdates_link_discovery_time(spark, folders):
    def make_index_page_df(minute):
        return make_df(
            spark,
            PAGE_SCHEMA,
            [(minute, 1, "/list", timestamp_at(minute), index_html(["/a"], None))],
        )

    def timestamp_at(minute):
        return make_timestamp(0) + timedelta(minutes=minute)

    job = LinkArrivalStream(spark, *folders, SITE)
    make_df(
        spark,
        PAGE_SCHEMA,
        [
            make_page_row(1, 1, "/a", timestamp_at(100)),
            make_page_row(2, 1, "/a", timestamp_at(200)),
        ],
    ).write.parquet(f"{job.input_dir}/detail")
    for discovery_minute, captured_at in (
        (140, timestamp_at(200)),
        (90, timestamp_at(100)),
        (39, None),
    ):
        write_and_process_batch(job, make_index_page_df(discovery_minute), "index")
        assert_same_rows(
            job.output.read(),
            [(1, f"{BASE_URL}/a", timestamp_at(discovery_minute), captured_at)],
        )
