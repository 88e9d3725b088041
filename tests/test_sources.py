"""Tests for table readers, export readers and output stores. The malformed CSV samples are synthetic."""

import csv
import gzip
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.records import CSV_HEADERS, FIELDS, RECORD_SCHEMA
from forecourt.sources.exports import parse_export_rows, land_exports, scan_exports
from forecourt.sources.feed import CsvFeed
from forecourt.sources.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_dir,
    scratch_scope,
)
from forecourt.sources.stores import AppendTable, KeyedTable, Releases, SnapshotTable
from forecourt.sources.tables import MissingColumnsError, read_pages
from tests import brute_force as plain
from tests.helpers import assert_same_rows, make_df

EDGE_CASE_VALUES = [
    "a,b",
    '"',
    '""',
    "\\",
    'a\\"',
    " x ",
    "\t",
    "a\r\nb",
    "a\rb",
    "\n",
    "#1",
    "\ufeffx",
    "\x00",
    "\\N",
    "سيارة 🚗",
]


def inject_failure(df):
    """Return ``df`` with a filter that raises an error when evaluated."""
    return df.filter(F.assert_true(F.rand() < 0).isNull())


def test_read_pages_reports_missing_column_name(spark, tmp_path):
    spark.range(1).toDF("page_id").write.parquet(f"{tmp_path}/pages")
    with pytest.raises(MissingColumnsError, match="html"):
        read_pages(spark, f"{tmp_path}/pages")


def test_feed_values_round_trip_through_spark_and_stdlib_csv(spark, tmp_path):
    records = [(value,) * len(FIELDS) for value in EDGE_CASE_VALUES] + [
        tuple(CSV_HEADERS.values())
    ]
    rng = Random(10)
    records += [
        ["".join(rng.choices(EDGE_CASE_VALUES, k=rng.randrange(1, 5))) for _ in FIELDS]
        for _ in range(3000)
    ]
    records += [["".join(rng.choices(EDGE_CASE_VALUES, k=50_000)) for _ in FIELDS]]
    feed = CsvFeed(spark, tmp_path)
    feed.append(make_df(spark, RECORD_SCHEMA, records))
    assert_same_rows(feed.read(), records)

    written_rows = []
    csv.field_size_limit(1_000_000)
    for path in tmp_path.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == list(CSV_HEADERS.values())
        written_rows += rows
    assert_same_rows(written_rows, records)


def test_feed_append_is_atomic_and_preserves_existing_files(spark, tmp_path):
    feed = CsvFeed(spark, tmp_path)
    records_df = make_df(spark, RECORD_SCHEMA, [{"make": "", "link": "/1"}])
    assert feed.read().isEmpty()
    feed.append(records_df, batch=7)
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    with pytest.raises(PySparkException):
        feed.append(records_df.union(inject_failure(records_df.repartition(1))))
    feed.append(records_df, batch=7)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before

    feed.append(records_df)
    CsvFeed(spark, tmp_path, series="other").append(records_df, batch=7)
    assert_same_rows(feed.read(), [("", "", *[None] * 10, "/1")] * 3)


def test_land_exports_preserves_exact_bytes(spark, tmp_path):
    texts = {1: "\ufeffLink\r\né", -2: "", 3: None}
    land_exports(
        make_df(spark, "file_id bigint, csv_text string", texts.items()),
        f"{tmp_path}/an inbox",
    )
    landed_files = {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "an inbox").iterdir()
    }
    assert landed_files == {
        f"export_{file_id}.csv": text or "" for file_id, text in texts.items()
    }


def test_malformed_rows_have_rejection_reason(spark, tmp_path):
    (tmp_path / "cars.csv").write_text(
        'Make,Link\nA,/1\nA\nA,\nMake,Link\n\nA,"/2\nB,/3\n'
    )
    parsed_df = parse_export_rows(scan_exports(spark.read, str(tmp_path))).select(
        "file_id", "position", "reason", "raw_row"
    )
    expected = [
        (1, None, None),
        (2, "cell_count", "A"),
        (3, "no_link", "A,"),
        (5, "unclosed_quote", 'A,"/2\nB,/3\n'),
    ]
    assert_same_rows(parsed_df, [(None, *row) for row in expected])


def test_block_reads_of_large_files_match_whole_file_reads(spark, tmp_path):
    rng = Random(7)
    fragments = [
        "a,b\n",
        "a,b\r\n",
        '"x\ny",b\n',
        '"x\r\n\r\n""y""",b\r\n',
        '5" rim,b\n',
        "\n",
        "\r\n",
        '"',
        ",",
        "\r",
        "é",
    ]
    texts = [
        "\ufeff\nTitle,Link\r\n" + "".join(rng.choices(fragments, k=size))
        for size in (0, 1, 5, *[900] * 6)
    ]
    texts += [
        "Title,Link\n" + "a,b\n" * 20 + suffix
        for suffix in ("a,b", "a,b\r", "\r", 'a,"open' + "\nmore" * 500)
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"cars [{index}]_{index}.csv").write_bytes(text.encode())

    rows = parse_export_rows(
        scan_exports(spark.read, str(tmp_path), whole_file_bytes=25), max_row_bytes=4000
    ).collect()
    assert_same_rows(rows, parse_export_rows(scan_exports(spark.read, str(tmp_path))))
    actual = [
        (
            row.file_id,
            row.position,
            None if row.reason else tuple(row[field] for field in FIELDS),
        )
        for row in rows
    ]
    assert_same_rows(
        actual,
        [
            (index, *row)
            for index, text in enumerate(texts)
            for row in plain.parse_export_records(text)
        ],
    )


@pytest.mark.parametrize("max_row_bytes", [24, 40, 56])
def test_parsing_handles_arbitrary_block_boundaries(spark, tmp_path, max_row_bytes):
    rows = [
        '"a""\n",é\r\n',
        '5" rim,"""b"""\n',
        "\r\n",
        '"x"y"z,""\n',
        '\ufeffa,",\n"\n',
        "a\r,b\n",
    ]
    (tmp_path / "cars.csv").write_bytes(
        ("Title,Link\n" + "".join(Random(3).choices(rows, k=300))).encode()
    )
    block_parsed_df = parse_export_rows(
        scan_exports(spark.read, str(tmp_path), whole_file_bytes=0), max_row_bytes
    )
    assert_same_rows(
        block_parsed_df, parse_export_rows(scan_exports(spark.read, str(tmp_path)))
    )


def test_oversized_rows_are_quarantined_losslessly_in_bounded_chunks(spark, tmp_path):
    oversized_row = '"' + "é🚗,x\n" * 300 + '",/2\n'
    unclosed_quote_row = '"open,/4\n' + "ü,/5\n" * 300
    (tmp_path / "cars.csv").write_bytes(
        f"Title,Link\na,/1\n{oversized_row}b,/3\n{unclosed_quote_row}".encode()
    )
    parsed_df = parse_export_rows(
        scan_exports(spark.read, str(tmp_path), whole_file_bytes=0), max_row_bytes=200
    )
    chunks_by_row = plain.group_rows(
        parsed_df.orderBy("piece").collect(),
        lambda row: (row.position, row.reason, row.link),
    )
    assert {
        row_key: "".join(chunk.raw_row or "" for chunk in chunks)
        for row_key, chunks in chunks_by_row.items()
    } == {
        (1, None, "/1"): "",
        (2, "row_too_long", None): oversized_row,
        (3, None, "/3"): "",
        (4, "unclosed_quote", None): unclosed_quote_row,
    }
    assert parsed_df.filter("octet_length(raw_row) > 203").isEmpty()


def test_scan_exports_reads_uppercase_extensions_and_gzip_files(spark, tmp_path):
    (tmp_path / "voitures_1.CSV").write_text("Link\n/upper\n")
    (tmp_path / "véhicules 100%_2.csv.gz").write_bytes(gzip.compress(b"Link\n/packed"))
    (tmp_path / "notes.txt").write_text("Link\n/other\n")
    parsed_df = parse_export_rows(scan_exports(spark.read, str(tmp_path)))
    assert_same_rows(
        parsed_df.select("file_id", "link"), [(1, "/upper"), (2, "/packed")]
    )


def test_append_and_snapshot_writes_are_idempotent_per_batch(spark, tmp_path):
    append_table = AppendTable(spark, f"{tmp_path}/a", "id bigint")
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/s", "id bigint")
    for batch_id, value in ((2, 20), (10, 100), (10, 999)):
        append_table.append(batch_id, spark.range(value, value + 1))
        snapshot_table.replace(spark.range(value, value + 1), batch_id)
    with pytest.raises(PySparkException):
        snapshot_table.replace(inject_failure(spark.range(5)))
    assert_same_rows(append_table.read(), [(20,), (100,)])
    assert_same_rows(snapshot_table.read(), [(100,)])
    assert_same_rows(snapshot_table.read(before=10), [(20,)])
    assert_same_rows(append_table.read(before=2), [])


def test_keyed_table_compaction_preserves_read_results(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, "key string, value int", ["key"], compact_after=2
    )
    expected_state = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {"a": 3}, {None: 4}, {"b": None}]
    ):
        table.upsert(batch_id, make_df(spark, "key string, value int", changes.items()))
        assert_same_rows(table.read(before=batch_id), expected_state.items())
        expected_state |= changes
    assert_same_rows(table.read(), expected_state.items())
    assert_same_rows(
        table.read(keys_of=make_df(spark, "key string", [("a",), ("a",), ("z",)])),
        [("a", 3)],
    )
    compacted_paths = {
        path.relative_to(tmp_path).as_posix() for path in tmp_path.glob("level=[1-9]/*")
    }
    assert compacted_paths == {"level=1/batch=1", "level=1/batch=3", "level=2/batch=3"}
    with pytest.raises(ValueError, match="older"):
        table.upsert(-1, table.read())


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000_000])
def test_keyed_table_has_one_row_per_key_regardless_of_join_strategy(
    spark, tmp_path, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    table = KeyedTable(spark, tmp_path, "id bigint, version int", ["id"])
    for version in range(3):
        table.upsert(
            version,
            spark.range(90 - 30 * version).withColumn("version", F.lit(version)),
        )
    expected = [(key, 2 - key // 30) for key in range(90)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read(keys_of=spark.range(0, 200, 2)), expected[::2])
    assert table.changes_after(0).count() == 90


def test_failed_publish_preserves_previous_release(spark, tmp_path):
    releases = Releases(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        releases.latest()
    releases.publish({"first": spark.range(1)})
    with pytest.raises(PySparkException):
        releases.publish(
            {"first": spark.range(5), "second": inject_failure(spark.range(5))}
        )
    assert_same_rows(releases.read("first"), [(0,)])


def test_scratch_scope_deletes_only_its_own_directories(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    unscoped_dir = get_data_dir(materialize(spark.range(3), "kept"))
    with scratch_scope():
        scoped_dir = get_data_dir(materialize(spark.range(3), "dropped"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_iteration_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = IterationCheckpoint("counting")
    first_df = checkpoint.replace(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert_same_rows(
        checkpoint.replace(first_df.selectExpr("id + 1")), [(1,), (2,), (3,)]
    )
    assert not first_file.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(sparkContext=stub_context, conf={}), "anything")
