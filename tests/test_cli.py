"""The command line, from arguments to written files."""

import json

import pytest
from pyspark.sql import functions as F

from forecourt.cli import main
from forecourt.queries import catalogue
from forecourt.sources.feed import CsvFeed
from forecourt.sources.stores import Releases
from forecourt.sources.tables import read_table, table_path
from tests import brute_force as plain
from tests.awkward_tables import BASE_URL, detail_html, write_tables
from tests.helpers import assert_same_rows


@pytest.fixture
def site_file(tmp_path):
    path = tmp_path / "site.json"
    detail = {"labels": {"make": "Make"}}
    path.write_text(
        json.dumps(
            {
                "base_url": "https://motors.example",
                "allowed_domains": ["motors.example"],
                "detail": detail,
            }
        )
    )
    return path


def run(*words, **options):
    main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_crawl_then_dashboard_and_import(spark, small_dir, tmp_path, site_file, capsys):
    inputs = {
        name: table_path(small_dir, name)
        for name in ("start_urls", "index_pages", "detail_pages")
    }
    run("crawl", "--clean", feed=tmp_path / "feed", site=site_file, **inputs)
    records = CsvFeed(spark, tmp_path / "feed").read().collect()
    assert capsys.readouterr().out == f"appended {len(records)} records\n"
    assert any(record.make for record in records) and not any(
        record.model for record in records
    )

    n_links = len({record.link for record in records})
    run("dashboard", feed=tmp_path / "feed", output=tmp_path / "panels")
    assert (
        Releases(spark, tmp_path / "panels").read("All").first().n_listings == n_links
    )
    run("import", exports=tmp_path / "feed", output=tmp_path / "imported")
    assert Releases(spark, tmp_path / "imported").read("records").count() == len(
        records
    )


def test_from_crawl_to_feed_table_to_reports(spark, small_dir, tmp_path, site_file):
    inputs = {
        name: table_path(small_dir, name)
        for name in ("start_urls", "index_pages", "detail_pages")
    }
    run("crawl", feed=tmp_path / "feed", site=site_file, **inputs)
    run(
        "feed-table",
        exports=tmp_path / "feed",
        output=table_path(tmp_path, "listing_feed"),
    )
    run(
        "build",
        "star-schema",
        feed_table=table_path(tmp_path, "listing_feed"),
        output=tmp_path / "star",
    )
    run("query", "price_by_make", data=tmp_path, output=tmp_path / "prices")

    crawled = plain.get_crawled_records(small_dir)
    feed = read_table(spark, tmp_path, "listing_feed")
    assert_same_rows(
        feed.select("run_id", "link"), [(row[0], row[-1]) for row in crawled]
    )
    listings = plain.get_first_per_group(crawled, lambda row: row[-1]).values()
    assert Releases(spark, tmp_path / "star").read("facts").count() == len(listings)
    makes = plain.group_rows(listings, lambda row: row[3] or None)
    expected = [
        (make, *plain.compute_price_stats([plain.parse_number(row[2]) for row in rows]))
        for make, rows in makes.items()
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/prices"), expected)


def shout(records):
    return records.withColumn("title", F.upper("title"))


@pytest.mark.parametrize("way", ["crawl", "scrape", "scrape with a seen set", "stream"])
def test_every_way_to_the_feed_honours_xpath_selectors_and_stages(spark, tmp_path, way):
    xpaths = {
        "index": {"xpaths": {"listing_hrefs": "//nav/a/@href"}},
        "detail": {"xpaths": {"titles": "//h2/text()"}},
    }
    (tmp_path / "site.json").write_text(
        json.dumps(
            {"base_url": BASE_URL, "allowed_domains": ["motors.example"], **xpaths}
        )
    )
    tables = {
        "start_urls": [(BASE_URL,)],
        "index_pages": [(1, 1, BASE_URL, None, "<nav><a href='/car'>")],
        "detail_pages": [
            (
                1,
                1,
                f"{BASE_URL}/car",
                None,
                "<h2>Car</h2>" + detail_html("Old", "5", []),
            )
        ],
    }
    paths = {name: table_path(write_tables(tmp_path, tables), name) for name in tables}
    options = {"site": tmp_path / "site.json", "stage": "1=tests.test_cli:shout"}
    feed = tmp_path / "feed"
    if way == "crawl":
        run("crawl", feed=feed, **paths, **options)
    elif way == "stream":
        spark.read.parquet(paths["detail_pages"]).write.parquet(f"{tmp_path}/input")
        run(
            "stream",
            "listings",
            input=tmp_path / "input",
            output=feed,
            checkpoint=tmp_path / "checkpoint",
            **options,
        )
    else:
        seen = {"seen": tmp_path / "seen"} if "seen" in way else {}
        run("scrape", detail_pages=paths["detail_pages"], feed=feed, **seen, **options)
    assert_same_rows(
        CsvFeed(spark, feed).read().select("title", "price"), [("CAR", "5")]
    )


@pytest.mark.parametrize("xpaths", [{"titles": "//h2["}, {"headline": "//h2"}])
def test_a_wrong_selector_in_a_site_file_is_named(
    spark, small_dir, tmp_path, site_file, xpaths
):
    site_file.write_text(
        json.dumps(json.loads(site_file.read_text()) | {"detail": {"xpaths": xpaths}})
    )
    with pytest.raises(SystemExit, match=next(iter(xpaths))):
        run(
            "scrape",
            detail_pages=table_path(small_dir, "detail_pages"),
            feed=tmp_path / "feed",
            site=site_file,
        )


def test_scrape_from_an_empty_seen_set(spark, small_dir, tmp_path):
    run(
        "scrape",
        detail_pages=table_path(small_dir, "detail_pages"),
        feed=tmp_path / "feed",
        seen=tmp_path / "seen",
    )
    n_urls = (
        read_table(spark, small_dir, "detail_pages").select("url").distinct().count()
    )
    assert CsvFeed(spark, tmp_path / "feed").read().count() == n_urls


def test_build_a_model_and_score_with_it(spark, small_dir, tmp_path):
    feed_table = table_path(small_dir, "listing_feed")
    run("build", "body-style-model", feed_table=feed_table, output=tmp_path / "model")
    run(
        "score",
        feed_table=feed_table,
        model=tmp_path / "model",
        output=tmp_path / "scored",
    )
    assert spark.read.parquet(f"{tmp_path}/scored").first().predicted_style


def test_stream(spark, small_dir, tmp_path, site_file):
    folders = {name: tmp_path / name for name in ("input", "output", "checkpoint")}
    read_table(spark, small_dir, "link_requests").write.parquet(f"{tmp_path}/input")
    with pytest.raises(SystemExit, match="--site"):
        run("stream", "request-queue", **folders)
    run("stream", "request-queue", site=site_file, **folders)
    assert not spark.read.parquet(f"{tmp_path}/output").isEmpty()


def test_queries_are_listed_and_run(spark, small_dir, tmp_path, capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalogue()
    )
    run("query", "profile_listings", data=small_dir, output=tmp_path / "profile")
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 13


def test_mistakes_end_with_one_line(spark, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("import", exports=tmp_path / "nowhere", output=tmp_path / "imported")
    read_table(spark, small_dir, "seen_urls").write.parquet(f"{tmp_path}/input")
    with pytest.raises(SystemExit, match="lacks the columns.*page_id"):
        run(
            "stream",
            "first-captures",
            **{name: tmp_path / name for name in ("input", "output", "checkpoint")},
        )
