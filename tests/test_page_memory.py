"""Test that peak Python memory during page parsing does not grow with batch size. All pages are synthetic."""

import tracemalloc
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import functions as F

from forecourt.functions.pages import DETAIL_CLASSES, detail_texts, index_hrefs
from forecourt.site import DETAIL_LAYOUT, INDEX_LAYOUT
from forecourt.sources.tables import read_pages
from forecourt.streaming.monitors import CaptureWindowStream
from tests.awkward_tables import detail_html


def read_with_peak_memory(make_column, *columns):
    """Run a page-parsing UDF on one Arrow batch and return its output and peak Python memory in bytes."""
    with patch("pyspark.sql.functions.arrow_udf") as arrow_udf:
        make_column()
    udf_fn = arrow_udf.call_args.args[0]
    batch = tuple(map(pa.array, columns))
    assert len(next(udf_fn([tuple(column[:0] for column in batch)]))) == 0
    tracemalloc.start()
    try:
        return next(udf_fn([batch])), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def read_listing_pages(pages):
    classes = [getattr(DETAIL_LAYOUT, name) for name in DETAIL_CLASSES]
    texts, peak_bytes = read_with_peak_memory(
        lambda: detail_texts("html", "classes"), pages, [classes] * len(pages)
    )
    return texts.field("titles").to_pylist(), peak_bytes


def measure_max_batch_bytes(session):
    """Return the size in bytes of the largest Arrow batch sent to Python when processing 20 MB of pages."""

    @F.arrow_udf("bigint")
    def batch_bytes(html: pa.Array) -> pa.Array:
        return pa.repeat(html.nbytes, len(html))

    pages = session.range(2000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS html"
    )
    return pages.select(batch_bytes("html").alias("n")).agg(F.max("n")).first()[0]


def test_page_stream_limits_arrow_batch_size(spark, tmp_path):
    session = spark.newSession()
    CaptureWindowStream(
        session, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    ).stream()
    assert measure_max_batch_bytes(session) < 3_000_000


def test_listing_page_batch_uses_bounded_python_memory():
    titles, peak_bytes = read_listing_pages(
        [detail_html(f"Car {n}", "1", []) + "note " * 2000 for n in range(2000)]
    )
    assert titles == [[f"Car {n}"] for n in range(2000)]
    assert peak_bytes < 2_000_000


def test_index_page_batch_uses_bounded_python_memory():
    template = (
        f"<div class={INDEX_LAYOUT.listing_class}><span><a href=/car/{{}}>"
        + "note " * 2000
    )
    hrefs, peak_bytes = read_with_peak_memory(
        lambda: index_hrefs("html", INDEX_LAYOUT),
        [template.format(n) for n in range(2000)],
    )
    assert hrefs.field("listing_hrefs").to_pylist() == [
        [f"/car/{n}"] for n in range(2000)
    ]
    assert peak_bytes < 2_000_000


def test_cache_is_bounded_for_large_pages_with_distinct_templates():
    pages = [detail_html(f"Car {n}", "1", []) + "</i>" * (2000 + n) for n in range(400)]
    titles, peak_bytes = read_listing_pages(pages)
    assert titles == [[f"Car {n}"] for n in range(400)]
    assert peak_bytes < 3_000_000


def test_read_pages_limits_arrow_batch_size_unless_overridden(spark, tmp_path):
    session = spark.newSession()
    path = f"{tmp_path}/pages"
    session.sql("SELECT 1L AS page_id, '<p>' AS html").write.parquet(path)
    read_pages(session, path, "page_id bigint, html string")
    assert measure_max_batch_bytes(session) < 3_000_000
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 8_000_000)
    read_pages(session, path, "page_id bigint, html string")
    assert 7_000_000 < measure_max_batch_bytes(session) < 9_000_000
