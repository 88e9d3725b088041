"""Schemas and readers for the Parquet tables produced by a crawl."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.functions.pages import DETAIL_CLASSES, limit_page_batches
from forecourt.records import LABELLED_FIELDS, RECORD_SCHEMA

PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, url string, fetched_at timestamp_ntz, html string"
)
CAPTURE_SCHEMA = "url string, page_id bigint, run_id bigint, fetched_at timestamp_ntz"
FEED_SCHEMA = f"row_id bigint, run_id bigint, scraped_at timestamp_ntz, {RECORD_SCHEMA}"
REQUEST_SCHEMA = "request_id bigint, run_id bigint, url string, referer string, page_kind string, queued_at timestamp_ntz"
URL_SCHEMA = "url string"

SCHEMAS = {
    "listing_feed": FEED_SCHEMA,
    "detail_pages": PAGE_SCHEMA,
    "index_pages": PAGE_SCHEMA,
    "pages": "page_id bigint, url string, html string",
    "start_urls": URL_SCHEMA,
    "link_requests": REQUEST_SCHEMA,
    "seen_urls": "url string, seen_at timestamp_ntz",
    "feed_files": "file_id bigint, file_name string, csv_text string",
    "raw_records": "record_id bigint, title string, price string, "
    + ", ".join(f"{field} array<string>" for field in (*LABELLED_FIELDS, "link")),
    "crawl_runs": "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, finish_reason string",
    "site_profiles": ", ".join(
        f"{name} string"
        for name in (
            "site_host",
            *DETAIL_CLASSES,
            *(f"{field}_label" for field in LABELLED_FIELDS),
        )
    ),
    "dashboard_filters": (
        "filter_id bigint, makes array<string>, cities array<string>, fuels array<string>, "
        "body_styles array<string>, price_min bigint, price_max bigint, year_min int, year_max int, km_max bigint"
    ),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing."""
    actual_cols = {column.lower() for column in df.columns}
    if missing_cols := [
        name for name in required_cols if name.lower() not in actual_cols
    ]:
        raise MissingColumnsError(
            f"{description} lacks the columns {missing_cols}; it has {df.columns}"
        )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema``, failing on a missing column instead of letting Spark fill it with nulls."""
    expected_schema = StructType.fromDDL(schema)
    require_columns(spark.read.parquet(path), expected_schema.names, path)
    return (
        spark.read.schema(expected_schema).parquet(path).select(*expected_schema.names)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_pages(spark: SparkSession, path: str, schema: str = PAGE_SCHEMA) -> DataFrame:
    """Read stored pages, partitioned for parsing, and apply ``limit_page_batches`` to the session.

    Pages compress so well that a small table has too few row groups to use all cores, so it is repartitioned.
    A table with at least two splits per core keeps its partitioning to avoid a shuffle.
    """
    limit_page_batches(spark)
    pages_df = read_parquet(spark, path, schema)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        pages_df.repartition(n_cores, "page_id")
        if pages_df.rdd.getNumPartitions() < 2 * n_cores
        else pages_df
    )
