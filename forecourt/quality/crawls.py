"""Coverage and efficiency reports for each crawl run."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.urls import url_key


def link_coverage(links: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Classify each ``url_key`` per run as 'followed', 'dead' (no stored page) or 'unlinked' (no listing link).

    Links and pages are unioned and aggregated instead of joined, to avoid skew from URLs linked on every page.
    """
    targets = links.select("run_id", F.col("dst").alias("url"))
    combined = detail_pages.select("run_id", "url", "page_id").unionByName(
        targets, allowMissingColumns=True
    )
    counts = combined.groupBy("run_id", url_key("url").alias("url_key")).agg(
        F.count_if(F.col("page_id").isNull()).alias("n_links"),
        F.count("page_id").alias("n_captures"),
        F.min("page_id").alias("page_id"),
    )
    outcome = (
        F.when(F.col("n_captures") == 0, "dead")
        .when(F.col("n_links") == 0, "unlinked")
        .otherwise("followed")
    )
    return counts.withColumn("outcome", outcome)


def crawl_run_report(
    crawl_runs: DataFrame,
    requests: DataFrame,
    index_pages: DataFrame,
    detail_pages: DataFrame,
    feed: DataFrame,
) -> DataFrame:
    """Report the finish reason, duration and request, page and record counts of every run in any input table."""
    duration_seconds = (
        (F.col("finished_at") - F.col("started_at"))
        .cast("decimal(20,6)")
        .cast("double")
    )
    row_count = F.count("*")
    run_metrics = [
        crawl_runs.select(
            "run_id", "finish_reason", (duration_seconds / 3600).alias("duration_hours")
        ),
        requests.groupBy("run_id").agg(
            F.count_distinct("request_id").alias("n_requests")
        ),
        index_pages.groupBy("run_id").agg(row_count.alias("n_index_pages")),
        detail_pages.groupBy("run_id").agg(
            row_count.alias("n_detail_pages"),
            (row_count - F.count_distinct("url")).alias("n_repeat_pages"),
        ),
        feed.groupBy("run_id").agg(
            row_count.alias("n_records"), F.count_distinct("link").alias("n_links")
        ),
    ]
    report = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        run_metrics,
    )
    merged = report.groupBy("run_id").agg(
        *(F.max(column).alias(column) for column in report.columns[1:])
    )
    return merged.fillna(
        0, [column for column in merged.columns if column.startswith("n_")]
    )
