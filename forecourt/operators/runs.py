"""Crawl run ordering. Run ids have gaps, so the previous run is determined by ``run_number``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize


def run_ids(df: DataFrame) -> list[int]:
    """Collect the distinct run ids."""
    return [run_id for (run_id,) in df.select("run_id").distinct().collect()]


def number_runs(df: DataFrame) -> DataFrame:
    """Return each distinct ``run_id`` with its 1-based ``run_number`` and the total run count ``n_runs``.

    The unpartitioned window has only one row per crawl, so it grows over time but not with the size of the site.
    The result is materialized so that Spark knows its size and can broadcast it in joins.
    """
    ordered_window = Window.orderBy("run_id")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_cols = {
        "run_number": F.row_number().over(ordered_window),
        "n_runs": F.count("*").over(full_window),
    }
    return materialize(df.select("run_id").distinct().withColumns(run_cols), "runs")


def cross_join_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Repeat each row for every numbered run, so that reports include runs with no activity."""
    with_run_count = df.withColumn("run_number", runs.agg(F.max("run_number")).scalar())
    return with_run_count.withColumn(
        "run_number", F.explode(F.sequence(F.lit(1), "run_number"))
    ).join(runs, "run_number")


def with_last_known_values(df: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """As-of join each row to the latest non-null ``history`` values for its key from strictly earlier runs.

    Both inputs must have at most one row per key and ``run_id``, which limits a window partition to two rows per run.
    """
    preceding_rows = (
        Window.partitionBy(key)
        .orderBy("run_id", F.desc("_is_asked"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_values = {
        name: F.last(name, ignorenulls=True).over(preceding_rows)
        for name in history.drop(key, "run_id").columns
    }
    timeline = df.withColumn("_is_asked", F.lit(True)).unionByName(
        history, allowMissingColumns=True
    )
    return timeline.withColumns(last_values).filter("_is_asked").drop("_is_asked")
