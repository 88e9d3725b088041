"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from forecourt.operators.chains import find_chain_ends, compute_min_hops
from forecourt.operators.dedup import filter_unseen_urls, top_k_per_key
from forecourt.operators.extract import extract_listings
from forecourt.operators.joins import lookup_join, salted_lookup_join
from forecourt.operators.quantiles import group_quantiles
from forecourt.plans.feed_import import import_exports
from forecourt.queries import catalogue
from forecourt.sources.stores import KeyedTable
from forecourt.sources.tables import read_table
from tests.helpers import get_executed_plan


@pytest.fixture
def hot_rows(spark, settings):
    """Return a DataFrame where a third of the rows share one URL, with AQE skew thresholds lowered to kilobytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    url = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(90_000, numPartitions=16).withColumn("url", url)


def capture_physical_plans(spark, action):
    """Run ``action`` and return the physical plan of every query it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.sparkContext.setJobDescription(description := uuid4().hex)
    try:
        action()
    finally:
        spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        status_store.executionsList()
    )
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == description
    ]


def measure_max_task_shuffle_rows(spark, action):
    """Run ``action`` and return its result and the maximum number of shuffle records read by a single task."""
    sc = spark.sparkContext
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    sc.setLocalProperty("spark.jobGroup.id", group_id := uuid4().hex)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_metrics = [
        task.taskMetrics()
        for stage_id in stage_ids
        for task in as_java(status_store.taskList(stage_id, 0, 1000))
    ]
    return result, max(
        metrics.get().shuffleReadMetrics().recordsRead()
        for metrics in task_metrics
        if metrics.isDefined()
    )


@pytest.fixture
def plain_shuffles(settings):
    """Disable AQE and automatic broadcast joins so that only the library's own skew handling applies."""
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 12,
            "spark.sql.files.minPartitionNum": 12,
        }
    )


def test_lookup_join_uses_aqe_skew_join(hot_rows):
    assert "skew=true" in get_executed_plan(
        lookup_join(hot_rows, hot_rows.groupBy("url").count(), ["url"])
    )


def test_salted_lookup_join_handles_skew_without_aqe(hot_rows, settings):
    settings({"spark.sql.adaptive.enabled": False})
    joined_df = salted_lookup_join(hot_rows, hot_rows.groupBy("url").count(), ["url"])
    partition_stats_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.sum("count"))
    )
    _, row_counts, lookup_sums = zip(*partition_stats_df.collect())
    assert (sum(row_counts), sum(lookup_sums)) == (90_000, 60_000 + 30_000**2)
    assert max(row_counts) < 9_000


def test_filter_unseen_urls_handles_skewed_url(spark, hot_rows, settings):
    settings({"spark.sql.adaptive.enabled": False})
    unseen_rows, max_shuffle_rows = measure_max_task_shuffle_rows(
        spark, filter_unseen_urls(hot_rows, hot_rows.filter("id > 5")).collect
    )
    assert sorted(row.id for row in unseen_rows) == [1, 2, 4, 5]
    assert max_shuffle_rows < 10_000


def test_converging_chains_are_not_shuffled_to_one_task(spark, plain_shuffles):
    nodes_df = spark.range(30_000, numPartitions=32).selectExpr(
        "id AS node", "if(id > 0, 0L, NULL) AS successor"
    )

    def traverse_chains():
        n_ending_at_hub = (
            find_chain_ends(nodes_df).filter("last_node = 0 AND n_nodes = 2").count()
        )
        return n_ending_at_hub, sorted(
            compute_min_hops(
                nodes_df.withColumn("is_start", F.col("node") == 7)
            ).collect()
        )

    result, max_shuffle_rows = measure_max_task_shuffle_rows(spark, traverse_chains)
    assert result == (29_999, [(0, 1), (7, 0)])
    assert max_shuffle_rows < 20_000


def test_group_quantiles_does_not_sort_narrow_value_range_in_one_task(
    spark, plain_shuffles
):
    values_df = spark.range(30_001, numPartitions=4).selectExpr(
        "'a' AS name", "1 + id / pow(2, 45) AS x"
    )
    (quantile_row,), max_shuffle_rows = measure_max_task_shuffle_rows(
        spark, group_quantiles(values_df, ["name"], "x", {"median": 0.5}).collect
    )
    assert quantile_row.median == 1 + 15_000 / 2**45
    assert max_shuffle_rows < 10_000


@pytest.mark.parametrize("k", [1, 1000])
def test_top_k_per_key_applies_partial_limit_before_shuffle(hot_rows, k):
    pre_shuffle_plan = get_executed_plan(
        top_k_per_key(hot_rows, ["url"], ["id"], k, "rank")
    ).split("Exchange")[1]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_extract_listings_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_executed_plan(
        extract_listings(read_table(spark, small_dir, "detail_pages"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "pages_to_make_prices",
        "feature_pairs",
        "misaligned_features",
        "select_nodes",
        "filter_next_page",
        "link_coverage",
    ],
)
def test_pages_are_parsed_once(spark, small_dir, name):
    assert (
        get_executed_plan(catalogue()[name](spark, small_dir)).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_by_make",
        "price_by_year",
        "feature_breakdown",
        "dashboard_cube",
        "dashboard_slices",
    ],
)
def test_exact_medians_scan_feed_once_and_use_equi_joins(spark, small_dir, name):
    plan = get_executed_plan(catalogue()[name](spark, small_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(row_id.*?)\]", plan)
    assert "title" not in scanned_columns
    assert (
        plan.count("WindowGroupLimit [link") == 2
    ), "listings are found once: before and after one shuffle"
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|percentile", plan)


@pytest.mark.parametrize(
    "name",
    ["incremental_scrape", "selector_repair", "site_file_scrape", "refetch_plan"],
)
def test_joins_do_not_shuffle_html(spark, small_dir, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans = "".join(
        capture_physical_plans(
            spark, lambda: catalogue()[name](spark, small_dir).collect()
        )
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: .*ENSURE_REQUIREMENTS", plans
    )
    assert shuffle_inputs and not any("html#" in columns for columns in shuffle_inputs)


def test_import_reads_file_content_once(spark, tmp_path):
    (tmp_path / "cars.csv").write_text("Link\n/a\n")
    plans = capture_physical_plans(
        spark,
        lambda: import_exports(spark, f"{tmp_path}/cars.csv", f"{tmp_path}/tables"),
    )
    content_scan_plans = [
        plan for plan in plans if re.search("ReadSchema: .*content:binary", plan)
    ]
    assert content_scan_plans and all(
        "InMemoryRelation" in plan for plan in content_scan_plans
    )


def test_keyed_table_lookup_shuffle_does_not_grow_with_table_size(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})

    def count_shuffled_rows(n_keys):
        table = KeyedTable(
            spark, tmp_path / str(n_keys), "id bigint", ["id"], compact_after=2
        )
        for batch_id in range(3):
            table.upsert(batch_id, spark.range(batch_id, n_keys, 3))
        matched_df = table.read(keys_of=spark.range(100))
        assert len(matched_df.collect()) == 100
        formatted_plan = spark._jvm.PythonSQLUtils.explainString(
            matched_df._jdf.queryExecution(), "formatted"
        )
        return sum(
            map(
                float,
                re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", formatted_plan),
            )
        )

    assert 0 < count_shuffled_rows(5_000) == count_shuffled_rows(50_000) <= 300
