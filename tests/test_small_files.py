"""Tests that loading many small export files uses a bounded number of tasks."""

from forecourt.sources.exports import read_exports
from forecourt.streaming.imports import ExportStream

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
N_FILES = 1000


def write_exports(directory):
    directory.mkdir()
    for file_id in range(N_FILES):
        (directory / f"export_{file_id}.csv").write_text(f"Link\n/car/{file_id}\n")
    return str(directory)


def test_micro_batch_task_count_does_not_grow_with_file_count(
    spark, tmp_path, settings
):
    settings({LISTING_PARALLELISM_KEY: "10000"})
    job = ExportStream(
        spark,
        write_exports(tmp_path / "in"),
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
    )
    query = job.start()
    assert query.id in [active_query.id for active_query in spark.streams.active]
    query.awaitTermination()

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = filter(
        None,
        (
            tracker.getStageInfo(stage_id)
            for job_info in job_infos
            for stage_id in job_info.stageIds
        ),
    )
    assert (
        max(stage.numTasks for stage in stages)
        <= 4 * spark.sparkContext.defaultParallelism
    )
    assert (
        job.output.read("log").filter("n_loaded = 1 AND n_new_links = 1").count()
        == N_FILES
    )
    assert spark.conf.get(LISTING_PARALLELISM_KEY) == "10000"


def test_read_exports_partitions_by_size(spark, tmp_path):
    files_df = read_exports(spark, write_exports(tmp_path / "in"))
    assert files_df.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert files_df.count() == N_FILES
