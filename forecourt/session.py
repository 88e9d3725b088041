"""SparkSession builders with settings tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds artifacts, and a class loader per stream would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Deduplication state outgrows the heap, so store it on disk in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``, with ``settings`` overriding the defaults."""
    return (
        SparkSession.builder.appName("forecourt")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local session with one shuffle partition and one file listing task per core."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            "spark.ui.showConsoleProgress": "false",
        }
    )
