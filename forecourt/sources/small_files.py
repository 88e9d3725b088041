"""Read large numbers of small files with few tasks.

By default, Spark lists a micro-batch's files with one task per file and assumes a 4 MB open cost per file when planning
a scan. Every later stage over that scan has the same task count, and each task reports several kilobytes to the driver.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# With the default split size of 128 MB, a task opens at most 2,048 files.
_OPEN_COST_BYTES = 64 * 1024


def read_small_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a table or stream with ``read_fn``, using one listing task per core and splits based on data size.

    A file source keeps the config of the session that created it, so it is opened in a clone of ``spark`` and returned
    through a global temp view. Other jobs keep their config, and a stream still appears in ``spark.streams``.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    view_name = f"forecourt_{uuid4().hex}"
    read_fn(session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
