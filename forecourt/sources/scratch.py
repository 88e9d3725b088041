"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.folders import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a folder shared by all executors, retained until the application or the ``scratch_scope`` ends."""
    return _scratch_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so long-running jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    The table survives executor loss and truncates lineage in iterative jobs. Unlike a checkpoint, it is columnar
    and has size statistics, which enables downstream pruning and better join strategy selection.
    """
    return _write_and_read_back(
        rows, _scratch_folder(rows.sparkSession, label), partition_by
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    folder = _scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_read_back(compute(), folder)


class IterationCheckpoint:
    """A checkpoint for iterative state that retains only the latest iteration."""

    def __init__(self, label: str) -> None:
        self._purpose = label
        self._folder: TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, then delete the previous one."""
        folder = _scratch_folder(rows.sparkSession, self._purpose)
        materialized_df = _write_and_read_back(rows, folder)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Partitions cached on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _shared_dir(spark), f"forecourt-{label}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def _write_and_read_back(
    rows: DataFrame, folder: TemporaryFolder, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = folder.child("rows")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()
