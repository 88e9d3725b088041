"""Folder operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(quote(uri, safe="%/:@").replace("s3a://", "s3://"))


class AtomicFolder:
    """A folder whose children are committed atomically: each is written to a staging path, then renamed into place.

    Requires a file system with atomic renames and a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs: JavaObject = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of a child, whether or not it exists."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that are unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._to_path(self.path)).toUri().toASCIIString()

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted names of the committed children, excluding hidden entries."""
        if not self._fs.exists(self._to_path(self.path)):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._to_path(self.path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of children named ``<prefix><number>``, in ascending order."""
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._to_path(self.path))

    def adopt(self, source_path: str, name: str) -> None:
        """Rename ``source_path`` to the child ``name``, which must not already exist."""
        if name in self:
            raise FileExistsError(self.child(name))
        if not self._fs.rename(
            self._to_path(source_path), self._to_path(self.child(name))
        ):
            raise OSError(f"could not rename {source_path} to {self.child(name)}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new staging path that is hidden from readers. Anything left in it is deleted on exit."""
        staging_folder = TemporaryFolder(self.spark, self.path, "_staging")
        try:
            yield staging_folder.child("data")
        finally:
            staging_folder.remove()

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a staging path and commit it as the child ``name`` if the block succeeds."""
        with self.staging() as path:
            yield path
            self.adopt(path, name)


class TemporaryFolder(AtomicFolder):
    """A new, uniquely named folder that is deleted on application exit. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._to_path(self.path))

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._to_path(self.path), True)
        self._fs.cancelDeleteOnExit(self._to_path(self.path))
