"""Thin wrappers around the Hadoop FileSystem API, using Spark's Hadoop configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create the folder and its parents unless they exist."""
        self._files.mkdirs(self._path)

    def make_empty_file(self) -> None:
        """Create an empty file; fails if it exists."""
        self._files.create(self._path, False).close()

    @contextmanager
    def drafted(self) -> Iterator[str]:
        """Yield a hidden staging folder and rename it to this path on success. This path must not exist yet."""
        staging_path = self._path.getParent().suffix(f"/_draft-{uuid4().hex}")
        yield staging_path.toString()
        if self.exists() or not self._files.rename(staging_path, self._path):
            raise OSError(f"{self._path.toString()} could not be made.")


class TemporaryFolder(StoragePath):
    """A randomly named folder, created on construction and deleted at application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/pricelens-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
