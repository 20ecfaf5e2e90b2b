"""Utilities for small files on any file system, resolved through the session's Hadoop configuration."""

from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def task_store(uri: str) -> tuple[FileSystem, str]:
    """Resolve a :attr:`SharedPath.uri` to a PyArrow file system and path for Python tasks, which have no JVM access."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class SharedPath:
    """A path on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path in the form that Spark readers accept."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI."""
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid4().hex}.part")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.uri)
