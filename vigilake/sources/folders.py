"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._new_path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path, since the catalog resolves relative paths against its own directories.
        self.path = self._files.makeQualified(self._hadoop_path).toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path)

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small new file, failing if it already exists."""
        stream = self._files.create(self._new_path(self._hadoop_path, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._hadoop_path):
            return []
        # Fetch the listing from the JVM as one string, as streaming tables have an entry per batch.
        statuses = self._files.listStatus(self._hadoop_path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def holds(self, relative_path: str) -> bool:
        """Return whether `relative_path` exists under this folder."""
        return self._files.exists(self._new_path(self._hadoop_path, relative_path))
