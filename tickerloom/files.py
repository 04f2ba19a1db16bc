"""Read and write small control files on any file system that Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration (HDFS, object store, local)."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI in the form Arrow file systems accept on executors."""
        qualified_uri = (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )
        return re.sub(r"\As3a:", "s3:", qualified_uri)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically via a rename. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tickerloom-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def discard(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
