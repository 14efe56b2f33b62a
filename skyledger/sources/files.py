"""A minimal wrapper around the Hadoop FileSystem API, for any storage Spark is configured to access."""

import math
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are paths relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def children(
        self, name: str, pattern: str = "*", changed_before: float = math.inf
    ) -> list[str]:
        """Return the sorted entries that match a glob and were last modified before the given Unix timestamp."""
        statuses = self._fs.globStatus(self._at(f"{name}/{pattern}"))
        older_statuses = (
            status
            for status in statuses
            if status.getModificationTime() < changed_before * 1000
        )
        return [f"{name}/{status.getPath().getName()}" for status in older_statuses]

    def last_child(self, name: str, pattern: str) -> str | None:
        """Return the last entry of ``children``, if any, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._at(f"{name}/{pattern}"))
        return (
            f"{name}/{statuses[len(statuses) - 1].getPath().getName()}"
            if statuses
            else None
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)
