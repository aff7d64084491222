"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Names are paths relative to it, and no method deletes data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this exact name exists."""
        return self._files.exists(self._resolve(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, so that it becomes visible to readers atomically."""
        self._files.mkdirs(self._resolve(new_name).getParent())
        if not self._files.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        stream = self._files.create(self._resolve(f"{name}.pending"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{name}.pending", name)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
