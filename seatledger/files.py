"""Small-file I/O through the session's Hadoop FileSystem API, which supports any path Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class StorageFolder:
    """A directory on cluster storage. All names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        sc = spark.sparkContext
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.root).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return (
            self._system.makeQualified(self._hadoop_path(self.root))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """List the names in a subdirectory in sorted order, skipping hidden entries as Spark's readers do."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._resolve(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        target_path = self._resolve(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(name))

    def remove(self) -> None:
        self._system.delete(self._hadoop_path(self.root), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
