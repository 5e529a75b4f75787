"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from functools import cached_property
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# A local rename overwrites its target, so lock the existence check and rename to prevent a race.
_CREATE_LOCK = Lock()


class Folder:
    """A directory on a Hadoop-compatible file system. ``name`` arguments are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically in the catalog and in tasks."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        with _CREATE_LOCK:
            is_created = not self.exists(name) and self._fs.rename(
                temp_path, self._at(name)
            )
        if not is_created:
            error_type = FileExistsError if self.exists(name) else OSError
            raise error_type(f"Cannot create {self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory in ``parent``, deleted on ``discard`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._made)
        self._fs.delete(self._made, True)
