"""File operations that Spark's readers and writers do not provide, for any file system Spark supports."""

from __future__ import annotations

import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for use in Python workers."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class SharedPath:
    """A path resolved through the session's Hadoop configuration. Intended for small metadata files, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def matches(self) -> list[SharedPath]:
        """Return this path if it exists, otherwise its glob matches. Raise ``FileNotFoundError`` if there are none."""
        if self.exists():
            return [self]
        if statuses := self._system.globStatus(self._path):
            return [
                SharedPath(self._spark, status.getPath().toString())
                for status in statuses
            ]
        raise FileNotFoundError(str(self))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8")

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode("utf-8"))

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing to a temporary path and renaming it."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
