"""Lightweight metadata operations on any file system that the Spark session can read."""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path exists and is a file rather than a folder."""
        return self.has("") and self._fs.getFileStatus(self._child("")).isFile()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, excluding hidden entries."""
        if not self.has(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target = self._child(name)
        temp_path = self._to_path(target.getParent(), f"_{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(self.path(name))

    def in_arrow(self) -> tuple[FileSystem, str]:
        """Return the folder's Arrow file system and path, which are also usable on executors."""
        return FileSystem.from_uri(
            quote(self.uri.replace("s3a://", "s3://"), safe=":/@")
        )

    def _child(self, name: str):
        return self._to_path(self.path(name))


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/lapsemart-{uuid4().hex}")
        self._made = self._to_path(self.uri)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def discard(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
