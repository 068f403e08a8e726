"""Lightweight metadata operations on the Hadoop file system that Spark is configured to use."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the absolute path without the URI scheme or host."""
        return self._fs.makeQualified(self._root).toUri().getPath()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        child = self._child(name)
        if not self._fs.exists(child):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(child)
        )

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"cannot rename {name} to {new_name} in {self.path}")

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        self.rename(temp_name, name)

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())
