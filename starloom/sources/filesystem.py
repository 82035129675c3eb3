"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def read_heads(
    spark: SparkSession, uris: Iterable[str], num_bytes: int
) -> Iterator[bytes]:
    """Yield the first ``num_bytes`` bytes of each file, decompressed the same way as in Spark's text reader."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    to_path = jvm.org.apache.hadoop.fs.Path
    to_uri = jvm.java.net.URI
    open_decompressed = (
        jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )
    for uri in uris:
        stream = open_decompressed(hadoop_conf, to_path(to_uri(uri)))
        try:
            yield bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(path).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name`` for use with Spark readers and writers."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, name: str) -> None:
        """Create a folder and its parents."""
        self._fs.mkdirs(self._resolve(name))

    def application_folder(self) -> str:
        """Create a uniquely named folder that is deleted on application exit, and return its path."""
        temp_path = self._make_private_folder()
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the ``with`` block exits."""
        temp_path = self._make_private_folder()
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)

    def rename(self, name: str, new_name: str) -> bool:
        """Move a file or folder and return whether the move succeeded."""
        return self._fs.rename(self._resolve(name), self._resolve(new_name))

    def _make_private_folder(self):
        path = self._resolve(f"starloom-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        return path

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
