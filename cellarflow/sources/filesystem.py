"""The few Hadoop file-system calls that commit markers need.

Spark's own Hadoop ``FileSystem`` is used, so the same code runs against
HDFS, object stores and local disks.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Existence checks, listings and small marker files under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs.getFileStatus(self._path(p)).isDirectory())

    def children(self, p: str) -> list[str]:
        """Names of the entries of folder ``p``, sorted; empty when it does not exist."""
        if not self.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(p)))

    def touch(self, p: str) -> None:
        """Create an empty marker file (its parent folders too)."""
        self._fs.create(self._path(p), True).close()

    def create_new(self, p: str) -> bool:
        """Create an empty file; False if it exists, so only one of several runs can make it."""
        try:
            self._fs.create(self._path(p), False).close()
        except Py4JJavaError:
            if self.exists(p):
                return False
            raise
        return True

    def write_lines(self, p: str, lines: list[str]) -> None:
        """Write a small text file so that it appears whole: written aside, then renamed into place."""
        tmp = f"{p}.tmp"
        out = self._fs.create(self._path(tmp), True)
        out.write(bytearray("\n".join(lines).encode("utf-8")))
        out.close()
        if not self._fs.rename(self._path(tmp), self._path(p)):
            raise OSError(f"could not move {tmp} to {p}")

    def read_lines(self, p: str) -> list[str]:
        stream = self._fs.open(self._path(p))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [line for line in str(text).split("\n") if line]
