"""Lightweight metadata operations on Hadoop-compatible file systems. None of them deletes data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A local or remote file or directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, as Spark reports it in ``_metadata.file_path``."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
