"""Minimal file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A file or folder on HDFS, an object store or a local disk."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.resolve()
        return fs.isFile(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def usage(self) -> dict[str, int]:
        """Return the count and total size in bytes of the files at or below this path."""
        fs, path = self.resolve()
        summary = fs.getContentSummary(path)
        return {"files": summary.getFileCount(), "bytes": summary.getLength()}

    def read_text(self) -> str:
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        fs, path = self.resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"Could not create {self.uri}")

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` for this URI."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
