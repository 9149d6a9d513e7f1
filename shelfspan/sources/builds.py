"""Versioned sets of output tables that are published atomically.

    <location>/build-00000002-1f3a9c/table=train/part-*.parquet
    <location>/build-00000002-1f3a9c/_manifest.json
    <location>/_published/2

A job writes its tables to a new build folder. Once its checks pass, it writes the manifest and
then the next numbered pointer file, which contains the build name. Readers follow the highest
pointer, which they find without listing any folder. As a result, an interrupted job exposes no
partial output, a rerun supersedes it, and tables from different builds never mix. Nothing is
overwritten or deleted: old and unfinished builds (see `list_unfinished_builds`) are left to the
storage retention policy, which must not delete the pointers.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when
from pyspark.sql.types import StructType

from shelfspan.columns import N_RAW, REJECTION_REASON
from shelfspan.errors import MissingOutputError
from shelfspan.sources.storage import StoragePath

MANIFEST_FILE = "_manifest.json"
_POINTERS_DIR = "_published"
_BUILD_NAME_PATTERN = re.compile(r"build-\d{8}-[0-9a-f]+")
_ROUTE = "table"


@dataclass
class Build:
    """The tables written by one run of a job, along with their metadata."""

    location: StoragePath
    name: str
    contents: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def start(cls, spark: SparkSession, location: str) -> Build:
        """Start a new build, which is invisible to readers until it is published."""
        root = StoragePath(spark, location)
        return cls(
            root, f"build-{_count_published(root) + 1:08d}-{uuid.uuid4().hex[:6]}"
        )

    @classmethod
    def find(cls, spark: SparkSession, location: str) -> Build | None:
        """Return the latest published build, or None if there is none."""
        root = StoragePath(spark, location)
        latest_version = _count_published(root)
        return (
            cls.open(spark, location, _pointer_path(root, latest_version).read_text())
            if latest_version
            else None
        )

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Build:
        """Return the latest published build, raising `MissingOutputError` if there is none."""
        build = cls.find(spark, location)
        if build is None:
            raise MissingOutputError(f"Nothing has been published at {location}")
        return build

    @classmethod
    def open(cls, spark: SparkSession, location: str, name: str) -> Build:
        """Open a published build by name."""
        root = StoragePath(spark, location)
        try:
            manifest = json.loads((root / name / MANIFEST_FILE).read_text())
            return cls(root, name, manifest["contents"], manifest["notes"])
        except (Py4JJavaError, ValueError, KeyError) as error:
            raise MissingOutputError(
                f"{location}/{name} has no readable manifest"
            ) from error

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    @property
    def folder(self) -> StoragePath:
        return self.location / self.name

    def path(self, table_name: str) -> str:
        """Return the URI of a table's folder."""
        return self._place(table_name).uri

    def write(
        self,
        table_name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: Any,
    ) -> DataFrame:
        """Write a table and read it back. `options` are passed to the Parquet writer."""
        rows.write.options(**options).parquet(
            self.path(table_name), partitionBy=partition_by
        )
        self.record(table_name, rows.schema)
        return self._scan(table_name)

    def write_screened(
        self, rows: DataFrame, accepted_table: str, rejected_table: str
    ) -> DataFrame:
        """Write accepted rows (null `rejection`) and rejected rows to separate tables in one pass.

        The accepted table's schema omits the validation columns. Returns all rows, read back.
        """
        target_table = when(isnull(REJECTION_REASON), accepted_table).otherwise(
            rejected_table
        )
        rows.withColumn(_ROUTE, target_table).write.parquet(
            self.folder.uri, "append", partitionBy=_ROUTE
        )
        accepted_schema = StructType(
            [col for col in rows.schema if col.name not in (REJECTION_REASON, N_RAW)]
        )
        for table_name, schema in (
            (accepted_table, accepted_schema),
            (rejected_table, rows.schema),
        ):
            if not self._place(table_name).exists():
                rows.limit(0).write.parquet(self.path(table_name))
            self.record(table_name, schema)
        return self.spark.read.schema(rows.schema).parquet(
            self.path(accepted_table), self.path(rejected_table)
        )

    def record(self, table_name: str, schema: StructType | None = None) -> None:
        """Add a manifest entry for the data written to `path(table_name)`."""
        self.contents[table_name] = {
            "usage": self._place(table_name).usage(),
            "schema": None if schema is None else schema.jsonValue(),
        }

    def publish(self, **notes: Any) -> Build:
        """Write the manifest and pointer, making this the latest published build."""
        self.notes.update(notes)
        manifest = json.dumps({"contents": self.contents, "notes": self.notes})
        (self.folder / MANIFEST_FILE).create_text(manifest)
        _pointer_path(self.location, _count_published(self.location) + 1).create_text(
            self.name
        )
        return self

    def require(self, table_name: str) -> None:
        """Raise `MissingOutputError` unless the table's file count and size match the manifest."""
        table_path = self._place(table_name)
        if table_name not in self.contents or not table_path.exists():
            raise MissingOutputError(f"{table_path.uri} is missing")
        if table_path.usage() != self.contents[table_name]["usage"]:
            raise MissingOutputError(f"{table_path.uri} is unfinished or damaged")

    def read(self, table_name: str) -> DataFrame:
        """Read a table, raising `MissingOutputError` if it is missing or incomplete."""
        self.require(table_name)
        return self._scan(table_name)

    def size(self) -> int:
        """Return the total size of all tables in bytes."""
        return sum(entry["usage"]["bytes"] for entry in self.contents.values())

    def _place(self, table_name: str) -> StoragePath:
        return self.folder / f"{_ROUTE}={table_name}"

    def _scan(self, table_name: str) -> DataFrame:
        schema = StructType.fromJson(self.contents[table_name]["schema"])
        df = self.spark.read.schema(schema).parquet(self.path(table_name))
        return df if df.columns == schema.names else df.select(schema.names)


def list_builds(spark: SparkSession, location: str) -> list[str]:
    """List all builds at a location, published or not, oldest first."""
    return [
        name
        for name in StoragePath(spark, location).children()
        if _BUILD_NAME_PATTERN.fullmatch(name)
    ]


def list_unfinished_builds(spark: SparkSession, location: str) -> list[str]:
    """List the builds without a manifest, whose jobs were interrupted or are still running."""
    root = StoragePath(spark, location)
    return [
        name
        for name in list_builds(spark, location)
        if not (root / name / MANIFEST_FILE).exists()
    ]


def _pointer_path(root: StoragePath, version: int) -> StoragePath:
    return root / _POINTERS_DIR / str(version)


def _count_published(root: StoragePath) -> int:
    """Count published builds by exponential search, relying on consecutive pointer numbers."""
    low, high = 0, 1
    while _pointer_path(root, high).exists():
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if _pointer_path(root, mid).exists() else (low, mid)
    return low
