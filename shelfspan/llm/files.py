"""Task-level file I/O on shared storage for formats that Spark does not support natively.

Each task attempt writes to a unique filename and returns a row describing the file. Spark commits
the rows of exactly one attempt per task, and those rows form the manifest that readers use. Orphaned
files from failed or speculative attempts are therefore never read, and nothing is renamed or deleted.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from shelfspan.llm.tasks import Batches
from shelfspan.sources.storage import StoragePath

MANIFEST_FILENAME = "manifest.parquet"


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves to the same location on every node."""
    fs, path = StoragePath(spark, location).resolve()
    return fs.makeQualified(path).toUri().toASCIIString()


def list_files(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    """List the filenames in a directory that match a glob pattern, in a `file` column."""
    files_df = spark.read.load(location, "binaryFile", pathGlobFilter=pattern)
    return files_df.select(substring_index("path", "/", -1).alias("file"))


def make_unique_filename(stem: str, extension: str) -> str:
    return f"{stem}-{uuid.uuid4().hex[:12]}{extension}"


def create_file(dir_uri: str, filename: str) -> pa.NativeFile:
    fs, dir_path = FileSystem.from_uri(dir_uri)
    fs.create_dir(dir_path)
    return fs.open_output_stream(
        f"{dir_path}/{filename}", compression=None, buffer_size=2**20
    )


def open_file(dir_uri: str, filename: str) -> pa.NativeFile:
    fs, dir_path = FileSystem.from_uri(dir_uri)
    return fs.open_input_file(f"{dir_path}/{filename}")


def publish(manifest: DataFrame, location: str) -> DataFrame:
    """Run the write job and save its manifest. Fails before any work if a manifest already exists."""
    manifest.write.parquet(_manifest_path(location))
    return read_manifest(manifest.sparkSession, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest at `location`, which has one row per published file."""
    return spark.read.parquet(_manifest_path(location))


def spread(files_df: DataFrame, n_files: int) -> DataFrame:
    """Repartition to one partition per file, since Spark underestimates the work each row represents."""
    return files_df.repartition(max(n_files, 1))


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield a task's rows as dicts, each describing one file."""
    for batch in batches:
        yield from batch.to_pylist()


def _manifest_path(location: str) -> str:
    return f"{location.rstrip('/')}/{MANIFEST_FILENAME}"
