"""Intermediate results, written to shared storage so that they survive executor loss."""

import atexit
import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfspan.session import is_local
from shelfspan.sources.storage import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Staging folders created within the innermost `discarding_stages` context.
_staged_paths: ContextVar[list[StoragePath]] = ContextVar("staged")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for checkpoints.

    A local session that names none gets a temporary folder, which is removed when the process
    ends. A cluster must name one, because its machines share no local disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = _create_temp_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_staging_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path that is deleted when the enclosing `discarding_stages` exits."""
    folder = new_scratch_folder(spark, prefix)
    _staged_paths.get([]).append(StoragePath(spark, folder))
    return folder


def stage(table: DataFrame, prefix: str, partition_by: str | None = None) -> DataFrame:
    """Materialise `table` as Parquet and read it back.

    This truncates the lineage, enables column pruning in later passes, and gives Spark an accurate
    table size for broadcast decisions. Filters on `partition_by` benefit from partition pruning.
    Rows are not repartitioned before the write, so a skewed value is written by many tasks.
    """
    spark = table.sparkSession
    folder = new_staging_folder(spark, prefix)
    table.write.parquet(folder, partitionBy=partition_by)
    staged_df = spark.read.schema(table.schema).parquet(folder)
    return staged_df.select(table.columns) if partition_by else staged_df


@contextlib.contextmanager
def discarding_stages() -> Iterator[None]:
    """Delete the tables staged within a `with` block or decorated function when it exits.

    Use it only when the result has been written or collected and no longer reads those tables.
    """
    folders: list[StoragePath] = []
    token = _staged_paths.set(folders)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for folder in folders:
            fs, path = folder.resolve()
            fs.delete(path, True)


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint `table` eagerly. Unlike `stage`, this preserves its partitions and their order."""
    get_scratch_root(table.sparkSession)
    return table.checkpoint()


@contextlib.contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist `table` for reuse within the context. Lost blocks are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@functools.cache
def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="shelfspan-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
