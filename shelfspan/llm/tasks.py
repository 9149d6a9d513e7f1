"""Running Python on batches of rows, and keeping intermediate results no longer than needed."""

import contextlib
import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import copy_context
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspan.sources.scratch import discarding_stages, new_scratch_folder, stage
from shelfspan.sources.storage import StoragePath

type Batches = Iterable[pa.RecordBatch]
# Equally long arrays or lists, in the order of a schema.
type Columns = Sequence

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    table: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `work` on the Arrow batches of each partition; it yields the columns of `schema`."""
    ship_library(table.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            if len(columns) and len(columns[0]):
                yield pa.RecordBatch.from_arrays(list(columns), schema=fields)

    return table.mapInArrow(lambda batches: _release_memory_after(run(batches)), struct)


def _release_memory_after(results: Batches) -> Iterator[pa.RecordBatch]:
    """Hand freed memory back after a task, or its worker would stay at its peak while it idles."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # NumPy's arrays come from the same heap.


def materialize(table: DataFrame, purpose: str) -> DataFrame:
    """Stage a table in the shared folder, and free the shuffle files that went into it."""
    settings = table.sparkSession.conf
    previous = settings.get(_SHUFFLE_CLEANUP_CONF)
    settings.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(table, purpose)
    finally:
        settings.set(_SHUFFLE_CLEANUP_CONF, previous)


@contextlib.contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove the tables that a block stages, except those staged with the given function."""
    outside = copy_context()
    with discarding_stages():
        yield functools.partial(outside.run, materialize)


def materialized[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a function stage the table that it returns, and remove those it staged on the way."""

    @functools.wraps(build)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with temporary_tables() as keep:
            return keep(build(*args, **kwargs), build.__name__.strip("_"))

    return run


def compute_num_partitions(spark: SparkSession, amount: int, per_partition: int) -> int:
    """Enough partitions for an amount of data, and no fewer than the session shuffles into."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-amount // per_partition)
    )


def ship_library(spark: SparkSession) -> None:
    """Let tasks import this library even where it is not installed on the executors."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package = __name__.partition(".")[0]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, source in _iter_source_files(files(package), package):
            archive.writestr(name, source)
    system, path = StoragePath(
        spark, new_scratch_folder(spark, package) + ".zip"
    ).resolve()
    stream = system.create(path, False)
    try:
        stream.write(content.getvalue())
    finally:
        stream.close()
    context.addPyFile(system.makeQualified(path).toString())
    _shipped_contexts.add(context)


def _iter_source_files(folder: Traversable, name: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry.read_bytes()
