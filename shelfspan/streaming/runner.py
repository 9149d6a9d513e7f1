"""Helpers for starting streaming jobs and awaiting their termination."""

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfspan.session import is_local
from shelfspan.sources.keyed_table import KeyedTable
from shelfspan.sources.scratch import cached

# State is unbounded without a watermark, so keep it on disk and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """A set of active streaming queries and the output table they maintain."""

    queries: list[StreamingQuery]
    table: KeyedTable
    create_empty: Callable[[], object]

    def finish(self) -> DataFrame:
        """Await all queries and return the output table. If any query fails, stop them all."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        if not self.table.exists():
            self.create_empty()
        return self.table.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_job(
    state_df: DataFrame,
    apply_changes: Callable[[DataFrame], object],
    table: KeyedTable,
    every: str | None,
    rejected_df: DataFrame | None = None,
) -> StreamingJob:
    """Start a job that passes each micro-batch's updated `state_df` rows to `apply_changes`.

    `state_df` is a streaming aggregation. If `every` is a trigger interval such as "5 minutes",
    the job runs until stopped; otherwise it processes the available data and terminates.
    Checkpoints are stored under the table's location, so a restarted job resumes from them.
    Rows in `rejected_df` are appended exactly once to `<location>/quarantine`.
    """
    spark = state_df.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Spark 4.1 fails to cache a batch that reports an output ordering. This coalesce clears
        # the ordering without merging any partitions.
        with cached(batch_df.coalesce(2**31 - 1)) as updated_df:
            # count() commits the state once and gives downstream joins the batch's size statistics.
            if updated_df.count():
                apply_changes(updated_df)

    def start_query(writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_path = f"{table.location}/checkpoints/{name}"
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )

    with _use_state_store_defaults(spark):
        queries = [
            start_query(
                state_df.writeStream.outputMode("update").foreachBatch(process_batch),
                "state",
            )
        ]
    if rejected_df is not None:
        quarantine_writer = rejected_df.writeStream.format("parquet").option(
            "path", f"{table.location}/quarantine"
        )
        queries.append(start_query(quarantine_writer, "quarantine"))
    return StreamingJob(
        queries,
        table,
        lambda: apply_changes(spark.createDataFrame([], state_df.schema)),
    )


@contextlib.contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store configs while a query starts."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Spark never coalesces state partitions, and the default of 200 is meant for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
