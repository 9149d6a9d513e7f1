"""Distributed summation of NumPy arrays computed per partition."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

_PACKED_BATCH_COL = "packed_batch"


def pack_batches(df: DataFrame) -> DataFrame:
    """Serialise each Arrow batch to a single compressed binary value.

    The sum functions in this module accept the result in place of `df`. Caching it means arrays
    are converted for Python once instead of on every pass.
    """

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch)
            yield pa.record_batch({_PACKED_BATCH_COL: [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialise, f"{_PACKED_BATCH_COL} binary")


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch[_PACKED_BATCH_COL]:
            yield from pa.ipc.open_stream(value.as_buffer())


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[ArrayLike]]],
    zeros: Sequence[ArrayLike],
) -> list[np.ndarray]:
    """Sum the tuples of arrays, shaped like `zeros`, that `partition_func` yields per partition.

    The arrays are summed element-wise in a shuffle, so the driver collects only one tuple
    regardless of the number of partitions.
    """
    end_offsets = np.cumsum([np.size(zero) for zero in zeros])
    read_batches = _unpack_batches if df.columns == [_PACKED_BATCH_COL] else iter

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flattened = (
            np.concatenate(arrays, axis=None)
            for arrays in partition_func(read_batches(batches))
        )
        values = sum(flattened, np.zeros(end_offsets[-1]))
        yield pa.record_batch(
            {"position": np.arange(len(values), dtype=np.int32), "value": values}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "position int, value double")
    total = np.zeros(end_offsets[-1])
    for position, value in partial_sums_df.groupBy("position").sum("value").collect():
        total[position] = value
    flat_sums = np.split(total, end_offsets[:-1])
    return [
        flat_sum.reshape(np.shape(zero))
        for flat_sum, zero in zip(flat_sums, zeros, strict=True)
    ]


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], Sequence[ArrayLike]],
    zeros: Sequence[ArrayLike],
) -> list[np.ndarray]:
    """Apply `batch_func` to each Arrow batch and sum the results with `sum_over_partitions`."""
    return sum_over_partitions(df, lambda batches: map(batch_func, batches), zeros)
