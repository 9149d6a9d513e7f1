"""Shuffle large numbers of tiny records, such as one per word, as a few compressed rows.

Each Spark row costs tens of bytes and about a microsecond. To amortize this, a task partitions its
records by key and emits one row, a shuffle block, per shard. Spark then shuffles the blocks.
"""

from __future__ import annotations

import itertools
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from shelfspan.llm.arrays import mix64, find_run_offsets, sum_by_key
from shelfspan.llm.tasks import Batches, Columns, map_batches, compute_num_partitions

SHUFFLE_BLOCK_SCHEMA = "shard int, kind int, n_records bigint, content binary"

# Target number of records that a task holds in memory at once.
RECORDS_PER_SHARD = 2_000_000

# Encoding a block has a fixed cost, so records are buffered until each shard gets about this many.
RECORDS_PER_BLOCK = 512

# Per-column header: NumPy dtype, delta-encoding flag and compressed size.
_COLUMN_HEADER = struct.Struct("<8s?I")


class ShuffleBlock(NamedTuple):
    """Records for one shard. The first column is the partition key; `kind` tags the record type."""

    kind: int
    columns: list[np.ndarray]


class CompressedColumns(list):
    """A list of arrays that is compressed with the shuffle block encoding when pickled."""

    def __reduce__(self) -> tuple:
        return _decompress_columns, (_compress_columns(self),)


@dataclass(frozen=True)
class ShardPartitioner:
    """Hash-partitions keys across `count` shards, with one task per shard.

    A batch is split at most `fan_out` ways, so that blocks do not shrink to single records. With
    more shards than that, records are first shuffled to a range of shards and repartitioned there.
    """

    count: int
    fan_out: int = 2048

    @classmethod
    def holding(
        cls,
        spark: SparkSession,
        n_records: int,
        records_per_shard: int = RECORDS_PER_SHARD,
    ) -> ShardPartitioner:
        return cls(compute_num_partitions(spark, n_records, records_per_shard))

    def parcels(self, *columns: np.ndarray, kind: int = 0) -> Columns:
        """Partition records by the first column into `SHUFFLE_BLOCK_SCHEMA` rows, keeping order."""
        return self._split(columns, kind, self._strides()[0])

    def send(self, blocks: Iterable[ShuffleBlock]) -> Iterator[Columns]:
        """Buffer a stream of records and partition them into `SHUFFLE_BLOCK_SCHEMA` rows.

        Buffering makes the block count scale with the record count instead of batches times shards.
        """
        stride = self._strides()[0]
        return self._pooled(
            blocks, stride, RECORDS_PER_BLOCK * -(-self.count // stride)
        )

    def apply(
        self,
        blocks_df: DataFrame,
        func: Callable[[Iterator[ShuffleBlock]], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and run `func` on each non-empty shard's blocks, sorted by kind."""
        for stride in self._strides()[1:]:
            regroup = partial(self._regroup, stride=stride)
            blocks_df = map_batches(
                blocks_df.hint("rebalance", "shard"), regroup, SHUFFLE_BLOCK_SCHEMA
            )

        def process_shard(batches: Batches) -> Iterator[Columns]:
            blocks = decode_shuffle_blocks(batches)
            if (first := next(blocks, None)) is not None:
                yield from func(itertools.chain([first], blocks))

        partitioned_df = blocks_df.repartitionById(
            self.count, "shard"
        ).sortWithinPartitions("kind")
        return map_batches(partitioned_df, process_shard, schema)

    def add_up(self, blocks_df: DataFrame, schema: str) -> DataFrame:
        """Group records by key and sum the remaining columns."""
        return self.apply(
            blocks_df,
            lambda blocks: [sum_by_key(*concat_shuffle_blocks(blocks))],
            schema,
        )

    def _strides(self) -> list[int]:
        """Return the number of shards per target range for each successive shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _split(self, columns: Sequence[np.ndarray], kind: int, stride: int) -> Columns:
        targets = mix64(columns[0]) % self.count // stride
        targets = targets.astype(np.min_scalar_type(self.count))
        order = np.argsort(targets, kind="stable")
        offsets = find_run_offsets(targets[order])
        payloads = [
            _compress_columns([column[order[start:end]] for column in columns])
            for start, end in itertools.pairwise(offsets)
        ]
        return (
            targets[order[offsets[:-1]]],
            [kind] * len(payloads),
            np.diff(offsets),
            payloads,
        )

    def _regroup(self, batches: Batches, stride: int) -> Iterator[Columns]:
        return self._pooled(
            decode_shuffle_blocks(batches), stride, RECORDS_PER_SHARD // 4
        )

    def _pooled(
        self, blocks: Iterable[ShuffleBlock], stride: int, flush_threshold: int
    ) -> Iterator[Columns]:
        buffers, n_buffered = defaultdict(list), Counter()
        for block in blocks:
            buffers[block.kind].append(block)
            n_buffered[block.kind] += len(block.columns[0])
            if n_buffered[block.kind] >= flush_threshold:
                del n_buffered[block.kind]
                yield self._split(
                    concat_shuffle_blocks(buffers.pop(block.kind)), block.kind, stride
                )
        for kind, buffered_blocks in buffers.items():
            yield self._split(concat_shuffle_blocks(buffered_blocks), kind, stride)


def decode_shuffle_blocks(batches: Batches) -> Iterator[ShuffleBlock]:
    """Decode `SHUFFLE_BLOCK_SCHEMA` rows into shuffle blocks."""
    for batch in batches:
        for kind, content in zip(batch["kind"].to_pylist(), batch["content"]):
            yield ShuffleBlock(kind, _decompress_columns(content.as_py()))


def concat_shuffle_blocks(blocks: Iterable[ShuffleBlock]) -> list[np.ndarray]:
    """Concatenate the corresponding columns of blocks that share a schema."""
    return [
        np.concatenate(parts) for parts in zip(*(block.columns for block in blocks))
    ]


def _compress_columns(columns: Iterable[np.ndarray]) -> bytes:
    """Byte-shuffle and compress each column, delta-encoding sorted integer columns first."""
    parts = []
    for column in columns:
        delta_encoded = column.dtype.kind in "iu" and bool(
            (column[1:] >= column[:-1]).all()
        )
        if delta_encoded:
            column = np.diff(column, prepend=column.dtype.type(0))
        byte_planes = column.view(np.uint8).reshape(-1, column.itemsize).T
        compressed = zstandard.compress(byte_planes.tobytes(), 1)
        parts += [
            _COLUMN_HEADER.pack(
                column.dtype.str.encode(), delta_encoded, len(compressed)
            ),
            compressed,
        ]
    return b"".join(parts)


def _decompress_columns(content: bytes) -> list[np.ndarray]:
    columns, offset = [], 0
    while offset < len(content):
        dtype_name, delta_encoded, size = _COLUMN_HEADER.unpack_from(content, offset)
        offset += _COLUMN_HEADER.size + size
        dtype = np.dtype(dtype_name.rstrip(b"\0").decode())
        byte_planes = np.frombuffer(
            zstandard.decompress(content[offset - size : offset]), np.uint8
        )
        column = byte_planes.reshape(dtype.itemsize, -1).T.copy().view(dtype).ravel()
        columns.append(np.cumsum(column, dtype=dtype) if delta_encoded else column)
    return columns
