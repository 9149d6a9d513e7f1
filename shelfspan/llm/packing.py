"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost, which is the sum of its
pieces' squared lengths when attention stays within a piece. Pieces are placed longest first, each
into the best-fitting sequence with enough capacity in all three dimensions (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfspan.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    align_batches_to_groups,
)
from shelfspan.llm.inputs import deduplicate_by_key
from shelfspan.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    materialize,
    materialized,
    compute_num_partitions,
)
from shelfspan.llm.token_ids import (
    LibraryEncoder,
    TokenizerFile,
    encode_batches,
    worker_encoder,
)
from shelfspan.sources.small import create_local_df

_PIECE_KEY = ["doc_id", "piece"]
# `load` is the sequence's token count if it is to be repacked, and 0 otherwise.
_PLACEMENT_SCHEMA = "doc_id bigint, piece int, length bigint, sequence_id bigint, offset bigint, load bigint"
_POOLS_PER_TASK = 64


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic used to select a sequence."""

    max_tokens: int = 2048
    max_documents: int = 256
    # A fraction of the attention cost of one full-length piece. A piece that exceeds the limit on
    # its own gets a separate sequence. At 1 the limit never binds and only affects the heuristic.
    max_attention: float = 1.0
    # Minimize either the weighted "norm" of the residual capacity after placement, or the weighted
    # "dot" product of the piece's demand and the residual capacity before placement. Both are
    # normalized by the capacities.
    choice: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    # Pieces are hash-partitioned into pools of about this size, which are packed independently.
    # Underfilled sequences are then regrouped into new pools and repacked.
    pool_pieces: int = 8192

    def __post_init__(self) -> None:
        if (
            min(
                self.max_tokens,
                self.max_documents,
                self.max_attention,
                self.pool_pieces,
            )
            <= 0
        ):
            raise ValueError("Capacities and the size of a pool must be positive")
        if self.choice not in ("norm", "dot"):
            raise ValueError(f"Unknown choice of sequence: {self.choice!r}")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    rules: PackingConfig = PackingConfig(),
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and assign each of its pieces to a sequence.

    Only documents longer than a sequence are split. The first piece holds the remainder, and every
    other piece fills a sequence. Each row has `doc_id`, `piece`, its `start` in the document,
    `length`, `ids`, their checksum `ids_crc32`, `sequence_id` and its `offset` in that sequence.

    A null or empty text is encoded as just `end_id`. Pieces of equal length are placed in id order,
    and ties between sequences go to the oldest, so the result does not depend on the cluster.
    Rows with a null `doc_id` are dropped, rows are deduplicated by `doc_id`, other columns are
    ignored, and empty input gives empty output.
    """
    tokenizer = TokenizerFile.load(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch, token_ids in encode_batches(
            worker_encoder(LibraryEncoder, tokenizer), batches
        ):
            values, offsets = token_ids.ended_by(end_id)
            n_full, remainders = np.divmod(np.diff(offsets) - 1, rules.max_tokens)
            doc_indices = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_indices = concat_ranges(0, n_full + 1)
            lengths = np.where(
                piece_indices == 0, remainders[doc_indices] + 1, rules.max_tokens
            )
            bounds = lengths_to_offsets(lengths)
            starts = bounds[:-1] - offsets[doc_indices]
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, starts, lengths, to_binary_array(values, bounds)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    pieces = map_batches(
        deduplicate_by_key(documents, "doc_id", "text").rows, tokenize_and_split, schema
    )
    pieces = materialize(pieces.withColumn("ids_crc32", crc32("ids")), "pieces")
    return pieces.join(place_pieces(pieces, rules), _PIECE_KEY)


@materialized
def place_pieces(
    pieces: DataFrame, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each `doc_id` and `piece`, using only its `length`.

    After a first pass over pools of pieces, all sequences with spare capacity are range-partitioned
    by load into new pools, and their pieces are repacked. A pool whose sequence count does not drop
    keeps its placements. The others repeat until none remain or they have been packed as one pool.
    """
    n_pools = max(1, -(-pieces.count() // rules.pool_pieces))
    pool = pmod(xxhash64(*_PIECE_KEY), lit(n_pools))
    placements = _pack_pools(pieces.select(*_PIECE_KEY, "length"), pool, n_pools, rules)
    finalized = []
    while n_pools > 1:
        placements = materialize(placements, "places")
        load_counts = sorted(
            placements.filter("load > 0").groupBy("load").count().collect()
        )
        if not load_counts:
            break
        finalized.append(placements.filter("load = 0"))
        *starts, n_pieces = lengths_to_offsets(
            [row["count"] for row in load_counts]
        ).tolist()
        load_ranges = [(*row, start) for row, start in zip(load_counts, starts)]
        load_ranges = create_local_df(
            pieces.sparkSession, load_ranges, "load bigint, n bigint, start bigint"
        )
        position = col("start") + pmod(xxhash64("sequence_id"), "n")
        pool = floor(position / rules.pool_pieces)
        n_pools = -(-n_pieces // rules.pool_pieces)
        placements = _pack_pools(
            placements.join(broadcast(load_ranges), "load"), pool, n_pools, rules
        )
    return reduce(DataFrame.union, finalized, placements).select(
        *_PIECE_KEY, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence: `ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_fit(
    lengths: np.ndarray, rules: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the given order and return the sequence index and offset of each."""
    capacity = np.array(
        [
            [rules.max_tokens],
            [rules.max_documents],
            [rules.max_attention * rules.max_tokens**2],
        ]
    )
    scale = np.array(rules.weights)[:, None] / capacity**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)[:, :, None]
    remaining = np.repeat(capacity, len(lengths), axis=1)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    n_open = 0
    for index, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :n_open] >= demand[0])
        residual = remaining.take(candidates, axis=1) - demand
        cost = (
            scale
            * (residual**2 if rules.choice == "norm" else demand * (residual + demand))
        ).sum(axis=0)
        cost[residual.min(axis=0) < 0] = np.inf
        if cost.min(initial=np.inf) < np.inf:
            chosen = candidates[cost.argmin()]
        else:
            chosen, n_open = n_open, n_open + 1
        sequences[index], offsets[index] = (
            chosen,
            rules.max_tokens - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand[:, 0]
    return sequences, offsets


def _pack_pools(
    pieces: DataFrame, pool: Column, n_pools: int, rules: PackingConfig
) -> DataFrame:
    """Run best-fit within each pool. Existing placements change only if fewer sequences result."""
    placement_cols = [
        name for name in ("sequence_id", "offset") if name in pieces.columns
    ]

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        for batch, bounds in align_batches_to_groups(batches, "pool"):
            for start, end in itertools.pairwise(bounds):
                pool_rows = batch[start:end]
                lengths = pool_rows["length"].to_numpy()
                sequences, offsets = best_fit(lengths, rules)
                loads = _compute_open_sequence_loads(lengths, sequences, rules)[
                    sequences
                ]
                if not placement_cols:
                    sequence_ids = (pool_rows["pool"][0].as_py() << 32) + sequences
                elif sequences.max() + 1 < len(
                    existing_ids := np.unique(pool_rows["sequence_id"].to_numpy())
                ):
                    sequence_ids = existing_ids[sequences]
                else:
                    sequence_ids = pool_rows["sequence_id"]
                    offsets = pool_rows["offset"]
                    loads = np.zeros_like(loads)
                yield pool_rows["doc_id"], pool_rows[
                    "piece"
                ], lengths, sequence_ids, offsets, loads

    n_tasks = min(
        n_pools, compute_num_partitions(pieces.sparkSession, n_pools, _POOLS_PER_TASK)
    )
    pooled = pieces.select(
        *_PIECE_KEY, "length", *placement_cols, pool.cast("int").alias("pool")
    )
    pooled = pooled.repartitionById(n_tasks, "pool")
    ordered = pooled.sortWithinPartitions("pool", desc("length"), *_PIECE_KEY)
    return map_batches(ordered, pack_partition, _PLACEMENT_SCHEMA)


def _compute_open_sequence_loads(
    lengths: np.ndarray, sequences: np.ndarray, rules: PackingConfig
) -> np.ndarray:
    """Return each sequence's token count, or 0 if any of its three capacities is exhausted."""
    tokens = np.bincount(sequences, lengths).astype(np.int64)
    has_capacity = (tokens < rules.max_tokens) & (
        np.bincount(sequences) < rules.max_documents
    )
    has_capacity &= (
        np.bincount(sequences, lengths**2) < rules.max_attention * rules.max_tokens**2
    )
    return tokens * has_capacity
