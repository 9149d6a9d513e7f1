"""Group near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band,
and buckets with the same smallest document id, the pivot, form one candidate group. A task compares
the full shingle sets of a block of documents and emits only a spanning forest, never all pairs.

A group too large for one block is first compared in blocks that each contain the pivot, which links
a large cluster of near duplicates in linear time. Unmatched documents, those still outside their
group's largest component, are then compared with the whole group, so no candidate pair is missed.
Most of them are pruned beforehand, as they have too many unique shingles to reach the threshold.
"""

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfspan.llm.arrays import (
    split_batches_by_bytes,
    to_list_array,
    count_pairwise_overlaps,
    offsets_to_parent_indices,
    align_batches_to_groups,
)
from shelfspan.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from shelfspan.llm.inputs import (
    deduplicate_by_key,
    filter_by_verdict,
    find_exact_duplicates,
)
from shelfspan.llm.super_minhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from shelfspan.llm.tasks import Batches, Columns, map_batches, materialize, materialized
from shelfspan.llm.words import SHINGLE_WORDS

_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, LSH parameters and block sizes for near-duplicate detection."""

    shingle_words: int = SHINGLE_WORDS
    min_percent: int = 75
    # With 32 bands of 4 rows, the false negative rate at similarity 0.75 is about 1 in 200,000.
    n_bands: int = 32
    band_rows: int = 4
    # Average size of a block of documents. These bound memory use and do not affect the result.
    block_documents: int = 512
    block_shingles: int = 500_000


@materialized
def group_near_duplicates(
    documents: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` and a `kept` flag for each `doc_id`.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least
    `min_percent`. `component_id` is the smallest id in the connected component, and that document
    is the one kept. A text shorter than a shingle counts as one shingle. A text that is null or has
    no words is never linked. Rows with a null `doc_id` are dropped, rows are deduplicated by
    `doc_id`, columns other than `text` are ignored, and empty input gives empty output.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text").rows
    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    signatures = materialize(
        map_batches(texts, partial(_compute_lsh_keys, rule), schema), "signatures"
    )
    non_empty = signatures.filter("n_shingles > 0")
    exact_duplicates = find_exact_duplicates(
        non_empty.select("doc_id", "digest"), "digest", col("doc_id")
    )
    exact_duplicates = materialize(
        exact_duplicates.select("doc_id", "first"), "equal-sets"
    )

    members = _build_candidate_groups(
        non_empty.join(exact_duplicates, "doc_id", "left_anti"), rule
    )
    texts = materialize(texts.join(members, "doc_id", "left_semi"), "candidates")
    components = connected_components(
        _verify_candidates(_build_pivot_blocks(members), texts, rule).union(
            exact_duplicates
        )
    )

    large_group_members = members.filter("n_blocks > 1")
    if not large_group_members.isEmpty():
        blocks = _build_unmatched_blocks(
            _with_component_id(large_group_members, components), texts, rule
        )
        new_edges = materialize(_verify_candidates(blocks, texts, rule), "stray-links")
        if not new_edges.isEmpty():
            components = connected_components(components.union(new_edges))

    grouped = _with_component_id(signatures.select("doc_id", "n_shingles"), components)
    return grouped.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns."""
    return filter_by_verdict(documents, group_near_duplicates(documents, rule))


def _compute_lsh_keys(rule: MinHashConfig, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], rule.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, rule.n_bands * rule.band_rows),
            rule.n_bands,
        )
        digests = [
            hashlib.blake2b(shingle_sets.values[start:end], digest_size=16).digest()
            for start, end in itertools.pairwise(shingle_sets.offsets.tolist())
        ]
        bands = to_list_array(
            band_keys.ravel(), np.arange(len(batch) + 1) * rule.n_bands
        )
        yield batch["doc_id"], shingle_sets.lengths, digests, bands


def _build_candidate_groups(signatures: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Return `pivot`, `doc_id`, `n_shingles` and the group's `n_blocks` for each group member."""
    banded = signatures.select("doc_id", "n_shingles", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    pivots = materialize(buckets.filter("n > 1").drop("n"), "pivots")
    members = materialize(
        banded.join(pivots, "bucket").drop("bucket").distinct(), "members"
    )
    block_counts = members.groupBy("pivot").agg(
        _block_count_expr(lit(True), rule).alias("n_blocks")
    )
    large_groups = materialize(block_counts.filter("n_blocks > 1"), "large-groups")
    return members.join(large_groups, "pivot", "left").fillna({"n_blocks": 1})


def _build_pivot_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its group, and replicate the pivot to every block."""
    hashed_block = pmod(xxhash64("doc_id", "pivot"), "n_blocks")
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    blocks = when(col("doc_id") == col("pivot"), all_blocks).otherwise(
        array(hashed_block)
    )
    return members.select(
        col("pivot").alias("group"),
        explode(blocks).alias("block"),
        "doc_id",
        col("doc_id").alias("component_id"),
    )


def _build_unmatched_blocks(
    members: DataFrame, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Build blocks that pair each unmatched document that could still match with its whole group.

    Groups with the same largest component are merged. Unmatched documents are hashed into the first
    partitions and the other members into the rest. A block is a pair of partitions, at least one of
    which holds unmatched documents.
    """
    members = materialize(members, "split-members")
    component_sizes = members.groupBy("pivot", "component_id").count()
    largest_component = max_by("component_id", struct("count", "component_id")).alias(
        "group"
    )
    main_components = materialize(
        component_sizes.groupBy("pivot").agg(largest_component), "main-components"
    )
    members = (
        members.join(main_components, "pivot").drop("pivot", "n_blocks").distinct()
    )

    unique_counts = _count_unique_shingles(
        texts.join(members, "doc_id", "left_semi"), rule
    )
    n_shared = col("n_shingles") - coalesce("n_private", lit(0))
    members = members.join(unique_counts, "doc_id", "left")
    members = members.filter(100 * n_shared >= rule.min_percent * col("n_shingles"))
    members = materialize(members, "linkable-members")

    is_unmatched = col("component_id") != col("group")
    partition_counts = members.groupBy("group").agg(
        _block_count_expr(is_unmatched, rule).alias("n_stray"),
        _block_count_expr(~is_unmatched, rule).alias("n_main"),
    )
    members = members.join(
        materialize(partition_counts.filter("n_stray > 0"), "stray-parts"), "group"
    )
    doc_hash = xxhash64("doc_id")
    n_unmatched = col("n_stray")
    n_main = col("n_main")
    partition_id = when(is_unmatched, pmod(doc_hash, n_unmatched)).otherwise(
        n_unmatched + pmod(doc_hash, n_main)
    )
    n_replicas = when(is_unmatched, n_unmatched + n_main).otherwise(n_unmatched)
    paired = members.withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
    block = greatest(partition_id, "other") * n_unmatched + least(partition_id, "other")
    return paired.select("group", block.alias("block"), "doc_id", "component_id")


def _count_unique_shingles(texts: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Count the shingles unique to each `doc_id` as `n_private`, omitting documents with none."""

    def count_document_frequencies(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], rule.shingle_words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), shingle_sets.lengths)
            shingles, first_indices, counts = np.unique(
                shingle_sets.values, return_index=True, return_counts=True
            )
            yield shingles.view(np.int64), counts, doc_ids[first_indices]

    partial_counts = map_batches(
        texts, count_document_frequencies, "shingle bigint, n bigint, doc_id bigint"
    )
    doc_frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("doc_id")
    )
    return (
        doc_frequencies.filter("n = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )


def _verify_candidates(
    blocks: DataFrame, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return a spanning forest of the components linked by similar documents within each block."""

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for batch, bounds in align_batches_to_groups(
            split_batches_by_bytes(batches, _BATCH_BYTES), "group", "block"
        ):
            shingle_sets = compute_shingle_sets(batch["text"], rule.shingle_words)
            components, forests = batch["component_id"].to_numpy(), []
            for start, end in itertools.pairwise(bounds.tolist()):
                offsets = shingle_sets.offsets[start : end + 1]
                sizes = np.diff(offsets)
                shingles = shingle_sets.values[offsets[0] : offsets[-1]]
                overlaps = count_pairwise_overlaps(
                    offsets_to_parent_indices(offsets), shingles, len(sizes)
                ).astype(np.int64)
                is_similar = 100 * overlaps >= rule.min_percent * (
                    sizes + sizes[:, None] - overlaps
                )
                left, right = np.nonzero(np.triu(is_similar, 1))
                forests.append(
                    contract_edges(components[start + left], components[start + right])
                )
            yield [np.concatenate(endpoints) for endpoints in zip(*forests)]

    partitioned = (
        blocks.join(texts, "doc_id").drop("doc_id").repartition("group", "block")
    )
    return map_batches(
        partitioned.sortWithinPartitions("group", "block"), find_edges, EDGE_SCHEMA
    )


def _block_count_expr(condition: Column, rule: MinHashConfig) -> Column:
    """Return an aggregate for the number of blocks needed by the rows matching `condition`."""
    n_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(
            count_if(condition) / rule.block_documents, n_shingles / rule.block_shingles
        )
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")
