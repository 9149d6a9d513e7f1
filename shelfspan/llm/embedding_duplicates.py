"""Grouping embeddings that are near duplicates by cosine, with a random-projection forest.

Equal vectors are folded, by a 128-bit digest, into one with a weight. The others are compared in
the leaves that they reach, exactly and in double precision. A close pair meets in many leaves, but
is counted only in the first, which any task can work out from the two vectors. So a leaf emits a
count and a spanning forest instead of pairs.

A leaf too large for one task is compared block against block. If it is large because of a group of
near copies, these form a clique, whose blocks need not meet.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfspan.llm.arrays import count_pairwise_overlaps, align_batches_to_groups
from shelfspan.llm.cliques import (
    NO_CLIQUE,
    build_clique_edges,
    compute_centroids,
    assign_cliques,
)
from shelfspan.llm.components import connected_components, find_roots
from shelfspan.llm.inputs import deduplicate_by_key, find_exact_duplicates
from shelfspan.llm.projection_forest import (
    PATH_BITS,
    ProjectionForest,
    split_by_dimension,
    to_unit_vectors,
)
from shelfspan.llm.tasks import Batches, Columns, map_batches, materialize, materialized

_LEAF_KEY = ["dimension", "leaf"]
_TILE_KEY = [*_LEAF_KEY, "low_block", "high_block"]
# In a leaf of more blocks than this, a clique is worth looking for.
_SKEWED_LEAF_BLOCKS = 8


@dataclass(frozen=True)
class CosineDedupConfig:
    """When two vectors are near duplicates, and how hard they are searched for."""

    min_cosine: float = 0.95
    # The chance of missing a pair at exactly `min_cosine`; it sets the number of trees.
    miss_chance: float = 1e-4
    spill: float = 0.1
    leaf_size: int = 512
    seed: int = 0
    # These bound the memory of a task and the shuffle files that exist at once, not the result.
    block_size: int = 1024
    trees_per_pass: int = 3
    # So many of the largest leaves give the centre of a clique. This changes only the cost.
    max_cliques: int = 256

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine <= 1
            and 0 < self.miss_chance < 1
            and 0 <= self.spill < 1
        ):
            raise ValueError(
                "min_cosine, miss_chance and spill must lie between 0 and 1"
            )


@materialized
def group_similar_embeddings(
    embeddings: DataFrame, rule: CosineDedupConfig = CosineDedupConfig()
) -> DataFrame:
    """For each `vec_id`: `n_links`, `component_id` and whether it is the one that is `kept`.

    Two vectors in `embedding` are linked if their cosine reaches `min_cosine`; a tie counts, and
    so do copies. `component_id` is the smallest id that links lead to. A vector that is null, empty
    or zero, or has a null or non-finite component, is linked with nothing, and so are vectors of
    different lengths. Rows without `vec_id` are left out, those that repeat one count once, other
    columns are ignored, and no rows give no rows.
    """
    rows = deduplicate_by_key(embeddings, "vec_id", "embedding").rows
    distinct, copies = _deduplicate_vectors(
        rows.filter(_is_finite_nonzero(col("embedding")))
    )
    forest = ProjectionForest.plan(
        distinct.count(),
        rule.leaf_size,
        rule.spill,
        rule.min_cosine,
        rule.miss_chance,
        rule.seed,
    )

    vectors = _mark_cliques(distinct, forest, rule)
    passes = itertools.batched(range(forest.n_trees), rule.trees_per_pass)
    found = [
        materialize(_search_leaves(vectors, forest, trees, rule), "leaf-links")
        for trees in passes
    ]
    found = functools.reduce(DataFrame.union, found, build_clique_edges(vectors))
    degrees = found.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    components = connected_components(
        found.select("node", "root").filter("node <> root")
    )

    nodes = distinct.join(degrees, "node", "left").join(components, "node", "left")
    nodes = nodes.select(
        "node",
        (col("weight") - 1 + coalesce("n_others", lit(0))).alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    members = rows.join(copies, "vec_id", "left").withColumn(
        "node", coalesce("first", "vec_id")
    )
    linked = members.join(
        materialize(nodes.filter("n_links > 0"), "linked"), "node", "left"
    )
    component = coalesce("root", "vec_id")
    return linked.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (col("vec_id") == component).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # NaN is the greatest value, and a search for something absent is null if any element is.
    largest = greatest(array_max(vector), -array_min(vector))
    return (
        ~array_contains(vector, float("nan")) & (largest > 0) & (largest < float("inf"))
    )


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct vector as a `node` with a `weight`, and the `first` id of each later copy."""
    digest = concat_ws(" ", *(xxhash64(lit(seed), "embedding") for seed in range(2)))
    digests = materialize(rows.select("vec_id", digest.alias("digest")), "digests")
    copies = materialize(
        find_exact_duplicates(digests, "digest", col("vec_id")).drop("digest"), "copies"
    )
    weights = (
        copies.groupBy("first")
        .agg(count("*") + 1)
        .union(copies.select("vec_id", lit(0)))
    )
    nodes = rows.toDF("node", "embedding").join(
        weights.toDF("node", "weight"), "node", "left"
    )
    return (
        materialize(
            nodes.fillna({"weight": 1}).filter("weight > 0"), "distinct-vectors"
        ),
        copies,
    )


def _mark_cliques(
    distinct: DataFrame, forest: ProjectionForest, rule: CosineDedupConfig
) -> DataFrame:
    sizes = _route_to_leaves(distinct, forest, (0,)).groupBy(_LEAF_KEY).count()
    crowded = sizes.filter(col("count") > _SKEWED_LEAF_BLOCKS * rule.block_size)
    largest = crowded.orderBy(desc("count"), *_LEAF_KEY).take(rule.max_cliques)
    if not largest:
        return distinct.withColumn("clique", lit(NO_CLIQUE))
    centres = compute_centroids(
        distinct, forest, [(row.dimension, row.leaf) for row in largest]
    )
    return materialize(assign_cliques(distinct, centres, rule.min_cosine), "cliques")


def _route_to_leaves(
    vectors: DataFrame, forest: ProjectionForest, trees: tuple[int, ...], *carried: str
) -> DataFrame:
    """`carried`, `dimension` and `leaf` for every leaf of these trees that each vector reaches."""

    def route(batches: Batches) -> Iterator[Columns]:
        for dimension, batch, units in split_by_dimension(batches):
            for tree in trees:
                numbers, leaves = forest.leaves(units, [tree])
                columns = (batch[name].take(numbers) for name in carried)
                yield *columns, np.full(len(leaves), dimension), leaves

    types = dict(vectors.dtypes)
    schema = (
        "".join(f"{name} {types[name]}, " for name in carried)
        + "dimension int, leaf bigint"
    )
    return map_batches(vectors.select(sorted({"embedding", *carried})), route, schema)


def _search_leaves(
    vectors: DataFrame,
    forest: ProjectionForest,
    trees: tuple[int, ...],
    rule: CosineDedupConfig,
) -> DataFrame:
    """Rows of `node`, the `root` of its component in a leaf, and the `n_links` first seen there."""

    def compare(batches: Batches) -> Iterator[Columns]:
        for batch, bounds in align_batches_to_groups(batches, *_TILE_KEY):
            for start, end in itertools.pairwise(bounds):
                yield _compare_tile(batch[start:end], forest, rule.min_cosine)

    large = _plan_large_leaf_blocks(
        _route_to_leaves(vectors, forest, trees, "clique"), rule.block_size
    )
    routed = _route_to_leaves(vectors, forest, trees, *vectors.columns)
    tiled = _deal_tiles(
        routed.join(materialize(large, "large-leaves"), _LEAF_KEY, "left")
    )
    placed = tiled.select(*vectors.columns, *_TILE_KEY, "block").repartition(*_TILE_KEY)
    placed = placed.sortWithinPartitions(*_TILE_KEY, "node")
    return map_batches(placed, compare, "node bigint, root bigint, n_links bigint")


def _plan_large_leaf_blocks(routed: DataFrame, block_size: int) -> DataFrame:
    """For each leaf of several blocks: its `main` clique, and the blocks for it and the rest."""
    share = when(col("clique") != NO_CLIQUE, struct("count", "clique"))
    sizes = routed.groupBy(*_LEAF_KEY, "clique").count()
    sizes = sizes.groupBy(_LEAF_KEY).agg(
        F.sum("count").alias("n"), F.max(share).alias("largest")
    )
    in_main = coalesce("largest.count", lit(0))
    return sizes.filter(col("n") > block_size).select(
        *_LEAF_KEY,
        col("largest.clique").alias("main"),
        ceil(in_main / block_size).alias("n_main"),
        ceil((col("n") - in_main) / block_size).alias("n_rest"),
    )


def _deal_tiles(routed: DataFrame) -> DataFrame:
    """Put each vector in a `block`, and in each pair of blocks but those within the main clique."""
    routed = routed.fillna({"n_main": 0, "n_rest": 1}).filter("n_rest > 0")
    in_main = col("clique") == col("main")
    dealt = xxhash64("node")
    n_main, n_rest = col("n_main"), col("n_rest")
    block = when(in_main, n_rest + pmod(dealt, n_main)).otherwise(pmod(dealt, n_rest))
    n_partners = when(in_main, n_rest).otherwise(n_rest + n_main)
    paired = routed.withColumn("block", block)
    paired = paired.withColumn("other", explode(sequence(lit(0), n_partners - 1)))
    return paired.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )


def _compare_tile(
    tile: pa.RecordBatch, forest: ProjectionForest, min_cosine: float
) -> Columns:
    """Compare the vectors of a block with each other, or those of two blocks across."""
    leaf, low_block, high_block = (tile[name][0].as_py() for name in _TILE_KEY[1:])
    vectors = to_unit_vectors(tile["embedding"])
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    close = np.triu(vectors @ vectors.T >= min_cosine, 1)
    if low_block != high_block:
        close &= blocks != blocks[:, None]
    if (cliques != NO_CLIQUE).any():
        close &= (cliques != cliques[:, None]) | (cliques == NO_CLIQUE)

    # Most close pairs have met in one of the first trees, so the later ones are seldom consulted.
    members = np.arange(len(tile))
    for tree in range((leaf >> PATH_BITS) + 1):
        involved = np.flatnonzero(close.any(axis=0) | close.any(axis=1))
        if not len(involved):
            return []
        members, close = members[involved], close[np.ix_(involved, involved)]
        numbers, leaves = forest.leaves(vectors[members], [tree])
        close &= (
            count_pairwise_overlaps(
                numbers[leaves < leaf], leaves[leaves < leaf], len(members)
            )
            == 0
        )

    nodes, weights = (tile[name].to_numpy()[members] for name in ("node", "weight"))
    n_links = close @ weights + weights @ close
    roots = nodes[find_roots(len(nodes), *np.nonzero(close))]
    return [column[n_links > 0] for column in (nodes, roots, n_links)]
