"""Tests for the random projection forest and near-duplicate embedding grouping."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shelfspan.llm import embedding_duplicates
from shelfspan.llm.embedding_duplicates import (
    CosineDedupConfig,
    group_similar_embeddings,
)
from shelfspan.llm.projection_forest import ProjectionForest, separation_probability
from shelfspan.sources.scratch import stage
from shelfspan.sources.small import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_dirty_df

RESULT_COLUMNS = "n_links", "component_id", "kept"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_exact_groups(vectors):
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    roots = brute_force.find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    return {
        node: (adjacency[node].sum() - 1, root, node == root)
        for node, root in roots.items()
    }


def make_embeddings_df(spark, vectors):
    arrow_table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    )
    return stage(spark.createDataFrame(arrow_table), "embeddings")


def test_separation_probability_without_spill_is_angle_over_pi():
    assert separation_probability(0.95, 0) == pytest.approx(
        math.acos(0.95) / math.pi, rel=1e-3
    )


@pytest.mark.parametrize("n_vectors", [10**4, 10**8])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(0)
    left = l2_normalize(rng.normal(size=(300, 64)))
    orthogonal = rng.normal(size=(300, 64))
    orthogonal = l2_normalize(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    right = 0.95 * left + math.sqrt(1 - 0.95**2) * orthogonal
    forest = ProjectionForest.plan(n_vectors, 512, 0.1, 0.95, miss=0.02, seed=1)
    leaf_assignments = [
        set(zip(*forest.leaves(side, range(forest.n_trees)))) for side in (left, right)
    ]
    assert (
        len({row for row, _ in leaf_assignments[0] & leaf_assignments[1]}) >= 0.95 * 300
    )


@pytest.mark.parametrize(
    "rule", [CosineDedupConfig(), CosineDedupConfig(leaf_size=64, block_size=40)]
)
def test_edge_counts_and_components_match_brute_force(spark, rule):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(150, 32)))
    noisy_vectors = centres[[*range(150), *range(60), *[0] * 150]] + rng.normal(
        0, 0.035, (360, 32)
    )
    vectors = np.vstack([noisy_vectors, noisy_vectors[[1] * 100]]).astype(np.float32)
    result_df = group_similar_embeddings(
        make_dirty_df(make_embeddings_df(spark, vectors)), rule
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == find_exact_groups(vectors)


def test_preserves_edges_between_cliques_and_to_nearby_vectors(spark):
    rng = np.random.default_rng(2)
    first_centre, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    second_centre = 0.96 * first_centre + 0.28 * orthogonal
    clusters = [
        (first_centre, 0.015, 400),
        (second_centre, 0.015, 300),
        (first_centre, 0.04, 60),
        (0, 1, 100),
    ]
    vectors = np.vstack(
        [rng.normal(centre, noise, (n, 32)) for centre, noise, n in clusters]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::20]])).astype(np.float32)
    config = CosineDedupConfig(leaf_size=200, block_size=32)
    result_df = group_similar_embeddings(make_embeddings_df(spark, vectors), config)
    assert collect_by_id(result_df, *RESULT_COLUMNS) == find_exact_groups(vectors)


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    n_duplicates = 40_000
    replication_factors = []
    original_assign_tiles = embedding_duplicates._deal_tiles
    rng = np.random.default_rng(3)
    near_duplicates = rng.normal(
        l2_normalize(rng.normal(size=(1, 32))), 0.01, (n_duplicates, 32)
    )
    vectors = np.vstack([near_duplicates, rng.normal(size=(500, 32))]).astype(
        np.float32
    )

    def spy_assign_tiles(routed_df):
        replication_factors.append(
            original_assign_tiles(routed_df).count() / routed_df.count()
        )
        return original_assign_tiles(routed_df)

    monkeypatch.setattr(embedding_duplicates, "_deal_tiles", spy_assign_tiles)
    result_df = group_similar_embeddings(make_embeddings_df(spark, vectors)).filter(
        "n_links > 0"
    )
    assert result_df.groupBy("n_links", "component_id").count().collect() == [
        (39_999, 0, n_duplicates)
    ]
    assert max(replication_factors) < 2


def test_zero_and_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-320, 2e-320],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
    ]
    rows = enumerate(valid_vectors + invalid_vectors)
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    singletons = {node: (0, node, True) for node in range(3, 17)}
    expected = {0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False)} | singletons
    assert collect_by_id(group_similar_embeddings(df), *RESULT_COLUMNS) == expected
    assert group_similar_embeddings(df.limit(0)).collect() == []
