"""Tests for utilities shared by operators: shuffle blocks, connected components and ID handling."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfspan.llm.arrays import hash_spans, lengths_to_offsets
from shelfspan.llm.components import connected_components
from shelfspan.llm.inputs import deduplicate_by_doc_id
from shelfspan.llm.shards import SHUFFLE_BLOCK_SCHEMA, ShardPartitioner
from shelfspan.llm.tasks import map_batches, materialize, materialized
from shelfspan.sources.scratch import get_scratch_root
from shelfspan.sources.small import create_local_df
from shelfspan.sources.storage import StoragePath
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENTS_SCHEMA, collect_by_id


@given(st.lists(st.lists(st.sampled_from([0, 1]), max_size=40).map(bytes), max_size=30))
def test_span_hashes_match_only_for_equal_spans(strings):
    offsets = lengths_to_offsets(list(map(len, strings)))
    hashes = hash_spans(
        np.frombuffer(b"".join(strings), np.uint8), offsets[:-1], np.diff(offsets)
    )
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings)))


@pytest.mark.parametrize("fan_out", [3, 2048])
def test_single_and_multi_stage_shuffles_route_records_to_their_shard(spark, fan_out):
    partitioner = ShardPartitioner(20, fan_out)

    def to_shuffle_blocks(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield partitioner.parcels(ids % 100 - 50, ids)

    blocks_df = map_batches(spark.range(1000), to_shuffle_blocks, SHUFFLE_BLOCK_SCHEMA)
    assert blocks_df.select("shard").distinct().count() <= fan_out
    sums = collect_by_id(
        partitioner.add_up(blocks_df, "key bigint, total bigint"), "total"
    )
    assert sums == {key - 50: (sum(range(key, 1000, 100)),) for key in range(100)}


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    rng = random.Random(1)
    random_nodes = rng.sample(range(1000, 2000), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(random_nodes, random_nodes[1:]),
        *((5000, leaf) for leaf in range(3000, 3400)),
        (7, 7),
        (9000, 9000),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = create_local_df(session, [*edges, (None, 1)], "a bigint, b bigint")
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {node: (root,) for node, root in roots.items() if node != root}
    assert collect_by_id(connected_components(edges_df), "root") == expected


def test_deduplication_keeps_row_with_max_text_per_doc_id(spark):
    rows = [
        (1, "a", "en"),
        (1, "bb", "de"),
        (1, None, "fr"),
        (None, "c", "en"),
        (2, None, None),
    ]
    corpus = deduplicate_by_doc_id(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), all_columns=True
    )
    assert collect_by_id(corpus.rows, "text", "lang") == {
        1: ("bb", "de"),
        2: (None, None),
    }
    assert (corpus.n_rows, corpus.size) == (2, 2)


def test_materialized_keeps_result_and_deletes_intermediates(spark):
    @materialized
    def lasting():
        return materialize(spark.range(3), "fleeting")

    result_df = lasting()
    remaining_prefixes = {
        name.partition("-")[0]
        for name in StoragePath(spark, get_scratch_root(spark)).children()
    }
    assert result_df.count() == 3
    assert "lasting" in remaining_prefixes and "fleeting" not in remaining_prefixes
