"""Tests for best-fit vector bin packing and the token sequences it produces."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfspan.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    pack_documents,
    place_pieces,
)
from shelfspan.llm.token_ids import TOKEN_ID_DTYPE
from shelfspan.sources.small import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_random_ids,
    generate_text,
    make_dirty_df,
)


def naive_best_fit(lengths, config):
    capacity = np.array([16, config.max_documents, 256 * config.max_attention])
    sequences, placements = [], []

    def compute_utilization(pieces):
        return (
            np.array([sum(pieces), len(pieces), sum(size**2 for size in pieces)])
            / capacity
        )

    for length in lengths:
        candidates = []
        for sequence_id, pieces in enumerate(sequences):
            remaining = 1 - compute_utilization([*pieces, length])
            cost = (
                remaining**2
                if config.choice == "norm"
                else compute_utilization([length]) * (1 - compute_utilization(pieces))
            )
            if remaining.min() >= 0:
                candidates.append((cost @ config.weights, sequence_id))
        if not candidates:
            sequences.append([])
        _, sequence_id = min(candidates, default=(0, len(sequences) - 1))
        placements.append((sequence_id, sum(sequences[sequence_id])))
        sequences[sequence_id].append(length)
    return placements


@given(
    st.lists(st.integers(1, 16), max_size=40),
    st.sampled_from([1, 2, 4, 16]),
    st.sampled_from([0.25, 0.5, 1.0]),
    st.sampled_from(["norm", "dot"]),
)
def test_best_fit_matches_naive_implementation(
    lengths, max_documents, max_attention, heuristic
):
    config = PackingConfig(
        16, max_documents, max_attention, heuristic, weights=(1, 0.5, 0.25)
    )
    assert list(zip(*best_fit(np.array(lengths), config))) == naive_best_fit(
        lengths, config
    )


def test_sequences_contain_every_token_exactly_once(spark, byte_tokenizer):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    boundary_texts = [" a" * n for n in (62, 63, 64, 127)]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            *(generate_text(rng, rng.randrange(40)) for _ in range(600)),
        ]
    )
    config = PackingConfig(max_tokens=64, pool_pieces=400)
    packed_df = pack_documents(
        make_dirty_df(make_documents_df(spark, texts)), byte_tokenizer, config
    )
    sequences = collect_by_id(assemble_sequences(packed_df), "ids")
    pieces = packed_df.orderBy("doc_id", "piece").collect()

    assert {row["doc_id"] for row in pieces} == texts.keys()
    for doc_id, doc_pieces in itertools.groupby(pieces, lambda row: row["doc_id"]):
        ids = []
        for piece_index, row in enumerate(doc_pieces):
            assert (row["piece"], row["start"]) == (piece_index, len(ids))
            assert row["length"] == 64 or (piece_index == 0 and row["length"] > 0)
            sequence = np.frombuffer(sequences[row["sequence_id"]][0], TOKEN_ID_DTYPE)
            ids += sequence[row["offset"] :][: row["length"]].tolist()
        assert ids == [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]

    sizes = [len(ids) // TOKEN_ID_DTYPE.itemsize for (ids,) in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) == sum(row["length"] for row in pieces)
    assert len(sizes) <= 1.03 * sum(sizes) / 64
    repacked_df = pack_documents(
        make_documents_df(spark, texts).repartition(3), byte_tokenizer, config
    )
    assert repacked_df.orderBy("doc_id", "piece").collect() == pieces


@pytest.mark.parametrize("length", [8, 10])
def test_underfilled_sequences_are_merged_across_pools(spark, length):
    rows = [(doc_id, 0, length) for doc_id in range(3000)]
    pieces_df = create_local_df(spark, rows, "doc_id bigint, piece int, length bigint")
    placed_df = place_pieces(pieces_df, PackingConfig(max_tokens=128, pool_pieces=100))
    placements = set(collect_by_id(placed_df, "sequence_id", "offset").values())
    assert len(placements) == len(rows)
    assert {offset for _, offset in placements} == set(
        range(0, 128 - length + 1, length)
    )
    min_sequences = -(-len(rows) // (128 // length))
    assert len({sequence_id for sequence_id, _ in placements}) <= min_sequences + 1


def test_empty_input_returns_no_sequences(spark, byte_tokenizer):
    assert pack_documents(make_documents_df(spark, {}), byte_tokenizer).collect() == []


@pytest.mark.parametrize(
    "setting", [{"max_tokens": 0}, {"max_attention": 0}, {"choice": "first"}]
)
def test_invalid_config_raises(setting):
    with pytest.raises(ValueError):
        PackingConfig(**setting)
