"""Tests for SuperMinHash signatures and near-duplicate document grouping."""

import random

import numpy as np
import pytest

from shelfspan.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from shelfspan.llm.near_duplicates import (
    MinHashConfig,
    _count_unique_shingles,
    group_near_duplicates,
)
from shelfspan.llm.super_minhash import FRACTION_BITS, compute_signatures
from shelfspan.llm.words import Hashes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    assign_random_ids,
    generate_text,
    make_dirty_df,
)


def compute_reference_signature(elements, size):
    signature = [size << FRACTION_BITS] * size
    for element in elements:
        draws = mix64(element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64))
        permutation = list(range(size))
        for rank, (draw, fraction) in enumerate(
            zip(draws.tolist(), mix64(draws).tolist())
        ):
            swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            candidate = rank << FRACTION_BITS | fraction >> 64 - FRACTION_BITS
            signature[permutation[rank]] = min(signature[permutation[rank]], candidate)
    return signature


def test_early_stopping_does_not_change_signatures():
    offsets = lengths_to_offsets([1, 0, 2, 30, 700])
    hash_sets = Hashes(mix64(np.arange(offsets[-1])), offsets)
    expected = [
        compute_reference_signature(elements, 32)
        for elements in np.split(hash_sets.values, offsets[1:-1])
    ]
    assert compute_signatures(hash_sets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(600 * 80)).reshape(600, 80)
    left, right = (
        compute_signatures(Hashes(subsets.ravel(), np.arange(601) * 70), 128)
        for subsets in (unions[:, :70], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 128


@pytest.mark.parametrize("block_documents", [512, 3])
def test_groups_match_brute_force(spark, block_documents):
    rng = random.Random(block_documents)
    template, passage, long_text = (generate_text(rng, n) for n in (120, 60, 100_000))
    edit_chain = [generate_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 4))
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *edit_chain,
            long_text,
            replace_random_words(rng, long_text, 50),
            "É a b c d",
            "é A B C D",
        ]
        + ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7", "a b c d e f g", "a b c d e f"]
        + [replace_random_words(rng, template, rng.randrange(1, 5)) for _ in range(60)]
        + [f"{passage} {generate_text(rng, rng.randrange(1, 40))}" for _ in range(60)]
    )
    config = MinHashConfig(block_documents=block_documents)
    actual_df = group_near_duplicates(
        make_dirty_df(make_documents_df(spark, texts)), config
    )
    expected = brute_force.find_near_duplicate_groups(texts)
    assert collect_by_id(actual_df, "n_shingles", "component_id", "kept") == expected


def test_unique_shingle_count_uses_spillable_aggregate(spark, capsys):
    texts = {2**63 - 1: "a b c d", 2**63 - 2: "a b e", -1: "a b", 0: None, 1: "f a f"}
    unique_counts_df = _count_unique_shingles(
        make_documents_df(spark, texts), MinHashConfig(shingle_words=1)
    )
    assert collect_by_id(unique_counts_df, "n_private") == {
        2**63 - 1: (2,),
        2**63 - 2: (1,),
        1: (1,),
    }
    unique_counts_df.explain()
    assert "partial_sum" in capsys.readouterr().out


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, {})).count() == 0
