"""Tests for suffix arrays and the removal of passages that appear in earlier documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspan.llm import repeated_passages
from shelfspan.llm.arrays import lengths_to_offsets
from shelfspan.llm.repeated_passages import (
    MAX_ANCHOR_SEGMENTS,
    find_repeated_passages,
    remove_repeated_passages,
)
from shelfspan.llm.segments import Segments, WindowGeometry
from shelfspan.llm.shards import ShuffleBlock, ShardPartitioner
from shelfspan.llm.suffix_array import suffix_arrays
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

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 97, 255]), max_size=60).map(bytes), max_size=6
)


def to_buffer_and_offsets(strings):
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        list(map(len, strings))
    )


@settings(deadline=None, max_examples=300)
@given(BYTE_STRINGS_STRATEGY)
def test_suffix_arrays_match_sorted_suffixes(strings):
    data, offsets = to_buffer_and_offsets(strings)
    assert suffix_arrays(data, offsets).tolist() == [
        offset + start
        for offset, string in zip(offsets, strings)
        for _, start in sorted((string[start:], start) for start in range(len(string)))
    ]


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 30))
def test_each_window_maps_to_one_segment_and_one_anchor(strings, width):
    positions, anchor_by_window = [], {}
    for anchor, index, start, length in zip(
        *WindowGeometry(width).cut(*to_buffer_and_offsets(strings))
    ):
        for pos in range(start, start + length - width + 1):
            positions.append((index, pos))
            assert (
                anchor_by_window.setdefault(strings[index][pos : pos + width], anchor)
                == anchor
            )
    window_counts = [len(string) - width + 1 for string in strings]
    assert positions == [
        (index, pos)
        for index, count in enumerate(window_counts)
        for pos in range(count)
    ]


@pytest.mark.parametrize("width", [50, 7])
def test_removed_bytes_match_brute_force(spark, width):
    rng = random.Random(width)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 40_000 if width == 50 else 400)
    texts_with_passage = [
        f"{generate_text(rng, 6)} {passage} {generate_text(rng, 6)}"
        for _ in range(4 * MAX_ANCHOR_SEGMENTS)
    ]
    boundary_texts = [
        f"<{long_text[100:][: width - 1]}>",
        f"<{long_text[300:][:width]}>",
        long_text[:width],
    ]
    self_repeating_text = generate_text(rng, 30, "t") * 2
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *texts_with_passage,
            *boundary_texts,
            self_repeating_text,
            long_text,
            replace_random_words(rng, long_text, 20),
        ]
        + ["x" * 70, "la " * 40, "é" * 60 + "a", "a" + "é" * 40 + "è"]
    )
    actual_df = find_repeated_passages(
        make_dirty_df(make_documents_df(spark, texts)), width
    )
    expected = brute_force.repeated_passages(texts, width)
    assert collect_by_id(actual_df, "n_bytes", "removed", "kept_bytes") == expected


def test_only_segments_that_may_share_a_window_are_sorted(monkeypatch):
    sorted_texts = []

    def spy_suffix_arrays(data, offsets):
        sorted_texts.append(data.tobytes())
        return suffix_arrays(data, offsets)

    monkeypatch.setattr(repeated_passages, "suffix_arrays", spy_suffix_arrays)
    data, offsets = to_buffer_and_offsets(
        [b"equal", b"equal", b"ab-cd", b"ef-gh", b"<word", b"word>"]
    )
    lengths = np.diff(offsets).astype(np.int32)
    contents = WindowGeometry(4).copy(data, offsets[:-1], lengths)
    anchors = np.repeat(np.arange(3, dtype=np.uint64), 2)
    segments = Segments(anchors, np.arange(6), np.zeros(6, np.int32), lengths, contents)
    actual = repeated_passages._find_repeated_windows(segments, 4)
    assert list(zip(*actual)) == [(1, 0, 5), (5, 0, 4)]
    assert sorted(b"".join(sorted_texts)) == sorted(b"<wordword>")


def test_small_batches_are_coalesced_into_shuffle_blocks():
    batches = (ShuffleBlock(0, [keys]) for keys in np.split(np.arange(100_000), 100))
    block_sizes = np.concatenate(
        [n_records for _, _, n_records, _ in ShardPartitioner(100).send(batches)]
    )
    assert block_sizes.sum() == 100_000
    assert len(block_sizes) == 200


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    documents_df = make_dirty_df(
        make_documents_df(spark, {1: "abcdé", 2: "-abcdè!", 3: None, 4: "ab", 5: "cdé"})
    )
    cleaned_df = remove_repeated_passages(documents_df, 5)
    assert cleaned_df.columns == documents_df.columns
    expected = {1: ("abcdé",), 2: ("-!",), 3: (None,), 4: ("ab",), 5: ("cdé",)}
    assert collect_by_id(cleaned_df, "text") == expected


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(make_documents_df(spark, {})).collect() == []
