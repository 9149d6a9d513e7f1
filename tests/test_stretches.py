"""Tests for grouping consecutive rows that share a key."""

import pyarrow as pa

from shelfspan.functions.stretches import collect_by_group


def test_group_ends_at_key_change_or_null_key():
    keys = pa.record_batch({"key": ["a", "a", None, None, "a", "b"]})
    grouped = collect_by_group(keys, {"values": pa.array(range(12))}, per_row=2)
    assert grouped.to_pydict() == {
        "key": ["a", None, None, "a", "b"],
        "values": [[0, 1, 2, 3], [4, 5], [6, 7], [8, 9], [10, 11]],
    }
    assert len(collect_by_group(keys[:0], {"values": pa.array([], pa.int64())})) == 0
