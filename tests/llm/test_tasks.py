"""Tests for memory cleanup in the Python worker after a task finishes."""

from types import SimpleNamespace

import pyarrow as pa

from shelfspan.llm.tasks import map_batches


def test_unused_memory_is_released_after_last_batch(spark, monkeypatch):
    released_pools = []
    for name in ("default_memory_pool", "system_memory_pool"):
        pool = SimpleNamespace(
            release_unused=lambda name=name: released_pools.append(name)
        )
        monkeypatch.setattr(pa, name, lambda pool=pool: pool)
    in_process_df = SimpleNamespace(
        sparkSession=spark, mapInArrow=lambda func, _: func([])
    )
    results = map_batches(in_process_df, lambda _: [([1, 2],)], "n bigint")
    assert next(results)["n"].to_pylist() == [1, 2]
    assert released_pools == []
    assert list(results) == []
    assert released_pools == ["default_memory_pool", "system_memory_pool"]
