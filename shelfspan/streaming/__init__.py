"""Streaming jobs that incrementally update stored tables as files, weeks and decisions arrive.

A week can be corrected at any time, so late rows must never be dropped and no job sets a
watermark. Each job is a streaming aggregation with fixed-size state per key that is independent of
arrival order. Spark emits the keys updated by each micro-batch, and their rows are upserted into a
`KeyedTable`. Writes are idempotent, so replaying a micro-batch after a restart is safe.
"""
