"""Structured Streaming versions of the cell-table jobs.

Puts are read as a stream; Spark's state store keeps the current value of
every cell (or per-group cell maps) across micro-batches and its checkpoint
records progress, so a restart neither loses nor double-counts puts. Each
micro-batch writes the rows it changed to an upsert log (one folder per
batch id, replaced on replay), and readers take the newest row per key.
"""
