"""Structured Streaming versions of ingest and curation.

Each stream keeps its source offsets in a checkpoint folder and applies every micro-batch
with ``foreachBatch``; each batch writes whole partitions with overwrite semantics, so a
batch replayed after a failure rewrites the same files and the results stay exactly-once.
"""
