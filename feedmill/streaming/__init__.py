"""Streaming jobs that incrementally update a table as files arrive in a landing directory.

Each run processes new files in micro-batches of at most `max_batch_bytes`, then stops and returns
the table; schedule runs to match the required freshness. A job's `folder` holds both its checkpoint
(`progress`) and its output (`table`). An interrupted run can be restarted without data loss or
duplicates. No job sets a watermark, because late data must never be dropped.
"""
