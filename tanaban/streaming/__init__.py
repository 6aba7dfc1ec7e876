"""Resumable ingestion with Structured Streaming.

Each stream reads a folder of arriving files with a checkpoint, so a restart resumes
after the last finished micro-batch. Outputs are append-only: every micro-batch writes
its own folder `batch=<id>` (overwriting it if the batch is replayed after a crash), so a
replay never loses or doubles rows. `trigger(availableNow=True)` drains what has arrived
and stops, which suits scheduled runs.
"""
