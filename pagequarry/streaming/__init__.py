"""Structured Streaming jobs that incrementally update stored results as Parquet files arrive.

Each `start_*` function returns a running query. A stream checkpoints to its own output folder, so restarting it with
the same folder resumes it. Writes are idempotent: each micro-batch is stored under its batch ID, so a batch replayed
after a restart overwrites its earlier attempt instead of being counted twice.
"""
