"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the data added since its last run on the same target, updates its tables and returns the
result. With ``poll_seconds`` it runs continuously instead. ``files_per_batch`` limits the micro-batch size when
processing a backlog. There are no watermarks, so late data is never dropped.
"""
