"""Structured Streaming versions of ingest, hourly counts and the live layer.

All of them read the post feed as a file stream in arrival order, keep
their progress in a checkpoint folder and write totals rather than
increments, so a restarted or replayed micro-batch leaves the same result.
"""
