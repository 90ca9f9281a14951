"""Structured Streaming jobs that incrementally update warehouse tables.

Each job stores its checkpoint alongside its table and merges micro-batches idempotently, so
restarting with the same warehouse causes no data loss or duplicates.
"""
